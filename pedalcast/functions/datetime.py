"""Date parts of the observation text, by token position.

Observation hours arrive as text such as ``20-01-2021 05:00``. The parts are
read by position rather than by a date parser: split on ``-`` for day, month
and year, and on a space, then ``:``, for the hour. Minutes are dropped and no
time zone is involved. A token that is not a plain integer gives NULL.

A separate validity rule says whether the four parts name a real calendar
hour; jobs use it to set rows aside instead of feeding impossible dates to the
model.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pedalcast.functions.text import strict_int_sql

DAY_FIRST = "dmy"
YEAR_FIRST = "ymd"


def date_part_sql(datetime_expr: str, layout: str = DAY_FIRST) -> dict[str, str]:
    """SQL text for ``day``, ``month``, ``year`` and ``hour`` of ``datetime_expr``."""
    dash = f"split({datetime_expr}, '-')"
    first = f"get({dash}, 0)"
    second = f"get({dash}, 1)"
    third = f"get(split(get({dash}, 2), ' '), 0)"
    hour = f"get(split(get(split({datetime_expr}, ' '), 1), ':'), 0)"
    if layout == DAY_FIRST:
        day, month, year = first, second, third
    elif layout == YEAR_FIRST:
        year, month, day = first, second, third
    else:
        raise ValueError(f"unknown date layout {layout!r}; use 'dmy' or 'ymd'")
    return {
        "day": strict_int_sql(day),
        "month": strict_int_sql(month),
        "year": strict_int_sql(year),
        "hour": strict_int_sql(hour),
    }


def date_parts(datetime_col: str = "datetime", layout: str = DAY_FIRST) -> dict[str, Column]:
    return {k: F.expr(v) for k, v in date_part_sql(f"`{datetime_col}`", layout).items()}


def calendar_hour_sql(day: str, month: str, year: str, hour: str) -> str:
    """The timestamp (no time zone) of the parts, or NULL if they name no real hour."""
    return (
        f"CASE WHEN {year} BETWEEN 1 AND 9999 AND {month} BETWEEN 1 AND 12 "
        f"AND {day} >= 1 AND {hour} BETWEEN 0 AND 23 "
        f"THEN try_make_timestamp_ntz({year}, {month}, {day}, {hour}, 0, 0) END"
    )


def calendar_hour(day="day", month="month", year="year", hour="hour") -> Column:
    return F.expr(calendar_hour_sql(f"`{day}`", f"`{month}`", f"`{year}`", f"`{hour}`"))


def rebuilt_datetime(day="day", month="month", year="year", hour="hour") -> Column:
    """Unpadded year-first text such as ``2021-1-3 8:00:00``; NULL if a part is NULL."""
    return F.concat(
        F.col(year).cast("string"),
        F.lit("-"),
        F.col(month).cast("string"),
        F.lit("-"),
        F.col(day).cast("string"),
        F.lit(" "),
        F.col(hour).cast("string"),
        F.lit(":00:00"),
    )


def utc_clock(instant: Column) -> Column:
    """An instant as the time that clocks in UTC show, whatever the session's time zone."""
    seconds = F.make_dt_interval(secs=(F.unix_micros(instant) / 1_000_000).cast("decimal(18,6)"))
    return F.lit("1970-01-01").cast("timestamp_ntz") + seconds
