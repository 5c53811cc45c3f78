"""DuckDB spellings of the library's text rules, for writing reference SQL.

Reference SQL states what a query returns in another engine, so tests can
compare the Spark result with an independent computation. These helpers
produce DuckDB expression text for the strict number rule, date parts and
indicators, the same rules as ``pedalcast.functions``.
"""

from __future__ import annotations

TRIM = r"[\x00-\x20\x7F-\x9F\pZ]"


def trimmed(expr: str) -> str:
    return f"regexp_replace({expr}, '^{TRIM}+|{TRIM}+$', '', 'g')"


def strict_int(expr: str, sql_type: str = "INTEGER") -> str:
    t = trimmed(expr)
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS {sql_type}) END)"


def strict_double(expr: str) -> str:
    t = trimmed(expr)
    pattern = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"(CASE WHEN regexp_full_match({t}, '{pattern}') THEN TRY_CAST({t} AS DOUBLE) END)"


def date_parts(dt: str = "datetime", layout: str = "dmy") -> dict[str, str]:
    first = f"string_split({dt}, '-')[1]"
    second = f"string_split({dt}, '-')[2]"
    third = f"string_split(string_split({dt}, '-')[3], ' ')[1]"
    hour = f"string_split(string_split({dt}, ' ')[2], ':')[1]"
    if layout == "dmy":
        day, month, year = first, second, third
    else:
        year, month, day = first, second, third
    return {
        "day": strict_int(day),
        "month": strict_int(month),
        "year": strict_int(year),
        "hour": strict_int(hour),
    }


def calendar_hour(day: str, month: str, year: str, hour: str) -> str:
    days_in_month = (
        f"CASE WHEN {month} IN (1, 3, 5, 7, 8, 10, 12) THEN 31 WHEN {month} IN (4, 6, 9, 11) THEN 30 "
        f"WHEN ({year} % 4 = 0 AND {year} % 100 <> 0) OR {year} % 400 = 0 THEN 29 ELSE 28 END"
    )
    return (
        f"(CASE WHEN {year} BETWEEN 1 AND 9999 AND {month} BETWEEN 1 AND 12 AND {hour} BETWEEN 0 AND 23 "
        f"AND {day} BETWEEN 1 AND ({days_in_month}) "
        f"THEN make_timestamp({year}, {month}, {day}, {hour}, 0, 0) END)"
    )


def calendar_hour_of(dt: str = "datetime") -> str:
    p = date_parts(dt)
    return calendar_hour(p["day"], p["month"], p["year"], p["hour"])


def indicator(column: str, value: int) -> str:
    return f"(CASE WHEN TRY_CAST({column} AS DOUBLE) = {value} THEN 1 ELSE 0 END)"


def first_problem(label: str | None = "count") -> str:
    null_feature = " OR ".join(
        f"{c} IS NULL" for c in ("holiday", "workingday", "temp", "atemp", "humidity", "windspeed")
    )
    label_check = f"WHEN {label} IS NULL THEN 'null_label' " if label else ""
    return (
        f"(CASE WHEN {calendar_hour_of()} IS NULL THEN 'bad_datetime' "
        f"{label_check}WHEN {null_feature} THEN 'null_feature' END)"
    )


def keyed_bucket(key: str, seed: int = 123) -> str:
    return f"(CAST('0x' || substr(md5('{seed}:' || CAST({key} AS VARCHAR)), 1, 8) AS BIGINT) % 100)"
