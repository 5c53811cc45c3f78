"""Record quality: remove re-delivered copies and set aside unusable rows.

Nothing here drops a row silently: every row that a job cannot use leaves
with the first reason it fails, so it can be written to a side table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalcast.functions.datetime import calendar_hour, calendar_hour_sql, date_part_sql, date_parts
from pedalcast.operators.projection import computed_once

TRAINING_FEATURE_INPUTS: tuple[str, ...] = (
    "holiday",
    "workingday",
    "temp",
    "atemp",
    "humidity",
    "windspeed",
)

# Column holding a row's calendar hour while its checks run.
OBS_HOUR = "__obs_hour"
_PART = "__dt_"


def drop_repeated_records(df: DataFrame, key: str = "obs_id", copies_identical: bool = True) -> DataFrame:
    """Keep one row per ``key``.

    Re-delivered copies of a record are equal in every column, so removing
    identical rows keeps exactly one row per ``key``. That is a hash
    aggregate on all columns, partial on the map side, so even a record with
    a huge number of copies is collapsed before the shuffle. (Keeping one row
    per key while other columns differ needs a sort-based aggregate, used
    only when ``copies_identical`` is False.)
    """
    return df.dropDuplicates() if copies_identical else df.dropDuplicates([key])


def bad_datetime() -> Column:
    """The row's datetime names no real calendar hour (use inside ``flag_problems``)."""
    return F.col(OBS_HOUR).isNull()


def any_null(columns: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def usability_checks(
    label: str | None = "count",
    features: Sequence[str] = TRAINING_FEATURE_INPUTS,
) -> list[tuple[str, Column]]:
    """Checks of a training row, in order: bad_datetime, null_label, null_feature."""
    checks = [("bad_datetime", bad_datetime())]
    if label:
        checks.append(("null_label", F.col(label).isNull()))
    checks.append(("null_feature", any_null(features)))
    return checks


def flag_problems(
    df: DataFrame,
    checks: Sequence[tuple[str, Column]],
    name: str = "reason",
    datetime_column: str = "datetime",
) -> DataFrame:
    """Add ``name``: the first failing check's reason, or NULL.

    The date parts and the calendar hour are computed once per row as
    columns, and the result is evaluated once even when it is filtered.
    """
    parts = {f"{_PART}{k}": v for k, v in date_parts(datetime_column).items()}
    staged = df.withColumns(parts).withColumn(
        OBS_HOUR, calendar_hour(f"{_PART}day", f"{_PART}month", f"{_PART}year", f"{_PART}hour")
    )
    reason = None
    for label, cond in checks:
        reason = F.when(cond, F.lit(label)) if reason is None else reason.when(cond, F.lit(label))
    flagged = staged.withColumn(name, reason).drop(*parts, OBS_HOUR)
    return computed_once(flagged)


def split_usable(df: DataFrame, label: str | None = "count", reason: str = "reason") -> tuple[DataFrame, DataFrame]:
    """Return ``(usable, rejected)``; rejected rows carry ``reason``."""
    flagged = flag_problems(df, usability_checks(label), reason)
    usable = flagged.filter(F.col(reason).isNull()).drop(reason)
    rejected = flagged.filter(F.col(reason).isNotNull())
    return usable, rejected


def calendar_hour_of(column: str = "datetime") -> Column:
    """The real calendar hour named by the day-first text, or NULL (a single expression)."""
    parts = date_part_sql(f"`{column}`")
    return F.expr(calendar_hour_sql(parts["day"], parts["month"], parts["year"], parts["hour"]))
