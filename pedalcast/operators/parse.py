"""Comma-separated feed lines to typed observations, by position.

A line is split on ``,`` with no quoting. Fields 2-9 must be strict numbers
(integers for season, holiday, workingday, weather and humidity; decimals for
temp, atemp and windspeed); white space and control characters around a
field are ignored, so a trailing carriage return or ``' 1'`` is accepted.
Field 1, the datetime text, is kept as written. Field 10, when present, is the
station id. Later fields are ignored.

Every line leaves with either the nine typed columns or the reason it failed
(``too_few_fields`` or ``bad_field_N`` for the first bad field). The parse is
one projection, the same for a table and a stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalcast.functions.text import strict_double_sql, strict_int_sql
from pedalcast.operators.projection import computed_once
from pedalcast.spec import OBSERVATION_FIELDS

MIN_FIELDS = 9


def _field_sql(index: int) -> str:
    return f"get(`__fields`, {index})"


def _typed_field(index: int, name: str, dtype) -> tuple[str, Column]:
    raw = _field_sql(index)
    if dtype.typeName() == "integer":
        return name, F.expr(strict_int_sql(raw))
    if dtype.typeName() == "double":
        return name, F.expr(strict_double_sql(raw))
    return name, F.expr(raw)


def parse_lines(lines: DataFrame, value: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """Parse every line; ``reason`` is NULL for a good line.

    Output: ``keep`` columns, ``value``, the nine observation columns,
    ``station_id`` and ``reason``.
    """
    typed = dict(_typed_field(i, name, dtype) for i, (name, dtype) in enumerate(OBSERVATION_FIELDS))
    station = F.expr(strict_int_sql(_field_sql(MIN_FIELDS), "BIGINT"))
    checked = [(i + 1, name) for i, (name, _) in enumerate(OBSERVATION_FIELDS) if i > 0]
    reason = F.when(F.size("__fields") < MIN_FIELDS, F.lit("too_few_fields"))
    for position, name in checked:
        reason = reason.when(F.col(name).isNull(), F.lit(f"bad_field_{position}"))
    parsed = (
        lines.withColumn("__fields", F.split(F.col(value), ",", -1))
        .withColumns(typed)
        .withColumn("station_id", station)
        .withColumn("reason", reason)
        .select(*keep, value, *typed.keys(), "station_id", "reason")
    )
    return computed_once(parsed)


def split_good_bad(parsed: DataFrame, keep: Sequence[str], value: str = "value") -> tuple[DataFrame, DataFrame]:
    """``(good, bad)`` views of a parsed table: typed rows and rows with reasons."""
    good = parsed.filter(F.col("reason").isNull()).select(
        *keep, *[n for n, _ in OBSERVATION_FIELDS], "station_id"
    )
    bad = parsed.filter(F.col("reason").isNotNull()).select(*keep, value, "reason")
    return good, bad


def fail_on_bad_lines(parsed: DataFrame) -> DataFrame:
    """Stop the job at the first bad line, the strict default of the stream scorer."""
    return parsed.withColumn(
        "reason",
        F.when(
            F.col("reason").isNotNull(),
            F.raise_error(F.concat(F.lit("bad feed line: "), F.col("reason"))),
        ),
    )
