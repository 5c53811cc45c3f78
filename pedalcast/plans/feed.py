"""Batch queries over the landed feed lines: typed observations, quarantine and per-file quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.operators.parse import parse_lines, split_good_bad
from pedalcast.plans import duck
from pedalcast.sources.tables import read_table

LINE_KEY = ("file_name", "line_no")


def parsed_feed(spark: SparkSession, folder: str) -> DataFrame:
    return parse_lines(read_table(spark, folder, "feed_lines"), keep=LINE_KEY)


def parse_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Good feed lines as typed nine-column observations plus station id."""
    good, _ = split_good_bad(parsed_feed(spark, folder), LINE_KEY)
    return good


def quarantine_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Bad feed lines, unchanged, with the reason they failed."""
    _, bad = split_good_bad(parsed_feed(spark, folder), LINE_KEY)
    return bad


def _field(i: int) -> str:
    return f"f[{i + 1}]"


_TYPED = {
    "datetime": _field(0),
    "season": duck.strict_int(_field(1)),
    "holiday": duck.strict_int(_field(2)),
    "workingday": duck.strict_int(_field(3)),
    "weather": duck.strict_int(_field(4)),
    "temp": duck.strict_double(_field(5)),
    "atemp": duck.strict_double(_field(6)),
    "humidity": duck.strict_int(_field(7)),
    "windspeed": duck.strict_double(_field(8)),
}
_REASON = (
    "CASE WHEN len(f) < 9 THEN 'too_few_fields' "
    + " ".join(
        f"WHEN {name} IS NULL THEN 'bad_field_{pos}'"
        for pos, name in enumerate(list(_TYPED)[1:], start=2)
    )
    + " END"
)
_PARSED_SQL = f"""
WITH s AS (SELECT file_name, line_no, landed_at, value, string_split(value, ',') AS f FROM feed_lines),
t AS (
  SELECT file_name, line_no, landed_at, value, f, {', '.join(f'{v} AS {k}' for k, v in _TYPED.items())},
         {duck.strict_int(_field(9), 'BIGINT')} AS station_id
  FROM s
)
SELECT *, {_REASON} AS reason FROM t
"""

PARSE_FEED_LINES_SQL = f"""
SELECT file_name, line_no, {', '.join(_TYPED)}, station_id
FROM ({_PARSED_SQL}) WHERE reason IS NULL
"""

QUARANTINE_FEED_LINES_SQL = f"""
SELECT file_name, line_no, value, reason FROM ({_PARSED_SQL}) WHERE reason IS NOT NULL
"""


def feed_line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: how many lines it had, how many parsed, and why the rest failed.

    One aggregate over the parsed lines, partial on the map side; a file
    with a large share of the lines adds one partial row per map task.
    """
    parsed = parse_lines(read_table(spark, folder, "feed_lines"), keep=(*LINE_KEY, "landed_at"))
    return parsed.groupBy("file_name").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reason").isNull()).alias("good_lines"),
        F.count_if(F.col("reason") == "too_few_fields").alias("too_few_fields"),
        F.count_if(F.col("reason").startswith("bad_field_")).alias("bad_fields"),
    )


FEED_LINE_QUALITY_SQL = f"""
SELECT file_name, min(landed_at) AS landed_at, count(*) AS lines,
       count(*) FILTER (WHERE reason IS NULL) AS good_lines,
       count(*) FILTER (WHERE reason = 'too_few_fields') AS too_few_fields,
       count(*) FILTER (WHERE reason LIKE 'bad_field_%') AS bad_fields
FROM ({_PARSED_SQL})
GROUP BY file_name
"""
