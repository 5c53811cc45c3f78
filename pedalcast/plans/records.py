"""Record-level queries: copies, usability, splits and previews of the history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.operators.quality import drop_repeated_records as drop_copies
from pedalcast.operators.quality import TRAINING_FEATURE_INPUTS, flag_problems, usability_checks
from pedalcast.operators.output import preview
from pedalcast.operators.split import keyed_part, random_part
from pedalcast.plans import duck
from pedalcast.session import fresh_dir
from pedalcast.sources.tables import read_table


def drop_repeated_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record id: re-delivered copies removed."""
    return drop_copies(read_table(spark, folder, "rental_hours"), "obs_id")


DROP_REPEATED_RECORDS_SQL = "SELECT DISTINCT ON (obs_id) * FROM rental_hours"


def validate_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the training job cannot use, each with the first reason it fails; they are written to a side table."""
    df = read_table(spark, folder, "rental_hours")
    flagged = flag_problems(df.select("obs_id", "datetime", "count", *TRAINING_FEATURE_INPUTS), usability_checks("count"))
    path = f"{fresh_dir(spark, 'validation')}/rejects"
    flagged.filter(F.col("reason").isNotNull()).write.parquet(path)
    return spark.read.parquet(path).select("obs_id", "reason")


VALIDATE_OBSERVATIONS_SQL = f"""
SELECT obs_id, reason FROM (SELECT obs_id, {duck.first_problem()} AS reason FROM rental_hours)
WHERE reason IS NOT NULL
"""


def train_test_split_keyed(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's part from a hash of its record id: repeatable on any layout."""
    df = read_table(spark, folder, "rental_hours")
    return df.select("obs_id", keyed_part("obs_id", 123, 0.7).alias("part"))


TRAIN_TEST_SPLIT_KEYED_SQL = f"""
SELECT obs_id, CASE WHEN {duck.keyed_bucket('obs_id')} < 70 THEN 'train' ELSE 'test' END AS part
FROM rental_hours
"""


def train_test_split_random(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's part drawn at random with seed 123 (70% train)."""
    df = read_table(spark, folder, "rental_hours")
    return df.select("obs_id", random_part(123, 0.7).alias("part"))


def preview_first_rows(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The n requests with the smallest ids: a per-partition top-n, then one merge."""
    df = read_table(spark, folder, "demand_requests")
    return preview(df.select("req_id", "datetime", "temp"), n, ["req_id"])


PREVIEW_FIRST_ROWS_SQL = "SELECT req_id, datetime, temp FROM demand_requests ORDER BY req_id LIMIT 10"


def preview_any_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Any n rows of the history, in no defined order."""
    df = read_table(spark, folder, "rental_hours")
    return preview(df.select("obs_id", "datetime", "count"), n)
