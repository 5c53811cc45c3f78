"""Missing weather readings, filled from the nearest hour that has any.

The weather is taken to be the same at all stations, so readings shrink to one
row for each hour before anything else happens. The search for the nearest
hour then works on that small table, a year at a time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalcast.operators.features import with_calendar_hour
from pedalcast.operators.projection import computed_once
from pedalcast.operators.quality import drop_repeated_records
from pedalcast.session import fresh_dir
from pedalcast.sources.tables import read_table
from pedalcast.spec import NUMERIC_COLUMNS

#: What a broken thermometer reports.
FAULT_TEMP = -99.0


def known_reading(column: str) -> Column:
    """The reading as a decimal number; NULL if it is missing, not a number or a fault code."""
    value = F.col(column).cast("double")
    known = ~F.isnan(value)
    return F.when(known & (value != FAULT_TEMP) if column == "temp" else known, value)


def dated(rows: DataFrame) -> DataFrame:
    """``rows`` with ``obs_hour``, NULL without a real hour; the text is read once, however often the hour is used."""
    return computed_once(with_calendar_hour(rows).drop("valid"))


def hourly_weather(*tables: DataFrame) -> DataFrame:
    """``obs_hour`` and the mean of each reading over all rows of that hour; NULL if none is known."""
    readings = [t.select("obs_hour", *[known_reading(c).alias(c) for c in NUMERIC_COLUMNS]) for t in tables]
    every = reduce(DataFrame.unionByName, readings).where("obs_hour is not null")
    return every.groupBy("obs_hour").agg(*[F.avg(c).alias(c) for c in NUMERIC_COLUMNS])


def nearest_weather(hourly: DataFrame) -> DataFrame:
    """``hourly`` with each NULL replaced by the reading of the nearest hour, the earlier one of two.

    Within a year, two windows find the last known reading before an hour and
    the first one after it. Where a year has none, those of other years count:
    they come from a table of one row for each year, of which there are at most
    9,999.
    """
    by_year = hourly.withColumn("year", F.year("obs_hour"))
    reading = {c: F.when(F.col(c).isNotNull(), F.struct(F.col("obs_hour").alias("at"), F.col(c).alias("value"))) for c in NUMERIC_COLUMNS}
    ends = by_year.groupBy("year").agg(
        *[F.max(r).alias(f"{c}_last") for c, r in reading.items()], *[F.min(r).alias(f"{c}_first") for c, r in reading.items()]
    )
    # windows that look ahead run backwards, since Spark adds to a frame that grows but restarts one that shrinks
    before, after = (Window.orderBy(y).rowsBetween(Window.unboundedPreceding, -1) for y in ("year", F.desc("year")))
    others = ends.select(
        "year",
        *[F.last(f"{c}_last", ignorenulls=True).over(before).alias(f"{c}_before") for c in NUMERIC_COLUMNS],
        *[F.last(f"{c}_first", ignorenulls=True).over(after).alias(f"{c}_after") for c in NUMERIC_COLUMNS],
    )
    hours = Window.partitionBy("year")
    so_far, from_here = (hours.orderBy(h).rowsBetween(Window.unboundedPreceding, 0) for h in ("obs_hour", F.desc("obs_hour")))
    within = by_year.select(
        "year",
        "obs_hour",
        *[F.last(r, ignorenulls=True).over(so_far).alias(f"{c}_earlier") for c, r in reading.items()],
        *[F.last(r, ignorenulls=True).over(from_here).alias(f"{c}_later") for c, r in reading.items()],
    )

    def nearest(c: str) -> Column:
        earlier, later = F.coalesce(f"{c}_earlier", f"{c}_before"), F.coalesce(f"{c}_later", f"{c}_after")
        is_later = earlier.isNull() | (later["at"] - F.col("obs_hour") < F.col("obs_hour") - earlier["at"])
        return F.when(is_later, later["value"]).otherwise(earlier["value"]).alias(c)

    return within.join(F.broadcast(others), "year").select("obs_hour", *[nearest(c) for c in NUMERIC_COLUMNS])


def fill_readings(rows: DataFrame, nearest: DataFrame) -> DataFrame:
    """``rows`` without their ``obs_hour``, and missing readings filled; ``weather_filled`` marks the rows that had any.

    Readings become decimal numbers, since a mean may be one. Rows without a real
    hour stay as they are.
    """
    missing = reduce(Column.__or__, [known_reading(c).isNull() for c in NUMERIC_COLUMNS]) & F.col("obs_hour").isNotNull()
    found = nearest.select("obs_hour", F.struct(*NUMERIC_COLUMNS).alias("__nearest"))
    filled = {
        c: F.when(F.col("weather_filled"), F.coalesce(known_reading(c), F.col("__nearest")[c])).otherwise(F.col(c).cast("double"))
        for c in NUMERIC_COLUMNS
    }
    return rows.withColumn("weather_filled", missing).join(found, "obs_hour", "left").withColumns(filled).drop("obs_hour", "__nearest")


def fill_weather(history: DataFrame, requests: DataFrame, work_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write both tables with their gaps filled below ``work_dir``, a new folder on shared storage, and read them back.

    The history keeps one row for each record. Only the readings are
    deduplicated for the means, not whole records.
    """
    readings = drop_repeated_records(history.select("obs_id", "datetime", *NUMERIC_COLUMNS))
    hourly = hourly_weather(dated(readings), dated(requests))
    nearest_weather(hourly).write.parquet(f"{work_dir}/hours")
    nearest = history.sparkSession.read.parquet(f"{work_dir}/hours")
    written = []
    for name, rows in (("history", drop_repeated_records(history)), ("requests", requests)):
        fill_readings(dated(rows), nearest).write.parquet(f"{work_dir}/{name}")
        written.append(history.sparkSession.read.parquet(f"{work_dir}/{name}"))
    return written[0], written[1]


def fill_weather_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Every record and forecast request that lacked a weather reading, as it is after filling.

    With their gaps filled, these rows can be used for training and scoring
    instead of being set aside. The whole tables are written for these jobs.
    """
    history, requests = fill_weather(
        read_table(spark, folder, "rental_hours"), read_table(spark, folder, "demand_requests"), fresh_dir(spark, "weather")
    )

    def filled(rows: DataFrame, source: str, key: str) -> DataFrame:
        return rows.where("weather_filled").select(F.lit(source).alias("source"), F.col(key).alias("id"), *NUMERIC_COLUMNS)

    return filled(history, "rental_hours", "obs_id").unionByName(filled(requests, "demand_requests", "req_id"))
