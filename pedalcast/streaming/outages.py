"""Stations that fall silent, kept up to date while files land.

A silence of more than 24 hours always lies between the last reading of one
day and the first reading of a later day. So the query's state is one small row
for each station and day, with the first and the last hour read. Both are a
minimum or a maximum: neither the order of files nor their grouping into
batches matters, nor does a repeated batch, and a late line corrects the
outage that it falls into.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pedalcast.functions.datetime import utc_clock
from pedalcast.operators.parse import parse_lines
from pedalcast.operators.projection import computed_once
from pedalcast.operators.quality import calendar_hour_of
from pedalcast.streaming.handlers import BatchWriter
from pedalcast.streaming.jobs import DEFAULT_TRIGGER, triggered
from pedalcast.streaming.source import landed_splits, unnumbered_lines

#: A station is silent if it sends nothing for longer than this.
LONGEST_PAUSE = "INTERVAL '24' HOUR"
#: Lines dated longer than this before they land are misdated, as are those dated later.
OLDEST_LINE = "INTERVAL '365' DAY"


def station_days(lines: DataFrame) -> DataFrame:
    """``station_id, day, first_hour, last_hour, landed_at``, from a table or a stream of ``value`` and ``landed_at``.

    ``landed_at`` is the latest landing, in UTC. Lines that can't be read, have no
    station or are misdated share one row without a station: they only tell how
    late it is.
    """
    parsed = parse_lines(lines, keep=["landed_at"])
    dated = computed_once(
        parsed.select("station_id", "reason", utc_clock(F.col("landed_at")).alias("landed_at"), calendar_hour_of("datetime").alias("obs_hour"))
    )
    in_time = F.col("obs_hour").between(F.col("landed_at") - F.expr(OLDEST_LINE), F.col("landed_at"))
    counts = F.col("reason").isNull() & F.col("station_id").isNotNull() & in_time
    hour = F.when(counts, F.col("obs_hour"))
    return dated.groupBy(F.when(counts, F.col("station_id")).alias("station_id"), hour.cast("date").alias("day")).agg(
        F.min(hour).alias("first_hour"), F.max(hour).alias("last_hour"), F.max("landed_at").alias("landed_at")
    )


def outages(days: DataFrame) -> DataFrame:
    """``station_id, last_hour, next_hour, hours`` for every silence; the last two are NULL while it lasts.

    A silence lasts if the station's newest reading is too old at the latest
    landing of any file. ``days`` is read twice.
    """
    now = F.lit(days.agg(F.max("landed_at")).first()[0]).cast("timestamp_ntz")
    next_hour = F.lead("first_hour").over(Window.partitionBy("station_id").orderBy("day"))
    pauses = days.where("station_id is not null").select("station_id", "last_hour", next_hour.alias("next_hour"))
    pause = F.col("next_hour") - F.col("last_hour")
    hours = F.extract(F.lit("DAY"), pause) * 24 + F.extract(F.lit("HOUR"), pause)
    silent = F.coalesce("next_hour", now) - F.col("last_hour") > F.expr(LONGEST_PAUSE)
    return pauses.where(silent).withColumn("hours", hours.cast("bigint"))


def start_outage_stream(
    spark: SparkSession,
    landing_dir: str,
    sink: BatchWriter,
    checkpoint_dir: str,
    *,
    trigger: str | None = DEFAULT_TRIGGER,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Hand all outages to ``sink`` after every batch.

    ``sink`` should replace what it had before, also by nothing: late lines can
    end the last outage.
    """

    def show(days: DataFrame, batch_id: int) -> None:
        days = days.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            sink(outages(days), batch_id)
        finally:
            days.unpersist()

    lines = unnumbered_lines(landed_splits(spark, landing_dir, max_files_per_trigger))
    writer = station_days(lines).writeStream.outputMode("complete").foreachBatch(show).option("checkpointLocation", checkpoint_dir)
    return triggered(writer, trigger, available_now).start()
