"""Batch score job: forecast requests -> saved model -> one headerless CSV of prediction, datetime.

Run as ``python -m pedalcast.plans.batch <requests> <model> <output> [--rejects <folder>]``.
Requests are read by column name (CSV with a header, or Parquet) and cast to
the declared types. The model's own first stage prepares them exactly as in
training, and its indexes come from training, never from the requests. A
request that cannot be scored (invalid datetime, NULL input, or a holiday or
workingday code never seen in training) goes to the rejects folder with its
reason; with ``keep_unseen`` an unseen code gets the extra index instead.
Every request is read and scored once. The result is stored in the shared work
folder, and both outputs are written from there. Scoring is a narrow projection:
no shuffle until the single-file write.
"""

from __future__ import annotations

import argparse
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.operators.model import score, score_once
from pedalcast.operators.parse import parse_lines
from pedalcast.plans import duck
from pedalcast.plans.feed import PARSE_FEED_LINES_SQL, QUARANTINE_FEED_LINES_SQL
from pedalcast.plans.modeling import stored_records
from pedalcast.plans.train import saved_demand_model
from pedalcast.registry import load_model
from pedalcast.session import fresh_dir
from pedalcast.sinks.csv import write_csv
from pedalcast.sinks.rejects import write_rejects
from pedalcast.sources.csv import read_csv_by_header
from pedalcast.sources.tables import declared_columns, read_table
from pedalcast.spec import DEMAND_REQUESTS_SCHEMA, NUMERIC_COLUMNS


#: Columns that scoring does without.
OPTIONAL_COLUMNS = ("req_id", "station_id")


def read_requests(
    spark: SparkSession, path: str, fmt: str = "csv", rejects_path: str | None = None, multi_line: bool = True
) -> DataFrame:
    """Forecast requests with the declared names and types; ``OPTIONAL_COLUMNS`` may be missing.

    CSV fields that do not convert are null and go to ``<rejects_path>-fields``
    with their row's id.
    """
    if fmt == "csv":
        typed, unconverted = read_csv_by_header(spark, path, DEMAND_REQUESTS_SCHEMA, "req_id", multi_line, OPTIONAL_COLUMNS)
        if rejects_path:
            write_rejects(unconverted, f"{rejects_path.rstrip('/')}-fields")
        return typed
    return declared_columns(spark.read.parquet(path), DEMAND_REQUESTS_SCHEMA, OPTIONAL_COLUMNS)


def score_requests(
    requests: DataFrame,
    model_path: str,
    keep_unseen: bool = False,
    work_dir: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """``(scored, rejected)``: ``req_id`` (if there is one), ``datetime, prediction`` and the rest with reasons.

    With ``work_dir``, a new folder on shared storage, both come from one pass over the requests.
    """
    keep = [c for c in ("req_id", "datetime") if c in requests.columns]
    model = load_model(model_path)
    if work_dir:
        return score_once(model, requests, keep, work_dir, keep_unseen)
    return score(model, requests, keep=keep, keep_unseen=keep_unseen)


def batch_score_job(
    spark: SparkSession,
    requests_path: str,
    model_path: str,
    output_path: str,
    rejects_path: str | None = None,
    fmt: str = "csv",
    keep_unseen: bool = False,
    single_file: bool = True,
    multi_line: bool = True,
) -> DataFrame:
    """Score the requests and write ``prediction, datetime`` as CSV, replacing ``output_path``."""
    requests = read_requests(spark, requests_path, fmt, rejects_path, multi_line)
    scored, rejected = score_requests(requests, model_path, keep_unseen, fresh_dir(spark, "scored"))
    write_csv(scored.select("prediction", "datetime"), output_path, single_file=single_file)
    if rejects_path:
        write_rejects(rejected, rejects_path)
    return scored


def batch_score_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Score the folder's forecast requests with the model trained on its history."""
    model_path = saved_demand_model(spark, folder)
    output = fresh_dir(spark, "predictions")
    rejects = fresh_dir(spark, "requests") + "/rejects"
    requests = read_table(spark, folder, "demand_requests")
    scored, rejected = score_requests(requests, model_path, work_dir=fresh_dir(spark, "scored"))
    write_csv(scored.select("prediction", "datetime"), output, single_file=True)
    write_rejects(rejected, rejects)
    return scored.select("req_id", "datetime", "prediction")


def score_requests_keep_unseen(spark: SparkSession, folder: str) -> DataFrame:
    """As the batch scorer, but codes unseen in training get an extra index instead of a reject."""
    model_path = saved_demand_model(spark, folder)
    requests = read_table(spark, folder, "demand_requests")
    scored, _ = score_requests(requests, model_path, keep_unseen=True)
    return scored.select("req_id", "datetime", "prediction")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Score forecast requests with a saved demand model.")
    parser.add_argument("requests", help="forecast requests (CSV folder with a header, or Parquet)")
    parser.add_argument("model", help="folder of the saved model")
    parser.add_argument("output", help="output folder, replaced by one headerless CSV file")
    parser.add_argument("--rejects", help="folder for unscorable requests with reasons; each run adds a partition")
    parser.add_argument("--format", default="csv", choices=["csv", "parquet"])
    parser.add_argument("--keep-unseen", action="store_true")
    parser.add_argument("--single-line", action="store_true", help="no CSV field holds a line break, so large files can be split")
    parser.add_argument("--many-files", action="store_true", help="write one part file per partition")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("demand-batch-score").getOrCreate()
    batch_score_job(
        spark, args.requests, args.model, args.output, args.rejects, args.format,
        args.keep_unseen, not args.many_files, not args.single_line,
    )


if __name__ == "__main__":
    main()


def unscorable_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests the batch scorer sets aside, each with the first reason it cannot be scored.

    ``bad_datetime`` (no real calendar hour), ``null_feature`` (a numeric input
    or a code is NULL) or ``unseen_category`` (a holiday or workingday code
    absent from the model's training part).
    """
    model_path = saved_demand_model(spark, folder)
    requests = read_table(spark, folder, "demand_requests")
    _, rejected = score_requests(requests, model_path)
    return rejected.select("req_id", "reason")


def _unscorable_sql() -> str:
    nulls = " OR ".join(f"r.{c} IS NULL" for c in ("temp", "atemp", "humidity", "windspeed", "holiday", "workingday"))
    return f"""
WITH usable AS (
  SELECT * FROM (SELECT DISTINCT ON (obs_id) * FROM rental_hours)
  WHERE {duck.first_problem()} IS NULL
),
seen AS (SELECT * FROM usable WHERE {duck.keyed_bucket('obs_id')} < 70),
reasons AS (
  SELECT r.req_id,
         CASE WHEN {duck.calendar_hour_of('r.datetime')} IS NULL THEN 'bad_datetime'
              WHEN {nulls} THEN 'null_feature'
              WHEN CAST(r.holiday AS VARCHAR) NOT IN (SELECT DISTINCT CAST(holiday AS VARCHAR) FROM seen)
                OR CAST(r.workingday AS VARCHAR) NOT IN (SELECT DISTINCT CAST(workingday AS VARCHAR) FROM seen)
                THEN 'unseen_category' END AS reason
  FROM demand_requests r
)
SELECT req_id, reason FROM reasons WHERE reason IS NOT NULL
"""


UNSCORABLE_REQUESTS_SQL = _unscorable_sql()


def request_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per numeric input, its mean and spread over forecast requests against the training part.

    ``shift`` is the difference of means in training standard deviations; a
    large value flags requests unlike the history the model learned from.
    Each side is one aggregate over the four unpivoted inputs, partial on the
    map side; the two four-row results are then joined.
    """
    def profile(df: DataFrame, prefix: str) -> DataFrame:
        values = F.explode(F.array(*[
            F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in NUMERIC_COLUMNS
        ]))
        return (
            df.select(values.alias("v"))
            .select("v.feature", "v.value")
            .filter(F.col("value").isNotNull())
            .groupBy("feature")
            .agg(
                F.count(F.lit(1)).alias(f"{prefix}_n"),
                F.avg("value").alias(f"{prefix}_mean"),
                F.stddev_samp("value").alias(f"{prefix}_sd"),
            )
        )

    records, _ = stored_records(spark, folder)
    train = profile(records.filter(F.col("part") == "train"), "train")
    requests = profile(read_table(spark, folder, "demand_requests"), "request")
    joined = train.join(requests, "feature", "full_outer")
    return joined.withColumn("shift", (F.col("request_mean") - F.col("train_mean")) / F.col("train_sd"))


def rejects_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """How many records each job sets aside, per source table and reason.

    ``rental_hours``: distinct records the train job cannot use;
    ``demand_requests``: requests the batch scorer cannot score. Two small
    aggregates over the jobs' own reject outputs, stacked.
    """
    _, rejected_history = stored_records(spark, folder)
    history = rejected_history.groupBy("reason").agg(F.count(F.lit(1)).alias("n"))
    requests = unscorable_requests(spark, folder).groupBy("reason").agg(F.count(F.lit(1)).alias("n"))
    return history.select(F.lit("rental_hours").alias("source"), "reason", "n").unionByName(
        requests.select(F.lit("demand_requests").alias("source"), "reason", "n")
    )


REJECTS_BY_REASON_SQL = f"""
WITH history AS (
  SELECT {duck.first_problem()} AS reason FROM (SELECT DISTINCT ON (obs_id) * FROM rental_hours)
),
requests AS ({UNSCORABLE_REQUESTS_SQL})
SELECT 'rental_hours' AS source, reason, count(*) AS n FROM history WHERE reason IS NOT NULL GROUP BY reason
UNION ALL
SELECT 'demand_requests' AS source, reason, count(*) AS n FROM requests GROUP BY reason
"""


def _month(instant: str) -> Column:
    """The first day of the instant's month in UTC, whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.expr(f"cast(floor(unix_micros({instant}) / 86400000000D) as int)")), "month")


def _arrival_months(deliveries: DataFrame, key: str) -> DataFrame:
    """``key, month`` of each record's first logged arrival."""
    return deliveries.groupBy(key).agg(F.min("delivered_at").alias("first")).select(key, _month("first").alias("month"))


def rejects_by_reason_and_month(spark: SparkSession, folder: str) -> DataFrame:
    """How many records training and scoring set aside, per source table, reason and month of arrival.

    Records of the history count once, however often they were delivered;
    requests and feed lines count each. Feed lines are bad, or good but not
    scorable. The month is NULL where no arrival was logged.
    """
    _, history = stored_records(spark, folder)
    arrived = _arrival_months(read_table(spark, folder, "rental_deliveries"), "obs_id")
    asked = _arrival_months(read_table(spark, folder, "request_deliveries"), "req_id")
    parsed = parse_lines(read_table(spark, folder, "feed_lines"), keep=["landed_at"])
    model = load_model(saved_demand_model(spark, folder))
    _, unscorable = score(model, parsed.where("reason is null").drop("reason"), keep=[])
    lines = parsed.where("reason is not null").select("reason", "landed_at").unionByName(unscorable.select("reason", "landed_at"))
    parts = {
        "rental_hours": history.select("obs_id", "reason").join(arrived, "obs_id", "left"),
        "demand_requests": unscorable_requests(spark, folder).join(asked, "req_id", "left"),
        "feed_lines": lines.withColumn("month", _month("landed_at")),
    }
    counted = [
        rows.groupBy("reason", "month").agg(F.count(F.lit(1)).alias("records")).select(F.lit(source).alias("source"), "reason", "month", "records")
        for source, rows in parts.items()
    ]
    return reduce(DataFrame.unionByName, counted)


REJECTS_BY_REASON_AND_MONTH_SQL = f"""
WITH history AS (
  SELECT obs_id, {duck.first_problem()} AS reason FROM (SELECT DISTINCT ON (obs_id) * FROM rental_hours)
),
arrived AS (SELECT obs_id, min(delivered_at) AS first FROM rental_deliveries GROUP BY obs_id),
asked AS (SELECT req_id, min(delivered_at) AS first FROM request_deliveries GROUP BY req_id),
requests AS ({UNSCORABLE_REQUESTS_SQL}),
bad AS ({QUARANTINE_FEED_LINES_SQL}),
good AS ({PARSE_FEED_LINES_SQL}),
seen AS (SELECT * FROM history JOIN (SELECT DISTINCT ON (obs_id) * FROM rental_hours) USING (obs_id) WHERE reason IS NULL AND {duck.keyed_bucket('obs_id')} < 70),
judged AS (
  SELECT file_name, line_no,
         CASE WHEN {duck.calendar_hour_of('g.datetime')} IS NULL THEN 'bad_datetime'
              WHEN g.holiday NOT IN (SELECT holiday FROM seen) OR g.workingday NOT IN (SELECT workingday FROM seen)
                THEN 'unseen_category' END AS reason
  FROM good g
),
lines AS (
  SELECT file_name, line_no, reason FROM bad
  UNION ALL SELECT file_name, line_no, reason FROM judged WHERE reason IS NOT NULL
),
dated AS (
  SELECT 'rental_hours' AS source, reason, first FROM history LEFT JOIN arrived USING (obs_id) WHERE reason IS NOT NULL
  UNION ALL SELECT 'demand_requests', reason, first FROM requests LEFT JOIN asked USING (req_id)
  UNION ALL SELECT 'feed_lines', reason, landed_at FROM lines JOIN feed_lines USING (file_name, line_no)
)
SELECT source, reason, CAST(date_trunc('month', first) AS DATE) AS month, count(*) AS records FROM dated GROUP BY ALL
"""
