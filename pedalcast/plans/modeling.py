"""Held-out evaluation of the demand model and its comparisons.

All queries here share one experiment per session and data folder: usable
records (one per record id, passing every check), the keyed 70/30 split and
the pipeline fitted on the training part. Fitting is the expensive step, so
it happens once and the fitted model is reused; every query then scores or
aggregates with plain Spark projections and map-side-combined aggregates.
"""

from __future__ import annotations

import threading
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.operators.evaluation import error_breakdown, rmse
from pedalcast.operators.features import rename_label, with_date_parts
from pedalcast.operators.indexing import one_hot_learned
from pedalcast.operators.linear import least_squares
from pedalcast.operators.model import (
    demand_pipeline,
    fit_demand_model,
    score,
    scorable,
    split_gains,
    staged_mse,
    tree_summary,
    trees_of,
)
from pedalcast.operators.quality import drop_repeated_records, flag_problems, split_usable, usability_checks
from pedalcast.operators.split import TEST, TRAIN, with_part
from pedalcast.plans import duck
from pedalcast.plans.features import VARIANT_14, variant_features
from pedalcast.session import fresh_dir
from pedalcast.sources.tables import read_table, table_path
from pedalcast.spec import FEATURE_ORDER, ModelSpec
from pedalcast.storage import entries, local_name


def usable_records(history: DataFrame, spec: ModelSpec = ModelSpec()) -> tuple[DataFrame, DataFrame]:
    """``(records, rejected)``: one row per record id, with ``part`` and ``label``."""
    usable, rejected = split_usable(drop_repeated_records(history, "obs_id"), spec.label)
    records = with_part(usable, key="obs_id", seed=spec.split_seed, train_fraction=spec.train_fraction)
    return rename_label(records, spec.label), rejected


def training_values(history: DataFrame, columns: Sequence[str], spec: ModelSpec = ModelSpec()) -> DataFrame:
    """Only ``columns`` of the training records, for uses that need few of them.

    Rows are checked and dealt before copies are removed, so no other column is
    shuffled. A digest of the whole row tells copies from rows that merely share
    these values.
    """
    marked = history.withColumn("__row", F.xxhash64(*history.columns))
    flagged = with_part(flag_problems(marked, usability_checks(spec.label)), "obs_id", spec.split_seed, spec.train_fraction)
    train = flagged.filter(F.col("reason").isNull() & (F.col("part") == TRAIN)).select("obs_id", "__row", *columns)
    return drop_repeated_records(train, "obs_id").select(*columns)


@dataclass
class Experiment:
    records: DataFrame
    model: PipelineModel
    spec: ModelSpec
    rejected: DataFrame | None = None

    @property
    def train(self) -> DataFrame:
        return self.records.filter(F.col("part") == TRAIN)

    @property
    def test(self) -> DataFrame:
        return self.records.filter(F.col("part") == TEST)

    @property
    def scorable_test(self) -> DataFrame:
        """Held-out records whose holiday and workingday codes occur in training."""
        return scorable(self.model, self.test)

    def scored_holdout(self, keep=("obs_id", "station_id", "datetime", "label", "hour")) -> DataFrame:
        """Held-out records whose codes the model saw in training, with ``prediction``; ids only if the history has them."""
        absent = {"obs_id", "station_id"} - set(self.records.columns)
        scored, _ = score(self.model, self.test, keep=[c for c in keep if c not in absent])
        return scored


_EXPERIMENTS: dict[tuple, Experiment] = {}
_LOCK = threading.Lock()


def store_records(history: DataFrame, spec: ModelSpec, work_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write every deduplicated record once, partitioned by usability, and read both parts back.

    ``work_dir`` is a new folder on shared storage. One pass yields the usable
    records (with ``part`` and ``label``) and the rejected ones (with
    ``reason``). The lineage is cut there: a lost executor costs a re-read,
    not a new deduplication shuffle of the whole history, and later passes
    read only the partition and columns they use. A history without ``obs_id``
    keeps every row and is split at random; the draw is written with the rows.
    """
    path = work_dir.rstrip("/") + "/records"
    key = "obs_id" if "obs_id" in history.columns else None
    flagged = flag_problems(drop_repeated_records(history, key) if key else history, usability_checks(spec.label))
    flagged = with_part(flagged, key=key, seed=spec.split_seed, train_fraction=spec.train_fraction)
    status = F.when(F.col("reason").isNull(), F.lit("usable")).otherwise(F.lit("rejected"))
    flagged.withColumn("status", status).write.partitionBy("status").parquet(path)
    stored = history.sparkSession.read.parquet(path)
    records = rename_label(stored.filter(F.col("status") == "usable").drop("status", "reason"), spec.label)
    rejected = stored.filter(F.col("status") == "rejected").drop("status", "part")
    return records, rejected


def fit_on_records(records: DataFrame, spec: ModelSpec = ModelSpec(), rejected: DataFrame | None = None) -> Experiment:
    train = records.filter(F.col("part") == TRAIN)
    return Experiment(records, fit_demand_model(train, spec), spec, rejected)


def fit_experiment(history: DataFrame, spec: ModelSpec = ModelSpec(), work_dir: str | None = None) -> Experiment:
    """Usable records of ``history``, keyed split, and the pipeline fitted on the training part.

    The fit reads the records several times and the held-out queries reuse
    them, so they are computed once: written to ``work_dir`` when given
    (see ``store_records``), otherwise persisted in executor memory,
    spilling to disk.
    """
    if work_dir:
        records, rejected = store_records(history, spec, work_dir)
    else:
        records, rejected = usable_records(history, spec)
        records = records.persist(StorageLevel.MEMORY_AND_DISK)
    return fit_on_records(records, spec, rejected)


_RECORDS: dict[tuple, tuple[DataFrame, DataFrame]] = {}


def _history_key(spark: SparkSession, folder: str, spec: ModelSpec) -> tuple:
    """Names the history as it is now: a changed, added or removed file gives another key."""
    path = table_path(folder, "rental_hours")
    return spark.sparkContext.applicationId, local_name(path), tuple(entries(path)), spec


def stored_records(spark: SparkSession, folder: str, spec: ModelSpec = ModelSpec()) -> tuple[DataFrame, DataFrame]:
    """``(usable, rejected)`` records of ``folder``'s history, written once while its files are unchanged."""
    key = _history_key(spark, folder, spec)
    with _LOCK:
        if key not in _RECORDS:
            history = read_table(spark, folder, "rental_hours")
            _RECORDS[key] = store_records(history, spec, fresh_dir(spark, "records"))
        return _RECORDS[key]


def holdout_experiment(spark: SparkSession, folder: str, spec: ModelSpec = ModelSpec()) -> Experiment:
    """The fitted experiment for ``folder``'s history, fitted once while its files are unchanged."""
    key = _history_key(spark, folder, spec)
    records, rejected = stored_records(spark, folder, spec)
    with _LOCK:
        if key not in _EXPERIMENTS:
            _EXPERIMENTS[key] = fit_on_records(records, spec, rejected)
        return _EXPERIMENTS[key]


def score_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted demand for each held-out record: the end-to-end slice."""
    return holdout_experiment(spark, folder).scored_holdout(("obs_id", "datetime", "label", "hour")).drop("hour")


def fit_all_stages(spark: SparkSession, folder: str) -> DataFrame:
    """Learned indexes and prediction of each held-out record, all stages fitted on training only."""
    exp = holdout_experiment(spark, folder)
    return exp.scored_holdout(("obs_id", "holiday_Index", "workingday_Index"))


def rmse_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Root mean squared error of the trees over the held-out records."""
    return rmse(holdout_experiment(spark, folder).scored_holdout())


def residuals_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out error per hour of day."""
    scored = holdout_experiment(spark, folder).scored_holdout()
    return error_breakdown(scored, ["hour"]).select("hour", "n", "mean_error", "rmse")


def holdout_error_by_station(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out error per station; NULL station ids form one group."""
    scored = holdout_experiment(spark, folder).scored_holdout()
    return error_breakdown(scored, ["station_id"]).select("station_id", "n", "mean_label", "rmse")


def gbt_fit(spark: SparkSession, folder: str) -> DataFrame:
    """One row per boosting round of the fitted trees: weight, depth, nodes."""
    rows = tree_summary(holdout_experiment(spark, folder).model)
    schema = "tree int, weight double, depth int, nodes int"
    return spark.createDataFrame(rows, schema)


def feature_importance(model: PipelineModel, folder: str, features: tuple[str, ...] = FEATURE_ORDER) -> DataFrame:
    """``slot, feature, importance`` for every model input: its share of the gains of all splits, 0 for an unused input."""
    gains = split_gains(trees_of(model), folder)
    total = gains.agg(F.sum("gain")).first()[0] or 1.0
    slots = gains.sparkSession.createDataFrame(list(enumerate(features)), "slot int, feature string")
    return slots.join(gains, "slot", "left").select("slot", "feature", (F.coalesce("gain", F.lit(0.0)) / total).alias("importance"))


def gbt_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """How much each of the 18 inputs adds to the boosted trees."""
    return feature_importance(holdout_experiment(spark, folder).model, fresh_dir(spark, "tree-nodes"))


def gbt_staged_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out RMSE using only the first k trees, k = 1..10."""
    exp = holdout_experiment(spark, folder)
    rows = exp.scorable_test
    n = rows.count()
    mses = staged_mse(exp.model, rows)
    data = [(k + 1, float(m) ** 0.5, n) for k, m in enumerate(mses)]
    return spark.createDataFrame(data, "k int, rmse double, n bigint")


def rmse_hourly_mean_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out RMSE of predicting each hour's mean training demand."""
    records, _ = stored_records(spark, folder)
    records = with_date_parts(records)
    baseline = (
        records.filter(F.col("part") == TRAIN)
        .groupBy("hour")
        .agg(F.avg(F.col("label").cast("double")).alias("baseline"))
    )
    # A usable record's hour is 0-23, so the baseline has at most 24 rows.
    held = records.filter(F.col("part") == TEST).join(F.broadcast(baseline), "hour")
    return rmse(held, "label", "baseline")


def _linear_inputs(records: DataFrame, spec: ModelSpec = ModelSpec()) -> tuple[DataFrame, DataFrame]:
    """Training and scorable held-out rows with the 18 inputs as columns; only the indexer is fitted."""
    train = records.filter(F.col("part") == TRAIN)
    prepared = Pipeline(stages=demand_pipeline(spec).getStages()[:2]).fit(train)
    return prepared.transform(train), prepared.transform(scorable(prepared, records.filter(F.col("part") == TEST)))


def linear_regression_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares predictions on the 18 features for each held-out record."""
    train, test = _linear_inputs(stored_records(spark, folder)[0])
    fit = least_squares(train, [F.col(c) for c in FEATURE_ORDER], F.col("label"))
    return test.select("obs_id", fit.predict([F.col(c) for c in FEATURE_ORDER]).alias("prediction"))


def linear_regression_one_feature(spark: SparkSession, folder: str) -> DataFrame:
    """Closed-form least-squares line of demand on temperature over training records."""
    train = rename_label(training_values(read_table(spark, folder, "rental_hours"), ["temp", "count"]))
    slope = F.covar_samp("temp", "label") / F.var_samp("temp")
    stats = train.agg(
        slope.alias("slope"),
        F.avg("label").alias("my"),
        F.avg("temp").alias("mx"),
        F.count(F.lit(1)).alias("n"),
    )
    return stats.select("slope", (F.col("my") - F.col("slope") * F.col("mx")).alias("intercept"), "n")


def compare_gbt_linear(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out RMSE of the trees and of least squares on the same rows and features."""
    exp = holdout_experiment(spark, folder)
    trees = rmse(exp.scored_holdout()).select(F.lit("gbt").alias("model"), "rmse", "n")
    train, test = _linear_inputs(exp.records)
    fit = least_squares(train, [F.col(c) for c in FEATURE_ORDER], F.col("label"))
    linear = rmse(test.withColumn("prediction", fit.predict([F.col(c) for c in FEATURE_ORDER])))
    return trees.unionByName(linear.select(F.lit("linear").alias("model"), "rmse", "n"))


def linear_regression_variant14(spark: SparkSession, folder: str) -> DataFrame:
    """Least squares on the alternative 14-input list (numeric codes, learned indexes and vectors)."""
    records, _ = stored_records(spark, folder)
    records = with_date_parts(records.drop("day", "month", "year", "hour"))
    train = records.filter(F.col("part") == TRAIN)
    encoder = Pipeline(stages=one_hot_learned(["season", "weather"]).getStages()).fit(train)
    labels = dict(zip(["season", "weather"], encoder.stages[0].labelsArray))
    seen = F.lit(True)
    for column, known in labels.items():
        seen = seen & F.col(column).cast("string").isin(list(known))
    width = 12 + sum(len(v) - 1 for v in labels.values())

    def encoded(part: str) -> DataFrame:
        rows = records.filter((F.col("part") == part) & seen)
        out = encoder.transform(rows)
        return out.select("obs_id", "label", variant_features(out, VARIANT_14).alias("x")).filter(
            F.col("x").isNotNull()
        )

    inputs = [F.col("x")[i] for i in range(width)]
    fit = least_squares(encoded(TRAIN), inputs, F.col("label"))
    return encoded(TEST).select("obs_id", fit.predict(inputs).alias("prediction"))


__all__ = [
    "Experiment",
    "fit_experiment",
    "compare_gbt_linear",
    "fit_all_stages",
    "feature_importance",
    "gbt_feature_importance",
    "gbt_fit",
    "gbt_staged_rmse",
    "holdout_error_by_station",
    "holdout_experiment",
    "linear_regression_fit",
    "linear_regression_one_feature",
    "linear_regression_variant14",
    "prediction_drift_by_month",
    "score_calibration_by_decile",
    "station_share_of_demand",
    "residuals_by_hour",
    "rmse_holdout",
    "rmse_hourly_mean_baseline",
    "score_holdout",
    "usable_records",
]


def prediction_drift_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out bias per calendar month: where the shared model over- or under-predicts by season.

    One row per (year, month) of held-out records: ``n``, ``mean_label``,
    ``mean_prediction`` and ``bias`` (mean of prediction - label).
    """
    scored = holdout_experiment(spark, folder).scored_holdout(("obs_id", "datetime", "label"))
    with_parts = with_date_parts(scored)
    return with_parts.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("label").cast("double")).alias("mean_label"),
        F.avg("prediction").alias("mean_prediction"),
        F.avg(F.col("prediction") - F.col("label")).alias("bias"),
    )


def station_share_of_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's share of usable training records and of their total demand.

    One aggregate per station (partial on the map side, so the large
    undocked group costs one partial row per task), then shares of the two
    overall totals, which are one row.
    """
    records, _ = stored_records(spark, folder)
    per_station = (
        records.filter(F.col("part") == TRAIN)
        .groupBy("station_id")
        .agg(F.count(F.lit(1)).alias("records"), F.sum("label").cast("bigint").alias("demand"))
    )
    total = per_station.agg(F.sum("records").alias("records"), F.sum("demand").alias("demand")).first()
    return per_station.select(
        "station_id",
        "records",
        "demand",
        (F.col("records") / F.lit(total["records"])).alias("record_share"),
        (F.col("demand") / F.lit(total["demand"])).alias("demand_share"),
    )


STATION_SHARE_OF_DEMAND_SQL = f"""
WITH usable AS (
  SELECT * FROM (SELECT DISTINCT ON (obs_id) * FROM rental_hours) WHERE {duck.first_problem()} IS NULL
),
train AS (SELECT * FROM usable WHERE {duck.keyed_bucket('obs_id')} < 70),
per_station AS (
  SELECT station_id, count(*) AS records, CAST(sum("count") AS BIGINT) AS demand FROM train GROUP BY station_id
)
SELECT station_id, records, demand,
       records / sum(records) OVER () AS record_share,
       demand / sum(demand) OVER () AS demand_share
FROM per_station
"""


def score_calibration_by_decile(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out records grouped by decile of predicted demand: mean prediction against mean label.

    The nine decile boundaries come from Spark's distributed approximate
    percentile (no single task sees all predictions); each record is then
    bucketed by a plain expression and the buckets aggregated. A calibrated
    model has ``mean_prediction`` close to ``mean_label`` in every decile.
    """
    scored = holdout_experiment(spark, folder).scored_holdout(("obs_id", "label"))
    cuts = scored.agg(
        F.percentile_approx("prediction", [i / 10 for i in range(1, 10)], 10000).alias("cuts")
    ).first()["cuts"]
    decile = F.lit(1)
    for cut in cuts:
        decile = decile + F.when(F.col("prediction") > F.lit(float(cut)), 1).otherwise(0)
    return (
        scored.withColumn("decile", decile.cast("int"))
        .groupBy("decile")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("prediction").alias("min_prediction"),
            F.max("prediction").alias("max_prediction"),
            F.avg("prediction").alias("mean_prediction"),
            F.avg(F.col("label").cast("double")).alias("mean_label"),
        )
    )
