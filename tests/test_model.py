"""Model laws: fit, holdout scoring, staged error, least squares and persistence."""

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from pedalcast.operators import model as demand
from pedalcast.operators.model import prepared_vectors, trees_of
from pedalcast.operators.split import with_part
from pedalcast.plans import batch, modeling, records
from pedalcast.registry import load_model, save_model
from pedalcast.spec import FEATURE_ORDER, RENTAL_HOURS_SCHEMA


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def test_score_holdout_beats_label_spread(spark, folder):
    scored = modeling.score_holdout(spark, folder)
    stats = scored.agg(
        F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2)).alias("rmse"),
        F.stddev_pop("label").alias("sd"),
        F.count("*").alias("n"),
        F.countDistinct("obs_id").alias("ids"),
    ).first()
    assert stats["n"] == stats["ids"] > 0
    assert stats["rmse"] < stats["sd"]
    assert scored.columns == ["obs_id", "datetime", "label", "prediction"]


def test_holdout_rows_are_the_keyed_test_part(spark, folder):
    exp = modeling.holdout_experiment(spark, folder)
    scored_ids = {r[0] for r in modeling.score_holdout(spark, folder).select("obs_id").collect()}
    train_ids = {r[0] for r in exp.train.select("obs_id").collect()}
    assert not scored_ids & train_ids
    fit_ids = {r[0] for r in modeling.fit_all_stages(spark, folder).select("obs_id").collect()}
    assert fit_ids == scored_ids


def test_many_training_rows_are_dealt_to_more_tasks(spark, folder, monkeypatch):
    rows = modeling.stored_records(spark, folder)[0].where("part = 'train'")
    parts, fit = [], GBTRegressor.fit
    monkeypatch.setattr(demand, "TASK_ROWS", 50, raising=False)
    monkeypatch.setattr(GBTRegressor, "fit", lambda self, given: parts.append(given.rdd.getNumPartitions()) or fit(self, given))
    assert len(trees_of(demand.fit_demand_model(rows)).trees) == 10
    assert parts == [-(-rows.count() // 50)]


def test_rows_packed_into_few_tasks_are_dealt_out(spark):
    rows = spark.range(120_000 * spark.sparkContext.defaultParallelism).coalesce(2)
    sizes = [r["count"] for r in demand.in_bounded_parts(rows).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == rows.count()
    assert max(sizes) <= 100_000


def test_ten_trees_and_weighted_sum(spark, folder):
    trees = modeling.gbt_fit(spark, folder).orderBy("tree").collect()
    assert [t["tree"] for t in trees] == list(range(10))
    assert [t["weight"] for t in trees] == [1.0] + [0.1] * 9
    assert all(t["depth"] <= 5 for t in trees)
    exp = modeling.holdout_experiment(spark, folder)
    gbt = trees_of(exp.model)
    rows = prepared_vectors(exp.model, exp.scorable_test).limit(50)
    got = exp.model.stages[-1].transform(rows).select(vector_to_array("features").alias("x"), "prediction").collect()
    for r in got:
        x = Vectors.dense(r["x"])
        total = sum(w * t.predict(x) for t, w in zip(gbt.trees, gbt.treeWeights))
        assert abs(total - r["prediction"]) < 1e-9


def test_staged_rmse_ends_at_holdout_rmse(spark, folder):
    staged = modeling.gbt_staged_rmse(spark, folder).orderBy("k").collect()
    final = modeling.rmse_holdout(spark, folder).first()
    assert [s["k"] for s in staged] == list(range(1, 11))
    assert staged[-1]["n"] == final["n"]
    assert abs(staged[-1]["rmse"] - final["rmse"]) < 1e-9
    assert staged[-1]["rmse"] < staged[0]["rmse"]


def test_breakdowns_add_up(spark, folder):
    total = modeling.rmse_holdout(spark, folder).first()
    by_hour = modeling.residuals_by_hour(spark, folder).collect()
    assert sum(r["n"] for r in by_hour) == total["n"]
    weighted = sum(r["n"] * r["rmse"] ** 2 for r in by_hour) / total["n"]
    assert abs(weighted - total["rmse"] ** 2) < 1e-6
    by_station = modeling.holdout_error_by_station(spark, folder).collect()
    assert sum(r["n"] for r in by_station) == total["n"]


def _design(df, columns):
    rows = df.select(*columns, "label").collect()
    x = np.array([[float(r[c]) for c in columns] for r in rows])
    y = np.array([float(r["label"]) for r in rows])
    return x, y


def test_least_squares_matches_numpy(spark, folder):
    exp = modeling.holdout_experiment(spark, folder)
    train_rows, test_rows = modeling._linear_inputs(exp.records)
    x, y = _design(train_rows, FEATURE_ORDER)
    design = np.column_stack([np.ones(len(x)), x])
    beta, *_ = np.linalg.lstsq(design, y, rcond=None)
    tx, _ = _design(test_rows, FEATURE_ORDER)
    want = np.column_stack([np.ones(len(tx)), tx]) @ beta
    ids = [r["obs_id"] for r in test_rows.select("obs_id", "label").collect()]
    got = {r["obs_id"]: r["prediction"] for r in modeling.linear_regression_fit(spark, folder).collect()}
    tolerance = 0.001 * y.std(ddof=1)
    assert max(abs(got[i] - w) for i, w in zip(ids, want)) < tolerance


def test_one_feature_line(spark, folder):
    row = modeling.linear_regression_one_feature(spark, folder).first()
    train_rows = modeling.holdout_experiment(spark, folder).train.select("temp", "label").collect()
    x = np.array([r["temp"] for r in train_rows])
    y = np.array([r["label"] for r in train_rows], dtype=float)
    slope = np.cov(x, y, ddof=1)[0, 1] / np.var(x, ddof=1)
    assert row["n"] == len(x)
    assert abs(row["slope"] - slope) < 1e-9 * max(1, abs(slope))
    assert abs(row["intercept"] - (y.mean() - slope * x.mean())) < 1e-6


def test_one_feature_line_moves_only_what_it_needs(spark, scratch, monkeypatch):
    """Made-up records on the line 2 * temp + 1, each delivered twice, and one without a date far off it."""

    def no_copy(*_):
        raise AssertionError("the whole history was stored")

    monkeypatch.setattr(modeling, "store_records", no_copy)
    rows = [(i, 1, "03-01-2021 08:00", 1, 0, 1, 1, float(i % 5), 1.0, 50, 0.0, 0, 0, 2 * (i % 5) + 1) for i in range(40)]
    rows = rows * 2 + [(40, 1, None, 1, 0, 1, 1, 1.0, 1.0, 50, 0.0, 0, 0, 900)]
    history = spark.createDataFrame(rows, RENTAL_HOURS_SCHEMA)
    history.write.parquet(f"{scratch}/one-line/rental_hours.parquet")
    row = modeling.linear_regression_one_feature(spark, f"{scratch}/one-line").first()
    assert row["n"] == with_part(history.where("obs_id < 40").dropDuplicates(), "obs_id").where("part = 'train'").count()
    assert (round(row["slope"], 9), round(row["intercept"], 9)) == (2.0, 1.0)


def test_trees_beat_linear_and_hourly_mean(spark, folder):
    rows = {r["model"]: r for r in modeling.compare_gbt_linear(spark, folder).collect()}
    assert rows["gbt"]["n"] == rows["linear"]["n"]
    assert rows["gbt"]["rmse"] < rows["linear"]["rmse"]
    baseline = modeling.rmse_hourly_mean_baseline(spark, folder).first()
    assert rows["gbt"]["rmse"] < baseline["rmse"]


def test_saved_model_scores_identically(spark, folder, scratch):
    exp = modeling.holdout_experiment(spark, folder)
    path = f"{scratch}/model"
    save_model(exp.model, path)
    save_model(exp.model, path)
    loaded = load_model(path)
    before = exp.model.transform(exp.scorable_test).select("obs_id", "prediction").collect()
    after = {r[0]: r[1] for r in loaded.transform(exp.scorable_test).select("obs_id", "prediction").collect()}
    assert all(after[r[0]] == r[1] for r in before)


def test_requests_scoring_laws(spark, folder):
    scored = batch.batch_score_requests(spark, folder)
    kept = batch.score_requests_keep_unseen(spark, folder)
    a = {r["req_id"]: r["prediction"] for r in scored.collect()}
    b = {r["req_id"]: r["prediction"] for r in kept.collect()}
    assert set(a) <= set(b)
    assert all(b[k] == v for k, v in a.items())


def test_scoring_rejects_with_reasons(spark, folder, scratch):
    from pedalcast.operators.model import known_categories, score, score_once

    exp = modeling.holdout_experiment(spark, folder)
    known = known_categories(exp.model)
    unseen = str(max(int(v) for v in known["workingday"]) + 7)
    # Made-up requests: one good, one with an unseen code, one NULL input, one impossible date.
    rows = [
        (1, "20-01-2021 05:00", 1, int(known["holiday"][0]), int(known["workingday"][0]), 1, 10.0, 11.0, 50, 5.0),
        (2, "20-01-2021 05:00", 1, int(known["holiday"][0]), int(unseen), 1, 10.0, 11.0, 50, 5.0),
        (3, "20-01-2021 05:00", 1, int(known["holiday"][0]), int(known["workingday"][0]), 1, None, 11.0, 50, 5.0),
        (4, "31-02-2021 05:00", 1, int(known["holiday"][0]), int(known["workingday"][0]), 1, 10.0, 11.0, 50, 5.0),
        (5, "20-01-2021 05:00", 1, None, int(known["workingday"][0]), 1, 10.0, 11.0, 50, 5.0),
    ]
    schema = (
        "req_id bigint, datetime string, season int, holiday int, workingday int, weather int, "
        "temp double, atemp double, humidity int, windspeed double"
    )
    df = spark.createDataFrame(rows, schema)
    scored, rejected = score(exp.model, df, keep=["req_id"])
    assert [r["req_id"] for r in scored.collect()] == [1]
    reasons = {r["req_id"]: r["reason"] for r in rejected.collect()}
    assert reasons == {2: "unseen_category", 3: "null_feature", 4: "bad_datetime", 5: "null_feature"}
    kept, kept_rejected = score(exp.model, df, keep=["req_id"], keep_unseen=True)
    assert sorted(r["req_id"] for r in kept.collect()) == [1, 2]
    indexed = with_unseen_index(exp, df.filter("req_id = 2"))
    assert indexed == float(len(known["workingday"]))
    for unseen_kept in (False, True):
        two_passes = score(exp.model, df, ["req_id"], unseen_kept)
        one_pass = score_once(exp.model, df, ["req_id"], f"{scratch}/{unseen_kept}", unseen_kept)
        for want, got in zip(two_passes, one_pass, strict=True):
            assert got.columns == want.columns
            assert sorted(got.collect(), key=lambda r: r["req_id"]) == sorted(want.collect(), key=lambda r: r["req_id"])


def with_unseen_index(exp, df):
    from pyspark.ml import PipelineModel

    from pedalcast.operators.model import with_unseen_kept

    model = with_unseen_kept(exp.model)
    prep_and_index = PipelineModel(model.stages[:2])
    return prep_and_index.transform(df).first()["workingday_Index"]


def test_monthly_drift_adds_up(spark, folder):
    total = modeling.rmse_holdout(spark, folder).first()
    months = modeling.prediction_drift_by_month(spark, folder).collect()
    assert sum(r["n"] for r in months) == total["n"]
    scored = modeling.score_holdout(spark, folder).agg(F.avg(F.col("prediction") - F.col("label"))).first()[0]
    assert abs(sum(r["n"] * r["bias"] for r in months) / total["n"] - scored) < 1e-9


def test_request_drift_matches_direct_statistics(spark, folder):
    rows = {r["feature"]: r for r in batch.request_feature_drift(spark, folder).collect()}
    assert set(rows) == {"temp", "atemp", "humidity", "windspeed"}
    temps = [r[0] for r in spark.read.parquet(f"{folder}/demand_requests.parquet").select("temp").collect() if r[0] is not None]
    assert rows["temp"]["request_n"] == len(temps)
    assert abs(rows["temp"]["request_mean"] - float(np.mean(temps))) < 1e-9
    assert abs(rows["temp"]["request_sd"] - float(np.std(temps, ddof=1))) < 1e-9
    train_n = modeling.holdout_experiment(spark, folder).train.filter("temp IS NOT NULL").count()
    assert rows["temp"]["train_n"] == train_n


def test_calibration_deciles_cover_the_holdout(spark, folder):
    total = modeling.rmse_holdout(spark, folder).first()["n"]
    rows = sorted(modeling.score_calibration_by_decile(spark, folder).collect(), key=lambda r: r["decile"])
    assert sum(r["n"] for r in rows) == total
    assert [r["decile"] for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 10
    assert all(a["max_prediction"] <= b["min_prediction"] for a, b in zip(rows, rows[1:]))
    assert all(abs(r["n"] - total / 10) <= total / 10 * 0.5 for r in rows)


def test_record_store_splits_every_record_once(spark, folder):
    from pedalcast.plans import records as record_queries

    usable, rejected = modeling.stored_records(spark, folder)
    ids = spark.read.parquet(f"{folder}/rental_hours.parquet").select("obs_id").distinct().count()
    assert usable.count() + rejected.count() == ids
    assert usable.join(rejected, "obs_id").count() == 0
    want = {tuple(r) for r in record_queries.validate_observations(spark, folder).distinct().collect()}
    got = {tuple(r) for r in rejected.select("obs_id", "reason").collect()}
    assert got == want


def test_random_split_is_disjoint_and_of_the_right_size(spark, data_root):
    folder = f"{data_root}/sf0.001"
    distinct = {r.obs_id for r in spark.read.parquet(f"{folder}/rental_hours.parquet").select("obs_id").distinct().collect()}
    rows = records.train_test_split_random(spark, folder).collect()
    assert {r.obs_id for r in rows} == distinct and {r.part for r in rows} == {"train", "test"}
    share = sum(r.part == "test" for r in rows) / len(rows)
    assert abs(share - 0.3) < 2 / len(rows) ** 0.5


def test_any_rows_are_rows_of_the_history(spark, data_root):
    folder = f"{data_root}/sf0.001"
    shown = records.preview_any_rows(spark, folder)
    history = spark.read.parquet(f"{folder}/rental_hours.parquet").select(*shown.columns)
    assert 0 < shown.count() < history.count() and shown.exceptAll(history).count() == 0


def test_linear_model_on_the_alternative_inputs_beats_the_mean(spark, data_root):
    folder = f"{data_root}/sf0.001"
    labels = modeling.stored_records(spark, folder)[0].select("obs_id", "label", "part")
    scored = modeling.linear_regression_variant14(spark, folder).join(labels, "obs_id")
    got = scored.agg(F.count("*"), F.countDistinct("obs_id"), F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2)), F.stddev("label"), F.min("part")).first()
    assert got[0] == got[1] > 0 and got[2] < got[3] and got[4] == "test"
