"""Column rules on small rows built here, odd values included."""

import datetime as dt

from pyspark.sql import functions as F

from pedalcast.operators.features import (
    cast_categoricals,
    one_hot_fixed,
    rename_label,
    with_calendar_hour,
    with_date_parts,
    with_rebuilt_datetime,
)
from pedalcast.operators.indexing import index_maps, string_indexer
from pedalcast.operators.parse import parse_lines
from pedalcast.operators.quality import flag_problems, usability_checks
from pedalcast.operators.split import keyed_part, train_test_split

PARTS = [
    ("20-01-2021 05:00", 20, 1, 2021, 5),
    ("1-2-2021 5:00", 1, 2, 2021, 5),
    ("20-01-2021 05:00:00", 20, 1, 2021, 5),
    ("13-03-2021 02:00", 13, 3, 2021, 2),
    ("20-01-21 05:00", 20, 1, 21, 5),
    ("2021-01-20 05:00:00", 2021, 1, 20, 5),
    ("31-02-2021 05:00", 31, 2, 2021, 5),
    ("20/01/2021 05:00", None, None, None, 5),
    ("20-01-2021", 20, 1, 2021, None),
    ("  20-01-2021 05:00 ", 20, 1, 2021, None),
    (None, None, None, None, None),
    ("x-y-z w:v", None, None, None, None),
    ("99999999999-01-2021 05:00", None, 1, 2021, 5),
    ("+5-01-2021 05:00", 5, 1, 2021, 5),
    ("5.0-01-2021 05:00", None, 1, 2021, 5),
]


def test_date_parts_by_token_position(spark):
    df = spark.createDataFrame([(p[0],) for p in PARTS], "datetime string")
    got = {r["datetime"]: (r["day"], r["month"], r["year"], r["hour"]) for r in with_date_parts(df).collect()}
    for text, *want in PARTS:
        assert got[text] == tuple(want), text


def test_year_first_layout(spark):
    df = spark.createDataFrame([("2021-01-20 05:00:00",), ("20-01-2021 05:00",)], "datetime string")
    rows = {r["datetime"]: (r["day"], r["month"], r["year"], r["hour"]) for r in with_date_parts(df, layout="ymd").collect()}
    assert rows["2021-01-20 05:00:00"] == (20, 1, 2021, 5)
    assert rows["20-01-2021 05:00"] == (2021, 1, 20, 5)


def test_calendar_validity(spark):
    cases = {
        "31-02-2021 05:00": None,
        "2021-01-20 05:00:00": None,
        "20-01-21 05:00": dt.datetime(21, 1, 20, 5),
        "20-01-2021 05:00:00": dt.datetime(2021, 1, 20, 5),
        "29-02-2024 23:59": dt.datetime(2024, 2, 29, 23),
        "29-02-2021 10:00": None,
        "29-02-2100 10:00": None,
        "10-10-2021 24:00": None,
        "00-10-2021 10:00": None,
        "10-10-0 10:00": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "datetime string")
    rows = with_calendar_hour(df).collect()
    for r in rows:
        if r["datetime"] is None:
            assert r["valid"] is False and r["obs_hour"] is None
            continue
        want = cases[r["datetime"]]
        assert r["obs_hour"] == want, r["datetime"]
        assert r["valid"] is (want is not None)


def test_rebuild_is_unpadded_and_null_safe(spark):
    df = spark.createDataFrame([("03-01-2021 08:00",), ("03-01-2021",)], "datetime string")
    got = [r["rebuilt"] for r in with_rebuilt_datetime(with_date_parts(df)).orderBy("datetime").collect()]
    assert got == [None, "2021-1-3 8:00:00"]


def test_indicators_never_null(spark):
    df = spark.createDataFrame([(1,), (4,), (0,), (5,), (None,)], "season int")
    got = [tuple(r) for r in one_hot_fixed(df, "season").collect()]
    assert got == [(1, 0, 0, 0), (0, 0, 0, 1), (0, 0, 0, 0), (0, 0, 0, 0), (0, 0, 0, 0)]
    text = spark.createDataFrame([("1.0",), ("x",)], "season string")
    assert [tuple(r) for r in one_hot_fixed(text, "season").collect()] == [(1, 0, 0, 0), (0, 0, 0, 0)]


def test_cast_categoricals_plain_text(spark):
    df = spark.createDataFrame([(1, 0, 9, None)], "season int, holiday int, workingday int, weather int")
    assert tuple(cast_categoricals(df).first()) == ("1", "0", "9", None)


def test_rename_label_any_case_and_noop(spark):
    df = spark.createDataFrame([(1, 2)], "a int, Count int")
    assert rename_label(df).columns == ["a", "label"]
    other = spark.createDataFrame([(1,)], "a int")
    assert rename_label(other).columns == ["a"]


def test_index_maps_frequency_then_text(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "v string")
    got = {r["label"]: (r["frequency"], r["index"]) for r in index_maps(df, ["v"]).collect()}
    assert got == {"c": (2, 0.0), "a": (1, 1.0), "b": (1, 2.0)}
    model = string_indexer(["v"]).fit(df)
    assert list(model.labelsArray[0]) == ["c", "a", "b"]


def test_unseen_category_index_with_keep(spark):
    train = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "v string")
    model = string_indexer(["v"], "keep").fit(train)
    out = model.transform(spark.createDataFrame([("z",)], "v string")).first()
    assert out["v_Index"] == 3.0


def test_first_problem_order(spark):
    rows = [
        ("bad", 1, 0, 1, 1.0, 1.0, 1, 1.0, 5),
        ("01-01-2021 05:00", None, 0, 1, 1.0, 1.0, 1, 1.0, None),
        ("01-01-2021 05:00", None, 0, 1, 1.0, 1.0, 1, 1.0, 5),
        ("01-01-2021 05:00", 1, 0, 1, 1.0, 1.0, 1, 1.0, -1),
    ]
    schema = "datetime string, holiday int, workingday int, weather int, temp double, atemp double, humidity int, windspeed double, count int"
    df = spark.createDataFrame(rows, schema).coalesce(1)
    got = [r["reason"] for r in flag_problems(df, usability_checks("count")).collect()]
    assert got == ["bad_datetime", "null_label", "null_feature", None]


def test_keyed_split_ignores_layout(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "obs_id")
    one = {r[0]: r[1] for r in df.coalesce(1).select("obs_id", keyed_part("obs_id")).collect()}
    many = {r[0]: r[1] for r in df.repartition(7).select("obs_id", keyed_part("obs_id")).collect()}
    assert one == many
    share = sum(1 for v in one.values() if v == "train") / len(one)
    assert abs(share - 0.7) < 2 / (5000 ** 0.5)
    train, test = train_test_split(df, key="obs_id")
    assert train.count() + test.count() == 5000
    assert train.join(test, "obs_id").count() == 0


def test_random_split_is_disjoint_and_complete(spark):
    df = spark.range(0, 4000)
    train, test = train_test_split(df, seed=123)
    ids = [r[0] for r in train.union(test).collect()]
    assert sorted(ids) == list(range(4000))


# Lines below are made up for the test, covering each kind of dirt a feed carries.
LINES = [
    ("20-01-2021 05:00,1,0,1,1,10.5,11.25,56,18.0", None),
    ("20-01-2021 05:00,1,0,1,1,10.5,11.25,56,18.0,1001", None),
    ("20-01-2021 05:00,1,0,1,1,10.5,11.25,56,18.0,1001,x,y", None),
    ("20-01-2021 05:00, 1,0,1,1,10.5,11.25,56,18.0,1001\r", None),
    ("datetime,season,holiday,workingday,weather,temp,atemp,humidity,windspeed", "bad_field_2"),
    ("", "too_few_fields"),
    ("20-01-2021 05:00,1,0,1,1", "too_few_fields"),
    ("20-01-2021 05:00,1,0,1,1,,11.25,56,18.0", "bad_field_6"),
    ("20-01-2021 05:00,1,0,1,1,10.5,11.25,56.0,18.0", "bad_field_8"),
    ("20-01-2021 05:00,１,0,1,1,10.5,11.25,56,18.0", "bad_field_2"),
    ("20-01-2021 05:00,1,0,1,1,1e1,-.5,56,+3.", None),
    ("junk text, with commas, but not nine fields", "too_few_fields"),
]


def test_parse_lines_reasons_and_values(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(LINES)], "line_no int, value string")
    rows = {r["line_no"]: r for r in parse_lines(df, keep=["line_no"]).collect()}
    for i, (_, reason) in enumerate(LINES):
        assert rows[i]["reason"] == reason, LINES[i][0]
    assert rows[0]["station_id"] is None and rows[1]["station_id"] == 1001
    assert rows[2]["station_id"] == 1001
    assert rows[3]["season"] == 1 and rows[3]["station_id"] == 1001
    assert (rows[10]["temp"], rows[10]["atemp"], rows[10]["windspeed"]) == (10.0, -0.5, 3.0)
    assert rows[1]["datetime"] == "20-01-2021 05:00"


def test_datetime_field_kept_as_written(spark):
    df = spark.createDataFrame([(0, "  x ,1,0,1,1,1,1,1,1")], "line_no int, value string")
    assert parse_lines(df, keep=["line_no"]).first()["datetime"] == "  x "


def test_filters_reach_the_scan(spark, data_root):
    from pedalcast.sources.tables import read_table

    df = read_table(spark, f"{data_root}/sf0.001", "rental_hours").filter(F.col("obs_id") > 5).select("obs_id")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(obs_id), GreaterThan(obs_id,5)]" in plan
    assert "ReadSchema: struct<obs_id:bigint>" in plan
