"""Connectors: CSV bound by header name, CSV outputs, JDBC writes and the model registry."""

import glob
import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from pedalcast.operators.features import feature_preparation_stage
from pedalcast.registry import (
    complete_versions,
    latest_version,
    load_latest,
    publish_model,
    save_model,
    saved_signature,
    version_folder,
)
from pedalcast.sinks.csv import WRITE_OPTIONS, write_csv
from pedalcast.sources.csv import CSV_OPTIONS, read_csv_by_header
from pedalcast.spec import DEMAND_REQUESTS_SCHEMA

# Made-up request rows: awkward text in the datetime column and NULLs.
ROWS = [
    (1, 10, "20-01-2021 05:00", 1, 0, 1, 1, 10.5, 11.25, 56, 18.0),
    (2, None, "  padded, with comma ", 2, 0, 1, 2, -0.033, 1e-4, 60, 0.0),
    (3, 0, 'quote " inside', None, None, None, None, None, None, None, None),
    (4, 7, "line\nbreak и 日本", 4, 1, 0, 3, 1.0, 2.0, 3, 4.0),
    (5, 8, "", 1, 0, 1, 1, 1.0, 2.0, 3, 4.0),
    (6, 9, None, 1, 0, 1, 1, 1.0, 2.0, 3, 4.0),
]


def _write_two_orders(spark, rows, path):
    df = spark.createDataFrame(rows, DEMAND_REQUESTS_SCHEMA)
    cols = df.columns
    reordered = list(reversed(cols))
    opts = {**WRITE_OPTIONS, "header": "true"}
    df.filter("req_id <= 3").select(*cols).write.options(**opts).mode("append").csv(path)
    (
        df.filter("req_id > 3").select(*reordered).withColumnRenamed("req_id", "REQ_ID")
        .write.options(**opts).mode("append").csv(path)
    )


def test_csv_binds_by_header_name(spark, scratch):
    path = f"{scratch}/requests"
    _write_two_orders(spark, ROWS, path)
    typed, bad = read_csv_by_header(spark, path, DEMAND_REQUESTS_SCHEMA, row_key="req_id")
    assert typed.dtypes == [(f.name, f.dataType.simpleString()) for f in DEMAND_REQUESTS_SCHEMA.fields]
    assert sorted(tuple(r) for r in typed.collect()) == sorted(ROWS, key=lambda r: r[0])
    assert bad.count() == 0


def test_csv_reports_fields_that_do_not_convert(spark, scratch):
    path = f"{scratch}/bad"
    os.makedirs(path)
    with open(f"{path}/part.csv", "w") as out:
        out.write("req_id,station_id,datetime,season,holiday,workingday,weather,temp,atemp,humidity,windspeed\n")
        out.write("1,1,x,1,0,1,1,1.5,2,56.0,3\n")
    typed, bad = read_csv_by_header(spark, path, DEMAND_REQUESTS_SCHEMA, row_key="req_id")
    assert typed.first()["humidity"] is None
    assert [(r["req_id"], r["column"], r["value"]) for r in bad.collect()] == [(1, "humidity", "56.0")]


def _data_files(path):
    return [f for f in glob.glob(f"{path}/*") if not os.path.basename(f).startswith(("_", "."))]


def test_single_csv_file_replaces_folder(spark, scratch):
    out = f"{scratch}/pred"
    df = spark.createDataFrame([(r[0] * 1.5, r[2]) for r in ROWS], "prediction double, datetime string").repartition(3)
    write_csv(df.select(F.lit(1).alias("x")), out, single_file=False)
    write_csv(df, out, single_file=True)
    files = _data_files(out)
    assert len(files) == 1
    assert not open(files[0], encoding="utf-8").read().startswith("prediction")
    back = spark.read.options(**{**CSV_OPTIONS, "header": "false"}).schema("prediction double, datetime string").csv(out)
    assert sorted(back.collect(), key=lambda r: r[0]) == sorted(df.collect(), key=lambda r: r[0])


def test_registry_counts_only_complete_versions(spark, scratch):
    models = f"{scratch}/models"
    model = PipelineModel([feature_preparation_stage()])
    assert latest_version(models) is None
    assert publish_model(model, models) == 1
    # an unfinished publication: its folder does not count, and its number is taken again
    os.makedirs(f"{version_folder(models, 2)}/left")
    assert complete_versions(models) == [1]
    assert publish_model(model, models) == 2
    assert complete_versions(models) == [1, 2]
    assert load_latest(models)[0] == 2 and os.path.exists(f"{version_folder(models, 2)}/left")


def test_publishers_at_the_same_time_get_versions_of_their_own(spark, scratch):
    model = PipelineModel([feature_preparation_stage()])
    with ThreadPoolExecutor(3) as pool:
        versions = list(pool.map(lambda _: publish_model(model, f"{scratch}/models"), range(3)))
    assert sorted(versions) == complete_versions(f"{scratch}/models") == [1, 2, 3]


def test_saved_again_model_has_another_signature(spark, scratch):
    model = PipelineModel([feature_preparation_stage()])
    save_model(model, f"{scratch}/m")
    first = saved_signature(f"{scratch}/m")
    assert saved_signature(f"{scratch}/m") == first
    save_model(model, f"{scratch}/m")
    assert saved_signature(f"{scratch}/m") != first


def test_csv_path_with_spaces_long_header_and_missing_ids(spark, scratch):
    folder = f"{scratch}/with space"
    os.makedirs(folder)
    names = [f.name for f in DEMAND_REQUESTS_SCHEMA.fields if f.name not in ("req_id", "station_id")]
    header = ["x" * 70_000, *names]
    with open(f"{folder}/a b+c.csv", "w", encoding="utf-8") as out:
        out.write(",".join(header) + "\n" + ",".join(["", "01-02-2021 03:00", *"1111", *"5555"]) + "\n")
    typed, _ = read_csv_by_header(spark, folder, DEMAND_REQUESTS_SCHEMA, "req_id", optional=("req_id", "station_id"))
    assert typed.columns == names and typed.first()["datetime"] == "01-02-2021 03:00"
    with pytest.raises(ValueError, match="req_id"):
        read_csv_by_header(spark, folder, DEMAND_REQUESTS_SCHEMA)


def test_csv_without_multiline_reads_the_same(spark, scratch):
    path = f"{scratch}/plain"
    # No field below holds a line break, so both read modes must agree.
    rows = [r for r in ROWS if r[2] is None or "\n" not in r[2]]
    _write_two_orders(spark, rows, path)
    a, _ = read_csv_by_header(spark, path, DEMAND_REQUESTS_SCHEMA)
    b, _ = read_csv_by_header(spark, path, DEMAND_REQUESTS_SCHEMA, multi_line=False)
    assert sorted(tuple(r) for r in a.collect()) == sorted(tuple(r) for r in b.collect()) == sorted(rows)


DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
