"""The filter never loses a row whose key is listed."""

import pytest
from pyspark.sql import functions as F

from pedalcast.llm.key_filter import split_by_keys


@pytest.mark.parametrize("words", [1, 1 << 22])
def test_listed_keys_are_possible(spark, words):
    rows = spark.range(5000).select(F.when(F.col("id") % 7 > 0, F.col("id")).alias("id"), F.lit("x").alias("word"))
    keys = spark.createDataFrame([(k,) for k in [None, *range(0, 5000, 50)]], "k long")
    possible, others = split_by_keys(rows, "id", keys, words)
    assert possible.columns == others.columns == rows.columns
    assert possible.count() + others.count() == 5000
    assert others.where("id is null or id % 50 = 0").count() == 0
    assert words == 1 or others.count() > 3900
    assert split_by_keys(rows, "id", keys.limit(0), words)[1].count() == 5000
