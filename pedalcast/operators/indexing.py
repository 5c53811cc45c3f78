"""Frequency-ranked category indexes and learned one-hot encodings.

The model itself uses MLlib's ``StringIndexer`` (most frequent first, ties by
text). ``index_maps`` computes the same maps as a table, for inspection and
reporting, in one scan: the columns are unpivoted and counted in a single
aggregate that is partial on the map side, so the shuffle carries at most one
row per category and map task. The ranking window then runs over that tiny
aggregate only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def index_maps(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column and value: ``column, label, frequency, index``.

    Values are compared as text; NULL is not a category.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("label")) for c in columns])
    )
    counts = (
        df.select(pairs.alias("p"))
        .select("p.column", "p.label")
        .filter(F.col("label").isNotNull())
        .groupBy("column", "label")
        .agg(F.count(F.lit(1)).alias("frequency"))
    )
    rank = Window.partitionBy("column").orderBy(F.desc("frequency"), F.asc("label"))
    return counts.withColumn("index", (F.row_number().over(rank) - 1).cast("double"))


def string_indexer(columns: Sequence[str], handle_invalid: str = "error") -> StringIndexer:
    """One multi-column indexer: one pass over the data for all columns."""
    return StringIndexer(
        inputCols=list(columns),
        outputCols=[f"{c}_Index" for c in columns],
        stringOrderType="frequencyDesc",
        handleInvalid=handle_invalid,
    )


def one_hot_learned(columns: Sequence[str], drop_last: bool = True) -> Pipeline:
    """Index each column, then encode the index as ``<col>_Val`` indicator vectors.

    With ``drop_last`` the last category is the all-zeros vector.
    """
    encoder = OneHotEncoder(
        inputCols=[f"{c}_Index" for c in columns],
        outputCols=[f"{c}_Val" for c in columns],
        dropLast=drop_last,
    )
    return Pipeline(stages=[string_indexer(columns), encoder])


def vectors_as_arrays(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace ML vector columns by ``array<double>`` so they can be written anywhere."""
    return df.withColumns({c: vector_to_array(F.col(c)) for c in columns})
