"""Parquet tables of the service, read by name from a folder."""

from __future__ import annotations

import os

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def declared_columns(df: DataFrame, schema: StructType, optional: Collection[str] = ()) -> DataFrame:
    """The columns of ``schema`` with their types, found by name in any case; ``optional`` ones may be missing."""
    by_lower = {c.lower(): c for c in df.columns}
    fields = [f for f in schema.fields if f.name not in optional or f.name.lower() in by_lower]
    missing = [f.name for f in fields if f.name.lower() not in by_lower]
    if missing:
        raise ValueError(f"the table lacks columns {missing}")
    return df.select(*[F.col(by_lower[f.name.lower()]).cast(f.dataType).alias(f.name) for f in fields])
