"""Intermediate tables in the session's shared work folder.

Writing a table cuts its lineage: a lost executor costs a re-read, not a
recomputation, and Spark plans the next joins from the table's real size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pedalcast.session import fresh_dir


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared work folder and read it back."""
    spark = df.sparkSession
    path = f"{fresh_dir(spark, purpose)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: Text that Spark hands to a Python worker at once.
BATCH_BYTES = 1 << 20


def bound_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches by bytes.

    Spark's own limit counts rows, and 10,000 long documents do not fit a
    worker's memory.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def free_name(df: DataFrame, stem: str) -> str:
    """A column name starting with ``stem`` that ``df`` does not have, in any case."""
    taken = {c.lower() for c in df.columns}
    name = f"_{stem}"
    while name.lower() in taken:
        name += "_"
    return name


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without its own columns of these names, which a result is about to carry."""
    return df.drop(*[c for c in df.columns if c.lower() in {n.lower() for n in names}])
