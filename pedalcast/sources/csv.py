"""CSV files with a header, bound to a declared schema by column name.

Spark's CSV reader binds columns by position, and with a header it takes the
names from one file only. Delivered files may order their columns
differently, so the reader first reads each file's header line, whatever its
length, groups files by header, reads
each group with a positional all-text schema named after that header, and
unions the groups after selecting the declared columns by name. There are as
many union branches as distinct headers, usually one or two.

Values are then converted with the library's strict number rules. A
non-empty field that does not convert is NULL in the typed output and is
reported, with its row, in a side output.
"""

from __future__ import annotations

import csv
from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalcast.functions.text import strict_double_sql, strict_int_sql
from pedalcast.storage import decoded_uri, first_record

# Reading options. An unquoted empty field is NULL and a quoted "" is the empty
# string: the parser reports the first as its null value and the second as
# its empty value, so the null value is set to a character text never holds
# (NUL) to keep the two apart.
CSV_OPTIONS = {
    "header": "true",
    "nullValue": "\u0000",
    "emptyValue": "",
    "multiLine": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
}


def file_headers(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """Map each distinct header (tuple of names) to the files that carry it."""
    files = [decoded_uri(f) for f in spark.read.format("text").load(path).inputFiles()]
    with ThreadPoolExecutor(16) as pool:
        records = list(pool.map(first_record, files))
    groups: dict[tuple[str, ...], list[str]] = {}
    for file, record in zip(files, records, strict=True):
        names = next(csv.reader([record.lstrip("\ufeff")]), [])
        groups.setdefault(tuple(names), []).append(file)
    return groups


def _cast_sql(name: str, dtype: T.DataType) -> str:
    ref = f"`{name}`"
    if isinstance(dtype, T.IntegerType):
        return strict_int_sql(ref, "INT")
    if isinstance(dtype, T.LongType):
        return strict_int_sql(ref, "BIGINT")
    if isinstance(dtype, T.DoubleType):
        return strict_double_sql(ref)
    return ref


def read_csv_by_header(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    row_key: str | None = None,
    multi_line: bool = True,
    optional: Collection[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """``(typed, bad_fields)`` for the CSV files under ``path``.

    Columns are matched to ``schema`` by header name without regard to case.
    ``bad_fields`` has ``file``, ``column``, ``value`` and the row's ``row_key``
    value (when given), one row per field that does not convert.

    Columns named in ``optional`` may be missing from all files; the result
    then lacks them, and ``row_key`` is left out if it is one of them.

    ``multi_line`` allows quoted fields to hold line breaks, which makes each
    file one task; for large files known to have none, pass False so files
    are split across tasks.
    """
    groups = file_headers(spark, path)
    if not groups:
        raise ValueError(f"no CSV files under {path}")
    carried = {name.lower() for header in groups for name in header}
    schema = T.StructType([f for f in schema.fields if f.name not in optional or f.name.lower() in carried])
    wanted = {f.name.lower(): f for f in schema.fields}
    texts = []
    for header, files in groups.items():
        positional = T.StructType([T.StructField(f"__c{i}", T.StringType(), True) for i in range(len(header))])
        options = {**CSV_OPTIONS, "multiLine": "true" if multi_line else "false"}
        raw = spark.read.options(**options).schema(positional).csv(files)
        by_name = {h.lower(): f"__c{i}" for i, h in enumerate(header)}
        missing = [n for n in wanted if n not in by_name and wanted[n].name not in optional]
        if missing:
            raise ValueError(f"CSV files {files[:3]} lack columns {missing}")
        texts.append(
            raw.select(
                *[(F.col(by_name[n]) if n in by_name else F.lit(None).cast("string")).alias(wanted[n].name) for n in wanted],
                F.col("_metadata.file_path").alias("__file"),
            )
        )
    text = reduce(DataFrame.unionByName, texts)
    typed_exprs = {f.name: F.expr(_cast_sql(f.name, f.dataType)) for f in schema.fields}
    flagged = text.select(
        "__file",
        *[F.col(f.name).alias(f"__raw_{f.name}") for f in schema.fields],
        *[typed_exprs[f.name].alias(f.name) for f in schema.fields],
    )
    typed = flagged.select(*[f.name for f in schema.fields])
    failures = F.array(
        *[
            F.when(
                F.col(f"__raw_{f.name}").isNotNull() & F.col(f.name).isNull(),
                F.struct(F.lit(f.name).alias("column"), F.col(f"__raw_{f.name}").alias("value")),
            )
            for f in schema.fields
            if not isinstance(f.dataType, T.StringType)
        ]
    )
    key = [F.col(row_key)] if row_key in typed.columns else []
    bad = (
        flagged.select("__file", *key, F.explode(failures).alias("bad"))
        .filter(F.col("bad").isNotNull())
        .select(F.col("__file").alias("file"), *key, "bad.column", "bad.value")
    )
    return typed, bad
