"""Stateless feature steps, shared by training, batch scoring and streaming.

Each step is a single projection, so a chain of them collapses into one
``Project`` and stays inside whole-stage codegen. The same SQL text also
builds the ``SQLTransformer`` stage saved inside the model, so a saved model
prepares its input exactly as training did.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcast.functions.categorical import as_text, indicator_sql_columns, indicators
from pedalcast.functions.datetime import (
    DAY_FIRST,
    calendar_hour,
    date_part_sql,
    date_parts,
    rebuilt_datetime,
)
from pedalcast.spec import (
    CATEGORICAL_COLUMNS,
    DATE_PART_COLUMNS,
    FIXED_DOMAIN_COLUMNS,
    FIXED_DOMAIN_VALUES,
    LEARNED_INDEX_COLUMNS,
    NUMERIC_COLUMNS,
    indicator_columns,
)


def cast_categoricals(df: DataFrame, columns: Iterable[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """Turn integer codes into their plain decimal text, in place."""
    return df.withColumns({c: as_text(c) for c in columns})


def one_hot_fixed(df: DataFrame, column: str, values: Sequence[int] = FIXED_DOMAIN_VALUES) -> DataFrame:
    """Add ``<column>_<v>`` 0/1 indicators for each fixed value and drop ``column``.

    NULL or a code outside ``values`` gives all zeros, never NULL.
    """
    return df.withColumns(indicators(column, values)).drop(column)


def rename_label(df: DataFrame, target: str = "count", label: str = "label") -> DataFrame:
    """Rename the target column (matched without regard to case) to ``label``.

    A table without such a column comes back unchanged.
    """
    for name in df.columns:
        if name.lower() == target.lower():
            return df.withColumnRenamed(name, label)
    return df


def with_date_parts(df: DataFrame, column: str = "datetime", layout: str = DAY_FIRST) -> DataFrame:
    """Add integer ``day``, ``month``, ``year`` and ``hour``; keep the text."""
    return df.withColumns(date_parts(column, layout))


def with_calendar_hour(df: DataFrame, column: str = "datetime") -> DataFrame:
    """Add ``valid`` (never NULL) and ``obs_hour`` (timestamp without time zone).

    The date parts are computed inline and not kept.
    """
    parts = date_parts(column)
    return (
        df.withColumns({f"__{k}": v for k, v in parts.items()})
        .withColumn("obs_hour", calendar_hour("__day", "__month", "__year", "__hour"))
        .withColumn("valid", F.col("obs_hour").isNotNull())
        .select(*df.columns, "valid", "obs_hour")
    )


def with_rebuilt_datetime(df: DataFrame, name: str = "rebuilt") -> DataFrame:
    return df.withColumn(name, rebuilt_datetime())


def prepare_observations(df: DataFrame, id_columns: Sequence[str], label: str | None = None) -> DataFrame:
    """All stateless feature steps: categorical text, indicators, date parts.

    Output columns: the id columns, ``datetime``, ``holiday`` and ``workingday``
    as text, the four numeric columns, ``label`` when ``label`` names the target,
    the eight indicators and the four date parts. Nothing is filtered.
    """
    prepared = rename_label(df, label) if label else df
    prepared = cast_categoricals(prepared, LEARNED_INDEX_COLUMNS)
    for column in FIXED_DOMAIN_COLUMNS:
        prepared = one_hot_fixed(prepared, column)
    prepared = with_date_parts(prepared)
    columns = [*id_columns, "datetime", *LEARNED_INDEX_COLUMNS, *NUMERIC_COLUMNS]
    if label:
        columns.append("label")
    columns += [c for col in FIXED_DOMAIN_COLUMNS for c in indicator_columns(col)]
    columns += list(DATE_PART_COLUMNS)
    return prepared.select(*columns)


def feature_preparation_sql() -> str:
    """``SQLTransformer`` statement adding the indicators and date parts.

    It keeps every input column, so ids and the datetime text pass through
    scoring untouched. The learned-index columns are left as they are: the
    indexer stage reads them as text.
    """
    added: dict[str, str] = {}
    for column in FIXED_DOMAIN_COLUMNS:
        added.update(indicator_sql_columns(column))
    added.update(date_part_sql("datetime"))
    select = ", ".join(f"{expr} AS `{name}`" for name, expr in added.items())
    return f"SELECT *, {select} FROM __THIS__"


def feature_preparation_stage() -> SQLTransformer:
    return SQLTransformer(statement=feature_preparation_sql())
