"""Output shaping: the predictions layout and previews."""

from __future__ import annotations

from pyspark.sql import DataFrame

BATCH_LAYOUT = ("prediction", "datetime")
STREAM_LAYOUT = ("datetime", "prediction")


def project_predictions(df: DataFrame, layout: str = "batch") -> DataFrame:
    """Keep only the output columns: ``prediction, datetime`` (batch) or ``datetime, prediction`` (stream)."""
    columns = BATCH_LAYOUT if layout == "batch" else STREAM_LAYOUT
    return df.select(*columns)


def preview(df: DataFrame, n: int, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows by ``order_by`` (repeatable), or any ``n`` rows without it.

    With an order, Spark plans a per-partition top-n and one small merge; no
    full sort.
    """
    return df.orderBy(*order_by).limit(n) if order_by else df.limit(n)
