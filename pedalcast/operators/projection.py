"""Keep computed columns computed once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame) -> DataFrame:
    """Pass ``df`` through a one-row generator so that later filters use its computed values.

    The optimizer moves a filter on a computed column below the projection
    that computes it and inlines the expression into the filter, so rows
    kept by the filter evaluate it twice and the filter loses subexpression
    sharing. A filter on a generator's output stays above the generator,
    which evaluates each expression once per row, inside whole-stage codegen.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
