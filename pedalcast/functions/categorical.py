"""Categorical code expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pedalcast.spec import FIXED_DOMAIN_VALUES


def as_text(column: str) -> Column:
    """The code as plain decimal text (1 as '1'); NULL stays NULL."""
    return F.col(column).cast("string")


def indicator_sql(column_expr: str, value: int) -> str:
    """1 when the code equals ``value`` (compared as a number), else 0, never NULL.

    ``try_cast`` keeps the comparison numeric for integer and text codes alike,
    so '1.0' matches 1 and junk text matches nothing instead of failing.
    """
    return f"CASE WHEN try_cast({column_expr} AS DOUBLE) = {float(value)!r} THEN 1 ELSE 0 END"


def indicator_sql_columns(column: str, values=FIXED_DOMAIN_VALUES) -> dict[str, str]:
    return {f"{column}_{v}": indicator_sql(f"`{column}`", v) for v in values}


def indicators(column: str, values=FIXED_DOMAIN_VALUES) -> dict[str, Column]:
    return {k: F.expr(v) for k, v in indicator_sql_columns(column, values).items()}
