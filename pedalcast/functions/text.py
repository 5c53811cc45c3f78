"""Strict text-to-number rules, written as Spark SQL expression text.

The expressions are kept as SQL text so that the same rule can run in a
DataFrame projection (through ``F.expr``) and inside a saved
``SQLTransformer`` stage. All of them stay inside whole-stage codegen; no
Python runs per row.

Each rule is one anchored pattern extraction followed by a cast of text that
is already known to be a number. Casting arbitrary text with ``try_cast``
would give the same values, but on dirty input it is several times slower,
because every rejected value costs an internal exception.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters ignored around a token: ASCII white space and control characters
# (U+0000-U+0020, U+007F), C1 controls (U+0080-U+009F) and Unicode separators.
TRIM_CLASS = r"[\x00-\x20\x7F-\x9F\p{Z}]"
INTEGER_CORE = r"[+-]?[0-9]+"
DECIMAL_CORE = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def sql_literal(text: str) -> str:
    """Quote ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _core_sql(expr: str, core: str) -> str:
    pattern = sql_literal(f"^{TRIM_CLASS}*({core}){TRIM_CLASS}*$")
    return f"nullif(regexp_extract({expr}, {pattern}, 1), '')"


def strict_int_sql(expr: str, sql_type: str = "INT") -> str:
    """Optional sign and ASCII digits that fit ``sql_type``; anything else is NULL."""
    return f"try_cast({_core_sql(expr, INTEGER_CORE)} AS {sql_type})"


def strict_double_sql(expr: str) -> str:
    """Optional sign, ASCII digits, optional fraction and exponent; anything else is NULL."""
    return f"try_cast({_core_sql(expr, DECIMAL_CORE)} AS DOUBLE)"


def strict_int(name: str, sql_type: str = "INT") -> Column:
    return F.expr(strict_int_sql(f"`{name}`", sql_type))


def strict_double(name: str) -> Column:
    return F.expr(strict_double_sql(f"`{name}`"))
