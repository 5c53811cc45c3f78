"""Column expressions: strict number parsing, date parts and categorical codes."""

from pedalcast.functions.categorical import as_text, indicators
from pedalcast.functions.datetime import (
    DAY_FIRST,
    YEAR_FIRST,
    calendar_hour,
    date_parts,
    rebuilt_datetime,
)
from pedalcast.functions.text import strict_double, strict_int

__all__ = [
    "DAY_FIRST",
    "YEAR_FIRST",
    "as_text",
    "calendar_hour",
    "date_parts",
    "indicators",
    "rebuilt_datetime",
    "strict_double",
    "strict_int",
]
