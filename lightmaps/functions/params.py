"""Parsing simulator settings that arrive as key/value strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number: optional sign, digits, and an optional fraction of zeros
# ("1000000", " 1000000 ", "1000000.0" and "400." all qualify).
WHOLE_NUMBER = r"^[+-]?[0-9]+([.]0*)?$"


def strip_blanks(value: str | Column) -> Column:
    """Remove leading and trailing white space of any kind, not only spaces."""
    v = F.col(value) if isinstance(value, str) else value
    return F.regexp_replace(v, r"^\s+|\s+$", "")


def whole_number(value: str | Column) -> Column:
    """Read a trimmed string as a ``long``; null when it is not a whole number or overflows."""
    t = strip_blanks(value)
    digits = F.regexp_extract(t, r"^([+-]?[0-9]+)", 1)
    return F.when(t.rlike(WHOLE_NUMBER), digits.try_cast("bigint"))
