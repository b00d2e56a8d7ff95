"""Label parsing that never fails, whatever the raw string holds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lurelens.functions.text import WHITE_SPACE_CHARS

# An optional sign, digits, and an optional decimal point followed by digits.
_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def cast_label(label: Column | str) -> Column:
    """Raw label string -> integer class, truncated toward zero.

    Surrounding white space is ignored.  Words, exponents, empty strings,
    NULL and values outside the 32-bit range give NULL instead of an error,
    even under ANSI mode.
    """
    raw = F.col(label) if isinstance(label, str) else label
    trimmed = F.trim(raw.cast("string"), F.lit(WHITE_SPACE_CHARS))
    integral = F.regexp_extract(trimmed, r"^([+-]?[0-9]+)", 1)
    return F.when(trimmed.rlike(_NUMBER), integral.try_cast("int"))
