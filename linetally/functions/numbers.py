"""Strict number parsing as column expressions.

Spark's cast trims whitespace and accepts forms such as ``Infinity``; the
landings need exact token grammars, so each parser checks the text against a
regular expression first and only then casts. ``\\z`` anchors the true end of
the text (``$`` would also match before a final carriage return).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linetally.functions.text import as_col

# Decimal integer with an optional sign; leading zeros allowed.
INTEGER_REGEX = r"^[+-]?[0-9]+\z"
# Decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_REGEX = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# Not-a-number as the observation files write it.
NAN_REGEX = r"^[+-]?NaN\z"


def int32(text: Column | str) -> Column:
    """Parse a decimal integer within 32 bits; null when it is not one."""
    c = as_col(text)
    return F.when(c.rlike(INTEGER_REGEX), c.try_cast("int"))


def decimal(text: Column | str) -> Column:
    """Parse a decimal number as double; null when it is not one."""
    c = as_col(text)
    return F.when(c.rlike(DECIMAL_REGEX), c.try_cast("double"))


def decimal_or_nan(text: Column | str) -> Column:
    """Parse a decimal number or ``NaN`` as double; null otherwise."""
    c = as_col(text)
    return (F.when(c.rlike(NAN_REGEX), F.lit(float("nan")))
            .when(c.rlike(DECIMAL_REGEX), c.try_cast("double")))


def is_missing_reading(value: Column | str) -> Column:
    """True for a temperature that stands for no reading: NaN or -9999.0."""
    c = as_col(value)
    return F.isnan(c) | (c == F.lit(-9999.0))
