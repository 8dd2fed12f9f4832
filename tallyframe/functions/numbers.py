"""Strict number parsing and rounding as column expressions.

Raw text fields are parsed without exceptions (ANSI mode stays on): a value
that does not match its pattern becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits.
WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
# An optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# Sentinel that marks a missing value in the raw film exports.
MISSING_SENTINEL = -1


def whole_number(text: Column, type_: str = "int") -> Column:
    """Whole number or null; the ``-1`` sentinel and overflow are null too."""
    value = F.when(text.rlike(WHOLE_NUMBER), text.try_cast("bigint"))
    value = F.when(value != MISSING_SENTINEL, value)
    return value.try_cast(type_) if type_ != "bigint" else value


def decimal_number(text: Column) -> Column:
    """Decimal number (``8``, ``8.5``, ``9.0``) or null; ``-1`` is null."""
    value = F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))
    return F.when(value != float(MISSING_SENTINEL), value)


def round_half_up(x: Column, digits: int = 2) -> Column:
    """``floor(x * 10^d + 0.5) / 10^d``: halves round up, unlike banker's or
    decimal rounding of a binary fraction."""
    scale = float(10 ** digits)
    return F.floor(x * scale + F.lit(0.5)) / F.lit(scale)
