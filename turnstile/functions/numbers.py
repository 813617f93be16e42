"""Numeric helpers: strict integer text and null-safe ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"^\s*[+-]?[0-9]+\s*$"
_INTEGER_OR_POINT_ZERO = r"^\s*[+-]?[0-9]+(\.0)?\s*$"


def integer_text(text: Column, dtype: str = "bigint") -> Column:
    """Integer text -> ``dtype``; blank, fractional, junk or out-of-range text -> null."""
    return F.when(text.rlike(_INTEGER), F.trim(text).try_cast(dtype))


def revenue_text(text: Column) -> Column:
    """Whole currency units as text; a trailing ``.0`` is accepted (``811107.0`` is 811107)."""
    digits = F.regexp_replace(F.trim(text), r"\.0$", "")
    return F.when(text.rlike(_INTEGER_OR_POINT_ZERO), digits.try_cast("bigint"))


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; null when either is null or the divisor is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
