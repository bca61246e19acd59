"""Totals, ratios and rounding.

Monetary values are summed, divided and rounded as decimals and cast to double only at the end, so results
do not depend on summation order and rounding ties such as 1.005 are represented exactly.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, col, lit, try_divide

Rounding = Callable[[Column | str, int], Column]

HALF_UP: Rounding = F.round
HALF_EVEN: Rounding = bround

# Enough precision for any total, while still leaving 14 decimal places after division.
_OPERAND_TYPE = "decimal(24,4)"


def _cast(value: Column | str, data_type: str) -> Column:
    return (col(value) if isinstance(value, str) else value).cast(data_type)


def total(amount: Column | str) -> Column:
    """Sum ``amount``, returning 0 if the group has no non-null values."""
    return coalesce(F.sum(amount), lit(0))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded ratio, or null if the denominator is 0."""
    return try_divide(_cast(numerator, "double"), _cast(denominator, "double"))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded ratio, or 0 if the denominator is 0 or either operand is null."""
    return coalesce(ratio(numerator, denominator), lit(0.0))


def percent(part: Column | str, whole: Column | str) -> Column:
    """Return ``part`` as an unrounded percentage of ``whole``, or null if ``whole`` is 0."""
    return ratio(_cast(part, _OPERAND_TYPE) * 100, whole)


def rounded(value: Column | str, scale: int, rounding: Rounding = HALF_UP) -> Column:
    """Round an exact numeric value to ``scale`` decimal places and cast it to double."""
    return rounding(value, scale).cast("double")


def rounded_ratio(
    numerator: Column | str,
    denominator: Column | str,
    scale: int,
    rounding: Rounding = HALF_UP,
) -> Column:
    """Return the rounded ratio of two exact numeric values, or null if the denominator is 0."""
    return rounded(
        try_divide(_cast(numerator, _OPERAND_TYPE), _cast(denominator, _OPERAND_TYPE)),
        scale,
        rounding,
    )


def rounded_percent(
    part: Column | str, whole: Column | str, rounding: Rounding = HALF_UP
) -> Column:
    """Return ``part`` as a percentage of ``whole`` rounded to one decimal place, or null if ``whole`` is 0."""
    return rounded_ratio(_cast(part, _OPERAND_TYPE) * 100, whole, 1, rounding)
