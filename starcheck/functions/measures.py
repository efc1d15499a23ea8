"""Sum, ratio and rounding expressions for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, col, lit, try_divide, when


def coalesce_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def total(amount: Column | str) -> Column:
    """Sum `amount`, returning 0 instead of null for empty or all-null input."""
    return coalesce_zero(F.sum(amount))


def sum_if(condition: Column, amount: Column | str) -> Column:
    return total(when(condition, col(amount) if isinstance(amount, str) else amount))


def ratio(
    numerator: Column | str, denominator: Column | str, decimals: int | None = None
) -> Column:
    """Divide, returning 0 if `denominator` is 0 or null. Round half-even to `decimals` if given."""
    quotient = try_divide(numerator, denominator)
    if decimals is not None:
        quotient = bround(quotient, decimals)
    return coalesce(quotient, lit(0.0))


def round_to_units(amount: Column, unit: int) -> Column:
    """Convert an amount to whole units (e.g. thousands), rounding half away from zero."""
    return F.round(amount.cast("decimal(20, 0)") / unit).cast("bigint")
