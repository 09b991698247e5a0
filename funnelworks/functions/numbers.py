"""Guarded ratios and percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double; null on a null or zero divisor."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def pct(numerator: Column, denominator: Column) -> Column:
    """``100 * numerator / denominator`` unrounded, as a double; null on a zero divisor."""
    return F.try_divide(numerator.cast("double") * F.lit(100.0), denominator.cast("double"))


def pct_rounded(numerator: Column, denominator: Column) -> Column:
    """``100 * numerator / denominator`` rounded half away from zero to one decimal.

    Inputs are counts or money with at most two decimals. Both sides are scaled
    to whole numbers and the tenths are found by exact integral division, so a
    value on a rounding tie (12.25 -> 12.3) or a hair below one is never
    misrounded by a finite-precision quotient. Null when either side is null
    or the divisor is zero.
    """
    n = (numerator.cast("decimal(25,2)") * F.lit(100)).cast("decimal(38,0)")
    d = (denominator.cast("decimal(25,2)") * F.lit(100)).cast("decimal(38,0)")
    tenths = F.call_function("div", F.abs(n) * F.lit(2000) + F.abs(d), F.abs(d) * F.lit(2))
    signed = tenths * F.signum(n) * F.signum(d)
    return F.when(d != 0, (signed / F.lit(10.0)).cast("double"))


def ratio_rounded(numerator: Column, denominator: Column, places: int) -> Column:
    """``numerator / denominator`` for non-negative whole numbers, rounded half up to ``places`` decimals.

    Exact: the rounding is an integer division, so both sides of a rounding
    tie are decided the same way on any engine. Null on a zero divisor.
    """
    scale = 10**places
    n = numerator.cast("decimal(38,0)")
    d = denominator.cast("decimal(38,0)")
    units = F.call_function("div", n * F.lit(2 * scale) + d, d * F.lit(2))
    return F.when(d > 0, units.cast("double") / F.lit(float(scale)))
