"""Numeric column helpers: rounding rules, a NULL-preserving clip and order-independent means."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: Column, places: int) -> Column:
    """Round a DOUBLE on its scaled binary value, ties to even: rint(x * 10^p) / 10^p."""
    m = float(10 ** places)
    return F.rint(c * F.lit(m)) / F.lit(m)


def round_half_up(c: Column, places: int) -> Column:
    """Round a DOUBLE on its scaled value, ties away from zero: round(x * 10^p) / 10^p."""
    m = float(10 ** places)
    return F.round(c * F.lit(m), 0) / F.lit(m)


def clip(c: Column, low: float, high: float) -> Column:
    """Limit to [low, high]; NULL stays NULL (greatest/least alone would turn NULL into a bound)."""
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(low)), F.lit(high)))


EXACT_BELOW = 1e12


def exact_sum_parts(c: Column) -> tuple[Column, Column]:
    """The sum of DOUBLE values in two parts that can themselves be summed: a decimal one and one of very large values.

    Values below EXACT_BELOW are carried as decimals with 15 places, so their total does not depend on row order and can't
    overflow below 10^11 rows. Larger ones, beside which such digits mean nothing, are summed as DOUBLE.
    """
    usual = F.abs(c) < F.lit(EXACT_BELOW)
    return F.sum(F.when(usual, c).cast("decimal(38,15)")), F.sum(F.when(~usual, c))


def whole_sum(exact: Column, large: Column) -> Column:
    """The two parts of a sum as one DOUBLE; NULL when both are."""
    return F.when(large.isNull(), exact.cast("double")).otherwise(F.coalesce(exact.cast("double"), F.lit(0.0)) + large)


def exact_sum(c: Column) -> Column:
    """Sum of DOUBLE values of any size, independent of row order while they are below EXACT_BELOW."""
    return whole_sum(*exact_sum_parts(c))


def exact_mean(c: Column) -> Column:
    """Mean of the non-NULL values: their exact sum divided once as DOUBLE.

    Partitioning changes the order of a floating-point sum, which can move a mean across a
    rounding tie; summing decimals keeps the result the same for every plan.
    """
    return exact_sum(c) / F.nullif(F.count(c), F.lit(0)).cast("double")


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as DOUBLE; NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
