"""Numeric column expressions. Missing values are always null, never NaN or infinity."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**27 + 1, Dekker's constant for splitting a double into two 26-bit parts.
_SPLITTER = 134217729.0
# Values are scaled down by this power of two before splitting to avoid overflow.
_OVERFLOW_SCALE = 2.0**28


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null."""
    return F.when(is_finite(value), value)


def percent_of(part: Column | str, total: Column | str) -> Column:
    """Return `part` as a percentage of `total`; null if either is null or `total` is zero."""
    return F.try_divide(part, total) * 100


def percent_change(value: Column | str, previous: Column | str) -> Column:
    """Return the percent change from `previous`; null if either input is null or `previous` is zero."""
    return (F.try_divide(value, previous) - 1) * 100


def round_half_even(value: Column, places: int) -> Column:
    """Scale, round half to even and scale back, as numpy does, but never return -0.0.

    Spark's `round` and `bround` use the decimal representation instead and break ties differently.
    """
    scale = 10.0**places
    return F.rint(value * scale) / scale + 0.0


def split_double(value: Column) -> tuple[Column, Column]:
    """Split a double into high and low parts that sum to it exactly.

    Each part has 27 spare bits, so millions of parts of similar magnitude sum without rounding error.
    Their sums are therefore independent of row order, and the mean of equal values is exact.
    Otherwise, a constant series would show tiny changes, some of which would be flagged as outliers.
    """
    downscaled = value * (1 / _OVERFLOW_SCALE)
    scaled = downscaled * _SPLITTER
    high = F.coalesce(
        finite_or_null((scaled - (scaled - downscaled)) * _OVERFLOW_SCALE), value
    )
    return high, value - high


def stable_sum(value: Column) -> Column:
    """Return a sum aggregate whose result is independent of partitioning."""
    high, low = split_double(value)
    return F.sum(high) + F.sum(low)


def stable_mean(value: Column) -> Column:
    """Return a mean aggregate that is exact for equal values and independent of partitioning."""
    high, low = split_double(value)
    return F.avg(high) + F.avg(low)


def array_mean(array_sql: str) -> Column:
    """Average the non-null elements of a short array, given as a SQL expression; exact if they are equal.

    The single-precision parts and their residuals are summed separately, so the total is rounded
    only once, as in pandas' compensated summation. Rounding ties then resolve as they do in pandas.
    """

    def build_sum(term: str) -> str:
        return (
            f"aggregate({array_sql}, 0d, (so_far, x) -> so_far + coalesce({term}, 0d))"
        )

    exact_sum_sql = f"nanvl({build_sum('float(x)')} + {build_sum('x - float(x)')}, {build_sum('x')})"
    mean_sql = f"try_divide({exact_sum_sql}, size(array_compact({array_sql})))"
    return F.expr(
        f"if(array_min({array_sql}) = array_max({array_sql}), array_min({array_sql}), {mean_sql})"
    )
