"""Window and aggregate expressions for outlier scores and correlation.

A *swing* is the absolute value of a growth rate.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# A swing is flagged when it exceeds this multiple of its series' mean swing.
THRESHOLD_MULTIPLIER = 1.5
# Z-score cutoffs for initial screening (loose) and statistical outliers (strict).
LOOSE_Z = 1.5
STRICT_Z = 2.0
# Deviations this small relative to the mean are floating-point noise, so the values are treated as equal.
NOISE_TOLERANCE = 1e-13
# Correlations that match to this many decimal places are treated as tied.
TIE_PLACES = 12


def exceeds_threshold(
    swing: Column, baseline: Column, multiplier: float = THRESHOLD_MULTIPLIER
) -> Column:
    """Check whether `swing` exceeds `multiplier` times `baseline`; false if either is null."""
    return F.coalesce(swing > baseline * multiplier, F.lit(False))


def threshold_flag(
    growth: Column | str, window: WindowSpec, multiplier: float = THRESHOLD_MULTIPLIER
) -> Column:
    """Flag rows whose absolute growth exceeds `multiplier` times the mean absolute growth over `window`."""
    abs_growth = F.abs(growth)
    return exceeds_threshold(abs_growth, F.avg(abs_growth).over(window), multiplier)


def swing_zscore(growth: Column | str, window: WindowSpec) -> Column:
    """Return the z-score of absolute growth over `window`, using the sample standard deviation.

    A negative score means a smaller-than-average change, not a decline. Null if absolute growth is constant.
    """
    abs_growth = F.abs(growth)
    mean = F.avg(abs_growth).over(window)
    stddev = F.stddev_samp(abs_growth).over(window)
    return F.when(
        stddev > mean * NOISE_TOLERANCE, F.try_divide(abs_growth - mean, stddev)
    )


def exceeds_z_cutoff(zscore: Column | str, cutoff: float) -> Column:
    """Check whether the absolute z-score exceeds `cutoff`; false for null."""
    return F.coalesce(F.abs(zscore) > cutoff, F.lit(False))


def pearson(x: Column | str, y: Column | str) -> Column:
    """Return a Pearson correlation aggregate over the rows where both inputs are non-null.

    Null with fewer than two such rows or a constant input, where the built-in `corr` raises an error.
    """
    pair_count = F.regr_count(y, x)
    mean_x = F.regr_avgx(y, x)
    mean_y = F.regr_avgy(y, x)
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    sxy = F.regr_sxy(y, x)
    noise_floor = pair_count * NOISE_TOLERANCE**2
    both_vary = (sxx > noise_floor * mean_x * mean_x) & (
        syy > noise_floor * mean_y * mean_y
    )
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    return F.when(both_vary, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def highest(measure: Column, tiebreak_col: str, *extra_cols: str) -> Column:
    """Aggregate to a struct with `tiebreak_col` and `extra_cols` from the row with the highest `measure`.

    Ties are broken by the lowest `tiebreak_col`. Rows with a null measure are ignored.
    """
    return F.min(
        F.when(
            measure.isNotNull(),
            F.struct((-measure).alias("order"), tiebreak_col, *extra_cols),
        )
    )
