"""Iterative outlier detection and segmentation of each series' growth rates.

A series has at most one growth rate per calendar year, so it is small enough to aggregate into one
row and iterate over within a task. This avoids running a Spark job for every iteration.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basinscope.functions.in_task import map_series
from basinscope.functions.statistics import NOISE_TOLERANCE, STRICT_Z

# Splits are treated as tied if their gains differ by less than this fraction of the segment's cost.
_TIE_TOLERANCE = 1e-12


def _apply_per_series(
    growth: DataFrame, series_func: Callable[..., Iterator[tuple]], schema: str
) -> DataFrame:
    rates_by_series = (
        growth.filter("growth IS NOT NULL")
        .groupBy("series_id")
        .agg(F.sort_array(F.collect_list(F.struct("year", "growth"))).alias("rates"))
    )
    return map_series(
        rates_by_series.select("series_id", "rates.year", "rates.growth"),
        series_func,
        schema,
    )


def find_outliers_iteratively(growth: DataFrame, cutoff: float = STRICT_Z) -> DataFrame:
    """Remove each series' outliers in absolute growth and recompute z-scores until no outliers remain.

    One extreme value inflates the standard deviation and masks smaller outliers. Returns one row per
    outlier, with the iteration that removed it and its z-score in that iteration.
    """
    return _apply_per_series(
        growth,
        partial(_iter_series_outliers, cutoff=cutoff),
        "year int, growth double, round_no int, z double",
    )


def _iter_series_outliers(
    years: np.ndarray, growth: np.ndarray, cutoff: float
) -> Iterator[tuple]:
    for iteration in count(1):
        abs_growth = np.abs(growth)
        if (
            len(abs_growth) < 2
            or not (stddev := abs_growth.std(ddof=1))
            > (mean := abs_growth.mean()) * NOISE_TOLERANCE
        ):
            return
        z_scores = (abs_growth - mean) / stddev
        is_outlier = np.abs(z_scores) > cutoff
        if not is_outlier.any():
            return
        for index in np.flatnonzero(is_outlier):
            yield years[index], growth[index], iteration, z_scores[index]
        years = years[~is_outlier]
        growth = growth[~is_outlier]


def segment_growth_phases(
    growth: DataFrame, min_years: int = 3, min_gain: float = 0.3
) -> DataFrame:
    """Split each series into phases of similar growth using binary segmentation.

    A segment is split at the point that most reduces its sum of squared deviations, provided both parts
    have at least `min_years` values and the relative reduction exceeds `min_gain`.
    """
    if min_years < 1:
        raise ValueError("A phase needs at least one year")
    segment_func = partial(_segment_series, min_years=min_years, min_gain=min_gain)
    return _apply_per_series(
        growth,
        segment_func,
        "first_year int, last_year int, years bigint, mean_growth double",
    )


def _segment_series(
    years: np.ndarray, growth: np.ndarray, min_years: int, min_gain: float
) -> Iterator[tuple]:
    pending_segments = [(0, len(growth))]
    while pending_segments:
        start, end = pending_segments.pop()
        if split_offset := _find_best_split(growth[start:end], min_years, min_gain):
            pending_segments += [
                (start + split_offset, end),
                (start, start + split_offset),
            ]
        else:
            yield years[start], years[end - 1], end - start, growth[start:end].mean()


def _find_best_split(values: np.ndarray, min_years: int, min_gain: float) -> int | None:
    """Return the length of the left segment for the best split, or None if no split qualifies."""
    size = len(values)
    if size < 2 * min_years:
        return None
    mean = values.mean()
    deviations = values - mean
    cost = deviations @ deviations
    if not cost > size * (mean * NOISE_TOLERANCE) ** 2:
        return None
    left_lengths = np.arange(min_years, size - min_years + 1)
    gains = (
        deviations.cumsum()[left_lengths - 1] ** 2
        * size
        / (left_lengths * (size - left_lengths))
        / cost
    )
    best_gain = gains.max()
    return (
        int(left_lengths[np.argmax(gains >= best_gain - _TIE_TOLERANCE)])
        if best_gain > min_gain + _TIE_TOLERANCE
        else None
    )
