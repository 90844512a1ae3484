"""Vectorized Pearson correlation for pairs of series, in numpy. NaN marks a missing month.

Correlations use pairwise-complete months and are NaN if there are fewer than two or if either
series is constant over them. A one-pass algorithm is used, with a two-pass fallback for the few
pairs that would lose too much precision.
"""

from collections.abc import Callable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from basinscope.functions.statistics import NOISE_TOLERANCE

# A one-pass variance below this fraction of the mean square is unreliable due to cancellation.
_CANCELLATION_TOLERANCE = 1e-4


def _row_means(matrix: np.ndarray) -> np.ndarray:
    """Return the row means as a column vector. Clipping makes the mean of equal values exact."""
    valid = ~np.isnan(matrix)
    mean = np.where(valid, matrix, 0.0).sum(axis=1) / np.maximum(valid.sum(axis=1), 1)
    row_min = np.fmin.reduce(matrix, axis=1, initial=np.nan)
    row_max = np.fmax.reduce(matrix, axis=1, initial=np.nan)
    return mean.clip(row_min, row_max)[:, None]


def _pearson_one_pass(
    x: np.ndarray,
    y: np.ndarray,
    x_centre: np.ndarray,
    y_centre: np.ndarray,
    sum_product: Callable[..., np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return pair counts, r and a precision-loss mask for deviations `x` and `y` from the given centres.

    `sum_product` multiplies an array shaped like `x` by one shaped like `y` and sums per series pair.
    """
    x_mask, y_mask = ~np.isnan(x), ~np.isnan(y)
    x = np.where(x_mask, x, 0.0)
    y = np.where(y_mask, y, 0.0)
    x_mask = x_mask.astype(float)
    y_mask = y_mask.astype(float)
    pair_counts = sum_product(x_mask, y_mask)
    divisor = np.maximum(pair_counts, 1)
    x_shift = sum_product(x, y_mask) / divisor
    y_shift = sum_product(x_mask, y) / divisor
    x_mean_sq = sum_product(x * x, y_mask) / divisor
    y_mean_sq = sum_product(x_mask, y * y) / divisor
    x_variance = x_mean_sq - x_shift**2
    y_variance = y_mean_sq - y_shift**2

    both_vary = (x_variance > (NOISE_TOLERANCE * (x_centre + x_shift)) ** 2) & (
        y_variance > (NOISE_TOLERANCE * (y_centre + y_shift)) ** 2
    )
    r = (sum_product(x, y) / divisor - x_shift * y_shift) / np.sqrt(
        np.where(both_vary, x_variance * y_variance, np.nan)
    )
    inexact = (pair_counts > 1) & (
        (x_variance < _CANCELLATION_TOLERANCE * x_mean_sq)
        | (y_variance < _CANCELLATION_TOLERANCE * y_mean_sq)
    )
    return pair_counts.astype(np.int64), r.clip(-1.0, 1.0), inexact


def _pearson_two_pass(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Compute row-wise r between `x` and `y`, centring both on their pairwise-complete means."""
    missing = np.isnan(x + y)
    x = np.where(missing, np.nan, x)
    y = np.where(missing, np.nan, y)
    x_mean, y_mean = _row_means(x), _row_means(y)
    return _pearson_one_pass(
        x - x_mean,
        y - y_mean,
        x_mean[:, 0],
        y_mean[:, 0],
        lambda a, b: (a * b).sum(axis=1),
    )[1]


def correlate_rows(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pair count and correlation matrices between the rows of `left` and of `right`."""
    x_mean = _row_means(left)
    y_mean = _row_means(right)
    pair_counts, r, inexact = _pearson_one_pass(
        left - x_mean, right - y_mean, x_mean, y_mean.T, lambda a, b: a @ b.T
    )
    for row in np.flatnonzero(inexact.any(axis=1)):
        r[row, inexact[row]] = _pearson_two_pass(left[row], right[inexact[row]])
    return pair_counts, r


def rolling_correlation(
    x: np.ndarray, y: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row-wise pair counts and r over trailing windows of `window_size` months, with no look-ahead."""

    def build_windows(matrix: np.ndarray, fill_value: float) -> np.ndarray:
        padding = np.full((*matrix.shape[:-1], window_size - 1), fill_value)
        return sliding_window_view(
            np.concatenate([padding, matrix], axis=-1), window_size, axis=-1
        )

    first_valid = np.isnan(x + y).argmin(axis=-1, keepdims=True)
    x0 = np.take_along_axis(x, first_valid, -1)
    y0 = np.take_along_axis(y, first_valid, -1)
    pair_counts, r, inexact = _pearson_one_pass(
        x - x0,
        y - y0,
        x0,
        y0,
        lambda a, b: np.einsum("...k->...", build_windows(a * b, 0.0)),
    )
    r[inexact] = _pearson_two_pass(
        build_windows(x, np.nan)[inexact], build_windows(y, np.nan)[inexact]
    )
    return pair_counts, r
