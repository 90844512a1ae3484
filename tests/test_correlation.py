"""Tests for vectorized NumPy correlations against a pairwise reference implementation."""

import statistics

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from basinscope.functions.correlation import correlate_rows, rolling_correlation
from basinscope.functions.in_task import History

# Covers missing values, duplicates that make a series constant, and large offsets that make one-pass sums lose precision.
CELLS = st.sampled_from([np.nan, 0.1, 0.1, 0.0, -2.5, 1e6, 1e6 + 0.25]) | st.integers(
    -50, 50
).map(lambda n: n / 10)
HYPOTHESIS_SETTINGS = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)


def compute_reference_correlation(x, y):
    valid_mask = ~np.isnan(x + y)
    x = x[valid_mask].tolist()
    y = y[valid_mask].tolist()
    return len(x), (
        statistics.correlation(x, y) if len(set(x)) > 1 and len(set(y)) > 1 else np.nan
    )


@HYPOTHESIS_SETTINGS
@given(arrays(float, (3, 9), elements=CELLS), arrays(float, (4, 9), elements=CELLS))
def test_correlate_rows_matches_reference(left, right):
    expected = [[compute_reference_correlation(x, y) for y in right] for x in left]
    np.testing.assert_allclose(
        np.dstack(correlate_rows(left, right)), expected, atol=1e-9
    )


@HYPOTHESIS_SETTINGS
@given(arrays(float, (2, 3, 20), elements=CELLS), st.integers(1, 25))
def test_rolling_correlation_matches_reference(series_pairs, window_size):
    expected = [
        [
            compute_reference_correlation(
                *series_pairs[:, row, max(0, end - window_size) : end]
            )
            for end in range(1, 21)
        ]
        for row in range(3)
    ]
    np.testing.assert_allclose(
        np.dstack(rolling_correlation(*series_pairs, window_size)), expected, atol=1e-9
    )


def test_correlation_is_nan_without_overlapping_months():
    pair_counts, r = correlate_rows(np.empty((2, 0)), np.empty((1, 0)))
    assert not pair_counts.any() and np.isnan(r).all()


def test_percent_change_requires_nonzero_prior_value():
    history = History(100, np.array([2.0, 3.0, np.nan, 0.0, 5.0, 10.0]))
    np.testing.assert_array_equal(
        history.changes(1).values, [np.nan, 50, np.nan, np.nan, np.nan, 100]
    )
    np.testing.assert_array_equal(
        history.at(np.array([99, 100, 105, 106])), [np.nan, 2, 10, np.nan]
    )
    assert len(history.changes(12).months()) == 0
