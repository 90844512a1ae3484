"""Tests for row-based and calendar-month price lags."""

import random

import pytest

from basinscope.operators import price_joins, price_lags, price_links
from tests.helpers import assert_rows, listed, make_market, monthly, rows_of, table

# Two months have a price but no volume. Series B starts late and the total is constant.
OBSERVATIONS_WITH_GAPS = [
    *monthly("P", "2019-10", [9, 1, 3, 100, 2, 5, 4]),
    *monthly("A", "2019-11", [7, 2, None, 6, 4, 10]),
    *monthly("B", "2020-02", [1, 2, 3]),
    *monthly("T", "2019-11", [5, 5, None, 5, 5, 5]),
]


@pytest.fixture
def panel(spark):
    return price_lags.price_panel(
        table(spark, "observations", OBSERVATIONS_WITH_GAPS),
        table(spark, "markets", [make_market()]),
    )


def test_row_based_lags_skip_dropped_months(panel):
    detail_df = price_lags.run_lag_study(panel, lags=[1]).detail
    assert [row[1:] for row in rows_of(detail_df, "period", "price", "price_lag1")] == [
        (1, None),
        (3, 1),
        (2, 3),
        (5, 2),
        (4, 5),
    ]


def test_start_year_filters_detail_but_not_summary(panel):
    detail_df, summary_df = price_lags.run_lag_study(
        panel, lags=[6, 1], start_year=2020
    )
    assert [row[1] for row in rows_of(detail_df, "period", "price_lag1")] == [3, 2, 5]
    assert rows_of(summary_df) == [
        (1, 0, "Crude_Price", -0.104, 0.655, None),
        (1, 1, "Crude_Price_Lag6", None, None, None),
        (1, 2, "Crude_Price_Lag1", 1.0, 0.655, None),
    ]


@pytest.mark.parametrize("lags", [[0], [-1], [1, 1], [1.5]])
def test_rejects_invalid_lags(lags):
    with pytest.raises(ValueError, match="Lags must be"):
        price_lags.validate_lags(lags)


def test_find_best_lags_recovers_known_lag_and_breaks_ties_by_smallest_lag(spark):
    prices = random.Random(6).choices(range(40, 90), k=60)
    observations = [
        *monthly("P", "2015-01", prices),
        *monthly(
            "FOLLOWER",
            "2015-08",
            [None if n % 9 == 0 else 200 - 2 * price for n, price in enumerate(prices)],
        ),
        *monthly("SHORT", "2016-01", prices[:23]),
        *monthly("RAMP", "2015-01", [n / 10 for n in range(60)]),
        *monthly("STEADY", "2015-01", [n / 7 for n in range(60)]),
    ]
    joined_df = price_joins.join_market_price(
        table(spark, "observations", observations),
        table(
            spark,
            "series_catalog",
            [listed("FOLLOWER"), listed("SHORT"), listed("STEADY", 2)],
        ),
        table(spark, "markets", [make_market(1), make_market(2, price="RAMP")]),
    )
    assert_rows(
        price_links.find_best_lags(joined_df).drop("lag0_r"),
        [("FOLLOWER", 7, 53, -1.0), ("STEADY", 0, 60, 1.0)],
    )
