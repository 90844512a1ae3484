"""Tests for queries against hand-computed results on small tables, covering ties, gaps, zeros and nulls."""

from datetime import date, datetime
from math import sqrt

import pytest

from basinscope.plans.registry import discover_queries
from tests.helpers import (
    NAN,
    assert_rows,
    run_checks_concurrently,
    make_response_body,
    listed,
    make_market,
    month,
    monthly,
    record,
    response,
    update,
    write_tables,
    yearly,
)

JANUARY = month("2020-01")
FEBRUARY = month("2020-02")
MARCH = month("2020-03")
# The absolute z-score of each value in a sample of two distinct swings.
SQRT_HALF = sqrt(0.5)

# A and B tie in 2020, B is missing 2022, all series are missing 2023, and the total is zero in 2022.
SHARE_INPUTS = {
    "markets": [make_market()],
    "series_catalog": [
        listed("T", kind="total", parent_id="T"),
        listed("A", parent_id="T"),
        listed("B", parent_id="UNLISTED"),
        listed("VOID", kind="field", parent_id="A"),
        listed("F", kind="field", parent_id="VOID"),
    ],
    "observations": [
        *yearly("T", 2020, [10, 20, 0, None, 10]),
        *yearly("A", 2020, [2, 4, 5, None, 5]),
        *yearly("B", 2020, [2, 8, None, None, 1]),
        *yearly("F", 2021, [1, 2]),
    ],
}
SHARE_RESULTS = {
    # A changes by 100%, 25% and 0%, giving a mean of 125 / 3 and a standard deviation of 25 * sqrt(13 / 3).
    "series_scorecard": [
        ("A", 2020, 1, 2, 20, None, False, None),
        ("A", 2021, 1, 4, 20, 100, True, 7 / sqrt(39)),
        ("A", 2022, 1, 5, None, 25, False, -2 / sqrt(39)),
        ("A", 2024, 1, 5, 50, 0, False, -5 / sqrt(39)),
        ("B", 2020, 1, 2, 20, None, False, None),
        ("B", 2021, 1, 8, 40, 300, False, None),
        ("B", 2024, 1, 1, 10, None, False, None),
        ("F", 2021, 1, 1, 5, None, False, None),
        ("F", 2022, 1, 2, None, 100, False, None),
        ("T", 2020, 1, 10, 100, None, False, None),
        ("T", 2021, 1, 20, 100, 100, False, None),
        ("T", 2022, 1, 0, None, -100, False, None),
        ("T", 2024, 1, 10, 100, None, False, None),
    ],
    "combined_basin_share": [
        (1, 2020, 10, 2, 2, 4, 40, False),
        (1, 2021, 20, 2, 2, 12, 60, False),
        (1, 2022, 0, 2, 1, None, None, True),
        (1, 2024, 10, 2, 2, 6, 60, False),
    ],
    "dominant_basin": [
        (1, 2020, 2020, "A", 1, None),
        (1, 2021, 2021, "B", 1, "A"),
        (1, 2022, 2024, "A", 2, "B"),
    ],
    "growth_contribution": [
        ("A", 2021, 1, 2, 20, 100, 2),
        ("A", 2022, 1, 1, 5, -100, 1),
        ("B", 2021, 1, 6, 60, 100, 1),
    ],
    "hierarchy_shares": [
        *[
            ("A", "T", year, 1, pct)
            for year, pct in [(2020, 20), (2021, 20), (2022, None), (2024, 50)]
        ],
        *[
            ("F", "A", 2021, 2, 25),
            ("F", "A", 2022, 2, 40),
            ("F", "T", 2021, 3, 5),
            ("F", "T", 2022, 3, None),
        ],
    ],
}

# U changes by 0%, 0%, +50%, -50% and, after a gap, +50%. Z starts and ends at zero. ONE has a single year.
SWING_INPUTS = {
    "series_catalog": [listed("U"), listed("Z", 2), listed("V", 2), listed("ONE")],
    "observations": [
        *yearly("U", 2010, [8, 8, 8, 12, 6, None, 9]),
        *yearly("Z", 2010, [0, 4, 4, 0]),
        *yearly("V", 2012, [1, 4]),
        *yearly("ONE", 2010, [0]),
    ],
}
SWING_RESULTS = {
    "swing_statistics": [
        ("ONE", 1, 0, None, None),
        ("U", 6, 5, 30, sqrt(750)),
        ("V", 2, 1, 300, None),
        ("Z", 4, 2, 50, 100 * SQRT_HALF),
    ],
    "rolling_outliers": [
        ("U", 2011, 0, 25, False, False),
        ("U", 2012, 0, 100 / 3, False, False),
        ("U", 2013, 50, 50 / 3, True, True),
        ("U", 2014, -50, 100 / 3, False, True),
        ("U", 2016, 50, None, False, True),
        ("V", 2013, 300, None, False, False),
        ("Z", 2012, 0, None, False, False),
        ("Z", 2013, -100, None, False, True),
    ],
    "outlier_method_agreement": [
        ("U", 0, 3, 0, 2),
        ("V", 0, 0, 0, 1),
        ("Z", 0, 1, 0, 1),
    ],
    "volatile_episodes": [
        ("U", 2013, 2014, 2013, 50),
        ("U", 2016, 2016, 2016, 50),
        ("Z", 2013, 2013, 2013, -100),
    ],
    "record_years": [
        ("ONE", 2010, 0, None, None, None, None, None),
        ("U", 2013, 12, 2013, 4, 2013, 50, 75),
        ("V", 2013, 4, 2013, 3, 2013, 300, 100),
        ("Z", 2011, 4, 2011, 4, 2012, 0, 0),
    ],
    "volatility_by_maturity": [
        ("basin", 1, 3, 100, 0),
        ("basin", 2, 2, 50, 50),
        *[("basin", age, 1, 50, 50) for age in (3, 4, 6)],
    ],
    "shared_shock_years": [
        (2011, 1, 0, 0, 1, 0, 0),
        (2012, 2, 0, 0, 2, 0, 0),
        (2013, 3, 1, 1, 2, 2, 100),
        (2014, 1, 0, 1, 1, 1, 100),
        (2016, 1, 1, 0, 1, 1, 100),
    ],
}

# T is flat for five years, then changes by +700% and -50%. STALL doubles five times and then stays flat.
BOOM_INPUTS = {
    "markets": [make_market()],
    "observations": [
        *yearly("T", 2010, [1, 1, 1, 1, 1, 1, 8, 4]),
        *yearly("A", 2015, [1, 1, 1]),
        *yearly("STALL", 2010, [1, 2, 4, 8, 16, 32, 32]),
    ],
}
BOOM_MEAN = 750 / 7
BOOM_DEVIATION = sqrt((700**2 + 50**2 - 750**2 / 7) / 6)
BOOM_RESULTS = {
    "outlier_peeling": [
        ("STALL", 2016, 0, 1, -5 / sqrt(6)),
        ("T", 2016, 700, 1, (700 - BOOM_MEAN) / BOOM_DEVIATION),
        ("T", 2017, -50, 2, 5 / sqrt(6)),
    ],
    "outlier_method_agreement": [
        ("A", 0, 0, 0, 2),
        ("STALL", 0, 0, 1, 5),
        ("T", 1, 0, 0, 6),
    ],
    "baseline_comparison": [
        (1, 2015, -BOOM_MEAN / BOOM_DEVIATION, None, "neither"),
        (1, 2016, (700 - BOOM_MEAN) / BOOM_DEVIATION, SQRT_HALF, "full_only"),
        (1, 2017, (50 - BOOM_MEAN) / BOOM_DEVIATION, -SQRT_HALF, "neither"),
    ],
}

# No production series has March, so the remaining prices are 1, 2, 4, 3 and lag 1 skips that month.
LAGGED_INPUTS = {
    "markets": [make_market()],
    "series_catalog": [
        listed("A"),
        listed("B"),
        listed("VOID"),
        listed("T", market_id=9),
    ],
    "observations": [
        *monthly("P", "2020-01", [1, 2, 99, 4, 3]),
        *monthly("A", "2020-01", [3, 1, None, 2, 4, 7]),
        *monthly("B", "2020-04", [5, 5]),
    ],
    # April is retained despite its unparseable price, A's February values are summed, and T's January counts as 0.
    "raw_records": [
        {"series_id": series_id, "period": f"2020-{month_number:02d}", "value": value}
        for series_id, values in {
            "P": [(1, "1"), (2, "1"), (2, "3"), (3, "99"), (4, "NA"), (5, "4")],
            "A": [(1, "1.0004"), (2, "1"), (2, "1"), (4, "1"), (5, "4")],
            "T": [(1, "--"), (2, "-1")],
        }.items()
        for month_number, value in values
    ],
}
LAGGED_RESULTS = {
    "lag_corr_matrix": [
        *[
            ("A", 0, 1, 4, 0),
            ("A", 1, 1, 3, 1),
            ("A", 3, 1, 1, None),
            ("A", 6, 1, 0, None),
            ("A", 12, 1, 0, None),
        ],
        *[
            ("B", lag, 1, pair_count, None)
            for lag, pair_count in [(0, 2), (1, 2), (3, 1), (6, 0), (12, 0)]
        ],
        *[("VOID", lag, 1, 0, None) for lag in (0, 1, 3, 6, 12)],
    ],
    "summed_price_study": [
        (1, 0, 1, None, -1),
        (1, 1, -1, None, None),
        *[(1, lag, None, None, None) for lag in (3, 6, 12)],
    ],
}

# A quadratic series correlates more strongly with a linear price as longer lags drop its early values. T is constant.
PROFILE_INPUTS = {
    "markets": [make_market()],
    "observations": [
        *monthly("P", "2020-01", range(20)),
        *monthly("A", "2020-01", [step**2 for step in range(20)]),
        *monthly("B", "2020-01", [-min(step, 13) for step in range(20)]),
        *monthly("T", "2020-01", [5] * 20),
    ],
}
PROFILE_RESULTS = {
    "lag_profile": [
        (1, "a", "strengthening", "positive"),
        (1, "b", "weakening", "negative"),
    ]
}

# Relative to three months earlier, the price falls in April, rises in May, and has a zero baseline in June.
SHOCK_INPUTS = {
    "markets": [make_market()],
    "series_catalog": [listed("A")],
    "observations": monthly("P", "2020-01", [100, 100, 0, 50, 200, 7, 50])
    + monthly("A", "2020-04", [5, 5, 6, 9, 8]),
}
SHOCK_RESULTS = {
    "price_shock_response": [
        ("P", "calm", 1, 1, 0),
        *[
            ("P", "fall", 1, 1, 0),
            ("P", "fall", 3, 1, 100),
            ("P", "rise", 1, 1, 100),
            ("P", "rise", 3, 1, 100),
        ],
    ]
}

# B and C follow the same alternating pattern, D is negatively correlated with them, and FLAT is constant.
PARTNER_INPUTS = {
    "series_catalog": [*map(listed, ["B", "C", "D", "FLAT"]), listed("A", market_id=2)],
    "observations": [
        row
        for series_id, pattern in {
            "A": [1, 2],
            "B": [1, 2],
            "C": [3, 6],
            "D": [2, 1],
            "FLAT": [1, 1],
        }.items()
        for row in monthly(series_id, "2020-01", pattern * 13)
    ],
}
PARTNER_RESULTS = {
    "closest_basin_partner": [
        ("B", 1, "C", 25, 1),
        ("C", 1, "B", 25, 1),
        ("D", 1, "B", 25, -1),
    ]
}

# A's June value is corrected within January's release, revised, and reported twice. B's is withdrawn in the last release.
RELEASE_INPUTS = {
    "markets": [make_market()],
    "release_values": [
        *[update(2, "2025-01-08", 6.0)] * 2,
        update(1, "2025-01-08", 99.0),
        update(3, "2025-01-08", 2.0, "B"),
        update(4, "2025-01-08", 16.0, "T"),
        update(5, "2025-05-08", 3.0),
        update(6, "2025-05-08", 5.0, period="2025-07"),
        update(7, "2025-07-08", 5.0),
        update(8, "2025-08-08", 4.0),
        update(9, "2025-08-08", NAN, "B"),
        update(10, "2025-08-08", 0.0, "T"),
    ],
}
RELEASE_RESULTS = {
    "outlook_as_of_release": [
        (1, date(2025, 1, 8), 2025, 6, 2, 16, 50),
        (1, date(2025, 5, 8), 2025, 4, 2, 16, 37.5),
        (1, date(2025, 7, 8), 2025, 5, 2, 16, 43.75),
        (1, date(2025, 8, 8), 2025, 4.5, None, 0, None),
    ],
    "forecast_accuracy": [("A", 1, 1, -25, 25), ("A", 5, 1, 50, 50)],
}


def answer(**values_by_month):
    return make_response_body(
        [
            record("A", f"2020-{month_key[1:]}", value)
            for month_key, values in values_by_month.items()
            for value in values
        ]
    )


# A has conflicting values in January, a duplicate in February, and no valid values in March, April and June.
DIRTY_INPUTS = {
    "markets": [make_market(), make_market(2, b="A")],
    "series_catalog": [listed("A", unit="KB/d "), listed("VOID")],
    "observations": [
        *monthly("A", "2020-01", [1, 2, NAN, None, 5, None, 7], unit=" kb/D"),
        *monthly("A", "2020-01", [3, 2, NAN], unit=" B/d"),
        *monthly("a", "2020-09", [1], unit="b/d"),
    ],
    "raw_records": [
        {"series_id": "A", "period": period, "value": value}
        for period, value in [
            ("2020-01", "2.01"),
            ("2020-02", "2.5"),
            ("2020-03", "3"),
            ("2020-05", "NA"),
        ]
    ],
    "release_values": [
        update(1, "2025-01-08", 9.0, period="2020-05"),
        update(2, "2025-02-08", 5.0, period="2020-05"),
    ],
    "api_responses": [
        response(9, answer(m01=[8]), fetched_at=datetime(2024, 1, 1)),
        response(1, answer(m01=[1], m02=[2], m03=[3], m05=[5])),
        response(
            2, answer(m01=[0, 2], m02=[2.5], m03=["NA"], m04=[4], m05=[5 + 1e-10])
        ),
        response(3, answer(), status=500),
        response(4, answer(m01=[1]), request_kind="price"),
    ],
}
DIRTY_RESULTS = {
    "coverage_audit": [
        ("A", True, 8, 2, 4, JANUARY, month("2020-07"), 3, 2, 2, 1),
        ("VOID", True, 0, 0, 0, None, None, 0, 0, 0, 0),
        ("a", False, 1, 0, 1, month("2020-09"), month("2020-09"), 0, 0, 0, 0),
    ],
    "unit_mismatches": [("A", "b/d", "kb/d", 3, JANUARY, MARCH)],
    "source_reconciliation": [
        ("A", "raw_records", 3, 1, 1, 0.5),
        ("A", "releases", 1, 0, 0, 0),
    ],
    "latest_n": [
        (ordinal, month(f"2020-0{month_number}"), "A", value)
        for ordinal, (month_number, value) in enumerate(
            zip([7, 5, 3, 3, 2, 2, 1, 1], [7, 5, None, None, 2, 2, 1, 3])
        )
    ],
    "fetch_diff": [
        (1, "production", "A", FEBRUARY, 2, 2.5, "revised"),
        (1, "production", "A", MARCH, 3, None, "removed"),
        (1, "production", "A", month("2020-04"), None, 4, "added"),
    ],
}

SCENARIOS = {
    "shares": (SHARE_INPUTS, SHARE_RESULTS),
    "swings": (SWING_INPUTS, SWING_RESULTS),
    "boom": (BOOM_INPUTS, BOOM_RESULTS),
    "lagged": (LAGGED_INPUTS, LAGGED_RESULTS),
    "profiles": (PROFILE_INPUTS, PROFILE_RESULTS),
    "shocks": (SHOCK_INPUTS, SHOCK_RESULTS),
    "partners": (PARTNER_INPUTS, PARTNER_RESULTS),
    "releases": (RELEASE_INPUTS, RELEASE_RESULTS),
    "dirty": (DIRTY_INPUTS, DIRTY_RESULTS),
}


@pytest.fixture(scope="module")
def checks(request, spark, tmp_path_factory):
    input_dirs = {
        scene: write_tables(tmp_path_factory.mktemp(scene), tables)
        for scene, (tables, _) in SCENARIOS.items()
    }

    def check_query(name: str, scene: str) -> None:
        assert_rows(
            discover_queries()[name](spark, input_dirs[scene]),
            SCENARIOS[scene][1][name],
        )

    yield from run_checks_concurrently(request, check_query)


@pytest.mark.parametrize(
    ("name", "scene"),
    [(name, scene) for scene in SCENARIOS for name in SCENARIOS[scene][1]],
)
def test_query_matches_hand_computed_rows(request, checks, name, scene):
    checks[request.node.name].result()
