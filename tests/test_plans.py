"""Tests for physical plans, with automatic broadcast joins disabled to simulate large tables."""

import re

import pytest

from basinscope.operators import price_joins
from basinscope.plans.registry import discover_queries
from tests.helpers import get_physical_plan

QUERIES = discover_queries()
EXTRA_READ_COLUMNS = {
    "outage_recovery": ",unit:string",
    "cumulative_output": ",unit:string",
    "projected_outlier_years": ",loaded_at:timestamp_ntz",
}


@pytest.fixture
def plan_of(spark, sample_tables, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    return lambda name: get_physical_plan(
        QUERIES[name](spark, str(sample_tables / "sf0.001"))
    )


@pytest.mark.parametrize(
    "name",
    [
        "yearly_scorecard",
        "trend_dataset",
        "baseline_comparison",
        "outliers_loose",
        "lag_study",
        "lag_profile",
        "lag_corr_matrix",
        "best_price_lag",
        "benchmark_comparison",
        "rolling_price_correlation",
        "basin_pair_correlation",
        "closest_basin_partner",
        "combined_basin_share",
        "dominant_basin",
        "growth_contribution",
        "shared_shock_years",
        "coverage_audit",
        "approx_coverage_counts",
        "price_response_model",
        "decline_curve_fit",
        "outage_recovery",
        "seasonal_profile",
        "cumulative_output",
        "like_for_like_growth",
        "hierarchy_shares",
        "projected_outlier_years",
        "price_versus_maturity",
    ],
)
def test_observations_are_scanned_once_and_stay_distributed(plan_of, name):
    plan = plan_of(name)
    expected_fields = (
        f"series_id:string,period:date,value:double{EXTRA_READ_COLUMNS.get(name, '')}"
    )
    assert re.findall(r"ReadSchema: (.*period.*)", plan) == [
        f"struct<{expected_fields}>"
    ]
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|SinglePartition|BatchEvalPython", plan
    )


def test_series_scorecard_reuses_materialized_volumes(plan_of):
    assert not re.search(
        "period|CartesianProduct|BroadcastNestedLoopJoin|SinglePartition",
        plan_of("series_scorecard"),
    )


@pytest.mark.parametrize(
    "name",
    ["swing_statistics", "monthly_outliers", "volatile_episodes", "outlier_peeling"],
)
def test_per_series_queries_use_two_shuffles(plan_of, name):
    assert len(re.findall(r"^\(\d+\) Exchange", plan_of(name), re.MULTILINE)) == 2


@pytest.mark.parametrize("name", ["envelope_unnest", "fetch_diff", "series_scan"])
def test_json_envelope_is_parsed_once(plan_of, name):
    assert (
        len(
            re.findall(
                r"from_json\(StructField\(wrapped,ArrayType\(StructType", plan_of(name)
            )
        )
        == 1
    )


def test_older_responses_are_filtered_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 2, Partial", plan_of("fetch_diff"))


def test_series_scan_shuffles_only_by_response_id(plan_of):
    assert set(re.findall(r"hashpartitioning\((\w+)#", plan_of("series_scan"))) == {
        "response_id"
    }


def test_seasonal_profile_uses_no_python_udfs(plan_of):
    assert not re.search("Python|Arrow|Pandas", plan_of("seasonal_profile"))


def test_start_year_filter_is_pushed_down(plan_of):
    assert "GreaterThanOrEqual(period,2020-01-01)" in plan_of("filter_start_year")


@pytest.mark.parametrize("name", ["best_price_lag", "benchmark_comparison"])
def test_histories_are_shuffled_only_when_prices_exceed_broadcast_limit(
    plan_of, monkeypatch, name
):
    def get_input_columns(exchange):
        return set(
            re.findall(
                r"\w+(?=#)",
                " ".join(re.findall(rf"\) {exchange}\nInput (.*)", plan_of(name))),
            )
        )

    assert "price" in get_input_columns(
        "BroadcastExchange"
    ) and "history" not in get_input_columns("Exchange")
    monkeypatch.setattr(price_joins, "MAX_BROADCAST_PRICES", 0)
    assert "price" not in get_input_columns(
        "BroadcastExchange"
    ) and "history" in get_input_columns("Exchange")
