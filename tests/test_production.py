"""Tests for outages, seasonality, cumulative output and reporting errors, on series small enough to verify by hand."""

from datetime import datetime

from basinscope.operators import distortions, production
from tests.helpers import assert_rows, listed, month, monthly, rows_of, table, yearly


def inputs(spark, rows, **catalog_fields):
    return table(spark, "observations", rows), table(
        spark, "series_catalog", [listed("A", **catalog_fields)]
    )


def test_outage_ends_at_recovery_threshold(spark):
    values = [10, 5, None, 8.9, 9, None, 2, 0, 0, -1, 4, 1]
    result_df = production.detect_outages(
        *inputs(
            spark, monthly("A", "2020-01", values) + monthly("P", "2020-01", values)
        )
    )
    assert_rows(
        result_df.drop("series_id"),
        [
            (month("2020-02"), 10, 50, 3),
            (month("2020-08"), 2, 100, 3),
            (month("2020-12"), 4, 75, None),
        ],
    )


def test_seasonal_profile_is_robust_to_single_outage(spark):
    values = [11, *[10] * 10, 9] * 8
    values[41] = 0
    result_df = production.compute_seasonal_profiles(
        *inputs(spark, monthly("A", "2010-01", values))
    )
    assert_rows(
        result_df.drop("series_id"),
        [
            (month_number, 7, {1: 10, 12: -10}.get(month_number, 0))
            for month_number in range(1, 13)
        ],
    )


def test_cumulative_output_counts_only_days_in_reported_months(spark):
    rows = monthly("A", "2023-12", [1, None, 2]) + monthly("A", "2024-02", [4])
    result_df = production.cumulative_output(*inputs(spark, rows))
    assert_rows(
        result_df, [("A", 2023, None, 31, 31, 31), ("A", 2024, None, 29, 87, 118)]
    )


def test_mixed_units_do_not_inflate_output_or_cause_false_outages(spark):
    rows = monthly("A", "2021-01", [2, 2, None, 2]) + monthly(
        "A", "2021-02", [2000, 2000], unit="thousand bbl/day"
    )
    input_dfs = inputs(spark, rows, unit="Million bbl/day")
    assert_rows(
        production.cumulative_output(*input_dfs),
        [("A", 2021, "million bbl", 120, 240, 240)],
    )
    assert rows_of(production.detect_outages(*input_dfs)) == []


def test_unit_corrections_identify_false_positive_and_false_negative_flags(spark):
    rows = [
        *yearly("A", 2010, [1, 1, 2, None, 2], unit="million bbl/day"),
        *yearly("A", 2013, [2000], unit="Thousand bbl/day "),
        *yearly("A", 2015, [2], unit="thousand tonnes"),
    ]
    result_df = distortions.compute_unit_corrections(
        *inputs(spark, rows, unit="million bbl/day")
    )
    assert rows_of(
        result_df.filter("year > 2011"), "year", "corrected_vol", "effect"
    ) == [
        (2012, 2, "hidden"),
        (2013, 2, "faked"),
        (2014, 2, "none"),
        (2015, 2, "none"),
    ]


def test_partial_year_is_compared_with_same_months_of_prior_year(spark):
    rows = (
        monthly("A", "2020-01", [2, 6])
        + monthly("A", "2021-01", [2, 6])
        + yearly("A", 2022, [3])
    )
    result_df = distortions.like_for_like_growth(
        table(spark, "observations", rows + monthly("A", "2024-07", [6]))
    )
    assert_rows(result_df, [("A", 2022, -25, 1, 50), ("A", 2024, 100, 0, None)])


def test_outlier_years_are_classified_by_dependence_on_forecasts(spark):
    # A single swing has a z-score of 5 / sqrt(6) with five flat years, but only 2 / sqrt(3) with two. Rows are loaded in 2025-01 by default.
    rows = yearly("DONE", 2019, [1] * 6 + [2]) + yearly("AHEAD", 2020, [1] * 6 + [2])
    rows += yearly("CALM", 2022, [1] + [2] * 6) + yearly("BOTH", 2019, [1] * 6 + [2])
    rows += yearly("BOTH", 2024, [1, 2], loaded_at=datetime(2023, 12, 31, 23, 59))
    high_z, low_z = 5 / 6**0.5, 2 / 3**0.5
    assert_rows(
        distortions.find_projected_outliers(table(spark, "observations", rows)),
        [
            ("AHEAD", 2026, 100, high_z, None, 1, "projected"),
            ("BOTH", 2025, 100, high_z, high_z, 2, "projected"),
            ("CALM", 2023, 100, high_z, low_z, 0, "forecast_baseline"),
            ("DONE", 2025, 100, high_z, high_z, 0, "confirmed"),
        ],
    )
