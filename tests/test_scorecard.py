"""Tests for panels and scorecards, using datasets small enough to verify by hand."""

import random
from xml.etree import ElementTree

import pytest

from basinscope.functions.columns import round_floats
from basinscope.operators import panel, scorecard, trend
from basinscope.plans import scorecards, steps
from basinscope.sources.tables import InputTables
from tests.helpers import (
    NAN,
    listed,
    make_market,
    month,
    monthly,
    rows_of,
    table,
    write_tables,
    yearly,
)

RAGGED_OBSERVATIONS = [
    *yearly("A", 2020, [10, 20, 25]),
    *yearly("B", 2019, [8, 16, 32, 64]),
    *yearly("T", 2018, [100, 110, 99, 99, 198]),
]


def inputs(spark, observations):
    return table(spark, "observations", observations), table(
        spark, "markets", [make_market()]
    )


def build_scorecard(spark, observations, **options):
    return scorecard.scorecard(
        panel.build_yearly_panel(*inputs(spark, observations)), **options
    )


def test_scorecard_handles_series_with_different_start_years(spark):
    columns = "year a_pct combined_pct a_growth total_growth a_flag total_flag a_z b_z total_z".split()
    assert rows_of(build_scorecard(spark, RAGGED_OBSERVATIONS), *columns) == [
        (2018, None, None, None, None, False, False, None, None, None),
        (2019, None, None, None, 10, False, False, None, None, -0.43),
        (2020, 10.1, 26.26, None, -10, False, False, None, None, -0.43),
        (2021, 20.2, 52.53, 100, 0, True, False, 0.71, None, -0.64),
        (2022, 12.63, 44.95, 25, 100, False, True, -0.71, None, 1.49),
    ]


def test_outlier_study_uses_overlap_period_as_baseline(spark):
    study_df = scorecard.build_outlier_study(
        panel.build_overlap_panel(*inputs(spark, RAGGED_OBSERVATIONS))
    )
    assert rows_of(study_df, "year", "total_z") == [
        (2019, None),
        (2020, -0.48),
        (2021, -0.67),
        (2022, 1.15),
    ]


def test_duplicate_month_aggregation_by_panel_type(spark):
    input_dfs = inputs(
        spark, monthly("A", "2020-01", [1, 8, NAN]) + monthly("A", "2020-01", [3])
    )
    january, february, march = (month("2020-01", offset) for offset in range(3))
    assert rows_of(
        panel.build_monthly_panel(*input_dfs), "period", "a_vol", "b_vol"
    ) == [(january, 2, None), (february, 8, None)]
    assert rows_of(panel.build_monthly_sum_panel(*input_dfs), "period", "a_sum") == [
        (january, 4),
        (february, 8),
        (march, 0),
    ]
    assert rows_of(panel.build_yearly_panel(*input_dfs), "a_vol") == [(5,)]
    assert rows_of(panel.build_pooled_yearly_panel(*input_dfs), "a_vol") == [(4,)]


@pytest.mark.parametrize(
    ("observations", "growth", "flags"),
    [
        pytest.param(
            yearly("A", 2020, [10, None, 30]) + yearly("T", 2020, [1] * 3),
            [None] * 3,
            0,
            id="gap",
        ),
        pytest.param(
            yearly("A", 2020, [10, None, 30]),
            [None, 200],
            0,
            id="year that no series has",
        ),
        pytest.param(yearly("A", 2020, [0, 5]), [None, None], 0, id="zero base"),
        pytest.param(
            yearly("A", 2020, [16, 20, 35]),
            [None, 25, 75],
            0,
            id="right at the threshold",
        ),
        pytest.param(
            yearly("A", 2020, [16, 20, 36]), [None, 25, 80], 1, id="above the threshold"
        ),
        pytest.param(
            monthly("A", "2020-10", [0.1] * 46) * 3,
            [None, 0, 0, 0, 0],
            0,
            id="flat with partial years",
        ),
    ],
)
def test_growth_and_flags(spark, observations, growth, flags):
    rows = rows_of(build_scorecard(spark, observations), "year", "a_growth", "a_flag")
    assert ([row[1] for row in rows], sum(row[2] for row in rows)) == (growth, flags)


def test_detects_strict_outlier_with_minimum_history(spark):
    observations = yearly("A", 2020, [10] * 6 + [20]) + yearly("T", 2020, [50] * 7)
    study_df = scorecard.build_outlier_study(
        panel.build_overlap_panel(*inputs(spark, observations))
    )
    assert rows_of(scorecard.strict_years(study_df), "year", "a_z") == [(2026, 2.04)]
    assert rows_of(scorecard.strict_years(study_df, cutoff=2.04)) == []


def test_scorecard_computes_only_requested_metrics(spark):
    zscore_df = build_scorecard(spark, RAGGED_OBSERVATIONS, metrics=["zscore"])
    assert zscore_df.columns == [
        "market_id",
        "year",
        "a_vol",
        "b_vol",
        "total_vol",
        "a_z",
        "b_z",
        "total_z",
    ]
    assert rows_of(zscore_df) == rows_of(
        build_scorecard(spark, RAGGED_OBSERVATIONS), *zscore_df.columns
    )
    with pytest.raises(ValueError, match="median"):
        build_scorecard(spark, RAGGED_OBSERVATIONS, metrics=["median"])


def test_yearly_panel_is_independent_of_row_order_partitioning_and_other_markets(
    spark, awkward_dir
):
    tables = InputTables(spark, awkward_dir)
    shuffled_rows = tables.observations.toArrow().to_pylist()
    random.Random(5).shuffle(shuffled_rows)
    repartitioned_df = table(spark, "observations", shuffled_rows).repartition(5)
    single_market_df = panel.build_yearly_panel(
        repartitioned_df, tables.markets.filter("market_id = 1")
    )
    assert rows_of(single_market_df) == rows_of(
        panel.build_yearly_panel(tables.observations, tables.markets).filter(
            "market_id = 1"
        )
    )


def test_trend_chart_plots_all_points_and_breaks_lines_at_gaps(spark):
    observations, markets = inputs(
        spark, yearly("A", 2021, [0, None, 5]) + yearly("T", 2021, [10, 5, 10])
    )
    labels = trend.get_curve_labels(
        markets,
        table(spark, "series_catalog", [listed("T", series_alias="All <oil> & 5%s")]),
    )
    [(svg,)] = rows_of(
        trend.render_trend_charts(
            panel.build_monthly_panel(observations, markets), labels
        ),
        "svg",
    )
    chart = ElementTree.fromstring(svg)
    curves = chart.findall("{*}g[@class='curve']")
    assert [
        (curve.findtext("{*}text"), curve.find("{*}path").get("d")) for curve in curves
    ] == [
        ("A", "M70,500h0M970,275h0"),
        ("B", ""),
        ("All <oil> & 5%s", "M70,50h0L520,275L970,50"),
    ]
    assert {"2021-01", "2023-01", "0.000", "10.00"} <= set(chart.itertext())


def test_yoy_growth_is_null_after_year_present_only_in_other_series(spark, tmp_path):
    rows = yearly("A", 2020, [10, None, 15, None, 30]) + yearly(
        "T", 2020, [100, 100, 100, None, 100]
    )
    growth_df = steps.yoy_growth(
        spark,
        write_tables(tmp_path, {"observations": rows, "markets": [make_market()]}),
    )
    assert rows_of(growth_df, "year", "a_growth") == [
        (2020, None),
        (2021, None),
        (2022, None),
        (2024, 100),
    ]


@pytest.mark.parametrize(
    "step", [steps.yoy_growth, steps.mean_threshold_flag, steps.abs_growth_zscore]
)
def test_step_output_matches_published_scorecard(spark, folders, step):
    rounded_df = round_floats(step(spark, folders["sample"]), 2)
    assert rows_of(rounded_df) == rows_of(
        scorecards.yearly_scorecard(spark, folders["sample"]), *rounded_df.columns
    )
