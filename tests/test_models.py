"""Tests for queries without reference SQL, using brute-force implementations or holdout accuracy."""

import math
import re
import statistics
from collections import defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from basinscope.models import bands, forecast, similarity, swing_warning
from basinscope.operators.audits import estimate_coverage
from basinscope.plans import audits, models, swings
from basinscope.plans.shared_sql import build_query
from basinscope.sources.tables import InputTables
from tests.helpers import (
    assert_rows,
    query_by_series,
    connect_duckdb,
    listed,
    make_market,
    monthly,
    get_physical_plan,
    rows_of,
    table,
    get_values_by_month,
    write_tables,
)

LAGS = (1, 3, 6, 12)
CATALOG_SEMI_JOIN = "SEMI JOIN series_catalog USING (series_id)"


def get_series_with_prices(data_dir):
    values = get_values_by_month(data_dir)
    id_pairs = connect_duckdb(data_dir).sql(
        "SELECT series_id, price_series FROM series_catalog JOIN markets USING (market_id)"
    )
    return [
        (series_id, values.get(series_id, {}), values.get(price_series_id, {}))
        for series_id, price_series_id in id_pairs.fetchall()
    ]


def fit_least_squares(predictors, target):
    coefficients = np.linalg.lstsq(predictors, target)[0]
    return coefficients, float(np.square(target - predictors @ coefficients).sum())


def test_growth_regimes(spark, data_dir):
    def compute_sse(segment):
        return statistics.pvariance(rate for _, rate in segment) * len(segment)

    def split_regimes(rates):
        splits = [
            (compute_sse(rates[:index]) + compute_sse(rates[index:]), index)
            for index in range(3, len(rates) - 2)
        ]
        if splits and min(splits)[0] < 0.7 * compute_sse(rates):
            return split_regimes(rates[: min(splits)[1]]) + split_regimes(
                rates[min(splits)[1] :]
            )
        return [
            (
                rates[0][0],
                rates[-1][0],
                len(rates),
                statistics.fmean(rate for _, rate in rates),
            )
        ]

    growth = query_by_series(
        data_dir, "SELECT series_id, year, growth FROM grown WHERE growth IS NOT NULL"
    )
    expected = [
        (series_id, *regime)
        for series_id, rates in growth.items()
        for regime in split_regimes(list(rates.items()))
    ]
    assert_rows(swings.growth_regimes(spark, data_dir), expected)


def test_price_response_model(spark, data_dir):
    expected = []
    for series_id, volumes, prices in get_series_with_prices(data_dir):
        valid_months = [
            month
            for month in volumes
            if all(month - lag in prices for lag in (0, *LAGS))
        ]
        predictors = np.array(
            [
                [1, month - 1990 * 12, *(prices[month - lag] for lag in (0, *LAGS))]
                for month in valid_months
            ]
        )
        target = np.array([volumes[month] for month in valid_months])
        if (
            len(valid_months) >= 36
            and np.linalg.matrix_rank(predictors) == 7
            and len(set(target)) > 1
        ):
            coefficients, sse = fit_least_squares(predictors, target)
            expected.append(
                (
                    series_id,
                    len(valid_months),
                    *coefficients,
                    1 - sse / (target.var() * len(valid_months)),
                )
            )
    assert expected
    assert_rows(models.price_response_model(spark, data_dir), expected, tolerance=1e-8)


def test_price_lead_test(spark, data_dir):
    expected = []
    for series_id, *levels in get_series_with_prices(data_dir):
        volume_diffs, price_diffs = (
            {
                month: series[month] - series[month - 1]
                for month in series
                if month - 1 in series
            }
            for series in levels
        )
        valid_months = [
            month
            for month in volume_diffs
            if all(
                month - lag in series
                for series in (volume_diffs, price_diffs)
                for lag in LAGS
            )
        ]
        predictors = np.array(
            [
                [
                    1,
                    *(
                        series[month - lag]
                        for series in (volume_diffs, price_diffs)
                        for lag in LAGS
                    ),
                ]
                for month in valid_months
            ]
        )
        if len(valid_months) >= 60 and np.linalg.matrix_rank(predictors) == 9:
            target = np.array([volume_diffs[month] for month in valid_months])
            restricted_sse = fit_least_squares(predictors[:, :5], target)[1]
            full_sse = fit_least_squares(predictors, target)[1]
            expected.append(
                (
                    series_id,
                    len(valid_months),
                    ((restricted_sse - full_sse) / 4)
                    / (full_sse / (len(valid_months) - 9)),
                )
            )
    assert expected
    assert_rows(models.price_lead_test(spark, data_dir), expected, tolerance=1e-8)


def assert_match_precision_and_recall(matches, vectors, markets):
    """Assert that every match is valid and that recall is at least 90% among series with a true match."""
    corr = pd.DataFrame(vectors).corr()
    corr = corr.where(
        np.not_equal.outer(*[[markets[series_id] for series_id in vectors]] * 2), 0
    )
    assert all(
        score >= 0.95 and score == pytest.approx(corr[series_id][match_id])
        for series_id, match_id, score in matches
    )
    assert (
        len({row[0] for row in matches})
        == len(matches)
        >= math.floor(0.9 * (corr.max() >= 0.95).sum())
        > 0
    )


def test_similar_series(spark, data_dir):
    months = range(2020 * 12, 2024 * 12)
    markets = dict(
        connect_duckdb(data_dir)
        .sql("SELECT series_id, market_id FROM series_catalog")
        .fetchall()
    )
    changes_by_series = get_values_by_month(
        data_dir, f"monthly_changes {CATALOG_SEMI_JOIN}"
    )
    vectors = {
        series_id: [changes.get(month) for month in months]
        for series_id, changes in changes_by_series.items()
    }
    candidates = {
        series_id: vector
        for series_id, vector in vectors.items()
        if None not in vector and len(set(vector)) > 1
    }
    assert_match_precision_and_recall(
        rows_of(models.approx_similar_series(spark, data_dir)), candidates, markets
    )


def test_similarity_search_handles_many_duplicate_vectors(spark):
    rng = np.random.default_rng(11)
    cross_market_vector, local_vector = rng.normal(size=(2, 48))
    vectors = (
        {f"spread{n}": cross_market_vector for n in range(150)}
        | {f"local{n}": local_vector for n in range(150)}
        | {"abroad": local_vector}
    )
    for n, base_vector in enumerate(rng.normal(size=(80, 48))):
        vectors |= {
            f"{side}{n}": base_vector + rng.normal(0, 0.21, 48)
            for side in ("left", "right")
        }
    markets = {
        series_id: -1 if series_id.startswith("local") else index
        for index, series_id in enumerate(vectors)
    }
    arrow_table = pa.table(
        {
            "series_id": [*vectors],
            "market_id": [*markets.values()],
            "changes": [*vectors.values()],
        }
    )
    matches = rows_of(
        similarity.find_similar_series(
            spark.createDataFrame(arrow_table), len(vectors), block_size=10
        )
    )
    assert_match_precision_and_recall(matches, vectors, markets)
    assert [
        match_id for series_id, match_id, _ in matches if series_id.startswith("local")
    ] == ["abroad"] * 150


def test_vector_shuffle_count_is_independent_of_catalog_size(as_if_large, monkeypatch):
    rng = np.random.default_rng(13)
    materialized_dfs = {}
    original_materialize = similarity.materialize
    monkeypatch.setattr(
        similarity,
        "materialize",
        lambda df, name: materialized_dfs.setdefault(
            name, original_materialize(df, name)
        ),
    )
    arrow_table = pa.table(
        {
            "series_id": [*"ABC"],
            "market_id": [1, 2, 3],
            "changes": [*rng.normal(size=(3, 48))],
        }
    )
    for series_count in (30_000, 2_000_000):
        materialized_dfs.clear()
        plan = get_physical_plan(
            similarity.find_similar_series(
                as_if_large.createDataFrame(arrow_table), series_count
            )
        )
        assert (
            rows_of(materialized_dfs["signatures"].select(F.size("buckets")))
            == [(9,)] * 3
        )
        assert len(re.findall(r"\) Exchange\nInput .*changes#", plan)) == 1


def test_similarity_search_handles_split_buckets(spark):
    rng = np.random.default_rng(14)
    seasonal_vector, local_vector = rng.normal(size=(2, 48))
    vectors = {f"local{n}": local_vector for n in range(1100)} | {
        "abroad": local_vector
    }
    for n, base_vector in enumerate(seasonal_vector + rng.normal(0, 0.35, (2000, 48))):
        vectors |= {
            f"{side}{n}": base_vector + rng.normal(0, 0.21, 48)
            for side in ("left", "right")
        }
    markets = {
        series_id: -1 if series_id.startswith("local") else index
        for index, series_id in enumerate(vectors)
    }
    arrow_table = pa.table(
        {
            "series_id": [*vectors],
            "market_id": [*markets.values()],
            "changes": [*vectors.values()],
        }
    )
    matches = rows_of(
        similarity.find_similar_series(spark.createDataFrame(arrow_table), len(vectors))
    )
    assert_match_precision_and_recall(matches, vectors, markets)
    assert [
        match_id for series_id, match_id, _ in matches if series_id.startswith("local")
    ] == ["abroad"] * 1100


def test_swing_quantiles(spark, data_dir):
    magnitudes_by_year = defaultdict(list)
    for changes in get_values_by_month(data_dir, "monthly_changes").values():
        for month, change in changes.items():
            magnitudes_by_year[month // 12].append(abs(change))
    result_rows = rows_of(audits.approx_swing_quantiles(spark, data_dir))
    assert [row[:2] for row in result_rows] == sorted(
        (year, len(magnitudes)) for year, magnitudes in magnitudes_by_year.items()
    )
    for year, count, *estimates in result_rows:
        sorted_magnitudes = sorted(magnitudes_by_year[year])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(1, math.floor((quantile - 0.005) * count))
            max_rank = min(count, math.ceil((quantile + 0.005) * count + 1))
            assert (
                sorted_magnitudes[min_rank - 1] - 1e-9
                <= estimate
                <= sorted_magnitudes[max_rank - 1] + 1e-9
            )


def test_coverage_counts(spark, data_dir):
    exact_counts = connect_duckdb(data_dir).sql(
        """
        SELECT coalesce(year::VARCHAR, 'all'), count(*), count(DISTINCT series_id), count(DISTINCT (series_id, period))
        FROM (SELECT *, year(period) AS year FROM observations WHERE isfinite(value)) GROUP BY ROLLUP (year)"""
    )
    approx_counts = rows_of(audits.approx_coverage_counts(spark, data_dir))
    assert approx_counts == [
        (
            span,
            row_count,
            pytest.approx(series_count, rel=0.05, abs=2),
            pytest.approx(series_month_count, rel=0.05, abs=2),
        )
        for span, row_count, series_count, series_month_count in sorted(
            exact_counts.fetchall()
        )
    ]
    observations_df = InputTables(spark, data_dir).observations
    counts_with_duplicates = rows_of(
        estimate_coverage(observations_df.union(observations_df).repartition(7))
    )
    assert [row[2:] for row in counts_with_duplicates] == [
        row[2:] for row in approx_counts
    ]


def test_lifecycle_clusters(spark, data_dir):
    normalized_curves = {}
    for series_id, volumes in query_by_series(
        data_dir, f"SELECT series_id, year, vol FROM yearly {CATALOG_SEMI_JOIN}"
    ).items():
        early_volumes = [volumes.get(min(volumes) + age) for age in range(12)]
        if None not in early_volumes and max(early_volumes) > 0:
            normalized_curves[series_id, min(volumes)] = np.divide(
                early_volumes, max(early_volumes)
            )
    result_rows = rows_of(models.lifecycle_clusters(spark, data_dir))
    assert [row[:2] for row in result_rows] == list(normalized_curves)
    points = pd.DataFrame(normalized_curves.values())
    labels = [row[2] for row in result_rows]
    distances = np.linalg.norm(
        points - points.groupby(np.array(labels)).transform("mean"), axis=1
    )
    assert [row[3] for row in result_rows] == pytest.approx(distances, abs=1e-9)
    assert set(labels) <= set(range(6))
    if len(normalized_curves) >= 100:
        assert len(set(labels)) == 6
        assert (
            np.square(distances).sum()
            <= 0.35 * np.square(points - points.mean()).to_numpy().sum()
        )


def test_forecast_outperforms_naive_baseline(spark, data_dir):
    def symmetric_error(predicted, actual):
        return abs(predicted - actual) / (abs(predicted) + abs(actual) or 1)

    start = 2024 * 12
    values = get_values_by_month(data_dir, f"monthly {CATALOG_SEMI_JOIN}")
    eligible_series = {
        series_id: volumes
        for series_id, volumes in values.items()
        if sum(start - 36 <= month < start for month in volumes) >= 24
    }
    forecast_df = models.production_forecast(spark, data_dir)
    periods = {
        month: date(month // 12, month % 12 + 1, 1)
        for month in range(start, start + 18)
    }
    actuals = [
        (series_id, period, volumes.get(month))
        for series_id, volumes in eligible_series.items()
        for month, period in periods.items()
    ]
    assert_rows(forecast_df.drop("forecast"), actuals)
    result_rows = rows_of(forecast_df, "series_id", "forecast", "actual")
    assert all(0 <= predicted < math.inf for _, predicted, _ in result_rows)
    if len(eligible_series) >= 100:
        last_values = {
            series_id: volumes[max(month for month in volumes if month < start)]
            for series_id, volumes in eligible_series.items()
        }
        labeled_rows = [row for row in result_rows if row[2] is not None]
        assert sum(symmetric_error(*row[1:]) for row in labeled_rows) < 0.93 * sum(
            symmetric_error(last_values[row[0]], row[2]) for row in labeled_rows
        )


def test_forecast_includes_series_without_recent_observations(spark):
    observations_df = table(
        spark, "observations", monthly("A", "2021-01", [4] * 24 + [None] * 26 + [7])
    )
    forecast_df = forecast.forecast_production(
        observations_df, table(spark, "series_catalog", [listed("A")]), 2024
    )
    assert rows_of(forecast_df, "forecast", "actual") == [(4.0, None)] * 17 + [
        (4.0, 7.0)
    ]


def test_forecast_trains_on_decades_old_history(spark):
    def get_first_forecast(rows):
        catalog_df = table(spark, "series_catalog", [listed("A"), listed("OLD")])
        return rows_of(
            forecast.forecast_production(
                table(spark, "observations", rows), catalog_df, 2024
            )
        )[0][2]

    rising_values = [1.01**step for step in range(72)]
    recent_rows = monthly("A", "2021-01", rising_values[:36])
    assert (
        abs(
            get_first_forecast(recent_rows + monthly("OLD", "1990-01", rising_values))
            - get_first_forecast(recent_rows)
        )
        > 1e-6
    )


def test_price_versus_maturity_matches_row_level_regression(spark, data_dir):
    def symmetric_yoy_change(values, month):
        current = values.get(month, 0)
        previous = values.get(month - 12, 0)
        return (
            2 * (current - previous) / (current + previous)
            if min(current, previous) > 0
            else math.nan
        )

    values = get_values_by_month(data_dir)
    samples_by_kind = defaultdict(list)
    expected = []
    catalog_sql = "SELECT series_id, kind, price_series FROM series_catalog JOIN markets USING (market_id)"
    for series_id, kind, price_series_id in (
        connect_duckdb(data_dir).sql(catalog_sql).fetchall()
    ):
        volumes, prices = values.get(series_id, {}), values.get(price_series_id, {})
        first_year = min(
            (month // 12 for month in volumes if volumes[month] > 0), default=0
        )
        for month in volumes:
            lagged_changes = [
                symmetric_yoy_change(prices, month - lag) for lag in (0, *LAGS)
            ]
            samples_by_kind[kind].append(
                [
                    symmetric_yoy_change(volumes, month),
                    month // 12 - first_year,
                    *lagged_changes,
                ]
            )
    for kind, rows in samples_by_kind.items():
        y, ages, *price_features = pd.DataFrame(rows).dropna().to_numpy().T
        if len(y):
            age_dummies = [ages == age for age in np.unique(ages)]
            design_matrices = (
                np.array(columns, float).T
                for columns in (
                    [y**0, *price_features],
                    age_dummies,
                    age_dummies + price_features,
                )
            )
            expected.append(
                (
                    kind,
                    len(y),
                    *(
                        1 - (y - x @ np.linalg.lstsq(x, y)[0]).var() / y.var()
                        for x in design_matrices
                    ),
                )
            )
    assert_rows(models.price_versus_maturity(spark, data_dir), expected)


def test_r_squared_is_null_for_constant_changes(spark, tmp_path):
    rows = monthly("A", "2020-01", [3] * 30) + monthly("P", "2019-01", range(50, 92))
    input_dir = write_tables(
        tmp_path,
        {
            "observations": rows,
            "markets": [make_market()],
            "series_catalog": [listed("A")],
        },
    )
    assert rows_of(models.price_versus_maturity(spark, input_dir)) == [
        ("basin", 18, None, None, None)
    ]


def test_outlook_bands_returns_finite_intervals_with_actuals(spark, data_dir):
    sql = f"""
        SELECT series_id, release_date, period, date_diff('month', release_date, period) AS horizon, value,
            arg_max_null(value, release_date) FILTER (horizon < 0) OVER (PARTITION BY series_id, period)
        FROM figures {CATALOG_SEMI_JOIN} QUALIFY horizon > 0 AND value IS NOT NULL"""
    bands_df = models.outlook_bands(spark, data_dir)
    assert_rows(
        bands_df.drop("low", "high"),
        connect_duckdb(data_dir).sql(build_query(sql)).fetchall(),
    )
    assert all(
        -math.inf < low <= high < math.inf
        for low, high in rows_of(bands_df, "low", "high")
    )


def test_outlook_bands_has_80_percent_coverage_and_ignores_later_releases(
    spark, sample_tables
):
    tables = InputTables(spark, str(sample_tables / "sf0.1"))
    bands_df = bands.outlook_bands(tables.release_values, tables.series_catalog)
    evaluation_df = bands_df.where("actual <> 0 AND release_date >= '2025-07-01'")
    predicted, low, high, actual = np.array(
        rows_of(evaluation_df, "figure", "low", "high", "actual")
    ).T

    def compute_interval_score(low, high):
        return np.mean(
            (high - low + 10 * np.abs(actual - actual.clip(low, high)))
            / (np.abs(predicted) + np.abs(actual))
        )

    assert 0.76 < np.mean((low <= actual) & (actual <= high)) < 0.84
    assert compute_interval_score(low, high) < 0.4 * compute_interval_score(
        predicted, predicted
    )
    before_cutoff = "release_date < '2025-06-01'"
    assert_rows(
        bands.outlook_bands(
            tables.release_values.where(before_cutoff), tables.series_catalog
        ).drop("actual"),
        rows_of(bands_df.where(before_cutoff).drop("actual")),
    )


def test_swing_warnings_rank_flagged_years_higher(spark, data_dir):
    expected = []
    sql = f"SELECT series_id, year, abs(growth) FROM grown {CATALOG_SEMI_JOIN} WHERE growth IS NOT NULL"
    for series_id, magnitudes in query_by_series(data_dir, sql).items():
        for year, magnitude in magnitudes.items():
            prior_magnitudes = [
                magnitudes[other_year] for other_year in magnitudes if other_year < year
            ]
            if year >= 2016 and len(prior_magnitudes) >= 3:
                expected.append(
                    (
                        series_id,
                        year,
                        magnitude > 1.5 * statistics.fmean(prior_magnitudes),
                    )
                )
    result_rows = rows_of(models.outlier_year_classifier(spark, data_dir))
    assert [row[:3] for row in result_rows] == expected
    assert all(0 <= row[3] <= 1 for row in result_rows)
    positive_scores, negative_scores = (
        [row[3] for row in result_rows if row[2] == label] for label in (True, False)
    )
    if min(len(positive_scores), len(negative_scores)) >= 200:
        assert (
            np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1
        ) / 2 >= 0.68


def test_predictions_do_not_leak_future_data(spark, folders):
    tables = InputTables(spark, folders["sample"])

    def perturb_from_year(year):
        return tables.observations.withColumn(
            "value",
            F.expr(
                f"if(year(period) < {year}, value, value * (1 + pmod(hash(series_id, period), 5)))"
            ),
        )

    baseline_df, perturbed_df = (
        forecast.forecast_production(df, tables.series_catalog, 2024).drop("actual")
        for df in (tables.observations, perturb_from_year(2024))
    )
    assert_rows(perturbed_df, rows_of(baseline_df))
    baseline_df, perturbed_df = (
        swing_warning.predict_swing_warnings(df, tables.series_catalog, 2016)
        .where("year <= 2018")
        .drop("flagged")
        for df in (tables.observations, perturb_from_year(2018))
    )
    assert_rows(perturbed_df, rows_of(baseline_df))
