"""Queries that fit statistical and machine learning models to the stored history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from basinscope.models import (
    bands,
    forecast,
    lifecycle,
    maturity,
    regression,
    similarity,
    swing_warning,
)
from basinscope.operators.price_joins import join_market_price
from basinscope.operators.series import compute_yearly_volumes
from basinscope.sources.tables import InputTables

COMPARISON_SPAN = (date(2020, 1, 1), date(2023, 12, 1))
FIRST_FORECAST_YEAR = 2024
FIRST_WARNING_YEAR = 2016


def _load_priced_series(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = InputTables(spark, data_dir)
    return join_market_price(tables.observations, tables.series_catalog, tables.markets)


def price_response_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how each series' production responds to current and lagged prices, controlling for trend."""
    return regression.price_responses(_load_priced_series(spark, data_dir))


def price_lead_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether past price changes help predict each series beyond its own lags (Granger causality)."""
    return regression.granger_causality_tests(_load_priced_series(spark, data_dir))


def price_versus_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare age against current and lagged prices as predictors of growth, pooled across all markets."""
    tables = InputTables(spark, data_dir)
    return maturity.price_versus_maturity(
        _load_priced_series(spark, data_dir), tables.series_catalog
    )


def decline_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the decline rate of each mature basin or field since its peak year."""
    tables = InputTables(spark, data_dir)
    return regression.fit_decline_curves(tables.observations, tables.series_catalog)


def approx_similar_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each series to one in another market with near-identical changes from 2020 to 2023."""
    tables = InputTables(spark, data_dir)
    vectors = similarity.change_vectors(
        tables.observations, tables.series_catalog, *COMPARISON_SPAN
    )
    return similarity.find_similar_series(
        vectors, expected_series=tables.series_catalog.count()
    )


def lifecycle_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group series into six clusters by the production profile of their first twelve years."""
    tables = InputTables(spark, data_dir)
    return lifecycle.cluster_lifecycles(
        compute_yearly_volumes(tables.observations), tables.series_catalog
    )


def production_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an 18-month forecast for every series from its pre-2024 history, alongside the actuals."""
    tables = InputTables(spark, data_dir)
    return forecast.forecast_production(
        tables.observations, tables.series_catalog, FIRST_FORECAST_YEAR
    )


def outlook_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate an 80% prediction interval for every published production forecast from past forecast errors."""
    tables = InputTables(spark, data_dir)
    return bands.outlook_bands(tables.release_values, tables.series_catalog)


def outlier_year_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of an outlier swing for each series and year from 2016 on, using only prior data."""
    tables = InputTables(spark, data_dir)
    return swing_warning.predict_swing_warnings(
        tables.observations, tables.series_catalog, FIRST_WARNING_YEAR
    )
