"""Queries on production-price correlation and co-movement between series."""

from pyspark.sql import DataFrame, SparkSession

from basinscope.functions.columns import map_floats
from basinscope.functions.formatting import format_fixed
from basinscope.operators import comovement, price_joins, price_lags, price_links
from basinscope.sources.tables import InputTables

DETAIL_START_YEAR = 2020


def _load_price_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = InputTables(spark, data_dir)
    return price_lags.price_panel(tables.observations, tables.markets)


def _load_priced_series(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = InputTables(spark, data_dir)
    return price_joins.join_market_price(
        tables.observations, tables.series_catalog, tables.markets
    )


def lag_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's monthly volumes with its current and lagged prices, from 2020 onward."""
    return price_lags.run_lag_study(
        _load_price_panel(spark, data_dir), start_year=DETAIL_START_YEAR
    ).detail


def lag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag study's volume-price correlations per lag, computed over all years."""
    return price_lags.run_lag_study(
        _load_price_panel(spark, data_dir), start_year=DETAIL_START_YEAR
    ).summary


def lag_detail_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag study's monthly detail with float columns formatted as two-decimal strings."""
    return map_floats(lag_study(spark, data_dir), format_fixed)


def lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify whether each lag study series' price correlation strengthens or weakens as the lag grows."""
    return price_lags.classify_lag_profiles(_load_price_panel(spark, data_dir))


def lag_corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate every catalogued series with its market's price at each lag."""
    tables = InputTables(spark, data_dir)
    return price_links.kept_month_correlations(
        tables.observations, tables.series_catalog, tables.markets
    )


def best_price_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lag, up to 24 months, with the strongest price correlation for each series."""
    return price_links.find_best_lags(_load_priced_series(spark, data_dir))


def rolling_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each series with its price over a rolling 36-month window."""
    return price_links.compute_rolling_correlations(
        _load_priced_series(spark, data_dir)
    )


def benchmark_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each series with every price benchmark and flag the strongest benchmark and lag."""
    tables = InputTables(spark, data_dir)
    priced_df = price_joins.join_benchmark_prices(
        tables.observations, tables.series_catalog, tables.price_catalog
    )
    return price_links.compute_benchmark_correlations(priced_df)


def change_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate production with lagged price, using year-over-year changes to remove shared trends."""
    return price_links.change_correlations(_load_priced_series(spark, data_dir))


def price_shock_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often production was higher in the months after sharp price falls, rises and stable periods."""
    return price_links.compute_shock_responses(_load_priced_series(spark, data_dir))


def basin_pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate month-over-month changes for each pair of basins in a market."""
    tables = InputTables(spark, data_dir)
    return comovement.compute_basin_correlations(
        tables.observations, tables.series_catalog
    )


def closest_basin_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each basin's most correlated peer in the same market, based on month-over-month changes."""
    tables = InputTables(spark, data_dir)
    return comovement.find_most_correlated_basins(
        tables.observations, tables.series_catalog
    )


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of highly correlated series in each market."""
    tables = InputTables(spark, data_dir)
    return comovement.find_comovement_groups(tables.observations, tables.series_catalog)
