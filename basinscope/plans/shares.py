"""Queries on production shares and leading basins across all of a market's catalogued series."""

from pyspark.sql import DataFrame, SparkSession

from basinscope.operators import shares
from basinscope.operators.series import compute_yearly_volumes
from basinscope.sources.tables import InputTables


def series_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a long-format scorecard of all catalogued series, supporting any number per market."""
    tables = InputTables(spark, data_dir)
    return shares.series_scorecard(
        compute_yearly_volumes(tables.observations),
        tables.series_catalog,
        tables.markets,
    )


def combined_basin_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the basins' combined share of each market's total and flag years with an impossible share."""
    tables = InputTables(spark, data_dir)
    return shares.compute_combined_shares(
        compute_yearly_volumes(tables.observations),
        tables.series_catalog,
        tables.markets,
    )


def dominant_basin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's top-producing basins over time, with their year ranges and the previous leader."""
    tables = InputTables(spark, data_dir)
    return shares.find_leading_basins(
        compute_yearly_volumes(tables.observations), tables.series_catalog
    )


def growth_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each basin's contribution to the yearly change in its market's total, in percentage points."""
    tables = InputTables(spark, data_dir)
    return shares.compute_growth_contributions(
        compute_yearly_volumes(tables.observations),
        tables.series_catalog,
        tables.markets,
    )


def hierarchy_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' yearly share of every ancestor in the hierarchy, from nested fields up to the total."""
    tables = InputTables(spark, data_dir)
    return shares.compute_ancestor_shares(
        compute_yearly_volumes(tables.observations), tables.series_catalog
    )
