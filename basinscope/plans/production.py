"""Queries on monthly production series: outages, seasonality and cumulative output."""

from pyspark.sql import DataFrame, SparkSession

from basinscope.operators import production
from basinscope.sources.tables import InputTables


def outage_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find month-over-month production drops of more than 20 percent and their recovery time in months."""
    tables = InputTables(spark, data_dir)
    return production.detect_outages(tables.observations, tables.series_catalog)


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' median deviation from trend per calendar month."""
    tables = InputTables(spark, data_dir)
    return production.compute_seasonal_profiles(
        tables.observations, tables.series_catalog
    )


def cumulative_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each series' daily rates to yearly output and a running total."""
    tables = InputTables(spark, data_dir)
    return production.cumulative_output(tables.observations, tables.series_catalog)
