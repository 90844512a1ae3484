"""Per-series queries for swings (absolute growth rates), outliers and growth phases."""

from pyspark.sql import DataFrame, SparkSession

from basinscope.operators import phases, swings
from basinscope.operators.series import (
    compute_monthly_values,
    with_growth,
    compute_yearly_growth,
)
from basinscope.sources.tables import InputTables


def _growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_yearly_growth(InputTables(spark, data_dir).observations)


def swing_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of each series' absolute year-over-year growth."""
    return swings.swing_statistics(_growth(spark, data_dir))


def monthly_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the months in which a series' absolute growth is a z-score outlier (|z| > 2)."""
    return swings.find_zscore_outliers(
        with_growth(
            compute_monthly_values(InputTables(spark, data_dir).observations),
            "value",
            "period",
        )
    )


def rolling_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each year's absolute growth relative to both the surrounding years and the full history."""
    return swings.compute_rolling_flags(_growth(spark, data_dir))


def outlier_method_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each series' years flagged by the threshold method, the z-score method, both or neither."""
    return swings.compare_outlier_methods(_growth(spark, data_dir))


def outlier_peeling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier years, including those masked by larger outliers, by iteratively removing outliers and rescoring."""
    return phases.find_outliers_iteratively(_growth(spark, data_dir))


def volatile_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each series' consecutive flagged years into episodes and find the peak year of each."""
    return swings.volatile_episodes(_growth(spark, data_dir))


def growth_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each series' history into phases of similar growth, such as boom, plateau and decline."""
    return phases.segment_growth_phases(_growth(spark, data_dir))


def record_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' peak year, largest increases and latest volume as a percentage of the peak."""
    return swings.record_years(_growth(spark, data_dir))


def volatility_by_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise absolute growth by series kind and age across markets, to test if it falls as production matures."""
    return swings.summarise_swings_by_age(
        _growth(spark, data_dir), InputTables(spark, data_dir).series_catalog
    )


def shared_shock_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the markets with a flagged series in each year, to help identify common causes."""
    return swings.count_shocks_by_year(
        _growth(spark, data_dir), InputTables(spark, data_dir).series_catalog
    )
