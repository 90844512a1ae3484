"""Panel, scorecard and outlier queries comparing each market's two basins and total."""

from pyspark.sql import DataFrame, SparkSession

from basinscope.operators import panel, scorecard, trend
from basinscope.sources.tables import InputTables


def _load_yearly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = InputTables(spark, data_dir)
    return panel.build_yearly_panel(tables.observations, tables.markets)


def _run_outlier_study(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = InputTables(spark, data_dir)
    return scorecard.build_outlier_study(
        panel.build_overlap_panel(tables.observations, tables.markets)
    )


def monthly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each market's monthly volumes to one column per curve, averaging duplicate months."""
    tables = InputTables(spark, data_dir)
    return panel.build_monthly_panel(tables.observations, tables.markets)


def pivot_monthly_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each market's monthly volumes to one column per curve, summing duplicate months."""
    tables = InputTables(spark, data_dir)
    return panel.build_monthly_sum_panel(tables.observations, tables.markets)


def trend_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled, indexed data points for each market's production trend chart."""
    tables = InputTables(spark, data_dir)
    return trend.build_trend_points(
        monthly_panel(spark, data_dir),
        trend.get_curve_labels(tables.markets, tables.series_catalog),
    )


def trend_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each market's production trend chart as an SVG document."""
    tables = InputTables(spark, data_dir)
    return trend.render_trend_charts(
        monthly_panel(spark, data_dir),
        trend.get_curve_labels(tables.markets, tables.series_catalog),
    )


def yearly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's yearly volumes, shares of the total, growth, threshold flags and z-scores."""
    return scorecard.scorecard(_load_yearly_panel(spark, data_dir))


def select_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly scorecard with only the growth rate and z-score metrics."""
    return scorecard.scorecard(
        _load_yearly_panel(spark, data_dir), metrics=["growth_rate", "zscore"]
    )


def scorecard_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the yearly shares, growth rates and flags as display strings."""
    return scorecard.format_scorecard(_load_yearly_panel(spark, data_dir))


def outliers_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return years where absolute growth exceeds 1.5 times its mean for any of a market's three series."""
    return scorecard.threshold_years(_run_outlier_study(spark, data_dir))


def outliers_loose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate outlier years: those with any threshold flag or any absolute z-score above 1.5."""
    return scorecard.loose_years(_run_outlier_study(spark, data_dir))


def outliers_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statistical outlier years: those with any absolute z-score above 2."""
    return scorecard.strict_years(_run_outlier_study(spark, data_dir))


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the outlier years of each market's total under the full-history and overlap baselines."""
    return scorecard.compare_baselines(_load_yearly_panel(spark, data_dir))
