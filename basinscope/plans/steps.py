"""Intermediate report steps exposed as standalone queries, for tracing the lineage of a published value."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinscope.functions import columns, formatting, parsing
from basinscope.jobs import reports
from basinscope.jobs.exports import OBSERVATION_HEADER
from basinscope.operators import panel, price_lags, scorecard, trend
from basinscope.operators.cleaning import clean_records
from basinscope.operators.panel import CURVES, get_curve_columns
from basinscope.operators.ranking import with_ordinal
from basinscope.operators.skew import salted_join
from basinscope.plans.prices import DETAIL_START_YEAR
from basinscope.sources.scratch import generate_scratch_path
from basinscope.sources.tables import InputTables


def _load_cleaned_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_records(InputTables(spark, data_dir).raw_records)


def _load_panel_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = InputTables(spark, data_dir)
    return tables.observations, tables.markets


def parse_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw record's period string and its parsed month."""
    raw_period = F.col("period")
    records = InputTables(spark, data_dir).raw_records
    return records.select(
        "record_id",
        raw_period.alias("text"),
        parsing.parse_period(raw_period).alias("period"),
    )


def parse_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw record's value string and its parsed number."""
    raw_value = F.col("value")
    records = InputTables(spark, data_dir).raw_records
    return records.select(
        "record_id",
        raw_value.alias("text"),
        parsing.parse_value(raw_value).alias("value"),
    )


def extract_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the calendar year from each raw record's period."""
    return _load_cleaned_records(spark, data_dir).select(
        "record_id", F.year("period").alias("year")
    )


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the cleaned records' columns to match the published exports."""
    return _load_cleaned_records(spark, data_dir).withColumnsRenamed(OBSERVATION_HEADER)


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the three columns of the cleaned records that the analyses use."""
    return _load_cleaned_records(spark, data_dir).select("series_id", "period", "value")


def insert_column_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned records with a `year` column inserted after `period`."""
    return columns.insert_after(
        _load_cleaned_records(spark, data_dir), "period", "year", F.year("period")
    )


def filter_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned records for series that are basin A or B of any market."""
    basin_series = (
        panel.unpivot_market_curves(InputTables(spark, data_dir).markets, ["a", "b"])
        .select("series_id")
        .distinct()
    )
    return clean_records(
        salted_join(
            InputTables(spark, data_dir).raw_records,
            basin_series,
            ["series_id"],
            "record_id",
        )
    )


def alias_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each market's curves with the series alias, falling back to the series ID."""
    tables = InputTables(spark, data_dir)
    return trend.get_curve_labels(tables.markets, tables.series_catalog)


def pivot_monthly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each market's monthly panel from the raw records, averaging duplicates."""
    return panel.build_monthly_panel(
        _load_cleaned_records(spark, data_dir), InputTables(spark, data_dir).markets
    )


def filter_start_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each market's monthly panel from 2020 onward, filtering first so the scan can skip older observations."""
    observations, markets = _load_panel_inputs(spark, data_dir)
    return panel.build_monthly_panel(
        observations.filter(F.col("period") >= date(DETAIL_START_YEAR, 1, 1)), markets
    )


def sort_chronological(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the monthly panel rows chronologically across all markets."""
    return with_ordinal(
        panel.build_monthly_panel(*_load_panel_inputs(spark, data_dir)),
        ["period", "market_id"],
    )


def round_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each market's monthly sums to three decimal places, as in the exploratory price analysis."""
    return columns.round_floats(
        panel.build_monthly_sum_panel(*_load_panel_inputs(spark, data_dir)),
        price_lags.SUMMED_VOLUME_PLACES,
    )


def yearly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's yearly volumes as unrounded means of monthly means, as in the scorecard."""
    return panel.build_yearly_panel(*_load_panel_inputs(spark, data_dir))


def pivot_yearly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's yearly volumes as pooled means of all rows, as in the exploratory analyses."""
    return panel.build_pooled_yearly_panel(*_load_panel_inputs(spark, data_dir))


def join_parts_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join yearly basin volumes to the market total, keeping only overlapping years."""
    return panel.build_overlap_panel(*_load_panel_inputs(spark, data_dir))


def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each basin's yearly percentage of its market total, unrounded."""
    return scorecard.add_shares(yearly_mean(spark, data_dir)).drop("combined_pct")


def combined_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the two basins' combined yearly percentage of the total; null if either is missing."""
    return scorecard.add_shares(yearly_mean(spark, data_dir)).drop("a_pct", "b_pct")


def yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's yearly volumes with unrounded percent growth, which is null after a curve's missing year."""
    return scorecard.add_growth(yearly_mean(spark, data_dir))


def abs_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's yearly growth rates and their absolute values (swings)."""
    return scorecard.add_swings(yoy_growth(spark, data_dir)).drop(
        *get_curve_columns("vol")
    )


def mean_abs_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean absolute growth per market and curve, the baseline for flags and z-scores."""
    mean_exprs = (F.avg(f"{curve}_abs").alias(f"{curve}_mean") for curve in CURVES)
    return abs_growth(spark, data_dir).groupBy("market_id").agg(*mean_exprs)


def std_abs_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample standard deviation of absolute growth per market and curve, used to scale z-scores."""
    stddev_exprs = (
        F.stddev_samp(f"{curve}_abs").alias(f"{curve}_std") for curve in CURVES
    )
    return abs_growth(spark, data_dir).groupBy("market_id").agg(*stddev_exprs)


def mean_threshold_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each market's years where absolute growth exceeds 1.5 times the curve's mean absolute growth."""
    return scorecard.add_scores(yoy_growth(spark, data_dir)).drop(
        *get_curve_columns("z")
    )


def abs_growth_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's yearly growth rates with the z-scores of their absolute values."""
    return scorecard.add_scores(yoy_growth(spark, data_dir)).drop(
        *get_curve_columns("flag")
    )


def join_predictor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each market's monthly volumes to its price, keeping only months that have both."""
    return price_lags.price_panel(*_load_panel_inputs(spark, data_dir))


def predictor_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's price with lags of 1, 3, 6 and 12 rows of the monthly price panel, over all years."""
    return price_lags.add_price_lags(
        join_predictor(spark, data_dir).select("market_id", "period", "price")
    )


def pearson_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each volume's unrounded correlation with the same month's price, the baseline for the lag analysis."""
    return price_lags.compute_lag_correlations(
        join_predictor(spark, data_dir), lags=()
    ).drop("ordinal", "price_lag")


def select_float_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the key columns and floating-point columns of the price panel."""
    price_panel = join_predictor(spark, data_dir)
    return price_panel.select(
        "market_id", "period", *columns.float_columns(price_panel)
    )


def format_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each market's yearly growth rates with one decimal place and a percent sign."""
    formatted_columns = {
        name: formatting.format_percent(F.col(name))
        for name in get_curve_columns("growth")
    }
    return yoy_growth(spark, data_dir).withColumns(formatted_columns)


def format_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each market's yearly threshold flags as "True" or an empty string."""
    formatted_columns = {
        name: formatting.format_flag(F.col(name)) for name in get_curve_columns("flag")
    }
    return mean_threshold_flag(spark, data_dir).withColumns(formatted_columns)


def format_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each market's yearly volumes and growth rates to two decimal places, with nulls as empty strings."""
    return columns.map_floats(yoy_growth(spark, data_dir), formatting.format_fixed)


def report_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three reports and return the trend report, the fetched monthly volumes the other two derive from."""
    output_dir = generate_scratch_path(spark, "reports")
    reports.publish_reports(spark, data_dir, output_dir)
    return reports.read_report(spark, output_dir, reports.TREND)
