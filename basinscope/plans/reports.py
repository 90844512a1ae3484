"""End-to-end queries for the published reports, exploratory studies and CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinscope.jobs import exploration, exports, reports
from basinscope.plans.prices import DETAIL_START_YEAR
from basinscope.sources.csv_files import ORDINAL_COLUMN
from basinscope.sources.scratch import generate_scratch_path
from basinscope.sources.service import StoredService
from basinscope.sources.tables import InputTables

# Price benchmark used by most markets.
COMMON_PRICE = "PXVLMR"


def production_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all CSV reports from the API responses and return the yearly production and share report."""
    output_dir = generate_scratch_path(spark, "reports")
    reports.publish_reports(spark, data_dir, output_dir)
    return reports.read_report(spark, output_dir, reports.SCORECARD)


def price_correlation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the per-market production-price correlation CSV report from the API responses and read it back."""
    output_dir = generate_scratch_path(spark, "reports")
    reports.publish_reports(spark, data_dir, output_dir, reports=[reports.CORRELATION])
    return reports.read_report(spark, output_dir, reports.CORRELATION)


def service_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all reports from the service using one benchmark; return the monthly lag detail from 2020 onward."""
    tables = InputTables(spark, data_dir)
    output_dir = generate_scratch_path(spark, "reports")
    options = {"predictor": COMMON_PRICE, "start_year": DETAIL_START_YEAR}
    reports.publish_from_service(
        StoredService(tables.api_responses), tables.markets, output_dir, **options
    )
    capped_markets_df = (
        reports.read_capped(spark, output_dir)
        .select("market_id", F.lit(True).alias("capped"))
        .distinct()
    )
    detail_df = reports.read_report(spark, output_dir, reports.DETAIL).drop(
        ORDINAL_COLUMN
    )
    return detail_df.join(capped_markets_df, "market_id", "left").fillna(False)


def _run_study(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    output_dir = generate_scratch_path(spark, "studies")
    exploration.run_studies(spark, data_dir, output_dir, studies=[name])
    return exploration.read_study(spark, output_dir, name)


def overlap_share_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volumes, shares and growth from raw records for years with both basin and total data."""
    return _run_study(spark, data_dir, exploration.SHARES)


def overlap_outlier_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute absolute growth, flags and z-scores from raw records for years with both basin and total data."""
    return _run_study(spark, data_dir, exploration.OUTLIERS)


def summed_price_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum raw records into rounded monthly volumes and correlate them with the lagged price."""
    return _run_study(spark, data_dir, exploration.PRICES)


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all observations to CSV and read them back in a lossless round trip."""
    output_dir = generate_scratch_path(spark, "export")
    exports.export_observations(InputTables(spark, data_dir).observations, output_dir)
    return exports.read_exported_observations(spark, output_dir)


def csv_export_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the sorted monthly table to CSV with an unnamed leading index column and read it back."""
    output_dir = generate_scratch_path(spark, "export")
    exports.export_monthly_table(InputTables(spark, data_dir).observations, output_dir)
    return exports.read_monthly_table(spark, output_dir)
