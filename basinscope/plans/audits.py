"""Data quality queries for the stored history."""

from pyspark.sql import DataFrame, SparkSession

from basinscope.jobs import repair
from basinscope.operators import audits, distortions
from basinscope.operators.cleaning import cast_records
from basinscope.operators.releases import current_figures
from basinscope.sources.scratch import generate_scratch_path
from basinscope.sources.tables import InputTables


def coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each series for gaps, duplicates and missing values, which silently distort yearly means and lags."""
    tables = InputTables(spark, data_dir)
    catalog_ids = tables.series_catalog.select("series_id").union(
        tables.price_catalog.select("series_id")
    )
    return audits.audit_coverage(tables.observations, catalog_ids)


def unit_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report observations whose unit differs from the catalog's, which causes wrong shares and false outliers."""
    tables = InputTables(spark, data_dir)
    return audits.unit_mismatches(tables.observations, tables.series_catalog)


def unit_corrected_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct series with a mis-scaled unit and report the outlier flags that the error caused or masked."""
    tables = InputTables(spark, data_dir)
    return distortions.compute_unit_corrections(
        tables.observations, tables.series_catalog
    )


def like_for_like_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare growth rates distorted by a partial year with growth over the months common to both years."""
    return distortions.like_for_like_growth(InputTables(spark, data_dir).observations)


def projected_outlier_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each series' outlier years and check whether they depend on months that were forecasts at load time."""
    return distortions.find_projected_outliers(
        InputTables(spark, data_dir).observations
    )


def repaired_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return gap-filled monthly production in one unit, marking corrected and interpolated months."""
    tables = InputTables(spark, data_dir)
    output_dir = generate_scratch_path(spark, "repaired")
    repair.publish_repaired_history(
        tables.observations, tables.series_catalog, output_dir
    )
    return repair.read_repaired(spark, output_dir, repair.HISTORY)


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each series' monthly history against the raw records and the latest releases."""
    tables = InputTables(spark, data_dir)
    sources = {
        "raw_records": cast_records(tables.raw_records),
        "releases": current_figures(tables.release_values),
    }
    return audits.reconcile(tables.observations, sources)


def approx_coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of series and series-months, per year and overall."""
    return audits.estimate_coverage(InputTables(spark, data_dir).observations)


def approx_swing_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each year's monthly swings, as a guide for choosing outlier cutoffs."""
    return audits.swing_quantiles(InputTables(spark, data_dir).observations)
