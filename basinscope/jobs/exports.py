"""CSV exports of the stored history. Each export atomically replaces the previous one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinscope.operators.ranking import with_ordinal
from basinscope.operators.series import (
    MONTH_MEAN,
    MONTH_ROW_COUNT,
    aggregate_by_month,
    explode_months,
)
from basinscope.sources.csv_files import read_csv, write_csv
from basinscope.sources.versions import VersionedFolder

# Maps internal column names to the CSV headers of the observations export.
OBSERVATION_HEADER = {
    "period": "Date",
    "series_id": "ID",
    "description": "Description",
    "value": "Value",
    "unit": "Unit",
}
OBSERVATION_SCHEMA = (
    "Date date, ID string, Description string, Value double, Unit string"
)
MONTHLY_SCHEMA = "series_id string, period date, value double, repeated string"


def export_observations(observations: DataFrame, output_dir: str) -> str:
    """Export all observations as CSV that round-trips losslessly, and return the output path."""
    with VersionedFolder(observations.sparkSession, output_dir).publish() as folder:
        write_csv(
            observations.select(*OBSERVATION_HEADER).withColumnsRenamed(
                OBSERVATION_HEADER
            ),
            folder,
        )
    return folder


def read_exported_observations(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest observations export, restoring the internal column names."""
    return read_csv(
        spark, VersionedFolder(spark, output_dir).current(), OBSERVATION_SCHEMA
    ).toDF(*OBSERVATION_HEADER)


def export_monthly_table(observations: DataFrame, output_dir: str) -> str:
    """Export one indexed row per series and month, sorted by those keys, and return the output path.

    `repeated` flags months with more than one input row, including rows with null values.
    """

    def to_monthly_rows(yearly_df: DataFrame) -> DataFrame:
        monthly_df = explode_months(yearly_df, "value", "row_count").filter(
            "row_count > 0"
        )
        return monthly_df.select(
            "series_id", "period", "value", (F.col("row_count") > 1).alias("repeated")
        )

    yearly_df = aggregate_by_month(
        observations, value=MONTH_MEAN, row_count=MONTH_ROW_COUNT
    )
    with VersionedFolder(observations.sparkSession, output_dir).publish() as folder:
        write_csv(
            with_ordinal(yearly_df, ["series_id", "year"], to_monthly_rows),
            folder,
            indexed=True,
        )
    return folder


def read_monthly_table(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest monthly table export. Series IDs are never null, so blanks become empty strings."""
    df = read_csv(
        spark,
        VersionedFolder(spark, output_dir).current(),
        MONTHLY_SCHEMA,
        indexed=True,
    )
    return df.fillna({"series_id": ""})
