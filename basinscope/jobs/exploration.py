"""Exploratory share, outlier and price studies, computed directly from the raw records.

These intentionally differ from the published reports: yearly values are unweighted means of the records,
only years present in both the total and a basin are included, and the price study sums duplicate months.
"""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from basinscope.errors import check_choices
from basinscope.jobs.concurrency import run_concurrently
from basinscope.operators.cleaning import raise_on_malformed, cast_records
from basinscope.operators.panel import build_overlap_panel
from basinscope.operators.price_lags import (
    compute_lag_correlations,
    build_summed_price_panel,
)
from basinscope.operators.scorecard import (
    loose_years,
    build_outlier_study,
    build_share_study,
    strict_years,
    threshold_years,
)
from basinscope.sources.tables import InputTables
from basinscope.sources.versions import VersionedFolder

SHARES = "shares"
OUTLIERS = "outliers"
PRICES = "prices"
STUDIES = (SHARES, OUTLIERS, PRICES)
OUTLIER_YEARS = {
    "threshold_years": threshold_years,
    "loose_years": loose_years,
    "strict_years": strict_years,
}
REJECTED = "rejected_records"


def run_studies(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    strict: bool = False,
    studies: Collection[str] = STUDIES,
) -> str:
    """Publish the `studies` and the rejected records as Parquet tables, and return the output path.

    The outlier study depends on the share study and also writes three tables of outlier years.
    In `strict` mode a malformed record fails the run.
    """
    check_choices("studies", studies, STUDIES)
    tables = InputTables(spark, input_dir)
    typed_df = cast_records(tables.raw_records)

    with VersionedFolder(spark, output_dir).publish() as folder:
        actions = [partial(_quarantine_rejected, typed_df, folder, strict)]
        if SHARES in studies or OUTLIERS in studies:
            actions.append(
                partial(
                    _run_overlap_studies,
                    typed_df,
                    tables.markets,
                    folder,
                    OUTLIERS in studies,
                )
            )
        if PRICES in studies:
            actions.append(partial(_run_price_study, typed_df, tables.markets, folder))
        run_concurrently(spark, actions)
    return folder


def read_study(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read a table from the latest completed run: a study, outlier years or the rejected records."""
    return spark.read.parquet(f"{VersionedFolder(spark, output_dir).current()}/{name}")


def _write_and_reload(rows: DataFrame, folder: str, name: str) -> DataFrame:
    rows.write.parquet(f"{folder}/{name}")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/{name}")


def _quarantine_rejected(typed: DataFrame, folder: str, strict: bool) -> None:
    rejected_df = _write_and_reload(
        typed.filter("reason IS NOT NULL").drop("period", "value"), folder, REJECTED
    )
    if strict:
        raise_on_malformed(rejected_df)


def _run_overlap_studies(
    typed: DataFrame, markets: DataFrame, folder: str, with_outliers: bool
) -> None:
    shares_df = _write_and_reload(
        build_share_study(build_overlap_panel(typed, markets)), folder, SHARES
    )
    if with_outliers:
        outliers_df = _write_and_reload(
            build_outlier_study(shares_df), folder, OUTLIERS
        )
        actions = [
            partial(_write_and_reload, select_years(outliers_df), folder, name)
            for name, select_years in OUTLIER_YEARS.items()
        ]
        run_concurrently(typed.sparkSession, actions)


def _run_price_study(typed: DataFrame, markets: DataFrame, folder: str) -> None:
    _write_and_reload(
        compute_lag_correlations(build_summed_price_panel(typed, markets)).drop(
            "ordinal"
        ),
        folder,
        PRICES,
    )
