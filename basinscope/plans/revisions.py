"""Queries on data revisions from releases and incremental loads."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from basinscope.jobs.release_store import OutlookHistory, RevisionHistory
from basinscope.jobs.scorecard_store import ScorecardStore
from basinscope.operators import releases
from basinscope.sources.scratch import generate_scratch_path
from basinscope.sources.tables import InputTables

FIRST_SCORECARD_UNTIL = datetime(2026, 1, 1)


def release_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the releases' monthly inserts, updates and deletes into the stored history and return it."""
    tables = InputTables(spark, data_dir)
    history = OutlookHistory(spark, generate_scratch_path(spark, "history"))
    history.start_from(tables.observations)
    history.merge(tables.release_values)
    return history.read()


def scorecard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the scorecard from pre-2026 loads, refresh it with later loads and return it with flag changes."""
    tables = InputTables(spark, data_dir)
    store = ScorecardStore(spark, generate_scratch_path(spark, "scorecard"))
    store.refresh(tables, loaded_before=FIRST_SCORECARD_UNTIL)
    store.refresh(tables)
    return store.read()


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every published version of each monthly value with its validity interval (SCD Type 2)."""
    history = RevisionHistory(spark, generate_scratch_path(spark, "revisions"))
    history.merge(InputTables(spark, data_dir).release_values)
    return history.table.read()


def outlook_as_of_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's projected yearly volumes and combined share as of each release date."""
    tables = InputTables(spark, data_dir)
    return releases.build_outlook_vintages(tables.release_values, tables.markets)


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the outlook's forecast errors against later actuals, by series and horizon in months."""
    return releases.compute_forecast_errors(
        releases.deduplicate_release_figures(
            InputTables(spark, data_dir).release_values
        )
    )
