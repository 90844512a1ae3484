"""Publish a repaired copy of the production history along with the excluded observations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinscope.jobs.concurrency import run_concurrently
from basinscope.operators.repair import (
    SERIES_UNIT_KEY,
    resolve_monthly_totals,
    fill_monthly_gaps,
    invalid_value_reason,
    add_unit_join_key,
)
from basinscope.operators.skew import salted_join
from basinscope.sources.scratch import materialize
from basinscope.sources.stored_table import MAX_BROADCAST_KEYS
from basinscope.sources.versions import VersionedFolder

HISTORY, UNUSED = "history", "unused_observations"


def publish_repaired_history(
    observations: DataFrame, catalog: DataFrame, output_dir: str
) -> str:
    """Atomically publish the `HISTORY` and `UNUSED` tables and return the new version's directory.

    An unused observation's `reason` is the first match among missing_value, negative_value,
    unlisted_series and other_unit.
    """
    spark = observations.sparkSession
    totals = materialize(resolve_monthly_totals(observations, catalog), "totals")
    with VersionedFolder(spark, output_dir).publish() as version_dir:
        run_concurrently(
            spark,
            [
                lambda: fill_monthly_gaps(totals).write.parquet(
                    f"{version_dir}/{HISTORY}"
                ),
                lambda: _find_unused_observations(observations, totals).write.parquet(
                    f"{version_dir}/{UNUSED}"
                ),
            ],
        )
    return version_dir


def read_repaired(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read a table from the latest completed run."""
    return spark.read.parquet(f"{VersionedFolder(spark, output_dir).current()}/{name}")


def _find_unused_observations(observations: DataFrame, totals: DataFrame) -> DataFrame:
    """Return excluded observations with a `reason`. Broadcast unresolved keys, if few enough, to avoid a shuffle."""
    unresolved_reason = F.when(F.isnull("entry"), "unlisted_series").when(
        F.isnull("factor"), "other_unit"
    )
    unresolved_keys = (
        totals.select(*SERIES_UNIT_KEY, unresolved_reason.alias("problem"))
        .filter("problem IS NOT NULL")
        .distinct()
    )
    if unresolved_keys.count() <= MAX_BROADCAST_KEYS:
        joined_df = add_unit_join_key(observations).join(
            F.broadcast(unresolved_keys), SERIES_UNIT_KEY, "left"
        )
    else:
        joined_df = salted_join(
            add_unit_join_key(observations),
            unresolved_keys,
            SERIES_UNIT_KEY,
            "loaded_at",
            "left",
        )
    reason = F.coalesce(invalid_value_reason(), "problem").alias("reason")
    return joined_df.select(*observations.columns, reason).filter("reason IS NOT NULL")
