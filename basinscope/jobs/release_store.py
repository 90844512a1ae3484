"""Persistent tables that support idempotent, out-of-order merges of monthly releases."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import takewhile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinscope.operators.latest import get_last_loaded_values, filter_new_or_updated
from basinscope.operators.releases import (
    FIGURE_KEY,
    SERIES_MONTH_KEY,
    current_figures,
    figure_versions,
    deduplicate_release_figures,
)
from basinscope.sources.stored_table import KeyedParquetTable


def filter_to_batch_range(
    existing_df: DataFrame, batch_df: DataFrame, date_column: str
) -> DataFrame:
    """Filter a stored table to the batch's `date_column` range to enable data skipping.

    A release covers less than two years, so a merge can skip most of a long history.
    """
    # Collect the bounds as epoch days, since Python dates before the year 1000 can't be used as literals.
    bounds = batch_df.agg(
        F.unix_date(F.min(date_column)), F.unix_date(F.max(date_column))
    ).first()
    return existing_df.filter(
        F.col(date_column).between(
            *(F.date_from_unix_date(F.lit(day)) for day in bounds)
        )
    )


@dataclass(frozen=True)
class OutlookHistory:
    """The loaded history with release updates applied, holding one value per series and month."""

    spark: SparkSession
    path: str

    @cached_property
    def table(self) -> KeyedParquetTable:
        """The backing table. Withdrawn months remain as null-valued tombstones so older releases can't restore them."""
        schema = "series_id string, period date, value double, loaded_on date, release_date date, update_id bigint"
        return KeyedParquetTable(
            self.spark, self.path, schema, SERIES_MONTH_KEY, sort_by=["period"]
        )

    def start_from(self, observations: DataFrame) -> None:
        """Initialize the table with each month's last loaded value. No-op if the table already exists."""
        if self.table.last_label():
            return
        # Rows are already ordered by year, so a merge only scans the years its releases cover.
        initial_df = get_last_loaded_values(observations).selectExpr(
            "*",
            "date(loaded_at) AS loaded_on",
            "date(NULL) AS release_date",
            "bigint(NULL) AS update_id",
        )
        self.table.replace(initial_df, "history", ordered=True)

    def merge(self, updates: DataFrame) -> None:
        """Upsert each month's latest update, unless it predates the month's load or an applied update."""
        recency = F.struct("release_date", "update_id")
        existing_df = filter_to_batch_range(self.table.read(), updates, "period")
        applied_df = existing_df.select(
            *SERIES_MONTH_KEY, "loaded_on", recency.alias("applied")
        )
        is_stale = F.coalesce(
            (F.col("release_date") < F.col("loaded_on"))
            | (recency <= F.col("applied")),
            F.lit(False),
        )
        self.table.merge(
            current_figures(updates)
            .join(applied_df, SERIES_MONTH_KEY, "left")
            .filter(~is_stale),
            "releases",
        )

    def read(self) -> DataFrame:
        """Return the non-null monthly values with their `origin`: kept, updated or inserted."""
        origin = (
            F.when(F.isnull("release_date"), "kept")
            .when(F.isnull("loaded_on"), "inserted")
            .otherwise("updated")
        )
        non_null_df = self.table.read().filter("value IS NOT NULL")
        return non_null_df.select(
            *SERIES_MONTH_KEY, "value", origin.alias("origin"), "release_date"
        )


@dataclass(frozen=True)
class FigureArchive:
    """Archive of figures by release, series and month, used as the source for derived tables."""

    spark: SparkSession
    path: str

    @cached_property
    def table(self) -> KeyedParquetTable:
        """Figures sorted by release date. `resent` marks an unchanged value with a higher `update_id`."""
        schema = "series_id string, period date, release_date date, update_id bigint, value double, resent boolean"
        return KeyedParquetTable(
            self.spark, self.path, schema, FIGURE_KEY, sort_by=["release_date"]
        )

    def add(self, updates: DataFrame, batch_label: str) -> None:
        """Upsert a batch of updates, skipping stale figures. No-op if it was the last batch merged."""
        last_label = self.table.last_label()
        if batch_label == last_label:
            return
        figures = deduplicate_release_figures(updates)
        is_resent = F.lit(False)
        if last_label:
            existing_df = filter_to_batch_range(
                self.table.look_up(updates.select("series_id")), updates, "release_date"
            )
            figures = filter_new_or_updated(
                figures, existing_df, FIGURE_KEY, ["update_id"]
            )
            is_resent = F.isnotnull("replaced") & F.col("value").eqNullSafe(
                F.col("replaced.value")
            )
        self.table.merge(figures.withColumn("resent", is_resent), batch_label)

    def news(self, batch_label: str) -> DataFrame:
        """Return the figures inserted or changed by a merged batch."""
        return self.table.rows_of(batch_label).filter("NOT resent")

    def catch_up(
        self, target: KeyedParquetTable, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply each pending batch to `target`, recomputing only the months that changed."""
        last_applied = target.last_label()
        for batch_label in reversed(
            list(takewhile(lambda label: label != last_applied, self.table.labels()))
        ):
            figures = self.news(batch_label)
            changed_keys = figures.select(SERIES_MONTH_KEY).distinct()
            if last_applied:
                figures = filter_to_batch_range(
                    self.table.look_up(changed_keys), figures, "period"
                )
            target.merge(transform(figures), batch_label, delete=changed_keys)
            last_applied = batch_label


@dataclass(frozen=True)
class RevisionHistory:
    """Every published version of each monthly figure, with its validity interval (SCD Type 2).

    Source figures are also archived, since a late-arriving release can turn an unchanged figure into a new version.
    """

    spark: SparkSession
    path: str

    @cached_property
    def table(self) -> KeyedParquetTable:
        """The versions table. All versions of a series and month are replaced together."""
        schema = "series_id string, period date, version_no int, value double, valid_from date, valid_to date"
        return KeyedParquetTable(
            self.spark, f"{self.path}/versions", schema, SERIES_MONTH_KEY
        )

    def merge(self, updates: DataFrame) -> None:
        """Merge new releases and complete any interrupted merge."""
        archive = FigureArchive(self.spark, f"{self.path}/figures")
        archive.add(updates, f"merge-{uuid4().hex}")
        archive.catch_up(self.table, figure_versions)
