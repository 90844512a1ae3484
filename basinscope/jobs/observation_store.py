"""Persist the current value for each series and month so analyses don't need to refetch."""

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinscope.jobs.concurrency import run_concurrently
from basinscope.operators.cleaning import cast_records
from basinscope.operators.latest import get_latest_rows, filter_new_or_updated
from basinscope.sources.stored_table import KeyedParquetTable

_KEY_COLUMNS = ("year", "series_id", "period")
_RECENCY_COLUMNS = ("fetched_at", "record_id")


@dataclass(frozen=True)
class ObservationStore:
    """Tables of current values (partitioned by year) and rejected records, stored under `path`."""

    spark: SparkSession
    path: str

    @cached_property
    def values(self) -> KeyedParquetTable:
        """The most recently fetched valid record for each series and month."""
        schema = (
            "series_id string, period date, year int, value double, unit string, record_id bigint, "
            "fetched_at timestamp_ntz"
        )
        return KeyedParquetTable(
            self.spark,
            f"{self.path}/values",
            schema,
            _KEY_COLUMNS,
            partition_by=["year"],
        )

    @cached_property
    def rejected(self) -> KeyedParquetTable:
        """Invalid records, with their raw text and rejection `reason`."""
        schema = "record_id bigint, series_id string, period_text string, value_text string, reason string"
        return KeyedParquetTable(
            self.spark, f"{self.path}/rejected", schema, ["record_id"]
        )

    def load(self, raw_records: DataFrame) -> None:
        """Upsert a batch of raw records. Loads are idempotent and batches may arrive out of order."""
        typed_df = cast_records(raw_records)
        merge_rejected = partial(
            self.rejected.merge, typed_df.filter("reason IS NOT NULL"), "load"
        )
        run_concurrently(
            self.spark, [merge_rejected, partial(self._merge_values, typed_df)]
        )

    def _merge_values(self, typed_df: DataFrame) -> None:
        valid_df = typed_df.dropna(subset=["series_id", "period", "value"]).withColumn(
            "year", F.year("period")
        )
        latest_df = get_latest_rows(
            valid_df.select(*_KEY_COLUMNS, *_RECENCY_COLUMNS, "value", "unit"),
            _KEY_COLUMNS,
            _RECENCY_COLUMNS,
        )
        existing_df = self.values.look_up(valid_df.select(*_KEY_COLUMNS))
        self.values.merge(
            filter_new_or_updated(
                latest_df, existing_df, _KEY_COLUMNS, _RECENCY_COLUMNS
            ),
            "load",
        )
