"""Upserts and deletes by key on plain Parquet, using merge-on-read.

A table is a snapshot followed by change batches, each stored as a version of a `VersionedFolder`.
The latest version containing a key holds all rows for that key. A merge is therefore atomic and
writes only the changed keys, regardless of table size.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basinscope.sources.versions import Version, VersionedFolder

# Lookups broadcast up to this many keys, which is at most a few tens of megabytes.
MAX_BROADCAST_KEYS = 200_000
# Version kinds. `_FOLDED` marks compacted change batches and is suffixed with the base snapshot's version number.
_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_FOLDED = "folded"


@dataclass(frozen=True)
class KeyedParquetTable:
    """A Parquet table in which rows sharing a `key` are replaced together.

    `partition_by` writes one directory per value, at the cost of a shuffle. `buckets` does the same by
    hashing the first key column, so lookups read only matching buckets; the bucket count must never
    change. `sort_by` sorts each file to enable data skipping on Parquet statistics.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    buckets: int = 1
    compact_after: int = 16

    def read(self) -> DataFrame:
        """Read the current table state. Later merges don't affect the returned DataFrame."""
        return self._combine(self._live_versions(), self._scan)

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows matching the key columns in `keys_df`. Bucketed tables require the first key column.

        The keys are counted and, if few enough, broadcast so that merging a small batch
        doesn't shuffle the table.
        """
        live_versions, lookup_df = self._live_versions(), keys_df.distinct()
        bucket_counts = (
            dict(lookup_df.groupBy(self._bucket).count().collect())
            if live_versions
            else {}
        )
        if sum(bucket_counts.values()) <= MAX_BROADCAST_KEYS:
            lookup_df = F.broadcast(lookup_df)
        bucket_filter = (
            F.col("bucket").isin(list(bucket_counts))
            if self.buckets > 1
            else F.lit(True)
        )
        return self._combine(
            live_versions,
            lambda versions: self._scan(versions)
            .filter(bucket_filter)
            .join(lookup_df, keys_df.columns, "left_semi"),
        )

    def labels(self) -> Iterator[str]:
        """Return the labels of committed writes, newest first. Jobs use them to track progress."""
        return filter(None, map(_get_version_label, self._folder.newest_first()))

    def last_label(self) -> str | None:
        """Return the label of the latest write, or None for a new table."""
        return next(self.labels(), None)

    def rows_of(self, label: str) -> DataFrame:
        """Return the rows upserted by the latest write with this label."""
        labeled_version = next(
            version
            for version in self._folder.newest_first()
            if _get_version_label(version) == label
        )
        return self._scan([labeled_version]).filter("NOT deleted").select(self._columns)

    def replace(self, rows: DataFrame, label: str, ordered: bool = False) -> None:
        """Overwrite the table with `rows`. If already `ordered`, they are re-sorted only after a shuffle."""
        self._write(self._marked(rows), _SNAPSHOT, label, ordered)

    def merge(
        self, rows: DataFrame, label: str, delete: DataFrame | None = None
    ) -> None:
        """Upsert `rows`, removing all existing rows whose key appears in `rows` or `delete`."""
        changes = self._marked(rows)
        if delete is not None:
            tombstones_df = delete.select(*self.key, F.lit(True).alias("deleted"))
            changes = changes.unionByName(tombstones_df, allowMissingColumns=True)
        self.apply_changes(changes, label)

    def apply_changes(self, changes: DataFrame, label: str) -> None:
        """Merge a change batch whose `deleted` column distinguishes tombstones from upserts."""
        live_versions = self._live_versions()
        if not live_versions:
            self._write(changes.filter("NOT deleted"), _SNAPSHOT, label)
            return
        if len(live_versions) > self.compact_after:
            self._tidy(live_versions)
        self._write(changes, _CHANGES, label)

    def compact(self) -> None:
        """Compact the change batches into a new snapshot so that reads are a plain scan again."""
        self.replace(self.read(), label="")

    def superseded_paths(self) -> list[str]:
        """Return the directories that `read` no longer needs, for a retention job to remove."""
        live_versions = self._live_versions()
        return [
            version.path
            for version in self._folder.newest_first()
            if version not in live_versions
        ]

    @cached_property
    def _folder(self) -> VersionedFolder:
        return VersionedFolder(self.spark, self.path)

    @property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    @property
    def _bucket(self) -> Column:
        bucket = (
            F.pmod(F.xxhash64(self.key[0]), self.buckets)
            if self.buckets > 1
            else F.lit(0)
        )
        return bucket.cast("int").alias("bucket")

    def _live_versions(self) -> list[Version]:
        """Return the current snapshot and the change batches to apply to it, oldest first."""
        live_versions = []
        for version in self._folder.newest_first():
            live_versions.insert(0, version)
            kind = version.label.partition("-")[0]
            if kind.startswith(_FOLDED):
                live_versions.insert(
                    0, self._folder.version(int(kind.removeprefix(_FOLDED)))
                )
            if kind != _CHANGES:
                break
        return live_versions

    def _combine(
        self, live_versions: list[Version], scan: Callable[[list[Version]], DataFrame]
    ) -> DataFrame:
        """Apply the change batches to their base snapshot."""
        if not live_versions:
            return self.spark.createDataFrame([], self.schema).limit(0)
        snapshot, *batches = live_versions
        rows = scan([snapshot])
        if batches:
            changes = scan(batches)
            rows = rows.join(changes, list(self.key), "left_anti")
            rows = rows.unionByName(
                (self._newest(changes) if len(batches) > 1 else changes).filter(
                    "NOT deleted"
                )
            )
        return rows.select(self._columns)

    def _newest(self, changes: DataFrame) -> DataFrame:
        latest_version = F.max("version").over(Window.partitionBy(*self.key))
        return (
            changes.withColumn("newest", latest_version)
            .filter("version = newest")
            .drop("newest")
        )

    def _tidy(self, live_versions: list[Version]) -> None:
        """Compact the change batches into one. Rewrite the snapshot only once they reach half its row count."""
        snapshot = self._scan(live_versions[:1])
        changes = self._scan(live_versions[1:])
        if 2 * changes.count() >= snapshot.count():
            self.compact()
        else:
            self._write(
                self._newest(changes), f"{_FOLDED}{live_versions[0].number}", label=""
            )

    def _marked(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self._columns, F.lit(False).alias("deleted"))

    def _scan(self, versions: list[Version]) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self.schema}, deleted boolean, version int, attempt string, bucket int"
        )
        return reader.option("basePath", self.path).parquet(
            *(version.path for version in versions)
        )

    def _write(
        self, rows: DataFrame, kind: str, label: str, ordered: bool = False
    ) -> None:
        rows = rows.select(*self._columns, "deleted")
        partition_cols = list(self.partition_by)
        if self.buckets > 1:
            rows = rows.select("*", self._bucket)
            partition_cols = [*partition_cols, "bucket"]
        if partition_cols:
            # Rebalancing coalesces small partitions and splits large ones across tasks.
            rows = rows.hint("rebalance", *partition_cols)
        if self.sort_by and (partition_cols or not ordered):
            rows = rows.sortWithinPartitions(*partition_cols, *self.sort_by)
        with self._folder.publish(f"{kind}-{label}") as path:
            rows.write.parquet(path, partitionBy=partition_cols)


def create_bucketed_table(
    spark: SparkSession, path: str, schema: str, key: Sequence[str], buckets: int = 32
) -> KeyedParquetTable:
    """Create a table optimized for small lookups: bucketed, with each file sorted by key."""
    return KeyedParquetTable(spark, path, schema, key, sort_by=key, buckets=buckets)


def _get_version_label(version: Version) -> str:
    return version.label.partition("-")[2]
