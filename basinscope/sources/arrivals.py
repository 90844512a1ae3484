"""Incremental reads of unprocessed rows from an append-only table.

A single load-time watermark isn't enough: a load may land in several steps, and loads may finish out of order.
Progress is tracked per file instead, since files appear atomically and are immutable. The *ledger* has one row
per `file`, with a high-water mark in `counted`: the file's rows loaded before that time have been processed.
"""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basinscope.sources.scratch import materialize
from basinscope.sources.tables import InputTables

LEDGER = "file string, counted timestamp_ntz"
# Maximum number of pending file paths to push down as a filter, so the scan skips all other files.
MAX_NAMED_FILES = 5_000
# Maximum number of pending file paths (about 200 MB) to broadcast, which avoids shuffling the table's rows.
MAX_BROADCAST_FILES = 1_000_000


class IncrementalBatch(NamedTuple):
    """The `rows` to process and the updated `ledger`. `afresh` marks a full refresh that invalidates prior results."""

    rows: DataFrame
    ledger: DataFrame
    afresh: bool


def _timestamp_literal(timestamp: datetime) -> Column:
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def read_incremental_batch(
    tables: InputTables,
    name: str,
    ledger: DataFrame | None,
    loaded_before: datetime | None,
) -> IncrementalBatch | None:
    """Read the rows not covered by `ledger`, limited to those loaded before `loaded_before` if given.

    Return None if no files are pending. If a file in the ledger is missing or has changed size, the table
    was rewritten and is reprocessed in full.
    """
    file_path = F.col("_metadata.file_path")
    cutoff = _timestamp_literal(loaded_before or datetime.max)
    file_key = F.concat_ws(
        " ",
        F.substring_index(file_path, f"{name}.parquet", -1),
        F.col("_metadata.file_size"),
    )
    listing = tables.spark.read.load(
        tables.path(name), "binaryFile", recursiveFileLookup=True
    )
    current_files = listing.select(file_key.alias("file"), file_path.alias("path"))
    null_timestamp = F.lit(None).cast("timestamp_ntz")
    files = materialize(
        current_files if ledger is None else current_files.join(ledger, "file", "full"),
        "files",
    )
    if full_refresh := ledger is None or not files.filter("path IS NULL").isEmpty():
        files = files.filter("path IS NOT NULL").withColumn("counted", null_timestamp)

    source_rows = tables.read(name).filter(F.col("loaded_at") < cutoff)
    pending_files = files.filter(
        F.isnull("counted") | (F.col("counted") < cutoff)
    ).select("path", "counted")
    pending_paths = [
        row["path"] for row in pending_files.select("path").take(MAX_NAMED_FILES + 1)
    ]
    if not pending_paths and not full_refresh:
        return None
    if len(pending_paths) <= MAX_NAMED_FILES:
        source_rows = source_rows.filter(file_path.isin(pending_paths))
    if (
        len(pending_paths) <= MAX_NAMED_FILES
        or pending_files.count() <= MAX_BROADCAST_FILES
    ):
        pending_files = F.broadcast(pending_files)
    new_rows = (
        source_rows.withColumn("path", file_path)
        .join(pending_files, "path")
        .filter("counted IS NULL OR loaded_at >= counted")
    )
    return IncrementalBatch(
        new_rows,
        files.select("file", F.greatest("counted", cutoff).alias("counted")),
        full_refresh,
    )
