"""Helpers for starting streaming queries that write each micro-batch to a stored table exactly once."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from basinscope.sources.folders import list_names
from basinscope.sources.stored_table import KeyedParquetTable

_CHECKPOINT = "checkpoint"
_STATE_STORE = "spark.sql.streaming.stateStore"
_STATE_SETTINGS = {
    # Use RocksDB because state without a watermark outgrows the JVM heap.
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Upload only each micro-batch's changelog instead of full state files.
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    # Row counts only feed a progress metric and cost an extra read per write.
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamingTable:
    """A running streaming query and a reader for its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def when_done(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.read()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply `_STATE_SETTINGS` to streams started in this block, without overriding existing session config."""
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def create_stream_writer(
    stream_df: DataFrame, folder: str, trigger_interval: str | None
) -> DataStreamWriter:
    """Create a stream writer that resumes from the checkpoint in `folder`.

    `trigger_interval` is a processing-time interval such as "10 minutes". If None, the query processes
    all available data and stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return stream_df.writeStream.option(
        "checkpointLocation", f"{folder}/{_CHECKPOINT}"
    ).trigger(**trigger)


def start_table_stream(
    table: KeyedParquetTable,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    folder: str,
    trigger_interval: str | None,
) -> StreamingTable:
    """Call `process_batch` with each micro-batch's new or changed rows and a commit label for `table`.

    Only the last batch can be replayed after a restart. It is skipped if it was the table's latest write.
    """
    if table.last_label() and not list_names(
        stream_df.sparkSession, f"{folder}/{_CHECKPOINT}"
    ):
        raise RuntimeError(
            f"{folder} has lost its checkpoint, so new batches would pass for old; use a new folder"
        )

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_label = f"batch-{batch_id}"
        if batch_label == table.last_label():
            # A replayed batch must still be evaluated so that the state store is updated.
            batch_df.write.format("noop").mode("append").save()
        else:
            process_batch(batch_df, batch_label)

    with _use_state_store_defaults(stream_df.sparkSession):
        return StreamingTable(
            create_stream_writer(stream_df, folder, trigger_interval)
            .outputMode("update")
            .foreachBatch(on_batch)
            .start(),
            table.read,
        )
