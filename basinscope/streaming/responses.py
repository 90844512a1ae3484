"""Streaming jobs over the API response log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basinscope.operators.cleaning import classify_response_records
from basinscope.operators.fetches import MEASURE_FIELDS, compute_daily_fetch_health
from basinscope.sources.responses import judge_responses
from basinscope.sources.stored_table import KeyedParquetTable
from basinscope.streaming.runner import (
    StreamingTable,
    start_table_stream,
    create_stream_writer,
)


def ingest_responses(
    responses: DataFrame, folder: str, every: str | None = None
) -> StreamingTable:
    """Parse responses into typed observations with exactly-once semantics.

    Rejected records and refused responses are written with their `reason` to separate partitions of
    the same table, `folder`/intake. A single file sink commits all three outcomes atomically.
    """
    intake_df = classify_response_records(
        judge_responses(responses, (*MEASURE_FIELDS, "unit"))
    )
    path = f"{folder}/intake"
    query = (
        create_stream_writer(intake_df, folder, every)
        .partitionBy("outcome")
        .start(path, format="parquet")
    )

    def read_accepted() -> DataFrame:
        stored_df = responses.sparkSession.read.schema(intake_df.schema).parquet(path)
        accepted_df = stored_df.filter(F.col("outcome") == "accepted")
        return accepted_df.select(
            "response_id", "ordinal", "series_id", "period", "value", "unit"
        )

    return StreamingTable(query, read_accepted)


def watch_fetch_health(
    responses: DataFrame, folder: str, every: str | None = None
) -> StreamingTable:
    """Maintain daily counts of API calls, failures, throttled requests and truncated responses."""
    schema = (
        "fetch_day date, request_kind string, calls bigint, good bigint, throttled bigint, capped bigint, "
        "records bigint"
    )
    table = KeyedParquetTable(
        responses.sparkSession,
        f"{folder}/health",
        schema,
        ["fetch_day", "request_kind"],
    )
    return start_table_stream(
        table, compute_daily_fetch_health(responses), table.merge, folder, every
    )
