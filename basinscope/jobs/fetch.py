"""Fetch every market from the API and append the responses to the log."""

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinscope.operators.fetches import (
    find_requests_to_retry,
    build_follow_up_requests,
    build_market_requests,
)
from basinscope.sources.folders import list_names
from basinscope.sources.responses import REQUEST_KEY_COLUMNS
from basinscope.sources.scratch import materialize
from basinscope.sources.service import LiveService
from basinscope.sources.tables import InputTables

logger = logging.getLogger(__name__)

CALLS_PER_BATCH = 5_000


def fetch_markets(
    spark: SparkSession,
    data_dir: str,
    service: LiveService,
    access_key: str,
    resume: bool = False,
    calls_per_portion: int = CALLS_PER_BATCH,
) -> int:
    """Send both requests for each market, append the responses to the log and return their count.

    The API is slow, so requests are sent and logged in batches: an interruption or executor failure
    loses at most one batch. Production responses truncated at the API limit are refetched one series
    at a time. With `resume`, only missing or failed requests are sent.
    """
    tables = InputTables(spark, data_dir)
    log_path = tables.path("api_responses")
    requests_df, last_id, logged_count = build_market_requests(tables.markets), 0, 0
    if list_names(spark, log_path):
        last_id = tables.api_responses.agg(F.max("response_id")).first()[0] or 0
        if resume:
            retry_df = find_requests_to_retry(
                tables.api_responses, tables.markets
            ).filter("reason <> 'capped'")
            requests_df = requests_df.join(
                retry_df, list(REQUEST_KEY_COLUMNS), "left_semi"
            )
    follow_up_filter = F.lit(resume) | (F.col("response_id") > last_id)

    def fetch_and_log(requests_df: DataFrame) -> None:
        nonlocal last_id, logged_count
        requests_df = materialize(requests_df, "calls")
        num_batches = math.ceil(requests_df.count() / calls_per_portion)
        for batch_index in range(num_batches):
            fetched_df = service.answer(
                requests_df.filter(
                    F.pmod(F.xxhash64("market_id"), num_batches) == batch_index
                ),
                access_key,
            )
            responses_df = fetched_df.withColumn(
                "response_id", F.col("response_id") + last_id + 1
            )
            responses_df.write.mode("append").parquet(log_path)
            count, last_id = responses_df.agg(
                F.count("*"), F.coalesce(F.max("response_id"), F.lit(last_id))
            ).first()
            logged_count += count
            logger.info(
                "Logged %d responses in portion %d of %d",
                count,
                batch_index + 1,
                num_batches,
            )

    fetch_and_log(requests_df)
    if list_names(spark, log_path):
        fetch_and_log(
            build_follow_up_requests(
                tables.api_responses.filter(follow_up_filter)
            ).join(tables.markets, "market_id", "left_semi")
        )
    return logged_count
