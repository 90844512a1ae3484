"""Read monthly records for a set of series from the outlook service into a DataFrame."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinscope.errors import require_no_invalid_rows
from basinscope.operators.skew import salted_join
from basinscope.sources.responses import (
    MAX_RECORDS_PER_RESPONSE,
    TEXT_FIELDS,
    judge_responses,
    explode_records,
)
from basinscope.sources.scratch import materialize
from basinscope.sources.service import Service

logger = logging.getLogger(__name__)


class SeriesReadResult(NamedTuple):
    """The result of a read: raw records, truncated series, series with no valid response, and rejected responses."""

    records: DataFrame
    capped: DataFrame
    unanswered: DataFrame
    refused: DataFrame


@dataclass(frozen=True)
class OutlookSource:
    """A data source for series records from the outlook service.

    service: a `LiveService`, or a `StoredService` that replays stored responses.
    series: the series IDs to read, as a list or as a DataFrame of any size with a `series_id` column.
    access_key: the caller's API key. It never appears in query plans, logs, errors or stored responses.
    strict: raise instead of warning if a series has no valid response or its response is truncated.
    """

    service: Service
    series: Sequence[str] | DataFrame
    access_key: str = field(default="", repr=False)
    strict: bool = False

    def read(self, spark: SparkSession) -> SeriesReadResult:
        """Request each distinct series once and read its records from the latest valid response that lists it.

        That response is selected by aggregating IDs and timestamps before its records are decoded. This avoids
        skew: a price series requested by every market would otherwise send many full histories to one task.
        """
        series_ids = self._codes(spark).distinct()
        requests = series_ids.select(
            F.lit(None).cast("bigint").alias("market_id"),
            F.lit("series").alias("request_kind"),
            F.array("series_id").alias("requested_series"),
        )
        responses = self.service.answer(requests, self.access_key)
        if not isinstance(self.series, DataFrame):
            # For a short list of series, filtering first avoids parsing most of a stored response log.
            responses = responses.filter(
                F.exists(
                    "requested_series",
                    lambda requested_id: requested_id.isin(*self.series),
                )
            )
        series_id = F.explode("requested_series").alias("series_id")
        validated = judge_responses(responses).select(
            series_id, "response_id", "fetched_at", "verdict", "accepted"
        )
        validated = materialize(validated, "verdicts")
        latest_by_series = materialize(
            series_ids.join(
                _get_latest_accepted_responses(validated), "series_id", "left"
            ),
            "answers",
        )

        is_truncated = F.col("verdict") == "capped"
        is_missing = F.col("verdict").isNull()
        if self.strict:
            require_no_invalid_rows(
                latest_by_series.filter(is_truncated | is_missing).select("series_id"),
                "series without a complete answer",
            )
        truncated_count, missing_count = latest_by_series.select(
            F.count_if(is_truncated), F.count_if(is_missing)
        ).first()
        if truncated_count:
            logger.warning(
                "%d series were answered with %d records and may lack older months",
                truncated_count,
                MAX_RECORDS_PER_RESPONSE,
            )
        if missing_count:
            logger.warning("%d series got no good answer", missing_count)
        return SeriesReadResult(
            records=_extract_series_records(latest_by_series, responses),
            capped=latest_by_series.filter(is_truncated).select(
                "series_id", "response_id"
            ),
            unanswered=latest_by_series.filter(is_missing).select("series_id"),
            refused=_get_rejected_responses(validated, series_ids),
        )

    def _codes(self, spark: SparkSession) -> DataFrame:
        if isinstance(self.series, DataFrame):
            return self.series.select("series_id")
        if isinstance(self.series, str):
            raise TypeError("series must be a list of codes, not a single text")
        return spark.createDataFrame(
            [(series_id,) for series_id in self.series], "series_id string"
        )


def _get_latest_accepted_responses(validated: DataFrame) -> DataFrame:
    latest_response = F.max(F.struct("fetched_at", "response_id", "verdict")).alias(
        "newest"
    )
    return (
        validated.filter("accepted")
        .groupBy("series_id")
        .agg(latest_response)
        .select("series_id", "newest.*")
    )


def _extract_series_records(
    latest_by_series: DataFrame, responses: DataFrame
) -> DataFrame:
    """Extract each series' records from the response selected for it, with their `ordinal` in that response."""
    matched_series = latest_by_series.filter("response_id IS NOT NULL")
    series_by_response = matched_series.groupBy("response_id").agg(
        F.collect_list("series_id").alias("won")
    )
    decoded = judge_responses(
        responses.join(series_by_response, "response_id"), TEXT_FIELDS, verbatim=True
    )
    records = explode_records(decoded, "response_id", "won").filter(
        F.array_contains("won", F.col("series_id"))
    )
    return records.select("response_id", F.col("ordinal").cast("bigint"), *TEXT_FIELDS)


def _get_rejected_responses(validated: DataFrame, series_ids: DataFrame) -> DataFrame:
    rejected = salted_join(
        validated.filter("NOT accepted"), series_ids, ["series_id"], "response_id"
    )
    return rejected.select("response_id", F.col("verdict").alias("reason")).distinct()
