"""Summarize API responses, detect changes between fetches and identify requests to retry."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basinscope.functions.numeric import finite_or_null, stable_mean
from basinscope.operators.cleaning import cast_records
from basinscope.operators.panel import (
    CURVE_SERIES_COLUMNS,
    CURVES,
    unpivot_market_curves,
)
from basinscope.operators.skew import salted_join
from basinscope.sources.responses import (
    REQUEST_KEY_COLUMNS,
    MAX_RECORDS_PER_RESPONSE,
    judge_responses,
    get_latest_responses,
    explode_records,
)
from basinscope.sources.scratch import materialize
from basinscope.sources.service import THROTTLED_STATUS

# The two requests made per market in each run, and the curves that each one fetches.
REQUEST_CURVES = {"production": CURVES, "price": ("price",)}
# Request kind for the single-series requests that follow a truncated production response.
FOLLOW_UP_REQUEST_KIND = "series"
MEASURE_FIELDS = ("period", "series_id", "value")


def build_market_requests(markets: DataFrame) -> DataFrame:
    """Build a run's requests for each market, with their `request_kind` and `requested_series`."""
    requests = [
        F.struct(
            F.lit(kind).alias("request_kind"),
            F.array_distinct(
                F.array(*(CURVE_SERIES_COLUMNS[curve] for curve in curves))
            ).alias("requested_series"),
        )
        for kind, curves in REQUEST_CURVES.items()
    ]
    return markets.select("market_id", F.inline(F.array(*requests)))


def find_requests_to_retry(responses: DataFrame, markets: DataFrame) -> DataFrame:
    """Find requests that were never made, or whose latest response failed or was truncated at the record limit.

    `failures` counts a request's responses since its last successful one, `last_good_id`.
    """
    attempt = F.struct("fetched_at", "response_id", "verdict")
    attempts = materialize(
        judge_responses(responses).select(
            *REQUEST_KEY_COLUMNS, "accepted", attempt.alias("moment")
        ),
        "verdicts",
    )
    last_success = (
        attempts.filter("accepted")
        .groupBy(*REQUEST_KEY_COLUMNS)
        .agg(F.max("moment").alias("last_good"))
    )
    is_after_last_success = F.isnull("last_good") | (
        F.col("moment") > F.col("last_good")
    )
    request_states = (
        salted_join(attempts, last_success, REQUEST_KEY_COLUMNS, "moment", "left")
        .groupBy(*REQUEST_KEY_COLUMNS, "last_good")
        .agg(F.count_if(is_after_last_success).alias("failures"))
    )
    reason = (
        F.when(F.isnull("failures"), "never_fetched")
        .when(F.col("failures") > 0, "failed")
        .when(F.col("last_good.verdict") == "capped", "capped")
    )
    return (
        build_market_requests(markets)
        .join(request_states, list(REQUEST_KEY_COLUMNS), "left")
        .select(
            *REQUEST_KEY_COLUMNS,
            reason.alias("reason"),
            F.col("last_good.response_id").alias("last_good_id"),
            F.zeroifnull("failures").alias("failures"),
        )
        .filter("reason IS NOT NULL")
    )


def build_follow_up_requests(responses: DataFrame) -> DataFrame:
    """Build one request per series for markets whose latest successful production response was truncated.

    Repeating the combined request would hit the record limit at the same point. Series that have since
    been fetched successfully on their own are skipped.
    """
    attempt = F.struct(
        "fetched_at", "response_id", "verdict", "requested_series"
    ).alias("moment")
    accepted_responses = materialize(
        judge_responses(responses)
        .filter("accepted")
        .select(*REQUEST_KEY_COLUMNS, attempt),
        "verdicts",
    )

    def get_latest_requested_series(kind: str, *group_columns: Column) -> DataFrame:
        latest = (
            accepted_responses.filter(F.col("request_kind") == kind)
            .groupBy("market_id", *group_columns)
            .agg(F.max("moment").alias(kind))
        )
        return latest.select(
            "market_id", kind, F.explode(f"{kind}.requested_series").alias("code")
        )

    truncated_series = get_latest_requested_series("production").filter(
        "production.verdict = 'capped' AND size(production.requested_series) > 1"
    )
    with_follow_ups = truncated_series.join(
        get_latest_requested_series(
            FOLLOW_UP_REQUEST_KIND, F.col("moment.requested_series")
        ),
        ["market_id", "code"],
        "left",
    )
    return with_follow_ups.filter(
        F.isnull(FOLLOW_UP_REQUEST_KIND)
        | (F.col(FOLLOW_UP_REQUEST_KIND) < F.col("production"))
    ).select(
        "market_id",
        F.lit(FOLLOW_UP_REQUEST_KIND).alias("request_kind"),
        F.array("code").alias("requested_series"),
    )


def compute_daily_fetch_health(responses: DataFrame) -> DataFrame:
    """Count requests (total, successful, throttled and truncated) and records per day and request kind."""
    return (
        judge_responses(responses)
        .groupBy(F.col("fetched_at").cast("date").alias("fetch_day"), "request_kind")
        .agg(
            F.count("*").alias("calls"),
            F.count_if("accepted").alias("good"),
            F.count_if(F.col("status") == THROTTLED_STATUS).alias("throttled"),
            F.count_if(F.col("verdict") == "capped").alias("capped"),
            F.sum(F.zeroifnull("record_count")).alias("records"),
        )
    )


def diff_latest_responses(responses: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Return the monthly values added, removed or revised between each request's last two successful responses."""
    accepted_responses = (
        judge_responses(responses, MEASURE_FIELDS).filter("accepted").drop("body")
    )
    latest_responses = get_latest_responses(
        accepted_responses, REQUEST_KEY_COLUMNS, count=2
    )
    response_pairs = latest_responses.withColumn(
        "fetches", F.count("*").over(Window.partitionBy(*REQUEST_KEY_COLUMNS))
    ).filter("fetches = 2")
    records = cast_records(
        explode_records(response_pairs, *REQUEST_KEY_COLUMNS, "recency")
    ).filter("reason IS NULL")

    old_value = F.col("old_value")
    new_value = F.col("new_value")
    change_type = (
        F.when(old_value.isNull(), "added")
        .when(new_value.isNull(), "removed")
        .when(F.abs(new_value - old_value) > tolerance, "revised")
    )
    return (
        records.groupBy(*REQUEST_KEY_COLUMNS, "series_id", "period")
        .agg(
            stable_mean(F.when(F.col("recency") == 2, F.col("value"))).alias(
                "old_value"
            ),
            stable_mean(F.when(F.col("recency") == 1, F.col("value"))).alias(
                "new_value"
            ),
        )
        .withColumn("difference", change_type)
        .filter("difference IS NOT NULL")
    )


def get_latest_observations(
    observations: DataFrame, markets: DataFrame, limit: int = MAX_RECORDS_PER_RESPONSE
) -> DataFrame:
    """Return the latest `limit` rows across all markets' production series, as a single capped request would.

    Only the top `limit` series, ranked by their latest period, can contribute. That set is small enough
    to broadcast, which avoids shuffling the observations.
    """
    if not 0 < limit <= MAX_RECORDS_PER_RESPONSE:
        raise ValueError(
            f"The service returns between 1 and {MAX_RECORDS_PER_RESPONSE} records"
        )
    sort_order = [F.desc("period"), F.asc("series_id"), F.asc_nulls_last("value")]
    candidate_series = (
        observations.groupBy("series_id")
        .agg(F.max("period").alias("period"))
        .join(
            unpivot_market_curves(markets).select("series_id").distinct(), "series_id"
        )
        .orderBy(*sort_order[:2])
        .limit(limit)
    )
    latest_observations = (
        observations.select(
            "period", "series_id", finite_or_null(F.col("value")).alias("value")
        )
        .join(
            F.broadcast(candidate_series.select("series_id")), "series_id", "left_semi"
        )
        .orderBy(*sort_order)
        .limit(limit)
    )
    ordinal = F.row_number().over(Window.orderBy(*sort_order)).cast("bigint") - 1
    return latest_observations.select(
        ordinal.alias("ordinal"), "period", "series_id", "value"
    )
