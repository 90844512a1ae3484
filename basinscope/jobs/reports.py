"""Main pipeline: build and publish CSV reports for every market from the API responses.

Each run publishes one version of the output directory, containing:

    production_and_share/   the yearly scorecard
    price_correlation/      the correlation with the price at each lag
    trend/                  the monthly volumes for the trend chart
    lagged_months/          the volumes and lagged prices; only written by `publish_from_service`
    capped_markets/         the markets and series whose response was truncated at the API record limit
    intake/                 Parquet partitioned by `outcome`: accepted monthly means, rejected records, refused responses
"""

import logging
from collections.abc import Collection, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinscope.errors import check_choices, require_no_invalid_rows
from basinscope.jobs.concurrency import run_concurrently
from basinscope.operators.cleaning import (
    raise_on_malformed,
    classify_records,
    classify_response_records,
)
from basinscope.operators.fetches import (
    FOLLOW_UP_REQUEST_KIND,
    MEASURE_FIELDS,
    REQUEST_CURVES,
)
from basinscope.operators.panel import (
    ALL_CURVES,
    assign_curves,
    explode_panel,
    by_year,
    market_window,
    unpivot_market_curves,
    get_curve_columns,
    pivot_curves,
)
from basinscope.operators.price_lags import (
    DEFAULT_LAGS,
    validate_lags,
    summarise_correlations,
    get_priced_months,
    run_lag_study,
)
from basinscope.operators.scorecard import ALL_METRICS, get_measure_columns, scorecard
from basinscope.operators.series import MONTH_MEAN, aggregate_by_month
from basinscope.sources.csv_files import ORDINAL_COLUMN, read_csv, write_csv
from basinscope.sources.outlook import OutlookSource
from basinscope.sources.responses import (
    REQUEST_KEY_COLUMNS,
    MAX_RECORDS_PER_RESPONSE,
    judge_responses,
    get_latest_responses,
)
from basinscope.sources.scratch import materialize
from basinscope.sources.service import Service
from basinscope.sources.tables import InputTables
from basinscope.sources.versions import VersionedFolder

logger = logging.getLogger(__name__)

SCORECARD = "production_and_share"
CORRELATION = "price_correlation"
TREND = "trend"
REPORTS = (SCORECARD, CORRELATION, TREND)
DETAIL = "lagged_months"
CAPPED = "capped_markets"
INTAKE = "intake"


def publish_reports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    strict: bool = False,
    reports: Collection[str] = REPORTS,
    metrics: Collection[str] = ALL_METRICS,
    lags: Sequence[int] = DEFAULT_LAGS,
    fetched_since: date | None = None,
) -> str:
    """Publish `reports` from each market's latest valid responses and return the new version's directory.

    The scorecard includes `metrics`, and correlations are computed for lag 0 and `lags`. The reports
    atomically replace those of the previous run. A truncated response is used and listed in `CAPPED`,
    unless a later single-series response supersedes it. In `strict` mode, using a truncated response or
    finding a refused response or malformed record fails the run, leaving the previous reports in place.

    Responses fetched before `fetched_since` are ignored. They aren't parsed, which saves time once the
    log holds many runs, and their errors don't fail a strict run.
    """
    check_choices("reports", reports, REPORTS)
    check_choices("metrics", metrics, ALL_METRICS)
    validate_lags(lags)
    tables = InputTables(spark, input_dir)
    responses = tables.api_responses
    if fetched_since:
        responses = responses.filter(
            F.col("fetched_at")
            >= F.lit(fetched_since.isoformat()).cast("timestamp_ntz")
        )
    with VersionedFolder(spark, output_dir).publish() as version_dir:
        intake = _save_intake(_classify_response_log(responses), version_dir, strict)
        curve_responses = _resolve_curve_responses(intake, tables.markets)
        curve_values = _select_accepted_months(intake).join(
            curve_responses, ["response_id", "series_id"]
        )
        _write_reports(
            curve_values,
            curve_responses.filter("capped"),
            version_dir,
            strict,
            reports,
            metrics,
            lags,
        )
    return version_dir


def publish_from_service(
    service: Service,
    markets: DataFrame,
    output_dir: str,
    access_key: str = "",
    predictor: str | None = None,
    start_year: int | None = None,
    strict: bool = False,
    metrics: Collection[str] = ALL_METRICS,
    lags: Sequence[int] = DEFAULT_LAGS,
) -> str:
    """Fetch the markets' series, publish all reports including `DETAIL`, and return the new version's directory.

    Each series is fetched once in its own request to stay below the record limit. `predictor` overrides every
    market's price series. `start_year` filters only the `DETAIL` report. See `publish_reports` for other options.
    """
    check_choices("metrics", metrics, ALL_METRICS)
    validate_lags(lags)
    if predictor is not None:
        markets = markets.withColumn("price_series", F.lit(predictor))
    curves = unpivot_market_curves(markets, ALL_CURVES)
    with VersionedFolder(markets.sparkSession, output_dir).publish() as version_dir:
        scan = OutlookSource(service, curves, access_key, strict).read(
            markets.sparkSession
        )
        refused_df = scan.refused.withColumn("outcome", F.lit("refused"))
        records = classify_records(
            scan.records.select("response_id", "ordinal", *MEASURE_FIELDS)
        )
        intake = _save_intake(
            records.unionByName(refused_df, allowMissingColumns=True),
            version_dir,
            strict,
        )
        curve_values = assign_curves(
            _select_accepted_months(intake), markets, ALL_CURVES
        )
        capped_df = assign_curves(scan.capped, markets, ALL_CURVES)
        _write_reports(
            curve_values,
            capped_df,
            version_dir,
            strict,
            (*REPORTS, DETAIL),
            metrics,
            lags,
            start_year,
        )
    return version_dir


def read_report(
    spark: SparkSession,
    output_dir: str,
    name: str,
    metrics: Collection[str] = ALL_METRICS,
    lags: Sequence[int] = DEFAULT_LAGS,
) -> DataFrame:
    """Read a report from the latest completed run, given that run's `metrics` and `lags`. Ordinals are 0-based per market."""
    key_schema, measures = {
        SCORECARD: ("year int", get_measure_columns(metrics)),
        CORRELATION: ("lag_label string", get_curve_columns("corr")),
        TREND: ("period date, year int", get_curve_columns("vol")),
        DETAIL: (
            "period date, year int",
            [*get_curve_columns("vol"), "price", *(f"price_lag{lag}" for lag in lags)],
        ),
    }[name]
    measure_fields = (
        f"{measure} {'boolean' if measure in get_curve_columns('flag') else 'double'}"
        for measure in measures
    )
    path = f"{VersionedFolder(spark, output_dir).current()}/{name}"
    df = read_csv(
        spark,
        path,
        ", ".join(["market_id bigint", key_schema, *measure_fields]),
        indexed=True,
    )
    return df.select(
        "market_id", *(column for column in df.columns if column != "market_id")
    )


def read_capped(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the markets and series that had only a truncated response in the latest completed run."""
    return _read_capped(spark, VersionedFolder(spark, output_dir).current())


def read_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the refused responses and rejected records from the latest completed run, each with its `reason`."""
    schema = (
        "response_id bigint, ordinal bigint, series_id string, period_text string, value_text string, "
        "reason string, outcome string"
    )
    intake = spark.read.schema(schema).parquet(
        f"{VersionedFolder(spark, output_dir).current()}/{INTAKE}"
    )
    return intake.filter("outcome IN ('refused', 'rejected')")


def _with_ordinal(df: DataFrame, order_by: str) -> DataFrame:
    return df.withColumn(
        ORDINAL_COLUMN, F.row_number().over(market_window().orderBy(order_by)) - 1
    )


def _read_capped(spark: SparkSession, version_dir: str) -> DataFrame:
    return read_csv(
        spark,
        f"{version_dir}/{CAPPED}",
        "market_id bigint, curve string, series_id string, response_id bigint",
    )


def _write_reports(
    curve_values: DataFrame,
    capped_df: DataFrame,
    version_dir: str,
    strict: bool,
    reports: Collection[str],
    metrics: Collection[str],
    lags: Sequence[int],
    start_year: int | None = None,
) -> None:
    panel = pivot_curves(curve_values, "months", "vol", ALL_CURVES)
    if len(reports) > 1:
        panel = materialize(panel, "panel").repartition("market_id")
    builders = {
        SCORECARD: lambda: _with_ordinal(scorecard(by_year(panel), metrics), "year"),
        CORRELATION: lambda: summarise_correlations(get_priced_months(panel), lags),
        TREND: lambda: _with_ordinal(explode_panel(panel.drop("price")), "period"),
        DETAIL: lambda: _with_ordinal(
            run_lag_study(get_priced_months(panel), lags, start_year).detail, "period"
        ),
    }

    def write_report(name: str) -> None:
        write_csv(
            builders[name]().sortWithinPartitions("market_id", ORDINAL_COLUMN),
            f"{version_dir}/{name}",
            indexed=True,
        )

    def report_capped_markets() -> None:
        write_csv(
            capped_df.select("market_id", "curve", "series_id", "response_id"),
            f"{version_dir}/{CAPPED}",
        )
        saved_df = _read_capped(panel.sparkSession, version_dir)
        if strict:
            require_no_invalid_rows(saved_df, "answers that were cut off")
        if market_count := saved_df.select("market_id").distinct().count():
            logger.warning(
                "%d markets rest on an answer cut off at %d records; see %s",
                market_count,
                MAX_RECORDS_PER_RESPONSE,
                CAPPED,
            )

    run_concurrently(
        panel.sparkSession,
        [
            report_capped_markets,
            *(partial(write_report, name) for name in builders if name in reports),
        ],
    )


def _save_intake(intake: DataFrame, version_dir: str, strict: bool) -> DataFrame:
    """Aggregate accepted records by series and year, then write the intake to Parquet and read it back."""
    masked_df = intake.withColumn(
        "ordinal", F.when(F.col("outcome") != "accepted", F.col("ordinal"))
    )
    group_keys = [name for name in intake.columns if name not in ("period", "value")]
    aggregated_df = aggregate_by_month(
        masked_df, group_keys, keep_all=True, months=MONTH_MEAN
    )
    aggregated_df.write.partitionBy("outcome").parquet(f"{version_dir}/{INTAKE}")
    saved_df = intake.sparkSession.read.schema(aggregated_df.schema).parquet(
        f"{version_dir}/{INTAKE}"
    )
    if strict:
        require_no_invalid_rows(
            saved_df.filter("outcome = 'refused'").select("response_id", "reason"),
            "refused responses",
        )
        raise_on_malformed(saved_df.filter("outcome = 'rejected'"))
    return saved_df


def _select_accepted_months(intake: DataFrame) -> DataFrame:
    return intake.filter("outcome = 'accepted'").select(
        "response_id", "series_id", "year", "months"
    )


def _classify_response_log(responses: DataFrame) -> DataFrame:
    """Parse the log once, keeping all refused responses and the latest valid response per request."""
    validated_df = judge_responses(responses, MEASURE_FIELDS).withColumns(
        {
            "followed_up": F.when(
                F.col("request_kind") == FOLLOW_UP_REQUEST_KIND,
                F.get("requested_series", 0),
            ),
            "capped": F.col("verdict") == "capped",
        }
    )
    refused_response_key = F.when(~F.col("accepted"), F.col("response_id"))
    latest_df = get_latest_responses(
        validated_df, [*REQUEST_KEY_COLUMNS, "followed_up", refused_response_key]
    )
    return classify_response_records(latest_df, "fetched_at", "followed_up", "capped")


def _resolve_curve_responses(intake: DataFrame, markets: DataFrame) -> DataFrame:
    """Match each curve to a `response_id` by market and request kind, preferring a later follow-up if it is `capped`."""
    response_struct = F.struct("fetched_at", "response_id", "capped").alias("answer")
    responses = (
        intake.filter("outcome <> 'refused'")
        .select(*REQUEST_KEY_COLUMNS, "followed_up", response_struct)
        .distinct()
    )
    follow_ups = responses.selectExpr(
        "market_id", "followed_up AS series_id", "answer AS follow_up"
    )
    request_kind_cases = [
        F.when(F.col("curve").isin(*curves), kind)
        for kind, curves in REQUEST_CURVES.items()
    ]
    return (
        unpivot_market_curves(markets, ALL_CURVES)
        .withColumn("request_kind", F.coalesce(*request_kind_cases))
        .join(responses, list(REQUEST_KEY_COLUMNS))
        .join(follow_ups, ["market_id", "series_id"], "left")
        .withColumn(
            "answer",
            F.expr("if(answer.capped AND follow_up > answer, follow_up, answer)"),
        )
        .select(
            "market_id", "curve", "series_id", "answer.response_id", "answer.capped"
        )
    )
