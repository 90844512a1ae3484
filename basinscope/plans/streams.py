"""Entry points that run each streaming job over all currently available input."""

from pyspark.sql import DataFrame, SparkSession

from basinscope.sources.scratch import generate_scratch_path
from basinscope.sources.tables import InputTables
from basinscope.streaming import observations, releases, responses


def stream_response_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the API response stream into typed observations with exactly-once semantics."""
    response_stream = InputTables(spark, data_dir).stream("api_responses")
    return responses.ingest_responses(
        response_stream, generate_scratch_path(spark, "ingest")
    ).when_done()


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track daily API request metrics, including failures, throttling and responses truncated at the record limit."""
    response_stream = InputTables(spark, data_dir).stream("api_responses")
    return responses.watch_fetch_health(
        response_stream, generate_scratch_path(spark, "health")
    ).when_done()


def stream_yearly_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each market's yearly volumes and basin shares from the observation stream."""
    tables = InputTables(spark, data_dir)
    output_dir = generate_scratch_path(spark, "shares")
    return observations.track_yearly_shares(
        tables.stream("observations"), tables.markets, output_dir
    ).when_done()


def stream_outlier_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each series' outlier years, retracting those that no longer qualify as new data arrives."""
    observation_stream = InputTables(spark, data_dir).stream("observations")
    return observations.track_outlier_years(
        observation_stream, generate_scratch_path(spark, "outliers")
    ).when_done()


def stream_latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest value for each series and month from the release stream."""
    release_stream = InputTables(spark, data_dir).stream("release_values")
    return releases.track_latest_values(
        release_stream, generate_scratch_path(spark, "latest")
    ).when_done()


def stream_price_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each production value to the price for the same release and month, regardless of arrival order."""
    tables = InputTables(spark, data_dir)
    output_dir = generate_scratch_path(spark, "matches")
    release_stream = tables.stream("release_values")
    return releases.match_prices(
        release_stream, tables.series_catalog, tables.markets, output_dir
    ).when_done()


def stream_revision_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each value that a new release revises by more than five percent."""
    release_stream = InputTables(spark, data_dir).stream("release_values")
    return releases.raise_revision_alerts(
        release_stream, generate_scratch_path(spark, "alerts")
    ).when_done()
