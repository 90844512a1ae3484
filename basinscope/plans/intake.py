"""Ingestion queries: read from the API, validate its responses, and clean and store the records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinscope.jobs.observation_store import ObservationStore
from basinscope.jobs.screening import validate_dump, validate_responses
from basinscope.operators import fetches
from basinscope.operators.cleaning import clean_records
from basinscope.operators.panel import ALL_CURVES, unpivot_market_curves
from basinscope.sources.outlook import OutlookSource
from basinscope.sources.record_dump import write_dump
from basinscope.sources.responses import TEXT_FIELDS, judge_responses, explode_records
from basinscope.sources.scratch import generate_scratch_path
from basinscope.sources.service import StoredService
from basinscope.sources.tables import InputTables


def series_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of every series referenced by a market, replaying logged responses in place of the API."""
    tables = InputTables(spark, data_dir)
    source = OutlookSource(
        StoredService(tables.api_responses),
        series=unpivot_market_curves(tables.markets, ALL_CURVES),
    )
    return source.read(spark).records.drop("ordinal")


def payload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every response so that failed, malformed or truncated ones do not go undetected."""
    return validate_responses(
        InputTables(spark, data_dir).api_responses,
        generate_scratch_path(spark, "verdicts"),
    ).verdicts


def envelope_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid responses into text records, each with its position in the response."""
    validated = judge_responses(
        InputTables(spark, data_dir).api_responses, TEXT_FIELDS, verbatim=True
    )
    return explode_records(validated, "response_id").withColumn(
        "ordinal", F.col("ordinal").cast("bigint")
    )


def records_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the JSON Lines dump to text files and read it back as text records."""
    dump_dir = generate_scratch_path(spark, "dump")
    write_dump(InputTables(spark, data_dir).record_lines, dump_dir)
    return validate_dump(
        spark, dump_dir, generate_scratch_path(spark, "records")
    ).records


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every raw record to a typed observation, flagging those whose period or value cannot be parsed."""
    return clean_records(InputTables(spark, data_dir).raw_records)


def observation_store_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw records into the observation store and return the latest value per series and month."""
    store = ObservationStore(spark, generate_scratch_path(spark, "observations"))
    store.load(InputTables(spark, data_dir).raw_records)
    return store.values.read()


def latest_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 5,000 observations across the markets' production series, as a row-limited request would."""
    tables = InputTables(spark, data_dir)
    return fetches.get_latest_observations(tables.observations, tables.markets)


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the requests to retry after an interrupted or partially failed run."""
    tables = InputTables(spark, data_dir)
    return fetches.find_requests_to_retry(tables.api_responses, tables.markets)


def fetch_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differences between each market's two latest successful fetches."""
    return fetches.diff_latest_responses(InputTables(spark, data_dir).api_responses)
