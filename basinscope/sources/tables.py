"""Schemas and readers for the input tables, each a Parquet file or directory named NAME.parquet."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "markets": (
        "market_id bigint, market_name string, basin_a string, basin_b string, total_series string, "
        "price_series string"
    ),
    "series_catalog": (
        "series_id string, market_id bigint, kind string, parent_id string, series_alias string, unit string"
    ),
    "price_catalog": "series_id string, series_alias string, unit string",
    "observations": (
        "series_id string, period date, value double, description string, unit string, loaded_at timestamp_ntz"
    ),
    "raw_records": (
        "record_id bigint, period string, series_id string, series_description string, value string, "
        "unit string, fetched_at timestamp_ntz"
    ),
    "api_responses": (
        "response_id bigint, market_id bigint, request_kind string, requested_series array<string>, "
        "fetched_at timestamp_ntz, status int, body string"
    ),
    "record_lines": "line_id bigint, line_text string",
    "release_values": (
        "update_id bigint, series_id string, release_date date, period date, value double, "
        "received_at timestamp_ntz"
    ),
}


@dataclass(frozen=True)
class InputTables:
    """Reads the input tables stored in one directory."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a full table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream, with at most `files_per_batch` files per micro-batch."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source rejects a single-file path, but accepts a glob matching a file or a directory.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    @property
    def markets(self) -> DataFrame:
        """One row per market, with its two basin series, total series and price series."""
        return self.read("markets")

    @property
    def series_catalog(self) -> DataFrame:
        """One row per production series, with its market, kind and parent."""
        return self.read("series_catalog")

    @property
    def price_catalog(self) -> DataFrame:
        """One row per price benchmark."""
        return self.read("price_catalog")

    @property
    def observations(self) -> DataFrame:
        """The typed, append-only history of all series. A series can have multiple rows per month."""
        return self.read("observations")

    @property
    def raw_records(self) -> DataFrame:
        """Landed records with the five API fields as unparsed strings."""
        return self.read("raw_records")

    @property
    def api_responses(self) -> DataFrame:
        """The API response log, one row per attempt."""
        return self.read("api_responses")

    @property
    def record_lines(self) -> DataFrame:
        """A dump of records as JSON lines."""
        return self.read("record_lines")

    @property
    def release_values(self) -> DataFrame:
        """The feed of monthly outlook releases."""
        return self.read("release_values")
