"""Live and replay clients for the outlook API. Both map a DataFrame of requests to responses."""

import re
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import urlencode, urlsplit
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basinscope.sources.responses import MAX_RECORDS_PER_RESPONSE
from basinscope.sources.scratch import materialize

# API query parameters: monthly values, newest first, at the maximum page size.
REQUEST_PARAMETERS = {
    "data[]": "value",
    "frequency": "monthly",
    "sort[0][column]": "period",
    "sort[0][direction]": "desc",
    "length": MAX_RECORDS_PER_RESPONSE,
}
SERIES_PARAMETER = "facets[seriesId][]"
KEY_PARAMETER = "api_key"

THROTTLED_STATUS = 429
MIN_SERVER_ERROR_STATUS = 500
REDACTED_KEY = "***"
# A shorter key could match part of an ID or number by chance, so it is redacted only as a standalone token.
DISTINCTIVE_KEY_LENGTH = 8

Reply = tuple[int | None, str | None]


class Service(Protocol):
    """Interface for clients that fetch series data."""

    def answer(self, requests_df: DataFrame, api_key: str) -> DataFrame:
        """Return a response log covering `requests_df` (`market_id`, `request_kind`, `requested_series`)."""


@dataclass(frozen=True)
class StoredService:
    """Replays logged responses. Requires no network access or API key."""

    log: DataFrame

    def answer(self, requests_df: DataFrame, api_key: str) -> DataFrame:
        """Return the full log; callers filter it to the series they need."""
        return self.log


def http_get(url: str, timeout: float) -> Reply:
    """Send a GET request and return its status and body, including for HTTP error statuses."""
    try:
        with urlopen(url, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8", "replace")
    except HTTPError as error:
        return error.code, error.read().decode("utf-8", "replace")


@dataclass(frozen=True)
class LiveService:
    """Calls the API at `url` from the executors, with at most `connections` concurrent requests."""

    url: str
    connections: int = 8
    attempts: int = 3
    timeout_seconds: float = 60.0
    backoff_seconds: float = 2.0
    transport: Callable[[str, float], Reply] = http_get

    def __post_init__(self) -> None:
        parsed_url = urlsplit(self.url)
        if parsed_url.scheme not in ("http", "https") or parsed_url.query:
            raise ValueError(
                "The service's address must be an http or https URL without parameters"
            )

    def answer(self, requests_df: DataFrame, api_key: str) -> DataFrame:
        """Send the requests eagerly and return one row per attempt.

        Responses are materialized immediately so that downstream actions never call the API again.
        """

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                log_schema = pa.schema(
                    [
                        *batch.schema,
                        ("fetched_at", pa.timestamp("us")),
                        ("status", pa.int32()),
                        ("body", pa.string()),
                    ]
                )
                for request in batch.to_pylist():
                    attempts = self._attempts(request["requested_series"], api_key)
                    yield pa.RecordBatch.from_pylist(
                        [request | attempt for attempt in attempts], log_schema
                    )

        params_df = requests_df.select("market_id", "request_kind", "requested_series")
        responses_df = params_df.repartition(
            self.connections, *params_df.columns
        ).mapInArrow(
            fetch_partition,
            f"{params_df.schema.toDDL()}, fetched_at timestamp_ntz, status int, body string",
        )
        return materialize(
            responses_df.select(
                F.monotonically_increasing_id().alias("response_id"), "*"
            ),
            "responses",
        )

    def _attempts(self, series_ids: Sequence[str], api_key: str) -> Iterator[dict]:
        """Yield each attempt, retrying transport errors, throttling and server errors with exponential backoff."""
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.backoff_seconds * 2 ** (attempt - 1))
            status, body = self._get(series_ids, api_key)
            yield {
                "fetched_at": datetime.now(UTC).replace(tzinfo=None),
                "status": status,
                "body": body,
            }
            if (
                status is not None
                and status != THROTTLED_STATUS
                and status < MIN_SERVER_ERROR_STATUS
            ):
                return

    def _get(self, series_ids: Sequence[str], api_key: str) -> Reply:
        query = urlencode(
            {
                KEY_PARAMETER: api_key,
                SERIES_PARAMETER: series_ids,
                **REQUEST_PARAMETERS,
            },
            doseq=True,
        )
        try:
            status, body = self.transport(f"{self.url}?{query}", self.timeout_seconds)
        except (OSError, HTTPException, ValueError):
            # These errors may include the URL and leak the API key, so log a null status and body instead.
            return None, None
        # Redact the API key: the service echoes it in the response body, which is logged.
        return status, redact_api_key(body, api_key) if body and api_key else body


def redact_api_key(text: str, api_key: str) -> str:
    """Redact the API key from `text`, including its URL-, JSON-, HTML- and double-escaped forms."""

    def build_char_pattern(char: str) -> str:
        percent_encoded = "".join(f"%(?:25)*{byte:02x}" for byte in char.encode())
        escaped = rf"{percent_encoded}|\\+(?:u|x)0*{ord(char):x}|&#0*{ord(char)};|&#x0*{ord(char):x};"
        symbol_escapes = (
            "" if char.isalnum() else rf"|\\+{re.escape(char)}|&\w+;|\+|%2[Bb]"
        )
        return f"(?:(?i:{escaped}){symbol_escapes}|{re.escape(char)})"

    pattern = "".join(map(build_char_pattern, api_key))
    if len(api_key) < DISTINCTIVE_KEY_LENGTH:
        after_escape = r"(?<=%\w\w)|(?<=%25\w\w)|(?<=\\u\w{4})|(?<=\\x\w\w)|(?<=\\\w)"
        pattern = rf"(?:(?<![\w.-])|{after_escape}){pattern}(?![\w-]|\.\d)"
    return re.sub(pattern, REDACTED_KEY, text)
