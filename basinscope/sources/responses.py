"""Validate and decode the service's JSON responses.

A response is *valid* if its status is below 400 and its body is complete, well-formed JSON with an array
of objects at response.data. Each object is one record.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basinscope.functions.columns import with_columns_evaluated_once
from basinscope.functions.parsing import (
    decode_object,
    decoded_object,
    is_json,
    quote_numeric_values,
)

# The service truncates responses at this many records, silently dropping the oldest months.
MAX_RECORDS_PER_RESPONSE = 5000
MIN_ERROR_STATUS = 400
# Maps each column name to its JSON key in a record.
RECORD_KEYS = {
    "period": "period",
    "series_id": "seriesId",
    "series_description": "seriesDescription",
    "value": "value",
    "unit": "unit",
}
TEXT_FIELDS = tuple(RECORD_KEYS)
REQUEST_KEY_COLUMNS = ("market_id", "request_kind")


def build_string_fields_ddl(field_names: Iterable[str]) -> str:
    """Build the DDL field list for a struct whose fields are all strings."""
    return ", ".join(f"{name}: string" for name in field_names)


def judge_responses(
    responses: DataFrame, fields: Sequence[str] = (), verbatim: bool = False
) -> DataFrame:
    """Validate a response log, adding `verdict`, `accepted`, `record_count` and `records` columns.

    The verdict is the first match among no_answer, http_error, bad_json, no_data, empty,
    capped and ok. The last three are accepted; the others have null `records` and `record_count`.
    Only the requested record `fields` are decoded. If `verbatim` is set, unquoted numeric values
    keep their original text, at the cost of an extra pass over the body.
    """
    body = F.col("body")
    status = F.col("status")
    data = F.col("data")
    envelope_schema = f"response: struct<data: array<struct<{build_string_fields_ddl(RECORD_KEYS[name] for name in fields)}>>>"
    success_body = F.when(
        status < MIN_ERROR_STATUS, quote_numeric_values(body) if verbatim else body
    )
    decoded = with_columns_evaluated_once(
        responses, decoded=decode_object(success_body, envelope_schema)
    )
    unpacked = decoded.withColumn(
        "data", decoded_object(F.col("decoded"))["response"]["data"]
    )

    size_verdict = (
        F.when(F.size(data) == 0, "empty")
        .when(F.size(data) >= MAX_RECORDS_PER_RESPONSE, "capped")
        .otherwise("ok")
    )
    # Only bodies that don't match the envelope schema are parsed again, to check whether they are valid JSON.
    verdict = (
        F.when(status.isNull(), "no_answer")
        .when(status >= MIN_ERROR_STATUS, "http_error")
        .when(F.forall(data, lambda record: record.isNotNull()), size_verdict)
        .when(is_json(body), "no_data")
        .otherwise("bad_json")
    )
    is_accepted = F.col("verdict").isin("empty", "capped", "ok")
    return with_columns_evaluated_once(unpacked, verdict=verdict).select(
        *responses.columns,
        "verdict",
        is_accepted.alias("accepted"),
        F.when(is_accepted, F.size(data)).cast("bigint").alias("record_count"),
        F.when(
            is_accepted, data.cast(f"array<struct<{build_string_fields_ddl(fields)}>>")
        ).alias("records"),
    )


def explode_records(validated: DataFrame, *keep_columns: str) -> DataFrame:
    """Return one row per record, with `keep_columns`, its `ordinal` in the response and its string fields."""
    return validated.select(
        *keep_columns, F.posexplode("records").alias("ordinal", "record")
    ).select(*keep_columns, "ordinal", "record.*")


def get_latest_responses(
    responses: DataFrame, partition_by: Sequence[Column | str], count: int = 1
) -> DataFrame:
    """Return the latest `count` responses per group, ranked by `recency` (1 is the latest).

    Spark also applies the limit before the shuffle, so a frequently repeated request doesn't cause skew.
    """
    recency_window = Window.partitionBy(*partition_by).orderBy(
        F.desc("fetched_at"), F.desc("response_id")
    )
    return responses.withColumn("recency", F.row_number().over(recency_window)).filter(
        F.col("recency") <= count
    )
