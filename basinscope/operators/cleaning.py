"""Parse raw text records into typed observations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basinscope.errors import require_no_invalid_rows
from basinscope.functions.columns import with_columns_evaluated_once
from basinscope.functions.parsing import (
    is_missing_period,
    is_missing_value,
    parse_period,
    parse_value,
)

# Rejection reasons for unparseable text. All other reasons indicate a missing field.
MALFORMED_REASONS = ("bad_period", "bad_value")


def cast_records(records: DataFrame) -> DataFrame:
    """Parse `period` and `value`, keeping the raw strings as `period_text` and `value_text`.

    `reason` is null for a valid record. Otherwise it is the first match among bad_period,
    bad_value, missing_period, missing_value and missing_series.
    """
    period_text = F.col("period_text")
    value_text = F.col("value_text")
    typed_records = with_columns_evaluated_once(
        records.withColumnsRenamed({"period": "period_text", "value": "value_text"}),
        period=parse_period(period_text),
        value=parse_value(value_text),
    )
    period_is_null = F.isnull("period")
    value_is_null = F.isnull("value")
    return typed_records.withColumn(
        "reason",
        F.when(period_is_null & ~is_missing_period(period_text), "bad_period")
        .when(value_is_null & ~is_missing_value(value_text), "bad_value")
        .when(period_is_null, "missing_period")
        .when(value_is_null, "missing_value")
        .when(F.isnull("series_id"), "missing_series"),
    )


def raise_on_malformed(typed_records: DataFrame) -> None:
    """Enforce strict mode by raising if any record failed to parse. Missing fields are allowed."""
    malformed = typed_records.filter(F.col("reason").isin(*MALFORMED_REASONS))
    require_no_invalid_rows(
        malformed.select("series_id", "period_text", "value_text", "reason"),
        "malformed records",
    )


def clean_records(raw_records: DataFrame, strict: bool = False) -> DataFrame:
    """Return one typed observation per raw record, with any parse error recorded in `problem`."""
    typed_records = cast_records(raw_records)
    if strict:
        raise_on_malformed(typed_records)
    reason = F.col("reason")
    return typed_records.withColumnRenamed("series_description", "description").select(
        "record_id",
        "period",
        "series_id",
        "description",
        "value",
        "unit",
        F.when(reason.isin(*MALFORMED_REASONS), reason).alias("problem"),
    )


def classify_records(records: DataFrame) -> DataFrame:
    """Parse records and set `outcome` to accepted or rejected. Only rejected records keep their raw text."""
    is_rejected = F.isnotnull("reason")
    raw_text_columns = {
        name: F.when(is_rejected, F.col(name)) for name in ("period_text", "value_text")
    }
    outcome = F.when(is_rejected, "rejected").otherwise("accepted")
    return cast_records(records).withColumns({**raw_text_columns, "outcome": outcome})


def classify_response_records(
    validated_responses: DataFrame, *extra_columns: str
) -> DataFrame:
    """Flatten validated responses into one table, so a single write keeps data and rejects consistent.

    Each record of a successful response has an `outcome` of accepted or rejected. Any other response
    produces a single row, marked empty or refused. `reason` explains why a row was not accepted.
    """
    response_columns = (
        "response_id",
        "market_id",
        "request_kind",
        *extra_columns,
        "accepted",
        "verdict",
    )
    records = validated_responses.select(
        *response_columns, F.posexplode_outer("records").alias("ordinal", "record")
    ).select(*response_columns, F.col("ordinal").cast("bigint"), "record.*")
    is_record = F.isnotnull("ordinal")
    outcome = (
        F.when(is_record, F.col("outcome"))
        .when(F.col("accepted"), "empty")
        .otherwise("refused")
    )
    reason = F.when(is_record, F.col("reason")).otherwise(F.col("verdict"))
    return (
        classify_records(records)
        .withColumns({"reason": reason, "outcome": outcome})
        .drop("accepted", "verdict")
    )
