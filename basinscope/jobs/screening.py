"""Validate landed data and quarantine invalid records with their raw content."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinscope.errors import require_no_invalid_rows
from basinscope.sources.record_dump import read_dump
from basinscope.sources.responses import TEXT_FIELDS, judge_responses
from basinscope.sources.versions import VersionedFolder


class ValidatedResponses(NamedTuple):
    """Validation results for all responses, plus the refused responses with their status and body."""

    verdicts: DataFrame
    refused: DataFrame


class ValidatedDump(NamedTuple):
    """The text records parsed from a dump, plus the lines that failed to parse."""

    records: DataFrame
    unreadable: DataFrame


def _write_partitioned_by_flag(df: DataFrame, flag_column: str, path: str) -> DataFrame:
    """Write valid and invalid rows to separate partitions in a single pass, then read them back."""
    df.write.partitionBy(flag_column).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def validate_responses(
    responses: DataFrame, output_dir: str, strict: bool = False
) -> ValidatedResponses:
    """Validate every response and publish the results. In `strict` mode a refused response fails the run."""
    validated_df = judge_responses(responses).select(
        "response_id",
        "status",
        "verdict",
        "accepted",
        F.col("record_count").alias("records"),
        F.when(~F.col("accepted"), F.col("body")).alias("body"),
    )
    with VersionedFolder(responses.sparkSession, output_dir).publish() as version_dir:
        saved_df = _write_partitioned_by_flag(validated_df, "accepted", version_dir)
        refused_df = saved_df.filter("NOT accepted").select(
            "response_id", "status", "verdict", "body"
        )
        if strict:
            require_no_invalid_rows(refused_df.drop("body"), "refused responses")
    return ValidatedResponses(
        saved_df.select("response_id", "verdict", "accepted", "records"), refused_df
    )


def validate_dump(
    spark: SparkSession, dump_dir: str, output_dir: str, strict: bool = False
) -> ValidatedDump:
    """Publish a directory of JSON Lines files as a table. In `strict` mode a malformed line fails the run."""
    lines = read_dump(spark, dump_dir).withColumn(
        "line_text", F.when(~F.col("readable"), F.col("line_text"))
    )
    with VersionedFolder(spark, output_dir).publish() as version_dir:
        saved_df = _write_partitioned_by_flag(lines, "readable", version_dir)
        malformed_df = saved_df.filter("NOT readable").select("line_text")
        if strict:
            require_no_invalid_rows(malformed_df, "unreadable lines")
    return ValidatedDump(saved_df.filter("readable").select(*TEXT_FIELDS), malformed_df)
