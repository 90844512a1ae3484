"""DataFrame helpers for document keys, column pass-through, and salted joins on skewed groups."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basinscope.operators.skew import (
    ROWS_PER_SALT_BUCKET,
    get_shuffle_partitions,
    salted_join,
)

KEY_TYPE = "struct<id: bigint, variant: bigint>"
NO_ID = 2**63 - 1


def document_key() -> Column:
    """Build a key from `doc_id` and `text` that sorts by id, nulls last, and distinguishes texts with the same id.

    The key depends only on the row, so it is deterministic across task retries.
    """
    variant = F.xxhash64("text", F.isnull("text"), F.isnull("doc_id"))
    # Match the nullable fields of stored keys. Otherwise a join would add an implicit cast and an extra shuffle.
    return F.struct(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)), variant
    ).cast(KEY_TYPE)


def wrap(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest all input columns in a `row` struct to avoid name collisions, and add `temp_columns` alongside it."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in temp_columns.items())
    )


def unwrap(wrapped: DataFrame, **results: Column) -> DataFrame:
    """Flatten `row` and append `results`. A result replaces any column with the same name, ignoring case."""
    names = wrapped.schema["row"].dataType.names
    columns = {
        name.lower() if name.lower() in results else name: F.col("row")[name]
        for name in names
    } | results
    return wrapped.select(*(column.alias(name) for name, column in columns.items()))


def deduplicate_documents(wrapped: DataFrame) -> DataFrame:
    """Keep one `row` per `document`, breaking ties by a hash of the non-text columns.

    Rows are partially deduplicated before the shuffle.
    """
    tiebreaker = F.xxhash64(F.to_json(F.col("row").dropFields("text")))
    row_number = F.row_number().over(Window.partitionBy("document").orderBy(tiebreaker))
    return wrapped.withColumn("place", row_number).filter("place = 1").drop("place")


def salted_join_groups(
    df: DataFrame,
    groups: DataFrame,
    on: list[str],
    salt_column: str,
    how: str = "inner",
) -> DataFrame:
    """Join `df` to `groups`, whose `size` column holds each group's row count. Salt large groups by `salt_column`."""
    num_salts = F.least(
        F.ceil(F.col("size") / ROWS_PER_SALT_BUCKET),
        F.lit(4 * get_shuffle_partitions(df.sparkSession)),
    )
    salt_buckets = groups.filter(F.col("size") > ROWS_PER_SALT_BUCKET).select(
        *on, F.explode(F.sequence(F.lit(1), num_salts))
    )
    return salted_join(df, groups, on, salt_column, how, salt_buckets, rows_per_lane=1)


def target_work_size(df: DataFrame, weight: Column, max_size: int) -> int:
    """Return the target `weight` per work unit: `max_size`, reduced by up to 32x so each task gets a few units."""
    total_weight = df.agg(F.sum(weight)).first()[0] or 0
    return min(
        max(
            total_weight // (4 * get_shuffle_partitions(df.sparkSession)),
            max_size // 32,
            1,
        ),
        max_size,
    )
