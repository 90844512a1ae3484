"""Salting helpers for joins and groupings on skewed keys.

Most markets share one price, many may share one total, and one market may hold most series. The rows of a
hot key are hashed into salt buckets (the `lane` column), and the other side is replicated once per bucket.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_SALT_BUCKET = 1_000
# Salt only this many of the hottest keys to bound the size of their broadcast. Any other key
# holds under a ten-thousandth of the rows and is joined without salting.
MAX_HOT_KEYS = 10_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _get_max_salt_buckets(df: DataFrame) -> int:
    """Return the salt bucket limit. Hash partitioning needs several buckets per partition to balance the load."""
    return 4 * get_shuffle_partitions(df.sparkSession)


def _is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's auto-broadcast join threshold."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        threshold >= 0
        and int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def _hash_salt(hash_col: str, num_buckets: Column | int) -> Column:
    # The salt is never null, but the coalesce stops joins from pushing a null check on the hash down to the scan.
    return F.coalesce(F.pmod(F.xxhash64(hash_col), num_buckets).cast("int"), F.lit(0))


def _explode_salts(num_buckets: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), num_buckets - 1))


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    hash_col: str,
    how: str = "inner",
    census: DataFrame | None = None,
    rows_per_lane: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Inner or left join a possibly skewed `df` to a `lookup` that has few rows per join key.

    Hot keys are salted by hashing `hash_col`, with a target bucket size of `rows_per_lane`; other keys are not
    replicated. Key frequencies are counted in `df`, or in `census`, a cheaper DataFrame with some or all join keys.
    If either side is small enough for Spark to broadcast, skew is not a concern and counting and salting are skipped.
    """
    if _is_broadcastable(df) or _is_broadcastable(lookup):
        return df.join(lookup, list(on), how)
    census = df if census is None else census
    key_cols = [name for name in on if name in census.columns]
    buckets_per_key = F.least(
        F.ceil(F.count("*") / rows_per_lane), F.lit(_get_max_salt_buckets(df))
    ).cast("int")
    hot_keys = F.broadcast(
        census.groupBy(key_cols)
        .agg(buckets_per_key.alias("lanes"))
        .filter("lanes > 1")
        .orderBy(F.desc("lanes"), *key_cols)
        .limit(MAX_HOT_KEYS)
    )
    num_buckets = F.coalesce("lanes", F.lit(1))
    left = df.join(hot_keys, key_cols, "left").select(
        *df.columns, _hash_salt(hash_col, num_buckets).alias("lane")
    )
    right = lookup.join(hot_keys, key_cols, "left").select(
        *lookup.columns, _explode_salts(num_buckets).alias("lane")
    )
    return left.join(right, [*on, "lane"], how).drop("lane")


def salted_cross_join(df: DataFrame, small_df: DataFrame, hash_col: str) -> DataFrame:
    """Cross join `df` with `small_df` by replicating `small_df` to every salt bucket."""
    num_buckets = _get_max_salt_buckets(df)
    replicated = small_df.withColumn("lane", _explode_salts(F.lit(num_buckets)))
    return (
        df.withColumn("lane", _hash_salt(hash_col, num_buckets))
        .join(replicated, "lane")
        .drop("lane")
    )


def split_groups_into_blocks(
    df: DataFrame, group_cols: Sequence[str], hash_col: str, block_size: int
) -> DataFrame:
    """Split each group into blocks of about `block_size` rows, adding their count `blocks` and index `block`."""
    keys = list(group_cols)
    hot_keys = (
        df.groupBy(keys)
        .agg(F.ceil(F.count("*") / block_size).cast("int").alias("blocks"))
        .filter("blocks > 1")
    )
    # Salt the block count lookup too. A hot key has more rows than salt values, so replication is cheap.
    joined = df.withColumn("salt", _hash_salt(hash_col, block_size)).join(
        hot_keys.withColumn("salt", _explode_salts(F.lit(block_size))),
        [*keys, "salt"],
        "left",
    )
    num_blocks = F.coalesce("blocks", F.lit(1))
    return joined.select(
        *df.columns,
        num_blocks.alias("blocks"),
        _hash_salt(hash_col, num_blocks).alias("block"),
    )
