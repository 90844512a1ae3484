"""Distributed row numbering that avoids moving a whole table or large group into a single partition."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basinscope.operators.skew import salted_join
from basinscope.sources.scratch import checkpoint_reliably

# Maximum group size to sort in a single task.
MAX_WINDOW_ROWS = 200_000


def with_ordinal(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    expand: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Sort `rows` and prepend a consecutive, zero-based `ordinal` column.

    A checkpoint keeps the sorted partitions stable. Rows are numbered within each partition, then offset
    using the collected partition sizes. The result remains sorted. `expand`, which must not shuffle,
    runs between sorting and numbering, so compact rows are sorted and the expanded rows are numbered.
    """
    rows = expand(checkpoint_reliably(rows.orderBy(*order_by)))
    indexed_df = rows.withColumns(
        {"slice": F.spark_partition_id(), "position": F.monotonically_increasing_id()}
    )
    partition_stats = sorted(
        indexed_df.groupBy("slice").agg(F.min("position"), F.count("*")).collect()
    )

    offsets = [0] * (partition_stats[-1]["slice"] + 1 if partition_stats else 1)
    cumulative_count = 0
    for partition_id, first_position, row_count in partition_stats:
        offsets[partition_id] = cumulative_count - first_position
        cumulative_count += row_count
    ordinal = F.col("position") + F.get(F.lit(offsets), F.col("slice"))
    return indexed_df.select(ordinal.alias("ordinal"), *rows.columns)


def rank_within_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    largest_group: int,
) -> DataFrame:
    """Add `place`, the one-based row number within each group, and `group_size`.

    `largest_group` is the caller's upper bound on group size. Up to `MAX_WINDOW_ROWS`, a window
    function is used; above that, the groups are ranked with a distributed sort.
    """
    if largest_group <= MAX_WINDOW_ROWS:
        window = Window.partitionBy(*group_cols).orderBy(*order_by)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return rows.withColumns(
            {
                "place": F.row_number().over(window),
                "group_size": F.count("*").over(full_window),
            }
        )

    indexed_df = with_ordinal(rows, [*group_cols, *order_by])
    stats_df = indexed_df.groupBy(*group_cols).agg(
        F.min("ordinal").alias("first"), F.count("*").alias("group_size")
    )
    rank = F.col("ordinal") - F.col("first") + 1
    return salted_join(indexed_df, stats_df, group_cols, "ordinal").select(
        *rows.columns, rank.alias("place"), "group_size"
    )
