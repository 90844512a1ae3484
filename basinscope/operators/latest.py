"""Last-write-wins deduplication, which lets stored tables ignore duplicates and stale, late-arriving rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basinscope.functions.numeric import is_finite
from basinscope.operators.series import aggregate_by_month, explode_months


def get_latest_rows(
    df: DataFrame, key_columns: Sequence[str], order_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to `order_columns`.

    Using an aggregate deduplicates hot keys before the shuffle and also works on streaming DataFrames.
    """
    value_columns = [
        name for name in df.columns if name not in (*key_columns, *order_columns)
    ]
    return (
        df.groupBy(*key_columns)
        .agg(F.max(F.struct(*order_columns, *value_columns)).alias("last"))
        .select(*key_columns, "last.*")
    )


def filter_new_or_updated(
    incoming: DataFrame,
    stored: DataFrame,
    key_columns: Sequence[str],
    order_columns: Sequence[str],
) -> DataFrame:
    """Return the incoming rows that have a new key or are later than the stored row by `order_columns`.

    Keys must be unique. The `replaced` struct holds the stored row, or null for a new key.
    """
    existing = stored.select(
        *key_columns,
        F.struct(*(name for name in stored.columns if name not in key_columns)).alias(
            "replaced"
        ),
    )
    is_newer = F.struct(*order_columns) > F.struct(
        *(f"replaced.{name}" for name in order_columns)
    )
    return incoming.join(existing, list(key_columns), "left").filter(
        F.isnull("replaced") | is_newer
    )


def get_last_loaded_values(observations: DataFrame) -> DataFrame:
    """Return the most recently loaded finite `value` per series and month, breaking ties by largest value.

    `get_latest_rows` would sort and shuffle every observation; this shuffles one row per series, load and year.
    Each partition is ordered by year. The sort runs before each year is exploded into twelve rows.
    """
    max_per_load = aggregate_by_month(
        observations.filter(is_finite("value")),
        ["series_id", "loaded_at"],
        largest="max(value) {month}",
    )

    def build_monthly_aggregates(sql_template: str) -> Column:
        expressions = (
            f"{sql_template.format(month_index)} FILTER (WHERE largest[{month_index}] IS NOT NULL)"
            for month_index in range(12)
        )
        return F.expr(f"array({', '.join(expressions)})")

    series_years = max_per_load.groupBy("series_id", "year").agg(
        build_monthly_aggregates("max_by(largest[{}], loaded_at)").alias("value"),
        build_monthly_aggregates("max(loaded_at)").alias("loaded_at"),
    )
    sorted_years = series_years.sortWithinPartitions("year", "series_id")
    return explode_months(sorted_years, "value", "loaded_at").filter(
        "value IS NOT NULL"
    )
