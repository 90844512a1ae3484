"""Aggregation of observations into monthly values, yearly volumes and growth per series.

Every analysis starts with one aggregation, the only step that reads all observations. It groups by
series and year, with one array element per month. Map-side partial aggregation combines duplicates,
so a frequently reloaded price causes no skew, and one row per year is shuffled instead of twelve.
After this step, each series has at most one row per calendar year.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from basinscope.functions.numeric import (
    finite_or_null,
    is_finite,
    percent_change,
    split_double,
)

# SQL templates for `aggregate_by_month`, where {month} expands to a FILTER clause for one month. `value` is
# null unless finite, and is split into `high` and `low` parts whose sums don't depend on row order.
MONTH_MEAN = "try_divide(sum(high) {month}, count(high) {month}) + try_divide(sum(low) {month}, count(high) {month})"
MONTH_SUM = (
    "if(count(*) {month} > 0, coalesce(sum(high) {month} + sum(low) {month}, 0), NULL)"
)
MONTH_ROW_COUNT = "count(*) {month}"
# Sums and counts of finite values. Unlike means, these are additive and can be re-aggregated.
MONTH_TOTALS = {
    "high": "coalesce(sum(high) {month}, 0)",
    "low": "coalesce(sum(low) {month}, 0)",
    "counts": "count(high) {month}",
}


def series_window() -> WindowSpec:
    """Return a window partitioned by `series_id`."""
    return Window.partitionBy("series_id")


def _group_by_year(
    observations: DataFrame, keys: Sequence[str], keep_all: bool = False
) -> GroupedData:
    value = finite_or_null(F.col("value")).alias("value")
    high, low = split_double(F.col("value"))
    # Filter nulls explicitly. Null filters inferred from joins would differ between downstream
    # consumers and prevent them from sharing one scan.
    return (
        observations.select(
            *keys,
            F.year("period").alias("year"),
            F.month("period").alias("month"),
            value,
        )
        .filter("true" if keep_all else "series_id IS NOT NULL AND year IS NOT NULL")
        .withColumns({"high": high, "low": low})
        .groupBy(*keys, "year")
    )


def _build_monthly_sql(template: str, separator: str) -> str:
    return separator.join(
        template.format(month=f"FILTER (WHERE month = {month})")
        for month in range(1, 13)
    )


def aggregate_by_month(
    observations: DataFrame,
    keys: Sequence[str] = ("series_id",),
    keep_all: bool = False,
    **aggregates: str,
) -> DataFrame:
    """Return one row per `keys` and `year`, with an array of twelve monthly results for each aggregate.

    Rows with a null `series_id` or `period` are dropped unless `keep_all` is set.
    """
    agg_exprs = (
        F.expr(f"array({_build_monthly_sql(template, ', ')})").alias(name)
        for name, template in aggregates.items()
    )
    return _group_by_year(observations, keys, keep_all).agg(*agg_exprs)


def compute_monthly_means(
    observations: DataFrame, keys: Sequence[str] = ("series_id",)
) -> DataFrame:
    """Aggregate finite observations into a `months` array of twelve monthly means per `keys` and `year`."""
    return aggregate_by_month(
        observations.filter(is_finite("value")), keys, months=MONTH_MEAN
    )


def compute_monthly_totals(
    observations: DataFrame, keys: Sequence[str] = ("series_id",)
) -> DataFrame:
    """Aggregate finite observations into the `MONTH_TOTALS` arrays per `keys` and `year`."""
    return aggregate_by_month(
        observations.filter(is_finite("value")), keys, **MONTH_TOTALS
    )


def pooled_means(factor: str = "1", among: str = "true") -> Column:
    """Aggregate `compute_monthly_totals` rows matching `among` into twelve monthly means, scaling rows by `factor`."""

    def build_mean_sql(part: str, month_idx: int) -> str:
        filter_sql = f"FILTER (WHERE {among})"
        return f"try_divide(sum({part}[{month_idx}] * {factor}) {filter_sql}, sum(counts[{month_idx}]) {filter_sql})"

    return F.array(
        *(
            F.expr(f"{build_mean_sql('high', i)} + {build_mean_sql('low', i)}")
            for i in range(12)
        )
    )


def month_presence_mask(condition: str) -> Column:
    """Aggregate `compute_monthly_totals` rows into monthly flags, true where a row matching `condition` has a value."""
    return F.array(
        *(
            F.expr(f"bool_or(({condition}) AND counts[{month_idx}] > 0)")
            for month_idx in range(12)
        )
    )


def explode_months(yearly_df: DataFrame, *array_cols: str) -> DataFrame:
    """Explode each yearly row into twelve rows, each with its `period` and that month's element of `array_cols`."""
    other_cols = [
        name for name in yearly_df.columns if name not in (*array_cols, "year")
    ]
    month_idx = F.col("slot")
    return yearly_df.withColumn("slot", F.explode(F.expr("sequence(0, 11)"))).select(
        *other_cols,
        F.make_date("year", month_idx + 1, F.lit(1)).alias("period"),
        *(F.get(name, month_idx).alias(name) for name in array_cols),
    )


def build_series_years(observations: DataFrame) -> DataFrame:
    """Repartition `compute_monthly_means` output by series, so per-series operations need no further shuffle."""
    return compute_monthly_means(observations).repartition("series_id")


def compute_monthly_values(observations: DataFrame) -> DataFrame:
    """Return `series_id`, `period` and `value`, the mean of the month's finite observations."""
    yearly_df = build_series_years(observations).withColumnRenamed("months", "value")
    return explode_months(yearly_df, "value").filter("value IS NOT NULL")


def compute_yearly_volumes(observations: DataFrame) -> DataFrame:
    """Return `series_id`, `year` and `vol`, the mean of the monthly means. Partial years are included.

    The monthly `high` and `low` parts are summed separately, which is as accurate as `array_mean`
    but still supports Spark code generation.
    """
    high_sql, low_sql = (
        _build_monthly_sql(
            f"coalesce(try_divide(sum({part}) {{month}}, count(high) {{month}}), 0)",
            " + ",
        )
        for part in ("high", "low")
    )
    mean_sql = f"try_divide(({high_sql}) + ({low_sql}), {_build_monthly_sql('sign(count(high) {month})', ' + ')})"
    volume = F.expr(f"if(min(value) = max(value), min(value), {mean_sql})")
    return _group_by_year(observations.filter(is_finite("value")), ["series_id"]).agg(
        volume.alias("vol")
    )


def collect_histories(years: DataFrame, key: str = "series_id") -> DataFrame:
    """Aggregate `build_series_years` output into one row per `key` with its `history`; see `functions.history`."""
    months_by_year = F.map_from_entries(F.collect_list(F.struct("year", "months")))
    grouped_df = years.groupBy(key).agg(months_by_year.alias("by_year"))

    first_year = F.array_min(F.map_keys("by_year"))
    last_year = F.array_max(F.map_keys("by_year"))
    empty_year = F.array_repeat(F.lit(None).cast("double"), 12)
    years = F.transform(
        F.sequence(first_year, last_year),
        lambda year: F.coalesce(F.col("by_year")[year], empty_year),
    )
    history = F.struct(
        (first_year * 12).alias("start"), F.flatten(years).alias("values")
    )
    return grouped_df.select(key, history.alias("history"))


def explode_history(df: DataFrame) -> DataFrame:
    """Explode `history` into one row per `month` index with a non-null `value`, keeping the `history` column."""
    monthly_df = df.select(
        "*", F.posexplode("history.values").alias("offset", "value")
    ).filter("value IS NOT NULL")
    return monthly_df.select(
        *df.columns, (F.col("history.start") + F.col("offset")).alias("month"), "value"
    )


def with_growth(
    values: DataFrame, value: str = "vol", order: str = "year"
) -> DataFrame:
    """Add `growth`, the percentage change from the series' previous value, or null if that is missing or zero."""
    return values.withColumn(
        "growth",
        percent_change(value, F.lag(value).over(series_window().orderBy(order))),
    )


def compute_yearly_growth(observations: DataFrame) -> DataFrame:
    """Return `series_id`, `year`, `vol` and `growth` for each year in which a series has a volume."""
    return with_growth(compute_yearly_volumes(observations))
