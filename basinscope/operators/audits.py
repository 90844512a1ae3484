"""Data quality checks and profiling of the stored history, to catch issues that would silently bias the analyses."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basinscope.functions.columns import with_columns_evaluated_once
from basinscope.functions.history import month_start_date, value_at, year_of
from basinscope.functions.numeric import is_finite, percent_change
from basinscope.functions.units import normalize_unit
from basinscope.operators.series import (
    MONTH_ROW_COUNT,
    aggregate_by_month,
    collect_histories,
    compute_monthly_means,
    build_series_years,
    explode_history,
    explode_months,
)

# HyperLogLog sketches of 2**14 registers take 16 KB and have a typical relative error of 0.8%.
SKETCH_SIZE_LOG2 = 14
MERGE_GROUPS_PER_YEAR = 256
# The relative rank error of each year's swing quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def audit_coverage(observations: DataFrame, listed_series: DataFrame) -> DataFrame:
    """Count rows, missing values, gaps, duplicates and conflicts for each series observed or in `listed_series`."""
    series_years = aggregate_by_month(
        observations,
        rows=MONTH_ROW_COUNT,
        valued="count(value) {month}",
        differ="min(value) {month} < max(value) {month}",
    ).selectExpr(
        "series_id",
        "aggregate(rows, 0L, (total, count) -> total + count) AS rows",
        "aggregate(valued, 0L, (total, count) -> total + count) AS valued",
        "array_compact(transform(valued, (count, slot) -> if(count > 0, year * 12 + slot, NULL))) AS months",
        "size(filter(valued, count -> count > 1)) AS repeated",
        "size(filter(differ, differs -> differs)) AS conflicting",
    )
    months = F.col("valued_months")
    gaps = F.transform(
        months, lambda month, index: month - F.get(months, index - 1) - 1
    )
    first_month = F.array_min(months)
    last_month = F.array_max(months)
    profiles = (
        series_years.repartition("series_id")
        .groupBy("series_id")
        .agg(
            F.sum("rows").alias("row_count"),
            (F.sum("rows") - F.sum("valued")).alias("missing_values"),
            F.sort_array(F.flatten(F.collect_list("months"))).alias("valued_months"),
            F.sum("repeated").alias("repeated_months"),
            F.sum("conflicting").alias("conflicting_months"),
        )
        .select(
            "series_id",
            "row_count",
            "missing_values",
            F.size(months).cast("bigint").alias("months"),
            month_start_date(first_month).alias("first_period"),
            month_start_date(last_month).alias("last_period"),
            (last_month - first_month + 1 - F.size(months))
            .cast("bigint")
            .alias("gap_months"),
            F.array_max(gaps).cast("bigint").alias("longest_gap"),
            "repeated_months",
            "conflicting_months",
        )
    )
    listed_ids = (
        listed_series.select("series_id").distinct().withColumn("listed", F.lit(True))
    )
    return listed_ids.join(profiles, "series_id", "full").fillna(0).fillna(False)


def unit_mismatches(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the row count and period range for each series and unit that differs from the catalogue's unit."""
    # Aggregating by the raw unit first leaves only a few rows per series to normalize and join.
    raw_unit_stats = observations.groupBy("series_id", "unit").agg(
        F.count("*").alias("row_count"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
    )
    return (
        with_columns_evaluated_once(raw_unit_stats, found_unit=normalize_unit("unit"))
        .join(
            catalog.select("series_id", normalize_unit("unit").alias("expected_unit")),
            "series_id",
        )
        .filter("found_unit <> expected_unit")
        .groupBy("series_id", "found_unit", "expected_unit")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min("first_period").alias("first_period"),
            F.max("last_period").alias("last_period"),
        )
    )


def reconcile(
    observations: DataFrame,
    sources: Mapping[str, DataFrame],
    tolerance_percent: float = 1.0,
) -> DataFrame:
    """Compare each source's monthly means with those of the stored history, per series.

    Of the source's `months`, `unstored` counts those with no stored value, and `disputed` counts those
    that differ from the stored value by more than `tolerance_percent` of it.
    """
    tagged_sources = (
        sources[name].select(
            "series_id", F.lit(name).alias("source"), "period", "value"
        )
        for name in sources
    )
    source_means = compute_monthly_means(
        reduce(DataFrame.unionByName, tagged_sources), ["series_id", "source"]
    )
    stored_means = compute_monthly_means(observations).withColumnRenamed(
        "months", "stored"
    )
    joined = source_means.withColumnRenamed("months", "value").join(
        stored_means, ["series_id", "year"], "left"
    )
    abs_diff = F.abs(F.col("value") - F.col("stored"))
    return (
        explode_months(joined, "value", "stored")
        .filter("value IS NOT NULL")
        .groupBy("series_id", "source")
        .agg(
            F.count("*").alias("months"),
            F.count_if(F.isnull("stored")).alias("unstored"),
            F.count_if(abs_diff * 100 > F.abs("stored") * tolerance_percent).alias(
                "disputed"
            ),
            F.max(abs_diff).alias("largest_gap"),
        )
    )


def estimate_coverage(observations: DataFrame) -> DataFrame:
    """Count rows with finite values and estimate distinct series and series-months, per year and for 'all'.

    The table is scanned once. The per-task sketches are merged in two stages, since there are
    too few years to parallelize that work, and the overall row merges the yearly sketches.
    """

    def estimate_distinct(sketch_column: str) -> Column:
        merged = F.hll_union_agg(sketch_column)
        # Force a union, because the estimate of an unmerged sketch depends on the input row order.
        return F.hll_sketch_estimate(F.hll_union(merged, merged))

    distinct_keys = {
        "series_count": F.xxhash64("series_id"),
        "series_months": F.xxhash64("series_id", "period"),
    }
    sketches = (
        observations.filter(is_finite("value"))
        .select(
            "series_id",
            "period",
            (F.spark_partition_id() % MERGE_GROUPS_PER_YEAR).alias("merger"),
        )
        .groupBy(F.year("period").alias("year"), "merger")
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.hll_sketch_agg(key, SKETCH_SIZE_LOG2).alias(name)
                for name, key in distinct_keys.items()
            ),
        )
    )
    default_total_row = observations.sparkSession.sql(
        "SELECT 'all' AS span, 0L AS row_count"
    )
    return (
        sketches.withColumn(
            "span", F.explode(F.array(F.col("year").cast("string"), F.lit("all")))
        )
        .unionByName(default_total_row, allowMissingColumns=True)
        .groupBy("span")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(estimate_distinct(name).alias(name) for name in distinct_keys),
        )
    )


def swing_quantiles(observations: DataFrame) -> DataFrame:
    """Return each year's count and approximate quantiles of swings (absolute month-over-month percent changes)."""
    month = F.col("month")
    swing = F.abs(percent_change("value", value_at(F.col("history"), month - 1)))
    quantiles = F.percentile_approx(
        "swing", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        explode_history(collect_histories(build_series_years(observations)))
        .select(year_of(month).alias("year"), swing.alias("swing"))
        .filter("swing IS NOT NULL")
        .groupBy("year")
        .agg(
            F.count("*").alias("swings"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
