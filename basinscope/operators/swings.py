"""Volatility statistics and outlier detection per series. A swing is the absolute value of a growth rate.

Most functions take `growth`, the DataFrame returned by `series.compute_yearly_growth`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basinscope.functions.numeric import percent_of
from basinscope.functions.statistics import (
    STRICT_Z,
    THRESHOLD_MULTIPLIER,
    exceeds_z_cutoff,
    exceeds_threshold,
    highest,
    swing_zscore,
    threshold_flag,
)
from basinscope.operators.ranking import rank_within_group
from basinscope.operators.series import series_window


def add_swing_scores(
    growth: DataFrame, multiplier: float = THRESHOLD_MULTIPLIER
) -> DataFrame:
    """Add the threshold `flag` and z-score `z` of each swing, relative to its series' full history."""
    window = series_window()
    return growth.withColumns(
        {
            "flag": threshold_flag("growth", window, multiplier),
            "z": swing_zscore("growth", window),
        }
    )


def find_zscore_outliers(growth: DataFrame, cutoff: float = STRICT_Z) -> DataFrame:
    """Return the rows whose swing has a z-score beyond `cutoff`, with the score in column `z`."""
    return growth.withColumn("z", swing_zscore("growth", series_window())).filter(
        exceeds_z_cutoff("z", cutoff)
    )


def swing_statistics(growth: DataFrame) -> DataFrame:
    """Compute each series' year and swing counts, and the mean and sample standard deviation of its swings."""
    swing = F.abs("growth")
    return growth.groupBy("series_id").agg(
        F.count("*").alias("years"),
        F.count(swing).alias("swings"),
        F.avg(swing).alias("mean_swing"),
        F.stddev_samp(swing).alias("std_swing"),
    )


def compute_rolling_flags(
    growth: DataFrame,
    radius_years: int = 2,
    min_neighbours: int = 2,
    multiplier: float = THRESHOLD_MULTIPLIER,
) -> DataFrame:
    """Flag each swing against the rolling mean of the surrounding calendar years, and against its whole series."""
    swing = F.abs("growth")
    window = series_window().orderBy("year")
    preceding = window.rangeBetween(-radius_years, -1)
    following = window.rangeBetween(1, radius_years)
    neighbour_count = F.count(swing).over(preceding) + F.count(swing).over(following)
    swing_sum = F.zeroifnull(F.sum(swing).over(preceding)) + F.zeroifnull(
        F.sum(swing).over(following)
    )
    return (
        growth.filter("growth IS NOT NULL")
        .withColumn(
            "local_mean",
            F.when(
                neighbour_count >= min_neighbours,
                F.try_divide(swing_sum, neighbour_count),
            ),
        )
        .select(
            "series_id",
            "year",
            "growth",
            "local_mean",
            exceeds_threshold(swing, F.col("local_mean"), multiplier).alias(
                "local_flag"
            ),
            threshold_flag("growth", series_window(), multiplier).alias("history_flag"),
        )
    )


def compare_outlier_methods(
    growth: DataFrame,
    multiplier: float = THRESHOLD_MULTIPLIER,
    cutoff: float = STRICT_Z,
) -> DataFrame:
    """Count each series' swings flagged by the threshold only, the z-score only, both or neither."""
    is_threshold_outlier = F.col("flag")
    is_z_outlier = exceeds_z_cutoff("z", cutoff)
    return (
        add_swing_scores(growth.filter("growth IS NOT NULL"), multiplier)
        .groupBy("series_id")
        .agg(
            F.count_if(is_threshold_outlier & is_z_outlier).alias("by_both"),
            F.count_if(is_threshold_outlier & ~is_z_outlier).alias("threshold_only"),
            F.count_if(~is_threshold_outlier & is_z_outlier).alias("z_only"),
            F.count_if(~is_threshold_outlier & ~is_z_outlier).alias("by_neither"),
        )
    )


def volatile_episodes(
    growth: DataFrame, multiplier: float = THRESHOLD_MULTIPLIER
) -> DataFrame:
    """Find each run of consecutive flagged calendar years, along with the year of its largest swing."""
    # Gaps and islands: year minus row number is constant within a run, so it serves as the run ID.
    run_id = F.col("year") - F.row_number().over(series_window().orderBy("year"))
    peak = highest(F.abs("growth"), "year", "growth")
    return (
        add_swing_scores(growth, multiplier)
        .filter("flag")
        .withColumn("run", run_id)
        .groupBy("series_id", "run")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            peak["year"].alias("peak_year"),
            peak["growth"].alias("peak_growth"),
        )
        .drop("run")
    )


def record_years(growth: DataFrame) -> DataFrame:
    """Return each series' peak, largest absolute and relative increases, and latest volume as a percentage of peak."""
    changes = growth.withColumn(
        "rise", F.col("vol") - F.lag("vol").over(series_window().orderBy("year"))
    )
    peak, max_increase, max_growth = (
        highest(F.col(name), "year", name) for name in ("vol", "rise", "growth")
    )
    return changes.groupBy("series_id").agg(
        peak["year"].alias("peak_year"),
        peak["vol"].alias("peak_vol"),
        max_increase["year"].alias("rise_year"),
        max_increase["rise"].alias("top_rise"),
        max_growth["year"].alias("growth_year"),
        max_growth["growth"].alias("top_growth"),
        percent_of(F.max_by("vol", "year"), peak["vol"]).alias("last_pct_of_peak"),
    )


def summarise_swings_by_age(growth: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the count, mean and exact median of swings per kind and age, across all series in the catalog.

    Age is the number of years since a series' first year with a positive volume.
    """
    start_year = F.min(F.when(F.col("vol") > 0, F.col("year"))).over(series_window())
    swings = (
        growth.select(
            "series_id",
            (F.col("year") - start_year).alias("age"),
            F.abs("growth").alias("swing"),
        )
        .filter("age >= 1 AND swing IS NOT NULL")
        .join(catalog.select("series_id", "kind"), "series_id")
    )
    # A series has at most one swing per age, so the catalog's row count bounds the group size.
    ranked = rank_within_group(
        swings, ["kind", "age"], ["swing", "series_id"], largest_group=catalog.count()
    )
    is_median_row = F.abs(F.col("group_size") + 1 - F.col("place") * 2) <= 1
    return ranked.groupBy("kind", "age").agg(
        F.count("*").alias("swings"),
        F.avg("swing").alias("mean_swing"),
        F.avg(F.when(is_median_row, F.col("swing"))).alias("median_swing"),
    )


def count_shocks_by_year(
    growth: DataFrame, catalog: DataFrame, multiplier: float = THRESHOLD_MULTIPLIER
) -> DataFrame:
    """Count the catalog series and markets with a flagged swing in each year."""
    is_flagged = F.col("flag")
    growth_rate = F.col("growth")
    market_counts = (
        add_swing_scores(growth.filter("growth IS NOT NULL"), multiplier)
        .join(catalog.select("series_id", "market_id"), "series_id")
        .groupBy("year", "market_id")
        .agg(
            F.count("*").alias("scored"),
            F.count_if(is_flagged & (growth_rate > 0)).alias("up"),
            F.count_if(is_flagged & (growth_rate < 0)).alias("down"),
        )
    )
    num_markets = F.count("*")
    num_flagged_markets = F.count_if(F.col("up") + F.col("down") > 0)
    return market_counts.groupBy("year").agg(
        F.sum("scored").alias("series_scored"),
        F.sum("up").alias("flagged_up"),
        F.sum("down").alias("flagged_down"),
        num_markets.alias("markets_scored"),
        num_flagged_markets.alias("markets_hit"),
        percent_of(num_flagged_markets, num_markets).alias("hit_pct"),
    )
