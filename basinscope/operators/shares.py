"""Market share calculations for any number of series per market.

The functions take `volumes`, the DataFrame returned by `series.compute_yearly_volumes`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basinscope.functions.numeric import percent_change, percent_of, stable_sum
from basinscope.functions.statistics import THRESHOLD_MULTIPLIER, highest
from basinscope.operators.graphs import ancestors
from basinscope.operators.panel import assign_curves, market_window
from basinscope.operators.ranking import rank_within_group
from basinscope.operators.series import series_window
from basinscope.operators.skew import salted_join
from basinscope.operators.swings import add_swing_scores
from basinscope.sources.scratch import materialize


def basins(catalog: DataFrame) -> DataFrame:
    """Return the `series_id` and `market_id` of each basin in the catalog."""
    return catalog.filter("kind = 'basin'").select("series_id", "market_id")


def _select_market_totals(df: DataFrame, markets: DataFrame) -> DataFrame:
    """Select the rows of each market's total series and add its `market_id`."""
    return assign_curves(df, markets, ["total"])


def series_scorecard(
    volumes: DataFrame,
    catalog: DataFrame,
    markets: DataFrame,
    multiplier: float = THRESHOLD_MULTIPLIER,
) -> DataFrame:
    """Build the long-format scorecard: volume, share, growth, flag and z-score per series and year.

    Growth is relative to the market's preceding year, the latest earlier year in which any of its series has a volume.
    """
    volumes = materialize(volumes, "volumes")
    series_markets = catalog.select("series_id", "market_id")
    market_volumes = volumes.join(series_markets, "series_id")
    totals = _select_market_totals(volumes, markets).selectExpr(
        "market_id", "year", "vol AS total_vol"
    )
    market_years = (
        market_volumes.select("market_id", "year")
        .distinct()
        .join(totals, ["market_id", "year"], "left")
        .withColumn(
            "preceding_year", F.lag("year").over(market_window().orderBy("year"))
        )
    )
    window = series_window().orderBy("year")
    prev_vol = F.when(
        F.lag("year").over(window) == F.col("preceding_year"), F.lag("vol").over(window)
    )
    df = salted_join(
        market_volumes,
        market_years,
        ["market_id", "year"],
        "series_id",
        census=series_markets,
    ).select(
        "series_id",
        "year",
        "market_id",
        "vol",
        percent_of("vol", "total_vol").alias("pct"),
        percent_change("vol", prev_vol).alias("growth"),
    )
    return add_swing_scores(df, multiplier)


def compute_combined_shares(
    volumes: DataFrame, catalog: DataFrame, markets: DataFrame
) -> DataFrame:
    """Compute the basins' combined share of each market's yearly total, or null unless all of them report.

    `exceeds_total` flags inconsistent years, in which the reporting basins alone exceed the total.
    """
    volumes = volumes.repartition("series_id")
    basin_markets = basins(catalog)
    basin_counts = basin_markets.groupBy("market_id").agg(F.count("*").alias("basins"))
    reported_volumes = (
        volumes.join(basin_markets, "series_id")
        .groupBy("market_id", "year")
        .agg(
            F.count("*").alias("reporting"),
            stable_sum(F.col("vol")).alias("reported_vol"),
        )
    )
    combined_vol = F.when(F.col("reporting") == F.col("basins"), F.col("reported_vol"))
    return (
        _select_market_totals(volumes, markets)
        .join(basin_counts, "market_id", "left")
        .join(reported_volumes, ["market_id", "year"], "left")
        .select(
            "market_id",
            "year",
            F.col("vol").alias("total_vol"),
            F.zeroifnull("basins").alias("basins"),
            F.zeroifnull("reporting").alias("reporting"),
            combined_vol.alias("combined_vol"),
            percent_of(combined_vol, "vol").alias("combined_pct"),
            F.coalesce(F.col("reported_vol") > F.col("vol"), F.lit(False)).alias(
                "exceeds_total"
            ),
        )
    )


def find_leading_basins(volumes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find each run of years in which one basin was its market's largest, along with the previous leader."""
    window = market_window().orderBy("year")
    leaders = (
        volumes.join(basins(catalog), "series_id")
        .groupBy("market_id", "year")
        .agg(highest(F.col("vol"), "series_id")["series_id"].alias("series_id"))
        .withColumn("leader_before", F.lag("series_id").over(window))
    )
    leader_change_count = F.count_if(F.col("series_id") != F.col("leader_before")).over(
        window
    )
    return (
        leaders.withColumn("run", leader_change_count)
        .groupBy("market_id", "run")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.min("series_id").alias("series_id"),
            F.count("*").alias("years_led"),
            F.min_by("leader_before", "year").alias("previous_leader"),
        )
        .drop("run")
    )


def compute_growth_contributions(
    volumes: DataFrame, catalog: DataFrame, markets: DataFrame
) -> DataFrame:
    """Compute and rank each basin's contribution to its market's year-over-year growth, in percentage points."""
    window = series_window().orderBy("year")
    prev_vol = F.when(
        F.lag("year").over(window) == F.col("year") - 1, F.lag("vol").over(window)
    )
    lagged = volumes.withColumn("before", prev_vol).filter("before IS NOT NULL")
    basin_df = basins(catalog)
    totals = _select_market_totals(lagged.filter("before <> 0"), markets).selectExpr(
        "market_id", "year", "vol AS total_vol", "before AS total_before"
    )
    vol_change = F.col("vol") - F.col("before")
    df = salted_join(
        lagged.join(basin_df, "series_id"),
        totals,
        ["market_id", "year"],
        "series_id",
        census=basin_df,
    )
    contributions = df.select(
        "series_id",
        "year",
        "market_id",
        vol_change.alias("rise"),
        percent_of(vol_change, "total_before").alias("points"),
        percent_change("total_vol", "total_before").alias("total_growth"),
    )
    max_basin_count = (
        basin_df.groupBy("market_id").count().agg(F.max("count")).first()[0] or 0
    )
    ranked = rank_within_group(
        contributions,
        ["market_id", "year"],
        [F.desc("rise"), "series_id"],
        max_basin_count,
    )
    return ranked.select(*contributions.columns, F.col("place").cast("int"))


def compute_ancestor_shares(volumes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute each series' yearly volume as a percentage of each of its ancestors' volumes."""
    # Pack each series' yearly volumes into one map for both joins, and explode it only after the last shuffle.
    by_year = volumes.groupBy("series_id").agg(
        F.map_from_entries(F.collect_list(F.struct("year", "vol"))).alias("own")
    )
    pairs = ancestors(catalog)
    ancestor_volumes = by_year.selectExpr("series_id AS ancestor_id", "own AS above")
    ancestor_vol = F.col("above")[F.col("year")]
    return (
        salted_join(
            pairs.join(by_year, "series_id"),
            ancestor_volumes,
            ["ancestor_id"],
            "series_id",
            census=pairs,
        )
        .select("*", F.explode("own").alias("year", "vol"))
        .filter(ancestor_vol.isNotNull())
        .select(
            "series_id",
            "ancestor_id",
            "year",
            "depth",
            percent_of("vol", ancestor_vol).alias("pct"),
        )
    )
