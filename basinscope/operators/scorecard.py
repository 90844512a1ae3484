"""Shares, growth, flags and z-scores on a market's yearly panel."""

from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basinscope.errors import check_choices
from basinscope.functions.columns import round_floats
from basinscope.functions.formatting import format_flag, format_percent
from basinscope.functions.numeric import percent_change, percent_of
from basinscope.functions.statistics import (
    LOOSE_Z,
    STRICT_Z,
    THRESHOLD_MULTIPLIER,
    exceeds_z_cutoff,
    swing_zscore,
    threshold_flag,
)
from basinscope.operators.panel import (
    CURVES,
    market_window,
    has_total_and_basin,
    get_curve_columns,
)

SCORECARD_PLACES = 2
SHARES = ["a_pct", "b_pct", "combined_pct"]
METRIC_COLUMNS = {
    "pct_share": SHARES,
    "growth_rate": get_curve_columns("growth"),
    "mean_threshold": get_curve_columns("flag"),
    "zscore": get_curve_columns("z"),
}
ALL_METRICS = tuple(METRIC_COLUMNS)


def add_shares(panel: DataFrame) -> DataFrame:
    """Add each basin's percentage of the total and their combined share, which is null if either is missing."""
    volumes = (F.col("a_vol"), F.col("b_vol"), F.col("a_vol") + F.col("b_vol"))
    return panel.withColumns(
        {name: percent_of(volume, "total_vol") for name, volume in zip(SHARES, volumes)}
    )


def add_growth(panel: DataFrame) -> DataFrame:
    """Add percentage growth relative to the market's previous row. Gaps are not filled."""
    window = market_window().orderBy("year")
    return panel.withColumns(
        {
            f"{curve}_growth": percent_change(
                f"{curve}_vol", F.lag(f"{curve}_vol").over(window)
            )
            for curve in CURVES
        }
    )


def add_swings(panel: DataFrame) -> DataFrame:
    """Add the absolute value of each growth rate."""
    return panel.withColumns(
        {f"{curve}_abs": F.abs(f"{curve}_growth") for curve in CURVES}
    )


def add_scores(panel: DataFrame, multiplier: float = THRESHOLD_MULTIPLIER) -> DataFrame:
    """Add each growth rate's threshold flag and z-score, computed over all rows of the market."""
    window = market_window()
    flags = {
        f"{curve}_flag": threshold_flag(f"{curve}_growth", window, multiplier)
        for curve in CURVES
    }
    return panel.withColumns(
        flags
        | {f"{curve}_z": swing_zscore(f"{curve}_growth", window) for curve in CURVES}
    )


def get_measure_columns(metrics: Collection[str]) -> list[str]:
    """Return the column names for the volumes and the selected metric families, in scorecard order."""
    check_choices("metrics", metrics, ALL_METRICS)
    return get_curve_columns("vol") + [
        name
        for family, names in METRIC_COLUMNS.items()
        if family in metrics
        for name in names
    ]


def scorecard(
    panel: DataFrame,
    metrics: Collection[str] = ALL_METRICS,
    multiplier: float = THRESHOLD_MULTIPLIER,
) -> DataFrame:
    """Return yearly volumes and the selected metric families, rounded to two decimal places as the last step.

    Any family can be selected without its dependencies, and Spark prunes the unused columns.
    """
    scored_df = add_scores(add_growth(add_shares(panel)), multiplier)
    return round_floats(
        scored_df.select("market_id", "year", *get_measure_columns(metrics)),
        SCORECARD_PLACES,
    )


def format_scorecard(panel: DataFrame) -> DataFrame:
    """Format shares, growth rates and flags as display strings, using the unrounded values."""
    return add_scores(add_growth(add_shares(panel))).select(
        "market_id",
        "year",
        *(
            format_percent(F.col(name)).alias(name)
            for name in SHARES + get_curve_columns("growth")
        ),
        *(format_flag(F.col(name)).alias(name) for name in get_curve_columns("flag")),
    )


def build_share_study(panel: DataFrame) -> DataFrame:
    """Return unrounded volumes, shares and growth rates."""
    return add_growth(add_shares(panel))


def build_outlier_study(
    panel: DataFrame, multiplier: float = THRESHOLD_MULTIPLIER
) -> DataFrame:
    """Compute growth, absolute growth, flags and z-scores. Unlike `scorecard`, this rounds growth before scoring."""
    growth_df = round_floats(
        add_growth(panel).select("market_id", "year", *get_curve_columns("growth")),
        SCORECARD_PLACES,
    )
    return round_floats(add_scores(add_swings(growth_df), multiplier), SCORECARD_PLACES)


def _any_flag() -> Column:
    return reduce(or_, map(F.col, get_curve_columns("flag")))


def _any_z_exceeds(cutoff: float) -> Column:
    return reduce(
        or_, (exceeds_z_cutoff(name, cutoff) for name in get_curve_columns("z"))
    )


def threshold_years(study: DataFrame) -> DataFrame:
    """Return the years of an outlier study in which any curve is flagged."""
    return study.filter(_any_flag()).select(
        "market_id", "year", *get_curve_columns("growth", "flag")
    )


def loose_years(study: DataFrame, cutoff: float = LOOSE_Z) -> DataFrame:
    """Return the years in which any curve is flagged or has a z-score beyond `cutoff`."""
    return study.filter(_any_flag() | _any_z_exceeds(cutoff)).select(
        "market_id", "year", *get_curve_columns("growth", "flag", "z")
    )


def strict_years(study: DataFrame, cutoff: float = STRICT_Z) -> DataFrame:
    """Return the years in which any curve has a z-score beyond `cutoff`, ignoring threshold flags."""
    return study.filter(_any_z_exceeds(cutoff)).select(
        "market_id", "year", *get_curve_columns("growth", "z")
    )


def compare_baselines(panel: DataFrame, cutoff: float = STRICT_Z) -> DataFrame:
    """Compare the total's z-scores over its full history with those over the years that overlap with a basin.

    Low volatility in early years inflates later z-scores, so the two baselines can identify different outliers.
    """

    def add_zscore(df: DataFrame, output_col: str) -> DataFrame:
        growth = percent_change(
            "total_vol", F.lag("total_vol").over(market_window().orderBy("year"))
        )
        return df.withColumn("growth", growth).withColumn(
            output_col, swing_zscore("growth", market_window())
        )

    scored_df = add_zscore(
        add_zscore(panel.filter("total_vol IS NOT NULL"), "full_z").filter(
            has_total_and_basin()
        ),
        "overlap_z",
    )
    full_flag = exceeds_z_cutoff("full_z", cutoff)
    overlap_flag = exceeds_z_cutoff("overlap_z", cutoff)
    label = (
        F.when(full_flag & overlap_flag, "both")
        .when(full_flag, "full_only")
        .when(overlap_flag, "overlap_only")
        .otherwise("neither")
    )
    return scored_df.select(
        "market_id", "year", "full_z", "overlap_z", label.alias("verdict")
    )
