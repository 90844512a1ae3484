"""Figures, revisions, vintages and forecast errors from the monthly outlook release feed.

A release's *figure* for a series and month is its row with the highest `update_id`. A figure
without a finite value is set to null and marks the month as withdrawn.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from basinscope.functions.numeric import finite_or_null, percent_change, stable_mean
from basinscope.operators.latest import get_latest_rows
from basinscope.operators.panel import assign_curves, get_curve_columns, pivot_curves
from basinscope.operators.scorecard import add_shares

SERIES_MONTH_KEY = ["series_id", "period"]
FIGURE_KEY = [*SERIES_MONTH_KEY, "release_date"]


def _release_window() -> WindowSpec:
    return Window.partitionBy(*SERIES_MONTH_KEY).orderBy("release_date")


def deduplicate_release_figures(updates: DataFrame) -> DataFrame:
    """Keep the latest update per series, month and release, dropping duplicates and superseded corrections."""
    return updates.groupBy(FIGURE_KEY).agg(
        F.max("update_id").alias("update_id"),
        F.max_by(finite_or_null(F.col("value")), "update_id").alias("value"),
    )


def current_figures(updates: DataFrame) -> DataFrame:
    """Return the latest release's figure for each series and month, including withdrawn figures."""
    cleaned_df = updates.select(
        *FIGURE_KEY, "update_id", finite_or_null(F.col("value")).alias("value")
    )
    return get_latest_rows(cleaned_df, SERIES_MONTH_KEY, ["release_date", "update_id"])


def figure_versions(figures: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per value change, valid from its release until the next change."""
    window = _release_window()
    is_new_version = (F.row_number().over(window) == 1) | ~F.col("value").eqNullSafe(
        F.lag("value").over(window)
    )
    return (
        figures.withColumn("starts", is_new_version)
        .filter("starts")
        .select(
            *SERIES_MONTH_KEY,
            F.row_number().over(window).alias("version_no"),
            "value",
            F.col("release_date").alias("valid_from"),
            F.lead("release_date").over(window).alias("valid_to"),
        )
    )


def large_revisions(figures: DataFrame, min_percent: float = 5.0) -> DataFrame:
    """Return figures that changed by more than `min_percent` since the previous release that included them."""
    window = _release_window()
    return (
        figures.select(
            *FIGURE_KEY,
            F.lag("release_date").over(window).alias("previous_release"),
            F.lag("value").over(window).alias("old_value"),
            F.col("value").alias("new_value"),
        )
        .withColumn("revision_pct", percent_change("new_value", "old_value"))
        .filter(F.abs("revision_pct") > min_percent)
    )


def build_outlook_vintages(updates: DataFrame, markets: DataFrame) -> DataFrame:
    """Compute each market's yearly volumes and combined share as of every release date."""
    # The array stays small: at most one date per calendar day, regardless of feed size.
    release_dates = (
        updates.select("release_date")
        .distinct()
        .agg(F.sort_array(F.collect_list("release_date")))
        .scalar()
    )
    intervals_df = (
        deduplicate_release_figures(updates)
        .repartition("series_id")
        .withColumn("superseded_on", F.lead("release_date").over(_release_window()))
        .filter("value IS NOT NULL")
        .withColumn("dates", release_dates)
    )
    start_pos = F.array_position("dates", F.col("release_date"))
    end_pos = F.coalesce(
        F.array_position("dates", F.col("superseded_on")), F.size("dates") + 1
    )
    as_of_dates = F.slice("dates", start_pos, end_pos - start_pos)
    volumes_df = (
        intervals_df.select(
            "series_id",
            F.year("period").alias("year"),
            "value",
            F.explode(as_of_dates).alias("as_of"),
        )
        .groupBy("series_id", "as_of", "year")
        .agg(stable_mean(F.col("value")).alias("vol"))
    )
    panel = pivot_curves(
        assign_curves(volumes_df, markets), "vol", "vol", per=["as_of", "year"]
    )
    return add_shares(panel).select(
        "market_id", "as_of", "year", *get_curve_columns("vol"), "combined_pct"
    )


def forecast_horizon() -> Column:
    """Return the number of calendar months from a figure's release month to its period."""
    return F.months_between(
        F.trunc("period", "month"), F.trunc("release_date", "month")
    ).cast("int")


def reported_value() -> Column:
    """Return a month's value from the latest release published after that month. Requires a `horizon` column."""
    reported_on = F.when(F.col("horizon") < 0, F.col("release_date"))
    return F.max_by("value", reported_on).over(Window.partitionBy(*SERIES_MONTH_KEY))


def compute_forecast_errors(figures: DataFrame, max_horizon: int = 18) -> DataFrame:
    """Compute forecast bias and mean absolute percentage error against reported values, per series and horizon."""
    return (
        figures.repartition("series_id")
        .withColumn("horizon", forecast_horizon())
        .withColumn("error", percent_change("value", reported_value()))
        .filter(F.col("horizon").between(1, max_horizon) & F.isnotnull("error"))
        .groupBy("series_id", "horizon")
        .agg(
            F.count("*").alias("forecasts"),
            F.avg("error").alias("bias_pct"),
            F.avg(F.abs("error")).alias("abs_error_pct"),
        )
    )
