"""Prediction intervals for the outlook's forecasts, estimated from the errors known at each release.

The forecast error (`miss`) is the relative difference between a forecast and the settled figure of its month,
divided by a horizon scale factor (`reach`). A series' errors tend to have the same sign, so each interval
is centred on the series' bias, its mean error to date. The width comes from the residuals of earlier
bias-corrected forecasts, pooled across all series.
"""

import math
from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basinscope.operators.releases import (
    SERIES_MONTH_KEY,
    forecast_horizon,
    deduplicate_release_figures,
    reported_value,
)
from basinscope.operators.series import series_window
from basinscope.sources.scratch import materialize

# Error variance grows linearly with the horizon and doubles after this many months.
DOUBLING_MONTHS = 4
# A month's first reports often just repeat the forecast, so its figure counts as settled this many months later.
SETTLING_MONTHS = 3
# Errors are clipped to this magnitude, as larger ones come from outages or unit errors.
ERROR_LIMIT = 0.1
# Shrinks a series' bias towards zero by adding this many months with zero error.
PRIOR_MONTHS = 1
# Prior for the mean absolute residual, which applies before any residuals are observed.
PRIOR_RESIDUAL = 0.02


def outlook_bands(
    updates: DataFrame, catalog: DataFrame, coverage: float = 0.8
) -> DataFrame:
    """Return `low` and `high` bounds for each forecast `figure` of a catalogued series, with the `actual` if known.

    `coverage` is the target probability that the interval contains the actual. Later releases never affect the bounds.
    """
    errors = materialize(_with_bias(_with_forecast_errors(updates, catalog)), "misses")
    # Convert the mean absolute residual to the target quantile, assuming normally distributed residuals.
    quantile_factor = NormalDist().inv_cdf((1 + coverage) / 2) * math.sqrt(math.pi / 2)
    margin = quantile_factor * F.col("surprise") * F.col("doubt")
    scale = F.abs("value") * F.col("reach")
    # The residuals have one row per release date, so they are small enough to broadcast.
    return (
        errors.filter("horizon > 0")
        .join(F.broadcast(_mean_abs_residual_by_date(errors)), "release_date")
        .select(
            "series_id",
            "release_date",
            "period",
            "horizon",
            F.col("value").alias("figure"),
            (F.col("value") + scale * (F.col("bias") - margin)).alias("low"),
            (F.col("value") + scale * (F.col("bias") + margin)).alias("high"),
            "actual",
        )
    )


def _with_forecast_errors(updates: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return figures released before their month ended, with the error (`miss`) and its `known_from` date."""
    is_settled = (F.col("horizon") <= -SETTLING_MONTHS) & F.isnotnull("value")
    first_report = F.min(F.when(is_settled, F.struct("release_date", "value"))).over(
        Window.partitionBy(*SERIES_MONTH_KEY)
    )
    reported = F.col("report.value")
    error = F.try_divide(
        2 * (reported - F.col("value")),
        (F.abs(reported) + F.abs("value")) * F.col("reach"),
    )
    return (
        deduplicate_release_figures(updates)
        .repartition("series_id")
        .join(catalog.select("series_id"), "series_id")
        .withColumn("horizon", forecast_horizon())
        .withColumns({"actual": reported_value(), "report": first_report})
        .filter("horizon >= 0 AND value IS NOT NULL")
        .withColumn("reach", F.sqrt(1 + F.col("horizon") / DOUBLING_MONTHS))
        .withColumn("miss", F.signum(error) * F.least(F.abs(error), F.lit(ERROR_LIMIT)))
        .withColumn("known_from", F.col("report.release_date"))
        .drop("report", "update_id")
    )


def _with_bias(errors: DataFrame) -> DataFrame:
    """Add the series' `bias` as of each figure's release date, and a small-sample inflation factor (`doubt`)."""
    # Errors for the same month are correlated, so their weights sum to one.
    weight = F.try_divide(
        F.isnotnull("miss").cast("int"),
        F.count("miss").over(Window.partitionBy(*SERIES_MONTH_KEY)),
    )
    # Emit two events per figure: a bias lookup at its release, and a bias update once its error is known.
    events = F.expr(
        "stack(2, release_date, true, 0d, known_from, false, weight) AS (day, asks, told)"
    )
    cumulative_window = series_window().orderBy("day")
    month_count = F.zeroifnull(F.sum("told").over(cumulative_window)) + PRIOR_MONTHS
    bias = (
        F.zeroifnull(F.sum(F.col("told") * F.col("miss")).over(cumulative_window))
        / month_count
    )
    timeline = errors.withColumn("weight", weight).select("*", events)
    estimates = timeline.withColumns(
        {"bias": bias, "doubt": F.sqrt(1 + 1 / month_count)}
    )
    return estimates.filter("asks").select(*errors.columns, "bias", "doubt")


def _mean_abs_residual_by_date(errors: DataFrame) -> DataFrame:
    """Return the mean absolute scaled residual (error minus bias) as of each release date, as `surprise`."""
    abs_residual = F.abs(F.col("miss") - F.col("bias")) / F.col("doubt")
    residuals = errors.filter("miss IS NOT NULL").select(
        F.col("known_from").alias("release_date"), abs_residual.alias("size")
    )
    by_date = residuals.unionByName(
        errors.select("release_date"), allowMissingColumns=True
    ).groupBy("release_date")
    cumulative_window = Window.orderBy("release_date")
    total = F.sum(F.sum("size")).over(cumulative_window)
    count = F.sum(F.count("size")).over(cumulative_window)
    return by_date.agg(
        ((F.zeroifnull(total) + PRIOR_RESIDUAL) / (count + 1)).alias("surprise")
    )
