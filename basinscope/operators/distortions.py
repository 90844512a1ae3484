"""Measure how reporting artefacts (incorrect units, partial years and forecasts) distort yearly growth."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basinscope.functions.numeric import (
    array_mean,
    is_finite,
    percent_change,
    round_half_even,
)
from basinscope.functions.statistics import (
    STRICT_Z,
    THRESHOLD_MULTIPLIER,
    exceeds_z_cutoff,
    swing_zscore,
    threshold_flag,
)
from basinscope.functions.units import conversion_factor, normalize_unit
from basinscope.operators.series import (
    MONTH_ROW_COUNT,
    MONTH_SUM,
    aggregate_by_month,
    series_window,
    compute_monthly_means,
    compute_monthly_totals,
    month_presence_mask,
    pooled_means,
    explode_months,
    with_growth,
)

# Round growth to this many decimal places so floating-point error from unit conversion can't flag a flat series.
_GROWTH_PLACES = 9


def compute_unit_corrections(
    observations: DataFrame,
    catalog: DataFrame,
    multiplier: float = THRESHOLD_MULTIPLIER,
) -> DataFrame:
    """Return the stored and corrected yearly volumes and flags for each series with a mis-scaled unit.

    `effect` is the wrong unit's impact on the year's flag: faked (false positive), hidden (false negative)
    or none. One large spurious swing raises the mean swing, so it also masks real ones in other years.
    Observations with an unknown or unconvertible unit are used unchanged.
    """

    def with_threshold_flag(
        yearly_volumes: DataFrame, volume_column: str, flag_column: str
    ) -> DataFrame:
        growth = round_half_even(F.col("growth"), _GROWTH_PLACES)
        return with_growth(yearly_volumes, volume_column).withColumn(
            flag_column, threshold_flag(growth, series_window(), multiplier)
        )

    total = F.col("total")
    row_count = F.sum("rows")
    flag = F.col("flag")
    effect = (
        F.when(flag == F.col("corrected_flag"), "none")
        .when(flag, "faked")
        .otherwise("hidden")
    )
    return (
        explode_months(_find_mis_scaled_series(observations, catalog), "total", "rows")
        .filter("rows > 0")
        .groupBy("series_id", "period")
        .agg(
            (F.sum(total) / row_count).alias("value"),
            (F.sum(total * F.col("factor")) / row_count).alias("corrected"),
        )
        .groupBy("series_id", F.year("period").alias("year"))
        .agg(F.avg("value").alias("vol"), F.avg("corrected").alias("corrected_vol"))
        .transform(with_threshold_flag, "vol", "flag")
        .transform(with_threshold_flag, "corrected_vol", "corrected_flag")
        .withColumn("effect", effect)
        .drop("growth")
    )


def _find_mis_scaled_series(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """For series that need any unit conversion, return monthly totals by unit and the `factor` to the catalogue unit."""
    totals_by_unit = aggregate_by_month(
        observations.filter(is_finite("value")),
        ["series_id", "unit"],
        total=MONTH_SUM,
        rows=MONTH_ROW_COUNT,
    )
    return (
        totals_by_unit.withColumn("unit", normalize_unit("unit"))
        .join(
            catalog.select("series_id", normalize_unit("unit").alias("expected")),
            "series_id",
        )
        .withColumn(
            "factor",
            F.coalesce(conversion_factor(F.col("unit"), F.col("expected")), F.lit(1.0)),
        )
        .withColumn("affected", F.bool_or(F.col("factor") != 1).over(series_window()))
        .filter("affected")
    )


def like_for_like_growth(observations: DataFrame) -> DataFrame:
    """Return `growth` for the years that cover different calendar months than the series' preceding year.

    `like_for_like` is the growth over only the `shared_months` present in both years, or null if there are none.
    """
    mismatched_years = (
        compute_monthly_means(observations)
        .withColumn("before", F.lag("months").over(series_window().orderBy("year")))
        .filter(
            "array_contains(zip_with(months, before, (now, earlier) -> isnull(now) <> isnull(earlier)), true)"
        )
        .withColumn(
            "shared",
            F.expr(
                "zip_with(months, before, (now, earlier) -> nvl2(earlier, now, NULL))"
            ),
        )
        .withColumn(
            "shared_before",
            F.expr(
                "zip_with(months, before, (now, earlier) -> nvl2(now, earlier, NULL))"
            ),
        )
    )
    return mismatched_years.select(
        "series_id",
        "year",
        percent_change(array_mean("months"), array_mean("before")).alias("growth"),
        F.size(F.array_compact("shared")).cast("bigint").alias("shared_months"),
        percent_change(array_mean("shared"), array_mean("shared_before")).alias(
            "like_for_like"
        ),
    )


def find_projected_outliers(
    observations: DataFrame, cutoff: float = STRICT_Z
) -> DataFrame:
    """Find each series' outlier years and whether they depend on forecasts (rows loaded before their month began).

    `history_z` is the year's z-score excluding forecasts. `forecast_months` counts the forecast months in the two
    years being compared. `verdict` is projected if there are any. Otherwise it is confirmed if the year is an
    outlier on historical data alone, or forecast_baseline if it is one only because of forecasts in other years.
    """
    year_window = series_window().orderBy("year")
    is_forecast = F.col("period") > F.last_day("loaded_at")
    previous_history_vol = F.last("history_vol", ignorenulls=True).over(
        year_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    verdict = F.when(F.col("forecast_months") > 0, "projected").when(
        exceeds_z_cutoff("history_z", cutoff), "confirmed"
    )
    return (
        compute_monthly_totals(
            observations.withColumn("forecast", is_forecast), ["series_id", "forecast"]
        )
        .repartition("series_id")
        .groupBy("series_id", "year")
        .agg(
            pooled_means().alias("months"),
            pooled_means(among="NOT forecast").alias("history"),
            F.size(F.array_remove(month_presence_mask("forecast"), False))
            .cast("bigint")
            .alias("forecasts"),
        )
        .withColumns(
            {"vol": array_mean("months"), "history_vol": array_mean("history")}
        )
        .transform(with_growth)
        .withColumn(
            "history_growth", percent_change("history_vol", previous_history_vol)
        )
        .select(
            "series_id",
            "year",
            "growth",
            swing_zscore("growth", series_window()).alias("z"),
            swing_zscore("history_growth", series_window()).alias("history_z"),
            (F.col("forecasts") + F.lag("forecasts").over(year_window)).alias(
                "forecast_months"
            ),
        )
        .filter(exceeds_z_cutoff("z", cutoff))
        .withColumn("verdict", verdict.otherwise("forecast_baseline"))
    )
