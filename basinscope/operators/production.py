"""Outage detection, seasonality and cumulative output for each catalogued series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basinscope.functions.history import month_start_date, value_at
from basinscope.functions.numeric import percent_change
from basinscope.functions.units import conversion_factor, normalize_unit
from basinscope.operators.series import (
    series_window,
    collect_histories,
    compute_monthly_totals,
    pooled_means,
    build_series_years,
    explode_history,
    explode_months,
)


def _convert_to_catalog_unit(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each catalogued series' monthly means in the catalogue's `unit`. Unconvertible values are used as is."""
    factor = F.coalesce(
        conversion_factor(normalize_unit("found"), normalize_unit("unit")), F.lit(1.0)
    )
    return (
        compute_monthly_totals(
            observations.withColumnRenamed("unit", "found"), ["series_id", "found"]
        )
        .repartition("series_id")
        .join(catalog.select("series_id", "unit"), "series_id")
        .withColumn("factor", factor)
        .groupBy("series_id", "year", "unit")
        .agg(pooled_means("factor").alias("months"))
    )


def detect_outages(
    observations: DataFrame,
    catalog: DataFrame,
    drop_percent: float = 20.0,
    recovery_percent: float = 90.0,
) -> DataFrame:
    """Find months that fall more than `drop_percent` below the previous month's positive `level`.

    `months_down` is the number of months from the drop until the series regains `recovery_percent` of
    that level, or null if it never recovers. Values are first converted to the catalogue's unit.
    """
    values = F.col("history.values")
    month = F.col("month")
    level = F.col("level")
    values_since_drop = F.slice(
        values, month - F.col("history.start") + 1, F.size(values)
    )
    is_recovered = F.transform(
        values_since_drop,
        lambda value, i: (i > 0) & (value * 100 >= level * recovery_percent),
    )
    months_down = F.nullifzero(F.array_position(is_recovered, True)) - 1
    return (
        explode_history(
            collect_histories(_convert_to_catalog_unit(observations, catalog))
        )
        .withColumn("level", value_at(F.col("history"), month - 1))
        .withColumn("drop_pct", -percent_change("value", level))
        .filter((level > 0) & (F.col("drop_pct") > drop_percent))
        .select(
            "series_id",
            month_start_date(month).alias("period"),
            "level",
            "drop_pct",
            months_down.alias("months_down"),
        )
    )


def compute_seasonal_profiles(
    observations: DataFrame, catalog: DataFrame, min_years: int = 3
) -> DataFrame:
    """Compute the median percentage deviation from trend per series and calendar month.

    The trend is the centred twelve-month moving average, where that is complete and positive. Taking
    the median over at least `min_years` prevents a single outage from being mistaken for seasonality.
    """
    first, *inner, last = (
        value_at(F.col("history"), F.col("month") + offset) for offset in range(-6, 7)
    )
    trend = sum(inner, (first + last) / 2) / 12
    yearly_df = build_series_years(observations).join(
        catalog.select("series_id"), "series_id"
    )
    return (
        explode_history(collect_histories(yearly_df))
        .withColumn("above", percent_change("value", F.greatest(trend, F.lit(0.0))))
        .groupBy("series_id", (F.pmod("month", 12) + 1).alias("calendar_month"))
        .agg(
            F.count("above").alias("years"), F.median("above").alias("above_trend_pct")
        )
        .filter(F.col("years") >= max(min_years, 1))
    )


def cumulative_output(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Convert daily rates to each year's `output` over its reported `days`, and add a running total.

    Rates are first converted to the catalogue's unit. The output `unit` drops the "/day" suffix.
    """
    days_in_month = F.dayofmonth(F.last_day("period"))
    return (
        explode_months(
            _convert_to_catalog_unit(observations, catalog).withColumnRenamed(
                "months", "rate"
            ),
            "rate",
        )
        .filter("rate IS NOT NULL")
        .groupBy("series_id", F.year("period").alias("year"), "unit")
        .agg(
            F.sum(days_in_month).alias("days"),
            F.sum(F.col("rate") * days_in_month).alias("output"),
        )
        .withColumn(
            "output_to_date", F.sum("output").over(series_window().orderBy("year"))
        )
        .withColumn("unit", F.regexp_replace(normalize_unit("unit"), "/d(ay)?$", ""))
    )
