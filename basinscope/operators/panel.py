"""Build wide per-market tables with one column per *curve*: basin a, basin b, total and price."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from basinscope.functions.columns import insert_after
from basinscope.functions.numeric import array_mean, is_finite, stable_mean
from basinscope.operators.series import (
    MONTH_SUM,
    aggregate_by_month,
    compute_monthly_means,
    explode_months,
    compute_yearly_volumes,
)
from basinscope.operators.skew import salted_join

# Maps each curve to the `markets` column that holds its series ID.
CURVE_SERIES_COLUMNS = {
    "a": "basin_a",
    "b": "basin_b",
    "total": "total_series",
    "price": "price_series",
}
ALL_CURVES = tuple(CURVE_SERIES_COLUMNS)
CURVES = ("a", "b", "total")


def get_curve_columns(*measures: str) -> list[str]:
    """Return the per-curve column names for each measure, e.g. a_vol, b_vol and total_vol for vol."""
    return [f"{curve}_{measure}" for measure in measures for curve in CURVES]


def any_not_null(columns: Sequence[str]) -> Column:
    """Return whether at least one of the columns is non-null."""
    return F.coalesce(*columns).isNotNull()


def market_window() -> WindowSpec:
    """Return a window partitioned by market. For a panel, its size is bounded by the number of periods."""
    return Window.partitionBy("market_id")


def unpivot_market_curves(
    markets: DataFrame, curves: Sequence[str] = CURVES
) -> DataFrame:
    """Unpivot to one row per market and `curve`, with the corresponding `series_id`."""
    series_ids = markets.select(
        "market_id",
        *(F.col(CURVE_SERIES_COLUMNS[curve]).alias(curve) for curve in curves),
    )
    return series_ids.unpivot("market_id", list(curves), "curve", "series_id")


def assign_curves(
    series_values: DataFrame, markets: DataFrame, curves: Sequence[str] = CURVES
) -> DataFrame:
    """Join each series' rows to every market that references it, adding `market_id` and `curve`."""
    return salted_join(
        unpivot_market_curves(markets, curves),
        series_values,
        ["series_id"],
        "market_id",
    )


def pivot_curves(
    curve_values: DataFrame,
    value_column: str,
    measure: str,
    curves: Sequence[str] = CURVES,
    per: Sequence[str] = ("year",),
) -> DataFrame:
    """Pivot `value_column` into a_MEASURE, b_MEASURE and so on, with one row per market and `per`.

    The price column is named `price`, without a suffix. The result is partitioned by market.
    """
    pivot_columns = [
        F.first(
            F.when(F.col("curve") == curve, F.col(value_column)), ignorenulls=True
        ).alias("price" if curve == "price" else f"{curve}_{measure}")
        for curve in curves
    ]
    return (
        curve_values.repartition("market_id")
        .groupBy("market_id", *per)
        .agg(*pivot_columns)
    )


def build_nested_panel(
    observations: DataFrame, markets: DataFrame, curves: Sequence[str] = CURVES
) -> DataFrame:
    """Return one row per market and year, with each curve's twelve monthly means as an array."""
    return pivot_curves(
        assign_curves(compute_monthly_means(observations), markets, curves),
        "months",
        "vol",
        curves,
    )


def explode_panel(nested_panel: DataFrame) -> DataFrame:
    """Explode a nested panel to one row per `period`, dropping rows where all three volumes are null."""
    array_columns = [
        name for name in nested_panel.columns if name not in ("market_id", "year")
    ]
    monthly_panel = explode_months(nested_panel, *array_columns).filter(
        any_not_null(get_curve_columns("vol"))
    )
    return insert_after(monthly_panel, "period", "year", F.year("period"))


def by_year(nested_panel: DataFrame) -> DataFrame:
    """Compute yearly mean volumes from a nested panel, dropping years with no volume data."""
    volume_columns = get_curve_columns("vol")
    years_with_data = nested_panel.filter(any_not_null(volume_columns))
    return years_with_data.select(
        "market_id", "year", *(array_mean(name).alias(name) for name in volume_columns)
    )


def build_monthly_panel(observations: DataFrame, markets: DataFrame) -> DataFrame:
    """Return each market's monthly volumes. Duplicates are averaged and months with no values are omitted."""
    return explode_panel(build_nested_panel(observations, markets))


def build_monthly_sum_panel(observations: DataFrame, markets: DataFrame) -> DataFrame:
    """Return each market's monthly sums: 0 if a series has rows but no values, null if it has no rows."""
    sum_columns = get_curve_columns("sum")
    nested_panel = pivot_curves(
        assign_curves(aggregate_by_month(observations, sums=MONTH_SUM), markets),
        "sums",
        "sum",
    )
    return explode_months(nested_panel, *sum_columns).filter(any_not_null(sum_columns))


def build_yearly_panel(observations: DataFrame, markets: DataFrame) -> DataFrame:
    """Compute each market's yearly volumes as the mean of each series' monthly means."""
    return pivot_curves(
        assign_curves(compute_yearly_volumes(observations), markets), "vol", "vol"
    )


def build_pooled_yearly_panel(observations: DataFrame, markets: DataFrame) -> DataFrame:
    """Compute each market's yearly volumes as the mean of all rows, so duplicated months carry more weight."""
    volumes = (
        observations.filter(is_finite("value") & F.isnotnull("period"))
        .groupBy("series_id", F.year("period").alias("year"))
        .agg(stable_mean(F.col("value")).alias("vol"))
    )
    return pivot_curves(assign_curves(volumes, markets), "vol", "vol")


def has_total_and_basin() -> Column:
    """Return whether a panel row has a total volume and at least one basin volume."""
    return F.isnotnull("total_vol") & any_not_null(["a_vol", "b_vol"])


def build_overlap_panel(observations: DataFrame, markets: DataFrame) -> DataFrame:
    """Return the pooled yearly panel, filtered to years with both a total and at least one basin volume."""
    return build_pooled_yearly_panel(observations, markets).filter(
        has_total_and_basin()
    )
