"""Lagged correlations between a market's production and its price.

Lags are row offsets over *matched months*, those in which the market has both a price and a volume.
A lag therefore skips gaps, and a series that starts late can still be paired with earlier prices.
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basinscope.functions.columns import round_floats
from basinscope.functions.numeric import round_half_even
from basinscope.functions.statistics import pearson
from basinscope.operators.panel import (
    ALL_CURVES,
    CURVES,
    any_not_null,
    assign_curves,
    explode_panel,
    market_window,
    build_nested_panel,
    get_curve_columns,
    pivot_curves,
)
from basinscope.operators.series import (
    MONTH_MEAN,
    MONTH_SUM,
    aggregate_by_month,
    explode_months,
)

DEFAULT_LAGS = (1, 3, 6, 12)
CORRELATION_PLACES = 3
SUMMED_VOLUME_PLACES = 3
# Row labels of the published correlation report.
PRICE_LABEL = "Crude_Price"
LAGGED_PRICE_LABEL = "Crude_Price_Lag%d"


class LagStudy(NamedTuple):
    """Monthly detail with lagged prices, and a summary of the correlations per lag."""

    detail: DataFrame
    summary: DataFrame


def validate_lags(lags: Sequence[int]) -> None:
    """Raise ValueError unless the lags are distinct positive integers. Lag 0 is always included implicitly."""
    if len(set(lags)) < len(lags) or any(
        not isinstance(lag, int) or lag < 1 for lag in lags
    ):
        raise ValueError(
            f"Lags must be distinct, positive whole numbers, not {list(lags)}"
        )


def get_priced_months(nested_panel: DataFrame) -> DataFrame:
    """Explode a nested panel into the months that have a price and at least one volume."""
    return explode_panel(nested_panel).filter("price IS NOT NULL")


def price_panel(observations: DataFrame, markets: DataFrame) -> DataFrame:
    """Return each market's volumes and `price` for its matched months."""
    return get_priced_months(build_nested_panel(observations, markets, ALL_CURVES))


def build_summed_price_panel(observations: DataFrame, markets: DataFrame) -> DataFrame:
    """Build a variant of `price_panel` in which volumes for the same month are summed and rounded.

    A volume record without a value counts as 0. A price record without a value still retains its month.
    """
    yearly_df = aggregate_by_month(
        observations, months=f"named_struct('sum', {MONTH_SUM}, 'mean', {MONTH_MEAN})"
    )
    nested_panel = pivot_curves(
        assign_curves(yearly_df, markets, ALL_CURVES), "months", "vol", ALL_CURVES
    )
    volume_cols = get_curve_columns("vol")
    monthly_df = explode_months(nested_panel, *volume_cols, "price")
    return monthly_df.filter(
        F.isnotnull("price.sum") & any_not_null([f"{name}.sum" for name in volume_cols])
    ).select(
        "market_id",
        "period",
        *(
            round_half_even(F.col(f"{name}.sum"), SUMMED_VOLUME_PLACES).alias(name)
            for name in volume_cols
        ),
        F.col("price.mean").alias("price"),
    )


def add_price_lags(panel: DataFrame, lags: Sequence[int] = DEFAULT_LAGS) -> DataFrame:
    """Add a column price_lagK with the price K matched months earlier, for each lag K."""
    validate_lags(lags)
    window = market_window().orderBy("period")
    return panel.select(
        "*",
        *(F.lag("price", lag).over(window).alias(f"price_lag{lag}") for lag in lags),
    )


def compute_lag_correlations(
    panel: DataFrame, lags: Sequence[int] = DEFAULT_LAGS
) -> DataFrame:
    """Compute Pearson's r between each volume and the price, per market and `price_lag` (0, then `lags`).

    `ordinal` records the lag order. Each coefficient uses all months in which both values are non-null.
    """
    prices = F.array("price", *(f"price_lag{lag}" for lag in lags))
    return (
        add_price_lags(panel, lags)
        .select(
            "market_id",
            *get_curve_columns("vol"),
            F.posexplode(prices).alias("place", "x"),
        )
        .withColumns(
            {
                "ordinal": F.col("place").cast("bigint"),
                "price_lag": F.get(F.lit([0, *lags]), "place"),
            }
        )
        .groupBy("market_id", "ordinal", "price_lag")
        .agg(*(pearson("x", f"{curve}_vol").alias(f"{curve}_corr") for curve in CURVES))
    )


def summarise_correlations(
    panel: DataFrame, lags: Sequence[int] = DEFAULT_LAGS
) -> DataFrame:
    """Format `compute_lag_correlations` output for publication: labelled and rounded to three decimal places."""
    label = F.when(F.col("price_lag") == 0, PRICE_LABEL).otherwise(
        F.format_string(LAGGED_PRICE_LABEL, "price_lag")
    )
    rounded_df = round_floats(compute_lag_correlations(panel, lags), CORRELATION_PLACES)
    return rounded_df.select(
        "market_id", "ordinal", label.alias("lag_label"), *get_curve_columns("corr")
    )


def run_lag_study(
    panel: DataFrame, lags: Sequence[int] = DEFAULT_LAGS, start_year: int | None = None
) -> LagStudy:
    """Lag the price and summarise its correlation with production.

    `start_year` filters only the detail, after lagging, so lags can still reference earlier prices.
    The summary always covers all years.
    """
    detail = add_price_lags(panel, lags)
    if start_year is not None:
        detail = detail.filter(F.col("year") >= start_year)
    return LagStudy(detail, summarise_correlations(panel, lags))


def classify_lag_profiles(
    panel: DataFrame, lags: Sequence[int] = DEFAULT_LAGS
) -> DataFrame:
    """Classify each market and curve by its correlation's sign and whether it strengthens or weakens with lag.

    Only curves whose rounded correlation is non-null at every lag are returned.
    """
    if not lags:
        raise ValueError("A profile needs at least one lag to compare with lag 0")
    rounded_df = round_floats(compute_lag_correlations(panel, lags), CORRELATION_PLACES)
    renamed_df = rounded_df.withColumnsRenamed(
        dict(zip(get_curve_columns("corr"), CURVES))
    )
    curve_structs = F.array(
        *(
            F.struct(F.lit(curve).alias("curve"), F.col(curve).alias("r"))
            for curve in CURVES
        )
    )
    r = F.col("r")
    abs_correlations = [
        F.max(F.when(F.col("price_lag") == lag, F.abs(r))) for lag in (0, *sorted(lags))
    ]
    deltas = F.array(
        *(current - previous for previous, current in pairwise(abs_correlations))
    )
    shape = F.when(F.array_min(deltas) > 0, "strengthening").when(
        F.array_max(deltas) < 0, "weakening"
    )
    direction = F.when(F.min(r) > 0, "positive").when(F.max(r) < 0, "negative")
    return (
        renamed_df.select("market_id", "price_lag", F.inline(curve_structs))
        .groupBy("market_id", "curve")
        .agg(
            shape.otherwise("mixed").alias("shape"),
            direction.otherwise("mixed").alias("direction"),
            F.every(r.isNotNull()).alias("complete"),
        )
        .filter("complete")
        .drop("complete")
    )
