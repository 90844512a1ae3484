"""Per-series least-squares regressions.

Single-predictor fits use Spark's built-in aggregates. With several predictors, a task solves each series'
small system by QR decomposition, which is numerically stable even though lagged prices are nearly collinear.
"""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basinscope.functions.history import month_number
from basinscope.functions.in_task import History, map_series
from basinscope.functions.numeric import array_mean
from basinscope.functions.statistics import highest
from basinscope.operators.price_lags import DEFAULT_LAGS, validate_lags
from basinscope.operators.series import series_window, compute_monthly_means

TREND_ORIGIN = month_number(1990, 1)
# A column is linearly dependent on the earlier ones if its residual is at most this fraction of its norm.
_COLLINEARITY_TOLERANCE = 1e-10


def _qr_decompose(
    predictors: np.ndarray, target: np.ndarray, min_months: int
) -> tuple[np.ndarray, int] | None:
    """Return the R factor of [1, predictors, target] over the complete months, and the number of those months.

    Return None for too few months, a constant target or collinear predictors. The squares of the last
    column from row k onwards sum to the residual sum of squares of a fit on the first k columns.
    """
    matrix = np.vstack([np.ones_like(target), predictors, target]).T
    matrix = matrix[~np.isnan(matrix).any(axis=1)]
    if len(matrix) < max(min_months, matrix.shape[1]) or np.ptp(matrix[:, -1]) == 0:
        return None
    r_factor = np.linalg.qr(matrix, mode="r")
    return (
        (r_factor, len(matrix))
        if _independent_column_mask(r_factor)[:-1].all()
        else None
    )


def _independent_column_mask(r_factor: np.ndarray) -> np.ndarray:
    return np.abs(r_factor.diagonal()) > _COLLINEARITY_TOLERANCE * np.linalg.norm(
        r_factor, axis=0
    )


def price_responses(
    priced: DataFrame, lags: Sequence[int] = DEFAULT_LAGS, min_months: int = 36
) -> DataFrame:
    """Regress each series on an intercept, a monthly trend and its price lagged by 0 and `lags` calendar months.

    `priced` comes from `price_joins.join_market_price`. Column bK is the coefficient of lag K.
    """
    validate_lags(lags)
    delays = np.array([0, *lags])[:, None]

    def fit_series(history: History, price: History) -> Iterator[tuple]:
        months = history.months()
        predictors = np.vstack([months - TREND_ORIGIN, price.at(months - delays)])
        if decomposition := _qr_decompose(predictors, history.at(months), min_months):
            r_factor, num_months = decomposition
            r2 = 1 - r_factor[-1, -1] ** 2 / np.square(r_factor[1:, -1]).sum()
            yield num_months, *np.linalg.solve(
                r_factor[:-1, :-1], r_factor[:-1, -1]
            ), r2

    coefficient_fields = ", ".join(f"b{lag} double" for lag in (0, *lags))
    schema = f"months bigint, intercept double, trend double, {coefficient_fields}, r2 double"
    return map_series(
        priced.select("series_id", "history", "price"), fit_series, schema
    )


def granger_causality_tests(
    priced: DataFrame, lags: Sequence[int] = DEFAULT_LAGS, min_months: int = 60
) -> DataFrame:
    """Compute the Granger F statistic for whether lagged price changes predict a series' change beyond its own lags."""
    validate_lags(lags)
    if not lags:
        raise ValueError("The test needs at least one lag")
    delays = np.array(lags)[:, None]

    def first_differences(history: History, months: np.ndarray) -> np.ndarray:
        return history.at(months) - history.at(months - 1)

    def compute_f_statistic(history: History, price: History) -> Iterator[tuple]:
        months = history.months()
        predictors = np.vstack(
            [
                first_differences(history, months - delays),
                first_differences(price, months - delays),
            ]
        )
        if decomposition := _qr_decompose(
            predictors, first_differences(history, months), min_months
        ):
            r_factor, num_months = decomposition
            if _independent_column_mask(r_factor)[-1]:
                price_ss = np.square(r_factor[1 + len(delays) : -1, -1]).sum()
                residual_ss = r_factor[-1, -1] ** 2
                yield num_months, (price_ss / len(delays)) / (
                    residual_ss / (num_months - len(predictors) - 1)
                )

    return map_series(
        priced.select("series_id", "history", "price"),
        compute_f_statistic,
        "months bigint, f_stat double",
    )


def fit_decline_curves(
    observations: DataFrame, catalog: DataFrame, min_months: int = 24
) -> DataFrame:
    """Fit an exponential decline to each basin's and field's months after its peak year."""
    producers = catalog.filter(F.col("kind").isin("basin", "field")).select("series_id")
    peak_year = highest(F.col("vol"), "year").over(series_window())["year"]
    after_peak = (
        compute_monthly_means(observations)
        .join(producers, "series_id")
        .withColumn("vol", array_mean("months"))
        .withColumn("peak_year", peak_year)
        .filter("year > peak_year")
        .select(
            "series_id",
            "peak_year",
            "year",
            F.posexplode("months").alias("slot", "value"),
        )
        .filter("value > 0")
    )
    log_value = F.log("value")
    months_since_peak = (
        (F.col("year") - F.col("peak_year") - 1) * 12 + F.col("slot") + 1
    )
    return (
        after_peak.groupBy("series_id", "peak_year")
        .agg(
            F.count("*").alias("months"),
            F.exp(F.regr_intercept(log_value, months_since_peak)).alias("start_vol"),
            (F.expm1(F.regr_slope(log_value, months_since_peak) * 12) * -100).alias(
                "yearly_decline_pct"
            ),
            F.regr_r2(log_value, months_since_peak).alias("r2"),
            (F.min("value") < F.max("value")).alias("varies"),
        )
        .filter(F.col("varies") & (F.col("months") >= min_months))
        .drop("varies")
    )
