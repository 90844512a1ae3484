"""Monthly production forecasts for every series, from one regression pooled across all series.

From the end of an *origin* year, the model predicts the relative change from the last value to each
later month. The features are that value's deviation from the recent level, the last two years' growth
and the series' own seasonality. The model is trained on all earlier origins with known outcomes.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basinscope.functions.history import month_start_date
from basinscope.functions.numeric import array_mean
from basinscope.operators.series import series_window, compute_monthly_means
from basinscope.sources.scratch import materialize

MAX_HORIZON = 24
# Minimum number of values in a series' last three years for it to be forecast or used in training.
MIN_RECENT_MONTHS = 24
# Training uses every earlier year, with sample weights that decay exponentially at this half-life.
HALF_LIFE_YEARS = 6
# Relative changes are clipped to these limits so that outages and unit errors don't dominate the fit.
MONTH_LIMIT = 0.1
LEVEL_LIMIT = 0.3
OUTCOME_LIMIT = 0.2
# Shrinks the model towards carrying the last value forward, which matters when training data is scarce.
RIDGE_PENALTY = 0.05

# Columns holding the mean month-over-month change for each calendar month.
_STEPS = [f"step{month}" for month in range(1, 13)]
# Signals available at an origin, each the relative change between two levels.
_SIGNALS = {
    "below_quarter": ("quarter", "last"),
    "below_year": ("vol", "last"),
    "growth": ("vol", "vol_before"),
    "earlier_growth": ("vol_before", "vol_two_before"),
}
# Regression terms. A signal's weight may vary linearly with the forecast horizon.
_TERMS = [
    "season[ahead % 12]",
    *(
        f"{signal} * {factor}"
        for signal in (*_SIGNALS, "mean_season")
        for factor in ("1", "(ahead + 1) / 12")
    ),
]


def _symmetric_change(value: Column, base: Column, limit: float) -> Column:
    """Return the difference over the mean magnitude, clipped to `limit`; like the log ratio, but defined at zero."""
    change = F.try_divide(value - base, F.abs(value) + F.abs(base)) * 2
    return F.signum(value - base) * F.least(F.abs(change), F.lit(limit))


def _build_year_end_features(
    observations: DataFrame, catalog: DataFrame, last_origin: int
) -> DataFrame:
    """Return year-end levels, mean monthly changes to date and the next 24 months per catalogued series and year."""
    empty_year = F.array_repeat(F.lit(None).cast("double"), 12)
    year_window = series_window().orderBy("year")

    def lead_by_years(offset: int, column: Column | str) -> Column:
        is_target_year = (
            F.lead("year", offset).over(year_window) == F.col("year") + offset
        )
        return F.when(is_target_year, F.lead(column, offset).over(year_window))

    # Every series needs rows for the last origin year and the next, even if it has no observations in them.
    required_years = catalog.select(
        "series_id", F.explode(F.lit([last_origin, last_origin + 1])).alias("year")
    )
    previous_months = F.concat(F.array("december"), F.slice("months", 1, 11))
    series_years = (
        compute_monthly_means(observations)
        .join(required_years, ["series_id", "year"], "full")
        .join(catalog.select("series_id"), "series_id")
        .withColumn("months", F.coalesce("months", empty_year))
        .withColumns(
            {"vol": array_mean("months"), "reported": F.array_compact("months")}
        )
        .withColumn("december", lead_by_years(-1, F.col("months")[11]))
        .withColumn(
            "steps",
            F.zip_with(
                "months",
                previous_months,
                lambda value, base: _symmetric_change(value, base, MONTH_LIMIT),
            ),
        )
    )
    return series_years.select(
        "series_id",
        "year",
        "vol",
        lead_by_years(-1, "vol").alias("vol_before"),
        lead_by_years(-2, "vol").alias("vol_two_before"),
        F.last(F.try_element_at("reported", F.lit(-1)), ignorenulls=True)
        .over(year_window)
        .alias("last"),
        array_mean("slice(reverse(reported), 1, 3)").alias("quarter"),
        F.sum(F.size("reported"))
        .over(year_window.rangeBetween(-2, 0))
        .alias("recent_months"),
        *(
            F.zeroifnull(F.avg(F.col("steps")[index]).over(year_window)).alias(name)
            for index, name in enumerate(_STEPS)
        ),
        F.concat(
            *(
                F.coalesce(lead_by_years(offset, "months"), empty_year)
                for offset in (1, 2)
            )
        ).alias("followed"),
    )


def _select_forecast_origins(year_ends: DataFrame, last_origin: int) -> DataFrame:
    """Select the year ends that qualify as forecast origins, with their signals and seasonality."""
    # Detrended seasonal offset of each calendar month relative to December.
    season_sql = ", ".join(
        f"{' + '.join(_STEPS[:month])} - yearly_climb * {month} / 12"
        for month in range(1, 13)
    )
    signals = [
        F.coalesce(
            _symmetric_change(F.col(value), F.col(base), LEVEL_LIMIT), F.lit(0.0)
        ).alias(name)
        for name, (value, base) in _SIGNALS.items()
    ]
    return (
        year_ends.filter(F.col("year") <= last_origin)
        .filter(F.col("recent_months") >= MIN_RECENT_MONTHS)
        .withColumn("yearly_climb", F.expr(" + ".join(_STEPS)))
        .withColumn("season", F.expr(f"array({season_sql})"))
        .select(
            "series_id",
            "year",
            "last",
            "followed",
            "season",
            array_mean("season").alias("mean_season"),
            *signals,
        )
    )


def _build_cases(origins: DataFrame, horizon: int) -> DataFrame:
    """Return one row per origin and forecast month, with the regression terms as x0, x1 and so on."""
    return origins.select(
        "*", F.posexplode(F.slice("followed", 1, horizon)).alias("ahead", "actual")
    ).select(
        "series_id",
        month_start_date((F.col("year") + 1) * 12 + F.col("ahead")).alias("period"),
        "last",
        "actual",
        *(F.expr(term).alias(f"x{index}") for index, term in enumerate(_TERMS)),
    )


def _fit_ridge_weights(training: DataFrame, last_origin: int) -> list[float]:
    """Fit a weighted ridge regression in one pass, collecting only the few dozen sums in the normal equations."""
    names = [*(f"x{index}" for index in range(len(_TERMS))), "outcome"]
    rows, columns = np.triu_indices(len(names))
    outcomes = training.withColumn(
        "outcome", _symmetric_change(F.col("actual"), F.col("last"), OUTCOME_LIMIT)
    )
    weighted = outcomes.withColumn(
        "w", F.pow(0.5, (last_origin - F.year("period")) / HALF_LIFE_YEARS)
    )
    sums = weighted.selectExpr(
        [
            f"coalesce(sum(w * {names[i]} * {names[j]}), 0)"
            for i, j in zip(rows, columns)
        ]
    )
    gram = np.zeros((len(names), len(names)))
    gram[rows, columns] = gram[columns, rows] = list(sums.first())
    return np.linalg.solve(
        gram[:-1, :-1] + RIDGE_PENALTY * np.eye(len(_TERMS)), gram[:-1, -1]
    ).tolist()


def forecast_production(
    observations: DataFrame, catalog: DataFrame, first_year: int, horizon: int = 18
) -> DataFrame:
    """Return a `forecast` for `horizon` months from January of `first_year`, with the `actual` if known.

    Data from `first_year` onwards never affects a forecast, so a past year gives a backtest without leakage.
    If there is no earlier origin to train on, the last value is carried forward.
    """
    if not 0 < horizon <= MAX_HORIZON:
        raise ValueError(f"The horizon must be between 1 and {MAX_HORIZON} months")
    last_origin = first_year - 1
    origins = materialize(
        _select_forecast_origins(
            _build_year_end_features(observations, catalog, last_origin), last_origin
        ),
        "origins",
    )

    historical_cases = _build_cases(
        origins.filter((F.col("year") < last_origin) & (F.col("last") > 0)), horizon
    )
    training = historical_cases.filter(
        (F.col("period") < date(first_year, 1, 1)) & F.isnotnull("actual")
    )
    weights = _fit_ridge_weights(training, last_origin)
    change = sum(F.col(f"x{index}") * weight for index, weight in enumerate(weights))
    forecast = F.greatest(F.col("last"), F.lit(0.0)) * F.exp(change)
    scoring_cases = _build_cases(origins.filter(F.col("year") == last_origin), horizon)
    return scoring_cases.select(
        "series_id", "period", forecast.alias("forecast"), "actual"
    )
