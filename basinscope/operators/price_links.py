"""Correlations between catalogued series and prices, for any number of series per market.

Each row holds both a series' history and its price history, so lagged values are never shuffled.
`priced` is a DataFrame with this layout, produced by `price_joins`.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basinscope.functions.correlation import correlate_rows, rolling_correlation
from basinscope.functions.history import month_start_date, value_at
from basinscope.functions.in_task import (
    History,
    group_by_length,
    map_slices,
    to_histories,
    values_at,
)
from basinscope.functions.numeric import percent_change, percent_of, round_half_even
from basinscope.functions.statistics import TIE_PLACES, highest
from basinscope.operators.price_joins import get_market_prices, map_series_to_prices
from basinscope.operators.price_lags import DEFAULT_LAGS, validate_lags
from basinscope.operators.series import (
    series_window,
    collect_histories,
    build_series_years,
    explode_history,
)
from basinscope.operators.skew import salted_join

MIN_PAIRS = 24


def _compute_lag_correlations(
    df: DataFrame,
    lags: Sequence[int],
    min_pairs: int,
    align: Callable[..., tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    """Compute `pairs` and `r` per series at `price_lag` 0 and `lags`, requiring at least `min_pairs` pairs.

    The columns of `df` are `series_id`, a group key, the series' history and the histories shared by
    the group. `align` takes the lags, the histories of some of a group's series and the shared
    histories, and returns a row of values per series and a row of prices per lag, aligned by month.
    A few matrix products then cover all series and lags, without exploding to a row per month and lag.
    """
    validate_lags(lags)
    all_lags = np.array([0, *lags], dtype=np.int32)
    key_schema = df.schema[:2]

    def correlate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (series, *shared_cols), groups = map(
                to_histories, batch.columns[2:]
            ), defaultdict(list)
            for row, group_key in enumerate(batch[1].to_pylist()):
                groups[group_key].append(row)
            pairs = np.empty((len(batch), len(all_lags)), np.int64)
            r = np.empty((len(batch), len(all_lags)))
            for indices in groups.values():
                histories = [series[row] for row in indices]
                shared = [column[indices[0]] for column in shared_cols]
                pairs[indices], r[indices] = correlate_rows(
                    *align(all_lags[:, None], histories, *shared)
                )
            row, col = np.nonzero(pairs >= min_pairs)
            stats = {
                "price_lag": all_lags[col],
                "pairs": pairs[row, col],
                "r": pa.array(r[row, col], from_pandas=True),
            }
            yield pa.record_batch(
                {name: batch[name].take(row) for name in key_schema.names} | stats
            )

    return map_slices(
        df,
        correlate_batches,
        f"{key_schema.toDDL()}, price_lag int, pairs bigint, r double",
    )


def compute_calendar_lag_correlations(
    priced: DataFrame,
    lags: Sequence[int],
    min_pairs: int = MIN_PAIRS,
    transform: Callable[[History], History] = lambda levels: levels,
) -> DataFrame:
    """Compute `pairs` and `r` between each row's history and its price 0 and `lags` calendar months earlier.

    `transform` is applied to both histories first. Lags with fewer than `min_pairs` pairs are omitted,
    and `r` is null if either input is constant.
    """

    def align(
        all_lags: np.ndarray, series: list[History], price: History
    ) -> tuple[np.ndarray, np.ndarray]:
        price = transform(price)
        months = np.unique(price.months() + all_lags)
        return np.stack(
            [transform(history).at(months) for history in series]
        ), price.at(months - all_lags)

    return _compute_lag_correlations(
        priced.select("series_id", "price_id", "history", "price"),
        lags,
        min_pairs,
        align,
    )


def kept_month_correlations(
    observations: DataFrame,
    catalog: DataFrame,
    markets: DataFrame,
    lags: Sequence[int] = DEFAULT_LAGS,
) -> DataFrame:
    """Correlate each series with its market's price 0 and `lags` *matched* months earlier.

    As in `price_lags`, a month is matched if the market's price and any of its catalogued series have
    a value. Series without data are also returned, with zero pairs.
    """

    def align(
        all_lags: np.ndarray, series: list[History], price: History, production: History
    ) -> tuple[np.ndarray, np.ndarray]:
        months = np.intersect1d(price.months(), production.months(), assume_unique=True)
        matched_prices = History(0, price.at(months))
        return np.stack([history.at(months) for history in series]), matched_prices.at(
            np.arange(len(months)) - all_lags
        )

    yearly_df = build_series_years(observations)
    mapping_df = map_series_to_prices(catalog, markets)
    prices = get_market_prices(markets)
    histories_df = mapping_df.join(collect_histories(yearly_df), "series_id", "left")
    joined_df = salted_join(
        histories_df,
        _get_production_months(yearly_df, catalog),
        ["market_id"],
        "series_id",
        "left",
        catalog,
    )
    priced = prices.join(
        joined_df, prices.histories_in(yearly_df), mapping_df, how="left"
    )
    correlations_df = _compute_lag_correlations(
        priced.select("series_id", "market_id", "history", "price", "produced"),
        lags,
        0,
        align,
    )
    return correlations_df.select("series_id", "price_lag", "market_id", "pairs", "r")


def _get_production_months(yearly_df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build a `produced` history per market that is non-null wherever any of its catalogued series has a value."""
    # Partial aggregation reduces each market to one row per year before the shuffle, regardless of series count.
    indicators_sql = ", ".join(
        f"if(count(months[{month_idx}]) > 0, 1d, NULL)" for month_idx in range(12)
    )
    market_years_df = (
        yearly_df.join(catalog.select("series_id", "market_id"), "series_id")
        .groupBy("market_id", "year")
        .agg(F.expr(f"array({indicators_sql})").alias("months"))
    )
    return collect_histories(market_years_df, "market_id").withColumnRenamed(
        "history", "produced"
    )


def find_best_lags(
    priced: DataFrame, max_lag: int = 24, min_pairs: int = MIN_PAIRS
) -> DataFrame:
    """Find the lag of up to `max_lag` months with the highest absolute correlation for each series."""
    best = highest(round_half_even(F.abs("r"), TIE_PLACES), "price_lag", "pairs", "r")
    return (
        compute_calendar_lag_correlations(priced, range(1, max_lag + 1), min_pairs)
        .where("r IS NOT NULL")
        .groupBy("series_id")
        .agg(
            best["price_lag"].alias("best_lag"),
            best["pairs"].alias("pairs"),
            best["r"].alias("best_r"),
            F.max(F.when(F.col("price_lag") == 0, F.col("r"))).alias("lag0_r"),
        )
    )


def change_correlations(
    priced: DataFrame, lags: Sequence[int] = DEFAULT_LAGS, min_pairs: int = MIN_PAIRS
) -> DataFrame:
    """Correlate year-over-year changes instead of levels, to remove the effect of shared trends."""
    return compute_calendar_lag_correlations(
        priced, lags, min_pairs, lambda levels: levels.changes(12)
    ).drop("price_id")


def compute_benchmark_correlations(
    priced: DataFrame, lags: Sequence[int] = DEFAULT_LAGS, min_pairs: int = MIN_PAIRS
) -> DataFrame:
    """Correlate each series with several benchmark prices and flag its `strongest` correlation."""
    window = series_window().orderBy(
        round_half_even(F.abs("r"), TIE_PLACES).desc(), "price_lag", "price_id"
    )
    return (
        compute_calendar_lag_correlations(priced, lags, min_pairs)
        .where("r IS NOT NULL")
        .withColumn("strongest", F.row_number().over(window) == 1)
    )


def compute_rolling_correlations(
    priced: DataFrame, window_months: int = 36, min_pairs: int = MIN_PAIRS
) -> DataFrame:
    """Compute the price correlation over the trailing `window_months` calendar months for each period.

    A sliding window frame would re-aggregate all its rows for every month. Instead, each task
    processes the equal-length series in a batch as one matrix.
    """

    def correlate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for indices, months in group_by_length(batch["history"]):
                values, prices = (
                    values_at(batch[name], indices, months)
                    for name in ("history", "price")
                )
                pairs, r = rolling_correlation(values, prices, window_months)
                mask = ~np.isnan(values + prices) & (pairs >= min_pairs)
                stats = {
                    "month": months[mask],
                    "pairs": pairs[mask],
                    "r": pa.array(r[mask], from_pandas=True),
                }
                yield pa.record_batch(
                    {
                        "series_id": batch["series_id"].take(
                            indices.repeat(mask.sum(axis=1))
                        )
                    }
                    | stats
                )

    schema = "series_id string, month int, pairs bigint, r double"
    correlations_df = map_slices(
        priced.select("series_id", "history", "price"), correlate_batches, schema
    )
    return correlations_df.select(
        "series_id", month_start_date(F.col("month")).alias("period"), "pairs", "r"
    )


def compute_shock_responses(
    priced: DataFrame,
    horizons: Sequence[int] = DEFAULT_LAGS,
    shock_percent: float = 15.0,
    shock_months: int = 3,
) -> DataFrame:
    """Compute how often production was higher at each horizon (in months) after a price fall, rise or no shock.

    A shock is a price change of at least `shock_percent` over `shock_months`, from a positive price.
    Unlike a correlation, this captures asymmetric responses and is robust to outages and unit errors.
    """
    validate_lags(horizons)
    history = F.col("history")
    price = F.col("price")
    month = F.col("month")
    base_price = value_at(price, month - shock_months)
    change = F.col("change")
    price_move = (
        F.when(change <= -shock_percent, "fall")
        .when(change >= shock_percent, "rise")
        .otherwise("calm")
    )
    responses_df = (
        explode_history(priced)
        .withColumn(
            "change",
            percent_change(value_at(price, month), F.when(base_price > 0, base_price)),
        )
        .where("change IS NOT NULL")
        .withColumn("horizon", F.explode(F.lit(list(horizons))))
        .withColumn(
            "higher", value_at(history, month + F.col("horizon")) > F.col("value")
        )
        .where("higher IS NOT NULL")
    )
    return responses_df.groupBy(
        "price_id", price_move.alias("price_move"), "horizon"
    ).agg(
        F.count("*").alias("cases"),
        percent_of(F.count_if("higher"), F.count("*")).alias("higher_pct"),
    )
