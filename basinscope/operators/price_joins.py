"""Join production series to their price series.

Nearly all series share a handful of prices, so a plain join on the price ID would be heavily skewed.
The price series are counted first. A small set is broadcast to avoid shuffling the production series;
otherwise a salted join is used.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basinscope.operators.series import collect_histories, build_series_years
from basinscope.operators.skew import salted_cross_join, salted_join

# Maximum number of price series to broadcast. A century of monthly data takes 10 KB per series.
MAX_BROADCAST_PRICES = 200


@dataclass(frozen=True)
class PriceLookup:
    """Skew-aware joins against a set of price series, whose IDs are the only column of `codes`."""

    codes: DataFrame

    @cached_property
    def _first_codes(self) -> list[str]:
        return [
            code for (code,) in self.codes.distinct().take(MAX_BROADCAST_PRICES + 1)
        ]

    @property
    def few(self) -> bool:
        """Whether there are few enough price series to broadcast."""
        return len(self._first_codes) <= MAX_BROADCAST_PRICES

    def rows_in(self, series_values: DataFrame) -> DataFrame:
        """Filter a deduplicated table to these price series, renaming `series_id` to `price_id`."""
        price_ids = self.codes.distinct().toDF("series_id")
        price_rows = series_values.join(
            F.broadcast(price_ids) if self.few else price_ids, "series_id"
        )
        return price_rows.withColumnRenamed("series_id", "price_id")

    def histories_in(self, series_years: DataFrame) -> DataFrame:
        """Return each `price_id` with its history as `price`, given the output of `build_series_years`."""
        return collect_histories(
            self.rows_in(series_years), "price_id"
        ).withColumnRenamed("history", "price")

    def join(
        self,
        series: DataFrame,
        prices: DataFrame,
        price_mapping: DataFrame,
        per: Sequence[str] = (),
        how: str = "inner",
    ) -> DataFrame:
        """Join `series` to `prices` on `price_id` and `per`. `price_mapping` comes from `map_series_to_prices`."""
        join_keys = ["price_id", *per]
        if self.few:
            return series.join(F.broadcast(prices), join_keys, how)
        return salted_join(
            series, prices, join_keys, "series_id", how, census=price_mapping
        )

    def join_each(self, series: DataFrame, prices: DataFrame) -> DataFrame:
        """Cross join each series with every price series."""
        if self.few:
            exploded_price_ids = F.explode(
                F.lit(self._first_codes).cast("array<string>")
            )
            return series.withColumn("price_id", exploded_price_ids).join(
                F.broadcast(prices), "price_id"
            )
        return salted_cross_join(series, prices, "series_id")


def get_market_prices(markets: DataFrame) -> PriceLookup:
    """Return a lookup of the price series used by any market."""
    return PriceLookup(markets.select("price_series"))


def map_series_to_prices(catalog: DataFrame, markets: DataFrame) -> DataFrame:
    """Return `series_id`, `market_id` and `price_id` for each catalogued series with a known market."""
    market_price_ids = markets.selectExpr("market_id", "price_series AS price_id")
    return salted_join(
        catalog.select("series_id", "market_id"),
        market_price_ids,
        ["market_id"],
        "series_id",
    )


def join_market_price(
    observations: DataFrame, catalog: DataFrame, markets: DataFrame
) -> DataFrame:
    """Join each catalogued series' `history` to its market's `price_id` and price history (`price`)."""
    series_years = build_series_years(observations)
    price_mapping = map_series_to_prices(catalog, markets)
    price_lookup = get_market_prices(markets)
    return price_lookup.join(
        collect_histories(series_years).join(price_mapping, "series_id"),
        price_lookup.histories_in(series_years),
        price_mapping,
    )


def join_benchmark_prices(
    observations: DataFrame, catalog: DataFrame, price_catalog: DataFrame
) -> DataFrame:
    """Like `join_market_price`, but return one row per series for each benchmark that has data."""
    series_years = build_series_years(observations)
    price_lookup = PriceLookup(price_catalog.select("series_id"))
    return price_lookup.join_each(
        collect_histories(series_years).join(catalog.select("series_id"), "series_id"),
        price_lookup.histories_in(series_years),
    )
