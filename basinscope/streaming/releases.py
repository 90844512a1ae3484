"""Streaming jobs over the release feed. Redeliveries, corrections and late releases may arrive in any order."""

from functools import partial

from pyspark.sql import DataFrame

from basinscope.jobs.release_store import FigureArchive, filter_to_batch_range
from basinscope.operators.price_joins import get_market_prices, map_series_to_prices
from basinscope.operators.releases import (
    FIGURE_KEY,
    SERIES_MONTH_KEY,
    current_figures,
    large_revisions,
)
from basinscope.sources.stored_table import KeyedParquetTable
from basinscope.streaming.runner import StreamingTable, start_table_stream

# Join keys between a production figure and its price.
_QUOTE_KEY_COLUMNS = ["period", "release_date"]


def track_latest_values(
    updates: DataFrame, folder: str, every: str | None = None
) -> StreamingTable:
    """Maintain a table of the latest figure for each series and month.

    Withdrawn figures are deleted from the table but remain in streaming state, so a late-arriving
    older release can't restore them.
    """
    schema = "series_id string, period date, value double, release_date date, update_id bigint"
    table = KeyedParquetTable(
        updates.sparkSession, f"{folder}/latest", schema, SERIES_MONTH_KEY
    )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        table.apply_changes(
            batch_df.selectExpr("*", "value IS NULL AS deleted"), batch_label
        )

    return start_table_stream(
        table, current_figures(updates), process_batch, folder, every
    )


def raise_revision_alerts(
    updates: DataFrame, folder: str, every: str | None = None, min_percent: float = 5.0
) -> StreamingTable:
    """Maintain a table of alerts for figures that a release revised by more than `min_percent`.

    A late release or correction changes the comparisons for adjacent releases, so all alerts for
    an updated month are recomputed.
    """
    schema = (
        "series_id string, period date, release_date date, previous_release date, old_value double, "
        "new_value double, revision_pct double"
    )
    alert_table = KeyedParquetTable(
        updates.sparkSession, f"{folder}/alerts", schema, SERIES_MONTH_KEY
    )
    archive = FigureArchive(updates.sparkSession, f"{folder}/figures")

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        archive.add(batch_df, batch_label)
        archive.catch_up(alert_table, partial(large_revisions, min_percent=min_percent))

    return start_table_stream(alert_table, updates, process_batch, folder, every)


def match_prices(
    updates: DataFrame,
    catalog: DataFrame,
    markets: DataFrame,
    folder: str,
    every: str | None = None,
) -> StreamingTable:
    """Maintain a table of production figures joined to their market's price by release and month.

    A stream-stream join can't update rows it has already emitted. Instead, figures are archived
    and rejoined whenever they change or a price for their release and month changes.
    """
    schema = "series_id string, release_date date, period date, market_id bigint, vol double, price double"
    match_table = KeyedParquetTable(
        updates.sparkSession, f"{folder}/matches", schema, FIGURE_KEY
    )
    archive = FigureArchive(updates.sparkSession, f"{folder}/figures")
    price_mapping_df = map_series_to_prices(catalog, markets)
    prices = get_market_prices(markets)

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        archive.add(batch_df, batch_label)
        affected_df = quote_source_df = changes_df = archive.news(batch_label)
        if match_table.last_label():
            repriced_df = archive.table.look_up(
                prices.rows_in(changes_df).select(_QUOTE_KEY_COLUMNS)
            )
            affected_df = changes_df.unionByName(
                filter_to_batch_range(repriced_df, changes_df, "release_date")
            ).distinct()
            quote_source_df = filter_to_batch_range(
                archive.table.look_up(prices.codes.toDF("series_id")),
                changes_df,
                "release_date",
            )
        quotes_df = prices.rows_in(quote_source_df).selectExpr(
            "price_id", *_QUOTE_KEY_COLUMNS, "value AS price"
        )
        joined_df = prices.join(
            affected_df.join(price_mapping_df, "series_id"),
            quotes_df,
            price_mapping_df,
            _QUOTE_KEY_COLUMNS,
            "left",
        )
        match_table.apply_changes(
            joined_df.selectExpr("*", "value AS vol", "value IS NULL AS deleted"),
            batch_label,
        )

    return start_table_stream(match_table, updates, process_batch, folder, every)
