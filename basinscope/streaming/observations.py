"""Streaming jobs over incoming observations.

Both jobs keep per-series monthly sums in streaming state, so they can identify the yearly volumes
changed by a micro-batch without rereading earlier observations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basinscope.operators.panel import assign_curves, get_curve_columns, pivot_curves
from basinscope.operators.scorecard import add_shares
from basinscope.operators.series import with_growth, compute_yearly_volumes
from basinscope.operators.swings import find_zscore_outliers
from basinscope.sources.stored_table import KeyedParquetTable, create_bucketed_table
from basinscope.streaming.runner import StreamingTable, start_table_stream


def _get_volume_table(observations: DataFrame, folder: str) -> KeyedParquetTable:
    schema = "series_id string, year int, vol double"
    return create_bucketed_table(
        observations.sparkSession, f"{folder}/volumes", schema, ["series_id", "year"]
    )


def _commit_changed_volumes(
    volume_table: KeyedParquetTable, batch_df: DataFrame, batch_label: str
) -> DataFrame:
    """Upsert a batch's changed volumes and read them back, so streaming state is updated exactly once."""
    volume_table.merge(batch_df, batch_label)
    return volume_table.rows_of(batch_label)


def track_yearly_shares(
    observations: DataFrame, markets: DataFrame, folder: str, every: str | None = None
) -> StreamingTable:
    """Maintain a table of yearly volumes and basin shares per market."""
    key = ["market_id", "year"]
    schema = (
        "market_id bigint, year int, a_vol double, b_vol double, total_vol double, "
        "a_pct double, b_pct double, combined_pct double"
    )
    share_table = create_bucketed_table(
        observations.sparkSession, f"{folder}/shares", schema, key
    )
    volume_table = _get_volume_table(observations, folder)

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        curves_df = assign_curves(
            _commit_changed_volumes(volume_table, batch_df, batch_label), markets
        )
        updates_df = pivot_curves(curves_df, "vol", "vol")
        stored_df = share_table.look_up(curves_df.select(key)).select(
            *key, F.struct(*get_curve_columns("vol")).alias("stored")
        )
        # Observations are append-only, so a curve with no updates keeps its stored volume.
        merged_cols = {
            name: F.coalesce(name, f"stored.{name}")
            for name in get_curve_columns("vol")
        }
        share_table.merge(
            add_shares(
                updates_df.join(stored_df, key, "left").withColumns(merged_cols)
            ),
            batch_label,
        )

    return start_table_stream(
        share_table, compute_yearly_volumes(observations), process_batch, folder, every
    )


def track_outlier_years(
    observations: DataFrame, folder: str, every: str | None = None
) -> StreamingTable:
    """Maintain a table of outlier years per series, deleting those that no longer qualify as data arrives."""
    schema = "series_id string, year int, growth double, z double"
    outlier_table = create_bucketed_table(
        observations.sparkSession, f"{folder}/outliers", schema, ["series_id"]
    )
    volume_table = _get_volume_table(observations, folder)

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        changed_series_df = (
            _commit_changed_volumes(volume_table, batch_df, batch_label)
            .select("series_id")
            .distinct()
        )
        outlier_table.merge(
            find_zscore_outliers(with_growth(volume_table.look_up(changed_series_df))),
            batch_label,
            delete=changed_series_df,
        )

    return start_table_stream(
        outlier_table,
        compute_yearly_volumes(observations),
        process_batch,
        folder,
        every,
    )
