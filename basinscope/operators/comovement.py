"""Correlate month-over-month changes between the series of each market.

To avoid a self-join, a market's series are split into blocks. Each *tile*, a block paired with itself
or with another block, is an independent unit of work of bounded size, correlated using matrix
products. A typical market fits in one tile; a very large one is distributed across the cluster.
"""

from collections.abc import Callable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basinscope.functions.correlation import correlate_rows
from basinscope.functions.in_task import to_histories
from basinscope.functions.numeric import round_half_even
from basinscope.functions.statistics import TIE_PLACES, highest
from basinscope.operators.graphs import find_connected_components
from basinscope.operators.panel import market_window
from basinscope.operators.series import collect_histories, build_series_years
from basinscope.operators.shares import basins
from basinscope.operators.skew import (
    get_shuffle_partitions,
    split_groups_into_blocks,
    salted_join,
)
from basinscope.sources.scratch import materialize

BLOCK_SIZE = 1_000
_TILE_KEY_COLUMNS = ["market_id", "blocks", "low_block", "high_block"]
_ALL_BLOCKS_EXPR = "sequence(0, blocks - 1)"
# The first grouping pass only compares blocks whose indices differ by at most this much.
_BLOCK_RADIUS = 10
_NEARBY_BLOCKS = f"sequence(greatest(block - {_BLOCK_RADIUS}, 0), least(block + {_BLOCK_RADIUS}, blocks - 1))"
# Results from small tiles are buffered and emitted as one batch once they reach this many rows.
_BATCH_ROWS = 5_000


class Tile(NamedTuple):
    """A tile's sorted series IDs and its pairs with enough overlapping months, as indices into `ids`."""

    market_id: int
    is_whole_market: bool
    ids: pa.Array
    first: np.ndarray
    second: np.ndarray
    months: np.ndarray
    r: np.ndarray


def _compute_tile_correlations(
    batches: Iterator[pa.RecordBatch], min_months: int
) -> Iterator[Tile]:
    """Correlate month-over-month changes within each tile. Rows must be sorted by tile and series."""
    rows = (
        row
        for batch in batches
        for row in zip(
            zip(*(batch[name].to_pylist() for name in _TILE_KEY_COLUMNS)),
            batch["series_id"].to_pylist(),
            batch["block"].to_pylist(),
            (history.changes(1) for history in to_histories(batch["history"])),
        )
    )
    for (market_id, num_blocks, low_block, high_block), tile_rows in groupby(
        rows, key=lambda row: row[0]
    ):
        _, series_ids, block_ids, changes = zip(*tile_rows)
        months = np.unique(np.concatenate([history.months() for history in changes]))
        matrix = np.stack([history.at(months) for history in changes])
        left = np.flatnonzero(np.equal(block_ids, low_block))
        right = np.flatnonzero(np.equal(block_ids, high_block))
        overlap_counts, r = correlate_rows(matrix[left], matrix[right])
        row, column = np.nonzero(
            (overlap_counts >= min_months)
            & ((left[:, None] < right) | (low_block < high_block))
        )
        first = np.minimum(left[row], right[column])
        second = np.maximum(left[row], right[column])
        yield Tile(
            market_id,
            num_blocks == 1,
            pa.array(series_ids),
            first,
            second,
            overlap_counts[row, column],
            r[row, column],
        )


def _map_tiles(
    blocked_series: DataFrame,
    partner_blocks: Column,
    min_months: int,
    tile_func: Callable[[Tile], dict],
    schema: str,
) -> DataFrame:
    """Apply `tile_func` to each tile and combine the columns it returns into a DataFrame.

    Each row of `blocked_series` holds a series' `history`, its `block` and its market's number of `blocks`.
    The row is replicated to one tile for each block in the `partner_blocks` array.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for tile in _compute_tile_correlations(batches, min_months):
            if len(result_batch := pa.record_batch(tile_func(tile))):
                buffer.append(result_batch)
                buffered_rows += len(result_batch)
            if buffered_rows >= _BATCH_ROWS:
                yield pa.concat_batches(buffer)
                buffer, buffered_rows = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    return (
        blocked_series.select(
            "series_id",
            "market_id",
            "blocks",
            "block",
            "history",
            F.explode(partner_blocks).alias("other"),
        )
        .withColumns(
            {
                "low_block": F.least("block", "other"),
                "high_block": F.greatest("block", "other"),
            }
        )
        .repartition(
            get_shuffle_partitions(blocked_series.sparkSession), *_TILE_KEY_COLUMNS
        )
        .sortWithinPartitions(*_TILE_KEY_COLUMNS, "series_id")
        .mapInArrow(process_partition, schema)
    )


def compute_basin_correlations(
    observations: DataFrame,
    catalog: DataFrame,
    min_months: int = 24,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Correlate the changes of each pair of basins in a market over their overlapping months."""

    def build_pair_columns(tile: Tile) -> dict:
        return {
            "first_id": tile.ids.take(tile.first),
            "second_id": tile.ids.take(tile.second),
            "market_id": np.full(len(tile.r), tile.market_id),
            "months": tile.months,
            "r": pa.array(tile.r, from_pandas=True),
        }

    schema = (
        "first_id string, second_id string, market_id bigint, months bigint, r double"
    )
    blocked_series = _assign_basin_blocks(observations, catalog, block_size)
    return _map_tiles(
        blocked_series, F.expr(_ALL_BLOCKS_EXPR), min_months, build_pair_columns, schema
    )


def find_most_correlated_basins(
    observations: DataFrame,
    catalog: DataFrame,
    min_months: int = 24,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """For each basin, find the other basin in its market whose changes have the highest correlation with its own.

    Ties go to the lowest series ID. Each tile emits at most one row per series rather than one per pair.
    """

    def find_best_matches(tile: Tile) -> dict:
        pair_indices = np.tile(np.flatnonzero(~np.isnan(tile.r)), 2)
        is_reversed = np.arange(len(pair_indices)) >= len(pair_indices) // 2
        series_indices, partner_indices = np.where(
            is_reversed,
            [tile.second[pair_indices], tile.first[pair_indices]],
            [tile.first[pair_indices], tile.second[pair_indices]],
        )
        order = np.lexsort(
            [partner_indices, -tile.r[pair_indices].round(TIE_PLACES), series_indices]
        )
        best_indices = order[np.unique(series_indices[order], return_index=True)[1]]
        return {
            "series_id": tile.ids.take(series_indices[best_indices]),
            "market_id": np.full(len(best_indices), tile.market_id),
            "partner_id": tile.ids.take(partner_indices[best_indices]),
            "months": tile.months[pair_indices[best_indices]],
            "r": tile.r[pair_indices[best_indices]],
        }

    schema = (
        "series_id string, market_id bigint, partner_id string, months bigint, r double"
    )
    blocked_series = _assign_basin_blocks(observations, catalog, block_size)
    candidates = _map_tiles(
        blocked_series, F.expr(_ALL_BLOCKS_EXPR), min_months, find_best_matches, schema
    )
    best_match = highest(
        round_half_even(F.col("r"), TIE_PLACES), "partner_id", "months", "r"
    )
    return candidates.groupBy("series_id", "market_id").agg(
        *(best_match[name].alias(name) for name in candidates.columns[2:])
    )


def _assign_basin_blocks(
    observations: DataFrame, catalog: DataFrame, block_size: int
) -> DataFrame:
    block_assignments = split_groups_into_blocks(
        basins(catalog), ["market_id"], "series_id", block_size
    )
    return collect_histories(build_series_years(observations)).join(
        block_assignments, "series_id"
    )


def _label_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the lowest node index in its connected component."""
    labels = np.arange(num_nodes)
    while (labels[src] != labels[dst]).any():
        src_labels, dst_labels = labels[src], labels[dst]
        np.minimum.at(
            labels,
            np.maximum(src_labels, dst_labels),
            np.minimum(src_labels, dst_labels),
        )
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def find_comovement_groups(
    observations: DataFrame,
    catalog: DataFrame,
    min_r: float = 0.8,
    min_months: int = 36,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Group each market's series into the connected components of their correlation graph.

    Each tile emits at most one edge per series, to the lowest ID in its component within that tile,
    so even a large group of near-duplicates produces few rows.

    The first pass compares each block with a fixed number of nearby blocks. This fully resolves all but
    very large markets, where it identifies the groups larger than a block. A second pass over those markets
    compares all block pairs except those within one such group, which is already connected. The result is exact.
    """

    def build_tile_edges(tile: Tile) -> dict:
        is_correlated = tile.r >= min_r
        labels = _label_connected_components(
            len(tile.ids), tile.first[is_correlated], tile.second[is_correlated]
        )
        non_root_indices = np.flatnonzero(labels != np.arange(len(labels)))
        is_final = np.full(len(non_root_indices), tile.is_whole_market)
        return {
            "high": tile.ids.take(non_root_indices),
            "low": tile.ids.take(labels[non_root_indices]),
            "final": is_final,
        }

    def compute_edges(
        block_assignments: DataFrame, partner_blocks: Column
    ) -> DataFrame:
        blocked_series = collect_histories(build_series_years(observations)).join(
            block_assignments, "series_id"
        )
        tile_edges = _map_tiles(
            blocked_series,
            partner_blocks,
            min_months,
            build_tile_edges,
            "high string, low string, final boolean",
        )
        return materialize(tile_edges, "links")

    market_series = catalog.select("series_id", "market_id")
    block_assignments = split_groups_into_blocks(
        market_series, ["market_id"], "series_id", block_size
    )
    max_blocks = block_assignments.agg(F.max("blocks")).first()[0] or 1
    edges = compute_edges(block_assignments, F.expr(_NEARBY_BLOCKS))
    groups = edges.where("final").drop("final")
    if max_blocks > 1:
        components = find_connected_components(edges.where("NOT final").drop("final"))
        if max_blocks > _BLOCK_RADIUS + 1:
            large_market_series = block_assignments.where(
                F.col("blocks") > _BLOCK_RADIUS + 1
            ).select(market_series.columns)
            second_pass_edges = compute_edges(
                assign_blocks_by_group(large_market_series, components, block_size),
                F.col("partners"),
            )
            components = find_connected_components(
                components.unionByName(second_pass_edges.drop("final"))
            )
        groups = groups.unionByName(components)

    grouped_series = market_series.join(
        groups.withColumnRenamed("high", "series_id"), "series_id", "left"
    ).select("series_id", "market_id", F.coalesce("low", "series_id").alias("group_id"))
    non_root_members = groups.selectExpr("low AS group_id")
    with_counts = salted_join(
        grouped_series,
        non_root_members.groupBy("group_id").count(),
        ["group_id"],
        "series_id",
        "left",
        non_root_members,
    )
    return with_counts.select(
        *grouped_series.columns, (F.zeroifnull("count") + 1).alias("group_size")
    )


def assign_blocks_by_group(
    market_series: DataFrame, groups: DataFrame, block_size: int
) -> DataFrame:
    """Assign series to blocks, giving each group larger than `block_size` its own dedicated blocks.

    `partners` lists the blocks to compare a series with: all in its market except those dedicated to its group.
    """
    grouped_series = market_series.join(
        groups.withColumnRenamed("high", "series_id"), "series_id", "left"
    )
    group_blocks = split_groups_into_blocks(
        grouped_series.withColumn("low", F.coalesce("low", "series_id")),
        ["low"],
        "series_id",
        block_size,
    )
    # Series outside large groups share one bucket. The prefix avoids a collision with a group whose ID is empty.
    bucket = F.when(F.col("blocks") > 1, F.concat(F.lit("crowd "), "low")).otherwise("")
    bucket_keys = ["market_id", "shelf"]
    bucketed_series = materialize(
        split_groups_into_blocks(
            group_blocks.select(*market_series.columns, bucket.alias("shelf")),
            bucket_keys,
            "series_id",
            block_size,
        ),
        "shelves",
    ).withColumnRenamed("blocks", "own")
    block_offset = F.sum("own").over(market_window().orderBy("shelf")) - F.col("own")
    layout_columns = {
        "first": block_offset.cast("int"),
        "blocks": F.sum("own").over(market_window()).cast("int"),
    }
    bucket_layout = (
        bucketed_series.select(*bucket_keys, "own")
        .distinct()
        .withColumns(layout_columns)
        .drop("own")
    )
    other_blocks_expr = "transform(array_repeat(0, blocks - own), (_, other) -> if(other < first, other, other + own))"
    return salted_join(
        bucketed_series, bucket_layout, bucket_keys, "series_id"
    ).selectExpr(
        *market_series.columns,
        "blocks",
        "first + block AS block",
        f"if(shelf = '', {_ALL_BLOCKS_EXPR}, {other_blocks_expr}) AS partners",
    )
