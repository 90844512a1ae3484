"""Tests that skew-handling code paths return the same results as the default paths."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from basinscope.operators import comovement, graphs, price_joins, ranking
from basinscope.operators.skew import (
    salted_cross_join,
    split_groups_into_blocks,
    salted_join,
)
from basinscope.plans import prices_sql
from basinscope.plans.registry import discover_queries
from basinscope.sources.tables import InputTables
from tests.helpers import (
    assert_matches_sql,
    listed,
    make_market,
    monthly,
    get_physical_plan,
    rows_of,
    get_query_sql,
    table,
    update,
    write_tables,
    yearly,
)


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame of 3,000 rows, about half of which have key 0."""
    return spark.range(3000).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 37) AS key", "hash(id) % 50 AS score"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(("limit", "with_lanes"), [("100", True), ("10m", False)])
def test_salted_join_matches_unsalted_join(
    spark, lopsided, settings, how, limit, with_lanes
):
    settings({"spark.sql.autoBroadcastJoinThreshold": limit})
    details_df = spark.range(60).selectExpr("id % 30 AS key", "id AS detail")
    joined_df = salted_join(lopsided, details_df, ["key"], "id", how, rows_per_lane=30)
    assert ("lane" in get_physical_plan(joined_df)) == with_lanes
    assert rows_of(joined_df) == rows_of(lopsided.join(details_df, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(spark, lopsided, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    joined_df = salted_join(
        lopsided, spark.range(37).toDF("key"), ["key"], "id", rows_per_lane=50
    )
    partition_sizes = rows_of(
        joined_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert max(partition_sizes) < (1000,)


def test_salted_cross_join_returns_cartesian_product(spark):
    joined_df = salted_cross_join(spark.range(100), spark.range(3).toDF("other"), "id")
    assert rows_of(joined_df) == [
        (left_id, right_id) for left_id in range(100) for right_id in range(3)
    ]


def test_only_large_groups_are_split(lopsided):
    block_sizes = Counter(
        rows_of(
            split_groups_into_blocks(lopsided, ["key"], "id", 100),
            "key",
            "blocks",
            "block",
        )
    )
    assert block_sizes.total() == 3000 and max(block_sizes.values()) < 140
    assert {(key == 0, num_blocks) for key, num_blocks, _ in block_sizes} == {
        (True, 16),
        (False, 1),
    }


def test_distributed_ranking_matches_window_ranking(lopsided, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    order_by = [F.desc("score"), "id"]
    columns = ("id", "key", "place", "group_size")
    distributed_df = ranking.rank_within_group(
        lopsided, ["key"], order_by, largest_group=ranking.MAX_WINDOW_ROWS + 1
    )
    assert rows_of(distributed_df, *columns) == rows_of(
        ranking.rank_within_group(lopsided, ["key"], order_by, largest_group=3000),
        *columns,
    )


def test_ancestors_handles_deep_chains_and_cycles(spark):
    rng = random.Random(7)
    parents = {f"chain{n}": f"chain{n + 1}" for n in range(21)} | {
        f"loop{n}": f"loop{(n + 1) % 8}" for n in range(8)
    }
    parents |= {
        f"any{n}": rng.choice([None, "loop3", f"any{rng.randrange(44)}"])
        for n in range(40)
    }
    expected = []
    for series_id in parents:
        path = [series_id]
        while parents[path[-1]] in parents and parents[path[-1]] not in path:
            path.append(parents[path[-1]])
        expected += [
            (series_id, ancestor, depth) for depth, ancestor in enumerate(path) if depth
        ]
    catalog_df = table(
        spark,
        "series_catalog",
        [listed(child, parent_id=parent) for child, parent in parents.items()],
    )
    assert rows_of(graphs.ancestors(catalog_df)) == sorted(expected)


def test_connected_components_handles_long_paths(spark):
    nodes = random.Random(8).sample(range(1000), 60)
    paths = [nodes[:40], [*nodes[40:58], nodes[40]], nodes[58:]]
    edges = [(max(pair), min(pair)) for path in paths for pair in zip(path, path[1:])]
    components_df = graphs.find_connected_components(
        spark.createDataFrame(edges * 2, "high int, low int")
    )
    assert rows_of(components_df) == sorted(
        {(node, min(path)) for path in paths for node in path if node != min(path)}
    )


def test_comovement_matches_sql_with_small_block_size(spark, folders):
    tables = InputTables(spark, folders["sample"])
    pairs_df = comovement.compute_basin_correlations(
        tables.observations, tables.series_catalog, block_size=2
    )
    assert_matches_sql(pairs_df, tables.folder, prices_sql.BASIN_PAIR_CORRELATION)
    most_correlated_df = comovement.find_most_correlated_basins(
        tables.observations, tables.series_catalog, block_size=2
    )
    assert_matches_sql(
        most_correlated_df, tables.folder, prices_sql.CLOSEST_BASIN_PARTNER
    )
    groups_df = comovement.find_comovement_groups(
        tables.observations, tables.series_catalog, block_size=2
    )
    assert_matches_sql(groups_df, tables.folder, prices_sql.COMOVEMENT_GROUPS)


def test_comovement_groups_with_many_near_duplicate_series(spark, tmp_path):
    rng = np.random.default_rng(12)
    signal_a, signal_b, *small_group_signals = rng.normal(0, 0.05, (22, 60))
    log_changes = (
        {f"one{n}": signal_a for n in range(60)}
        | {f"other{n}": signal_b for n in range(40)}
        | {"": signal_b}
    )
    log_changes |= {
        f"{side}{n}": signal
        for n, signal in enumerate(small_group_signals)
        for side in ("left", "right")[: 1 + n % 2]
    }
    random_walks = {
        series_id: np.exp(np.cumsum(changes + rng.normal(0, 0.005, 60)))
        for series_id, changes in log_changes.items()
    }
    observations = [
        row
        for series_id, walk in random_walks.items()
        for row in monthly(series_id, "2015-01", walk)
    ]
    tables = InputTables(
        spark,
        write_tables(
            tmp_path,
            {"observations": observations, "series_catalog": map(listed, random_walks)},
        ),
    )
    groups_df = comovement.find_comovement_groups(
        tables.observations, tables.series_catalog, block_size=4
    )
    assert_matches_sql(groups_df, tables.folder, prices_sql.COMOVEMENT_GROUPS)
    assert rows_of(groups_df.select("group_size").distinct()) == [
        (1,),
        (2,),
        (41,),
        (60,),
    ]


def test_large_group_is_paired_only_with_blocks_outside_the_group(spark):
    members_df = spark.range(305).selectExpr(
        "format_string('%03d', id) AS series_id", "1 AS market_id"
    )
    large_group_df = members_df.filter("series_id BETWEEN '001' AND '299'").selectExpr(
        "series_id AS high", "'000' AS low"
    )
    blocked_df = comovement.assign_blocks_by_group(
        members_df, large_group_df, block_size=10
    )
    assert rows_of(blocked_df.groupBy(F.size("partners")).count()) == [
        (1, 300),
        (31, 5),
    ]


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a skewed dataset: 2,500 markets share one total and one price series, with all basins listed under market 0."""
    rng = random.Random(9)
    series_ids = [f"S{n}" for n in range(2500)]
    tables = {
        "markets": [
            make_market(market_id, a=series_id)
            for market_id, series_id in enumerate(series_ids)
        ],
        "series_catalog": [
            listed("T", 0, "total"),
            *(listed(series_id, 0, parent_id="T") for series_id in series_ids),
        ],
        "observations": [
            row
            for series_id in ("T", "P", *series_ids)
            for row in yearly(series_id, 2020, [rng.uniform(1, 9) for _ in range(4)])
        ],
        "release_values": [
            update(n, "2025-01-08", n, series_id)
            for n, series_id in enumerate(["T", "P", *series_ids])
        ],
    }
    return write_tables(tmp_path_factory.mktemp("crowded"), tables)


@pytest.mark.parametrize(
    "name",
    [
        "yearly_scorecard",
        "lag_study",
        "lag_corr_matrix",
        "series_scorecard",
        "growth_contribution",
        "volatility_by_maturity",
        "hierarchy_shares",
        "stream_price_match",
    ],
)
def test_queries_match_sql_with_skewed_keys(
    as_if_large, crowded_dir, monkeypatch, name
):
    monkeypatch.setattr(ranking, "MAX_WINDOW_ROWS", 1000)
    query = discover_queries()[name]
    assert (
        assert_matches_sql(
            query(as_if_large, crowded_dir), crowded_dir, get_query_sql(query)
        )
        > 0
    )


@pytest.mark.parametrize(
    "name",
    ["lag_corr_matrix", "best_price_lag", "benchmark_comparison", "stream_price_match"],
)
def test_queries_match_sql_when_prices_exceed_broadcast_limit(
    as_if_large, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(price_joins, "MAX_BROADCAST_PRICES", 1)
    query = discover_queries()[name]
    assert (
        assert_matches_sql(
            query(as_if_large, awkward_dir), awkward_dir, get_query_sql(query)
        )
        > 0
    )
