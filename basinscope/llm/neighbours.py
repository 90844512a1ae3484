"""Approximate nearest neighbour search by inner product, using a k-means tree with its leaves stored in Spark.

The tree is fitted on a bounded sample, and each vector is assigned to a leaf. Leaves are concatenated and
split into equal-sized shards, so a large leaf spans several shards. Each query traverses the tree in
best-bin-first order and is routed to the shards of the leaves it visits. The number of leaves to visit is
calibrated by increasing it until a sample of the queries reaches the target recall against brute-force search.
"""

import logging
from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basinscope.llm.blocks import (
    changes,
    equal_runs,
    lengths_to_offsets,
    concat_ranges,
    sorted_groups,
)
from basinscope.llm.kmeans_tree import KMeansTree
from basinscope.operators.skew import get_shuffle_partitions
from basinscope.sources.scratch import materialize

log = logging.getLogger(__name__)

PROBES = "shard bigint, vec_id bigint, vector array<double>, leaves array<int>"
FOUND = "query_id bigint, vec_id bigint, score double, leaf int"
MIN_SHARD_ROWS, MAX_SHARD_NUMBERS = 256, 1 << 21
# Larger query sets are split into blocks, and the shards are replicated for each block.
BLOCK_QUERIES = 200_000
# Maximum number of scores, or probe array elements, that a task holds in memory at once.
BLOCK_NUMBERS = 1 << 21


class VectorIndex(NamedTuple):
    """A k-means tree, the indexed `rows` (`vec_id`, `vector`, `leaf`), and the row count of each node."""

    tree: KMeansTree
    rows: DataFrame
    sizes: np.ndarray


class Calibration(NamedTuple):
    """The number of leaves to visit per query, and the recall this achieved on the sample."""

    visits: int
    recall: float


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    **index_settings: int,
) -> DataFrame:
    """Return each query's `k` approximate nearest neighbours as `query_id`, 1-based `rank`, `vec_id` and exact `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Neighbours are ranked by descending inner
    product in double precision, with ties going to the smaller id. A query never matches its own id, and gets all
    other vectors if there are fewer than `k`. Rows are dropped if the id is null, or if the embedding is null, is all
    zeros, has a null or non-finite component, or doesn't have the most common dimension. Duplicate ids keep their
    smallest valid vector. If either input has no valid rows, the result is empty.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be positive and recall in (0, 1]")
    index = build_index(vectors, **index_settings)
    if index is None:
        return vectors.sparkSession.createDataFrame(
            [], "query_id bigint, rank int, vec_id bigint, score double"
        )
    visits, achieved_recall = calibrate(index, queries, k, recall)
    log.info(
        "Visiting %d of %d leaves gave a recall of %.3f",
        visits,
        np.count_nonzero(index.sizes),
        achieved_recall,
    )
    return search(index, queries, k, visits)


def build_index(
    vectors: DataFrame,
    sample_numbers: int = 1 << 21,
    branching: int = 16,
    leaf_rows: int = 64,
) -> VectorIndex | None:
    """Index the valid vectors, fitting the tree on up to `sample_numbers` components. Return None if none are valid."""
    valid_df = _filter_valid_vectors(vectors)
    most_common = (
        valid_df.groupBy(F.size("vector").alias("size"))
        .count()
        .orderBy(F.desc("count"), "size")
        .first()
    )
    if most_common is None:
        return None
    dimension = most_common["size"]
    deduplicated_df = _deduplicate_by_id(valid_df, dimension)
    sample = _sample_by_hash(
        deduplicated_df, max(sample_numbers // dimension, 1)
    ).toArrow()
    tree = KMeansTree.fit(
        _to_matrix(sample["vector"].combine_chunks()), branching, leaf_rows
    )

    def assign_leaves(list_array: pa.Array) -> pa.Array:
        return pa.array(tree.leaves_of(_to_matrix(list_array)))

    indexed_df = materialize(
        deduplicated_df.withColumn("leaf", F.arrow_udf(assign_leaves, "int")("vector")),
        "index",
    )
    sizes = np.zeros(len(tree.children), np.int64)
    for leaf, size in indexed_df.groupBy("leaf").count().collect():
        sizes[leaf] = size
    return VectorIndex(tree, indexed_df, sizes)


def calibrate(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float,
    sample_queries: int = 256,
) -> Calibration:
    """Find the fewest leaf visits at which a query sample's mean recall is two standard errors above `recall`."""
    sample_df = materialize(
        _sample_by_hash(_prepare_queries(index, queries), sample_queries), "calibration"
    )
    ground_truth_df = _search(index, sample_df, k, visits=len(index.sizes))
    true_leaves = dict(
        ground_truth_df.groupBy("query_id").agg(F.collect_list("leaf")).collect()
    )

    # Each query's recall as a function of the number of leaves visited.
    recall_curves = []
    for query_id, vector in sorted(sample_df.collect()):
        if query_id in true_leaves:
            visit_order = _select_leaves(
                index.tree, index.sizes, np.array(vector), len(index.sizes), k
            )
            cumulative_hits = np.bincount(
                true_leaves[query_id], minlength=len(index.sizes)
            )[visit_order].cumsum()
            recall_curves.append(cumulative_hits / cumulative_hits[-1])
    if not recall_curves:
        return Calibration(1, 1.0)
    mean = np.mean(recall_curves, axis=0)
    std_error = np.std(recall_curves, axis=0) / np.sqrt(len(recall_curves))
    last_visit = int(np.argmax(mean - 2 * std_error >= recall))
    return Calibration(last_visit + 1, float(mean[last_visit]))


def search(index: VectorIndex, queries: DataFrame, k: int, visits: int) -> DataFrame:
    """Search as in `nearest_neighbours`, visiting `visits` leaves per query, or more if it has too few candidates."""
    return _search(index, _prepare_queries(index, queries), k, visits).select(
        "query_id", "rank", "vec_id", "score"
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.selectExpr(
        "CAST(vec_id AS bigint) AS vec_id", "CAST(embedding AS array<double>) AS vector"
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    return typed_df.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )


def _deduplicate_by_id(valid_df: DataFrame, dimension: int) -> DataFrame:
    return (
        valid_df.filter(F.size("vector") == dimension)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def _prepare_queries(index: VectorIndex, queries: DataFrame) -> DataFrame:
    return _deduplicate_by_id(
        _filter_valid_vectors(queries), index.tree.centroids.shape[1]
    )


def _sample_by_hash(rows: DataFrame, max_rows: int) -> DataFrame:
    """Return the `max_rows` rows with the lowest hashes. A loose pre-filter keeps each task from sending that many."""
    sample_key = F.pmod(F.xxhash64("vec_id"), 2**53) / 2**53
    return (
        rows.filter(sample_key * rows.count() < 2 * max_rows + 50)
        .orderBy(sample_key, "vec_id")
        .limit(max_rows)
    )


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _lookup_by_leaf(node_values: np.ndarray) -> Column:
    """Look up the value for each row's leaf. Passing the array as JSON creates one literal instead of one per node."""
    return F.from_json(F.lit(str(node_values.tolist())), "array<bigint>")[F.col("leaf")]


def _search(index: VectorIndex, queries: DataFrame, k: int, visits: int) -> DataFrame:
    n_partitions = get_shuffle_partitions(queries.sparkSession)
    dimension = index.tree.centroids.shape[1]
    shard_rows = max(
        min(int(index.sizes.sum()) // n_partitions, MAX_SHARD_NUMBERS // dimension),
        MIN_SHARD_ROWS,
    )
    position = _lookup_by_leaf(lengths_to_offsets(index.sizes)) + F.pmod(
        F.xxhash64("vec_id"), _lookup_by_leaf(index.sizes)
    )
    shard = F.floor(position / shard_rows)
    indexed_df = index.rows.select(
        shard.alias("shard"), "vec_id", "vector", F.array("leaf").alias("leaves")
    )

    route = partial(
        _route_queries,
        tree=index.tree,
        sizes=index.sizes,
        shard_rows=shard_rows,
        visits=visits,
        k=k,
    )
    # Queries are small but slow to route. If left partitioned by id, Spark would coalesce them into a few tasks.
    probes_df = queries.repartition(n_partitions, F.xxhash64("vec_id")).mapInArrow(
        route, PROBES
    )
    n_blocks = queries.count() // BLOCK_QUERIES + 1
    indexed_df = indexed_df.withColumn("asks", F.lit(0)).withColumn(
        "block", F.explode(F.sequence(F.lit(1), F.lit(n_blocks)))
    )
    probes_df = probes_df.withColumns(
        {"asks": F.lit(1), "block": F.pmod(F.hash("vec_id"), n_blocks) + 1}
    )
    combined_df = indexed_df.unionByName(probes_df).withColumn(
        "shard", F.col("shard") * n_blocks + F.col("block")
    )
    shards_df = combined_df.repartition(n_partitions, "shard").sortWithinPartitions(
        "shard", "asks"
    )
    candidates_df = shards_df.mapInArrow(partial(_search_shards, k=k), FOUND)
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates_df.withColumn("rank", rank).filter(F.col("rank") <= k)


def _select_leaves(
    tree: KMeansTree, sizes: np.ndarray, query: np.ndarray, visits: int, k: int
) -> np.ndarray:
    """Return the leaves to visit, in order, covering at least `k` vectors besides the query if the index has enough."""
    visited, n_candidates = [], 0
    for leaf in filter(sizes.item, tree.best_bins(query)):
        visited.append(leaf)
        n_candidates += sizes.item(leaf)
        if len(visited) >= visits and n_candidates > k:
            break
    return np.array(visited, np.int32)


def _route_queries(
    batches: Iterator[pa.RecordBatch],
    tree: KMeansTree,
    sizes: np.ndarray,
    shard_rows: int,
    visits: int,
    k: int,
) -> Iterator[pa.RecordBatch]:
    """Emit one probe row per query and target shard, listing the leaves to search in that shard."""
    offsets = lengths_to_offsets(sizes)
    first_shards = offsets[:-1] // shard_rows
    shard_counts = (offsets[1:] - 1) // shard_rows - first_shards + 1
    block_size = max(
        BLOCK_NUMBERS
        // (len(sizes) + offsets[-1] // shard_rows * tree.centroids.shape[1]),
        1,
    )
    for block in (
        batch[start : start + block_size]
        for batch in batches
        for start in range(0, len(batch), block_size)
    ):
        query_leaves = [
            np.sort(_select_leaves(tree, sizes, query, visits, k))
            for query in _to_matrix(block["vector"])
        ]
        rows = np.repeat(np.arange(len(block)), list(map(len, query_leaves)))
        leaves = np.concatenate(query_leaves)
        shards = concat_ranges(first_shards[leaves], shard_counts[leaves])
        rows = np.repeat(rows, shard_counts[leaves])
        leaves = np.repeat(leaves, shard_counts[leaves])
        starts = np.flatnonzero(changes(rows) | changes(shards))
        leaf_lists = pa.ListArray.from_arrays(np.append(starts, len(leaves)), leaves)
        yield block.take(rows[starts]).add_column(
            0, "shard", pa.array(shards[starts])
        ).append_column("leaves", leaf_lists)


def _search_shards(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Search each shard by buffering its vectors in memory and streaming its probes in blocks."""
    for shard in sorted_groups(batches, "shard"):
        candidates = None
        for group in sorted_groups(shard, "asks"):
            first_batch = next(group)
            if not first_batch["asks"][0].as_py():
                candidates = pa.concat_batches([first_batch, *group])
                candidates = candidates.take(
                    np.argsort(candidates["leaves"].flatten().to_numpy())
                )
            elif candidates is not None:
                block_size = max(BLOCK_NUMBERS // len(candidates), 1)
                for probes in chain([first_batch], group):
                    yield from (
                        _top_k_neighbours(candidates, probes[i : i + block_size], k)
                        for i in range(0, len(probes), block_size)
                    )


def _top_k_neighbours(
    candidates: pa.RecordBatch, probes: pa.RecordBatch, k: int
) -> pa.RecordBatch:
    ids = candidates["vec_id"].to_numpy()
    vectors = _to_matrix(candidates["vector"])
    leaves = candidates["leaves"].flatten().to_numpy()
    query_ids = probes["vec_id"].to_numpy()
    queries = _to_matrix(probes["vector"])
    probe_leaves = probes["leaves"].flatten().to_numpy()
    probe_rows = probes["leaves"].value_parent_indices().to_numpy()

    scores = np.full((len(queries), len(vectors)), -np.inf)
    for leaf_slice in equal_runs(leaves):
        query_rows = probe_rows[probe_leaves == leaves[leaf_slice.start]]
        scores[query_rows, leaf_slice] = queries[query_rows] @ vectors[leaf_slice].T
    scores[query_ids[:, None] == ids] = -np.inf

    # A matrix product may round equal vectors differently, so rescore those in or near the top k with an ordered sum.
    kth = max(len(vectors) - k, 0)
    tolerance = (
        1e-12 * np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max()
    )
    rows, columns = np.nonzero(
        (scores >= (np.partition(scores, kth)[:, kth] - tolerance)[:, None])
        & (scores > -np.inf)
    )
    exact_scores = sum(
        query[rows] * vector[columns] for query, vector in zip(queries.T, vectors.T)
    )
    order = np.lexsort([ids[columns], -exact_scores, rows])
    top_k = order[np.arange(len(rows)) - rows.searchsorted(rows) < k]
    result_arrays = [
        query_ids[rows[top_k]],
        ids[columns[top_k]],
        exact_scores[top_k],
        leaves[columns[top_k]],
    ]
    return pa.record_batch(result_arrays, names=["query_id", "vec_id", "score", "leaf"])
