"""Tests for nearest-neighbour search against a brute-force reference."""

import numpy as np
import pytest

from basinscope.llm import neighbours
from basinscope.llm.kmeans_tree import KMeansTree
from basinscope.llm.neighbours import build_index, calibrate, nearest_neighbours, search
from tests.helpers import INF, NAN, assert_rows, rows_of
from tests.llm import brute_force
from tests.llm.corpus import make_dataframe, add_conflicting_columns


def embeddings(spark, rows):
    return make_dataframe(spark, rows, "vec_id bigint, embedding array<float>")


def generate_clustered_vectors(count):
    """Generate vectors with varying norms, clustered around 40 centroids."""
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(40, 24))[
        rng.integers(40, size=count)
    ] + 0.5 * rng.normal(size=(count, 24))
    return dict(
        enumerate(
            (vectors * rng.uniform(0.5, 2, (count, 1))).astype(np.float32).tolist()
        )
    )


def compute_exact_neighbours(vectors, query_ids, k):
    ranked = {
        query_id: enumerate(
            brute_force.find_nearest_neighbours(vectors, query_id, k), 1
        )
        for query_id in query_ids
    }
    return [
        (query_id, rank, *neighbour)
        for query_id in query_ids
        for rank, neighbour in ranked[query_id]
    ]


def test_tree_traversal_visits_each_leaf_once():
    sample = np.array(list(generate_clustered_vectors(2000).values()))
    tree = KMeansTree.fit(sample, branching=4, leaf_rows=30)
    leaves, sizes = np.unique(tree.leaves_of(sample), return_counts=True)
    assert sorted(tree.best_bins(sample[0])) == leaves.tolist() and sizes.max() <= 30


def test_calibration_increases_leaf_visits_to_reach_target_recall(spark, monkeypatch):
    vectors = generate_clustered_vectors(4000)
    embeddings_df = embeddings(spark, vectors.items())
    queries_df = embeddings_df.filter("vec_id % 10 = 0")
    expected = compute_exact_neighbours(vectors, range(0, 4000, 10), 10)
    index = build_index(embeddings_df, sample_numbers=1500 * 24, leaf_rows=16)
    assert index.sizes.sum() == 4000

    low_recall, high_recall = (
        calibrate(index, queries_df, 10, recall, sample_queries=100)
        for recall in (0.6, 0.95)
    )
    assert low_recall.visits < high_recall.visits < np.count_nonzero(index.sizes) / 4
    actual = set(
        rows_of(search(index, queries_df, 10, high_recall.visits), "query_id", "vec_id")
    )
    assert (
        len(actual) == 4000
        and len(actual & {(row[0], row[2]) for row in expected}) >= 0.93 * 4000
    )
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 150)
    assert_rows(search(index, queries_df, 10, visits=len(index.sizes)), expected)


def test_duplicate_vectors_across_shards_break_ties_by_lowest_id(spark):
    duplicate = np.full(24, 9.1, np.float32).tolist()
    vectors = {
        vec_id: duplicate if vec_id % 3 == 0 else vector
        for vec_id, vector in generate_clustered_vectors(3000).items()
    }
    embeddings_df = embeddings(spark, vectors.items())
    assert_rows(
        nearest_neighbours(
            embeddings_df, embeddings_df.filter("vec_id IN (3, 2700)"), k=5
        ),
        compute_exact_neighbours(vectors, [3, 2700], 5),
    )


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_vectors = {-20: [1.0, 0.0], 1: [2.0, 0.0], 2: [-3.0, 1.0], 3: [0.0, 1.0]}
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [NAN, 1.0],
        [-INF, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        *valid_vectors.items(),
        *enumerate(invalid_vectors, 10),
        (None, [5.0, 5.0]),
        (1, [2.0, 0.0]),
        (3, [7.0, 7.0]),
    ]
    embeddings_df = add_conflicting_columns(
        embeddings(spark, rows), "vector", "score", "rank", "leaf"
    )
    assert_rows(
        nearest_neighbours(embeddings_df, embeddings_df, leaf_rows=1),
        compute_exact_neighbours(valid_vectors, valid_vectors, 20),
    )


@pytest.mark.parametrize(
    ("stored", "asked"),
    [([], [(1, [1.0])]), ([(1, [1.0])], []), ([(1, [1.0])], [(1, [1.0])])],
)
def test_returns_empty_result_without_candidates_or_queries(spark, stored, asked):
    result_df = nearest_neighbours(embeddings(spark, stored), embeddings(spark, asked))
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert result_df.collect() == []
