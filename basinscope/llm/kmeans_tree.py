"""Hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2009) for maximum inner product search."""

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

LLOYD_STEPS = 12


class KMeansTree(NamedTuple):
    """K-means tree with nodes numbered breadth-first from the root (0). A node without children is a leaf."""

    centroids: np.ndarray
    # Per node, the expected margin by which its best vector's inner product with a unit query exceeds its centroid's.
    promise: np.ndarray
    children: list[range]

    @classmethod
    def fit(
        cls, sample: np.ndarray, branching: int, leaf_rows: int, seed: int = 0
    ) -> "KMeansTree":
        """Recursively split the sample with k-means until each leaf has at most `leaf_rows` or only identical vectors."""
        rng, children = np.random.default_rng(seed), []
        centroids, node_rows = [sample.mean(axis=0)], [np.arange(len(sample))]
        while len(children) < len(node_rows):
            rows = node_rows[len(children)]
            clusters = _kmeans_split(
                sample[rows], min(branching, -(-len(rows) // leaf_rows)), rng
            )
            children.append(range(len(node_rows), len(node_rows) + len(clusters)))
            centroids += [centroid for centroid, _ in clusters]
            node_rows += [rows[mask] for _, mask in clusters]
        margins = np.array(
            [
                np.sqrt(2 * np.log(len(rows)) * sample[rows].var(axis=0).mean())
                for rows in node_rows
            ]
        )
        return cls(np.array(centroids), margins, children)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if len(rows) and (children := self.children[node]):
                leaves[rows] = nearest = children.start + _nearest_centroid(
                    vectors[rows], self.centroids[children]
                )
                stack += [(child, rows[nearest == child]) for child in children]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, keeping unexplored branches in a priority queue."""
        queue = [(0.0, 0)]
        query_norm = np.linalg.norm(query)
        while queue:
            _, node = heapq.heappop(queue)
            if children := self.children[node]:
                child_slice = slice(children.start, children.stop)
                scores = (
                    self.centroids[child_slice] @ query
                    + query_norm * self.promise[child_slice]
                )
                for entry in zip((-scores).tolist(), children):
                    heapq.heappush(queue, entry)
            else:
                yield node


def _nearest_centroid(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids * centroids).sum(axis=1) - 2 * vectors @ centroids.T).argmin(
        axis=1
    )


def _kmeans_split(
    vectors: np.ndarray, max_clusters: int, rng: np.random.Generator
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Run Lloyd's algorithm and return (centroid, membership mask) pairs, or an empty list if there is no split."""
    if max_clusters < 2:
        return []
    centroids = rng.permutation(np.unique(vectors, axis=0))[:max_clusters]
    for _ in range(LLOYD_STEPS):
        labels = _nearest_centroid(vectors, centroids)
        clusters = [(centroids[label], labels == label) for label in np.unique(labels)]
        centroids = np.array([vectors[mask].mean(axis=0) for _, mask in clusters])
    return clusters if len(clusters) > 1 else []
