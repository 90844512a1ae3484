"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter
from collections.abc import Sequence
from itertools import combinations

import numpy as np


def repeated_spans(
    texts: Sequence[str | None], length: int
) -> list[list[tuple[int, int]]]:
    """Return each text's byte spans covered by `length`-byte substrings that occur more than once in the corpus."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(data[pos : pos + length])
        for data in encoded
        for pos in range(len(data) - length + 1)
    )
    spans_per_text = []
    for data in encoded:
        mask = bytearray(len(data))
        for pos in range(len(data) - length + 1):
            if counts[hash(data[pos : pos + length])] > 1:
                mask[pos : pos + length] = b"x" * length
        spans_per_text.append([match.span() for match in re.finditer(b"x+", mask)])
    return spans_per_text


def get_bytes_outside_spans(
    text: str | None, spans: Sequence[tuple[int, int]]
) -> list[bytes]:
    """Return the byte segments of `text` that are not covered by `spans`."""
    data = (text or "").encode()
    boundaries = [0, *(offset for span in spans for offset in span), None]
    return [data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])]


def cluster_by_similarity(
    rows: Sequence[tuple[int, str | None]], threshold: float = 0.8
) -> list[tuple[int, int, int]]:
    """Return each row's ID, cluster ID and degree, using all-pairs Jaccard similarity of five-word shingles."""

    def get_shingles(text: str | None) -> set:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {
            tuple(words[pos : pos + 5])
            for pos in range(max(len(words) - 4, bool(words)))
        }

    shingles, cluster_ids, degrees = (
        [get_shingles(text) for _, text in rows],
        [doc_id for doc_id, _ in rows],
        Counter(),
    )
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingles[i] & shingles[j])
        if (
            overlap
            and overlap / (len(shingles[i]) + len(shingles[j]) - overlap) >= threshold
        ):
            degrees.update([i, j])
            min_id, max_id = sorted([cluster_ids[i], cluster_ids[j]])
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return sorted(
        (doc_id, cluster_ids[index], degrees[index])
        for index, (doc_id, _) in enumerate(rows)
    )


def find_nearest_neighbours(
    vectors: dict[int, Sequence[float]], query_id: int, k: int
) -> list[tuple[int, float]]:
    """Return the IDs and inner products of the query vector's `k` nearest neighbours, excluding itself."""
    ids = np.array([vec_id for vec_id in vectors if vec_id != query_id])
    scores = (
        np.array([vectors[vec_id] for vec_id in ids], float)
        * np.array(vectors[query_id], float)
    ).sum(axis=1)
    return [
        (int(ids[index]), float(scores[index]))
        for index in np.lexsort([ids, -scores])[:k]
    ]
