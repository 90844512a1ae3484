"""Word n-gram sets and MinHash locality-sensitive hashing (LSH) for finding similar sets."""

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from basinscope.llm.blocks import changes, lengths_to_offsets, concat_ranges, mix64


def ngram_sets(texts: pa.Array, words_per_gram: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct lower-cased word n-grams.

    Words are split on ASCII whitespace. A text with too few words yields one n-gram; one with no words yields none.
    """
    word_lists = pc.ascii_split_whitespace(pc.utf8_lower(texts))
    words = word_lists.flatten()
    non_empty = pc.not_equal(words, "")
    word_counts = np.bincount(
        word_lists.value_parent_indices().filter(non_empty).to_numpy(),
        minlength=len(texts),
    )
    encoded = words.filter(non_empty).dictionary_encode()
    unique_words = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )

    # Zero-pad each text so that a short one still forms a complete n-gram.
    starts = lengths_to_offsets(word_counts + words_per_gram)
    padded = np.zeros(starts[-1] + words_per_gram, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = word_hashes[
        encoded.indices.to_numpy()
    ]
    ngrams = np.zeros(starts[-1], np.uint64)
    for position in range(words_per_gram):
        ngrams = mix64(ngrams + padded[position : position + len(ngrams)])

    sizes = np.maximum(word_counts - words_per_gram + 1, word_counts > 0)
    sorted_ngrams = (
        np.sort(ngrams[start : start + size])
        for start, size in zip(starts.tolist(), sizes.tolist())
    )
    return [values[changes(values)] for values in sorted_ngrams]


class Banding(NamedTuple):
    """LSH parameters for a MinHash signature of `bands` * `rows` hashes. Sets are candidates if any band matches."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding that achieves `recall` for pairs with similarity equal to `threshold`."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"A recall of {recall} at {threshold} needs more than {max_hashes} hashes"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity become a candidate pair."""
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def hashes(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one row of band hashes per set. All sets must be non-empty."""
        offsets = lengths_to_offsets([len(values) for values in sets])
        elements = np.empty(offsets[-1], np.uint32)
        for values, (start, end) in zip(sets, pairwise(offsets.tolist())):
            elements[start:end] = values >> np.uint64(32)

        # The elements are already hashes, so multiplying by an odd number is as good as a random permutation.
        seeds = mix64(mix64(np.arange(1, self.bands * self.rows + 1, dtype=np.uint64)))
        multipliers = (seeds >> np.uint64(32)).astype(np.uint32).reshape(
            self.bands, self.rows
        ) | 1
        band_hashes = np.repeat(seeds[: self.bands, None], len(sets), axis=1)
        permuted = np.empty_like(elements)
        for (band, _), multiplier in np.ndenumerate(multipliers):
            min_hashes = np.minimum.reduceat(
                np.multiply(elements, multiplier, out=permuted), offsets[:-1]
            )
            band_hashes[band] = mix64(band_hashes[band] + min_hashes)
        return band_hashes.T.view(np.int64)


class SetIndex:
    """An inverted index for computing the exact Jaccard similarity between a query set and each indexed set.

    Each set is stored as a delta: its symmetric difference from the elements present in most sets. This
    preserves pairwise differences and keeps the posting lists short when there are many near-duplicates.
    """

    def __init__(self, sets: list[np.ndarray]):
        values, frequencies = np.unique(np.concatenate(sets), return_counts=True)
        self.usual = values[2 * frequencies > len(sets)]
        deltas = [
            np.setxor1d(values, self.usual, assume_unique=True) for values in sets
        ]
        self.sizes = np.array(list(map(len, sets)))
        self.quirk_counts = np.array(list(map(len, deltas)))
        order = np.argsort(flat_deltas := np.concatenate(deltas))
        self.quirks, self.owners = (
            flat_deltas[order],
            np.repeat(np.arange(len(sets)), self.quirk_counts)[order],
        )

    def similarities(self, values: np.ndarray) -> np.ndarray:
        """Return the Jaccard similarity between a sorted set and each indexed set."""
        delta = np.setxor1d(values, self.usual, assume_unique=True)
        starts = self.quirks.searchsorted(delta)
        postings = concat_ranges(
            starts, self.quirks.searchsorted(delta, "right") - starts
        )
        diff_sizes = (
            len(delta)
            + self.quirk_counts
            - 2 * np.bincount(self.owners[postings], minlength=len(self.sizes))
        )
        return (len(values) + self.sizes - diff_sizes) / (
            len(values) + self.sizes + diff_sizes
        )
