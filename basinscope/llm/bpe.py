"""Byte-level BPE encoding and decoding, without a shuffle.

Each task pre-tokenizes a block of texts into pieces and deduplicates them. Pieces are bucketed by length
into padded matrices, one piece per row. Each iteration merges the leftmost lowest-rank pair in every row,
looks up the two new pairs in a hash table, and drops the rows that have no merges left.
"""

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basinscope.llm.blocks import (
    BLOCK_BYTES,
    to_binary_array,
    equal_runs,
    flatten_bytes,
    map_texts,
    lengths_to_offsets,
)
from basinscope.llm.frames import unwrap, wrap
from basinscope.llm.pieces import find_piece_boundaries
from basinscope.llm.vocabulary import FREE_SLOT, ID_BITS, NO_MERGE, Vocabulary

# Larger blocks have a higher share of duplicate pieces, so deduplication saves more work.
ENCODE_BLOCK_BYTES = 4 << 20
# Matrix merging is quadratic in piece length, so pieces above the largest width use an equivalent heap-based merge.
BUCKET_WIDTHS = (2, 4, 6, 8, 10, 12, 14, 16, 20, 24, 32, 64, 128, 256, 512, 1024)
MATRIX_CELLS = 1 << 17
PADDING = NO_MERGE


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add an `ids` column with the token ids of the full `text`.

    Rows are encoded independently, including duplicates. Null or empty text produces no ids, and invalid UTF-8
    is treated as U+FFFD. Other columns pass through, including nulls; an existing `ids` column is replaced.
    """
    ids = map_texts(
        "text",
        lambda texts: encode_texts(texts, vocabulary),
        "array<int>",
        ENCODE_BLOCK_BYTES,
    )
    return unwrap(wrap(docs, ids=ids), ids=F.col("ids"))


def decode_ids(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes. Null arrays and null or unknown ids produce no bytes."""

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for rows in equal_runs(id_lists.offsets.to_numpy()[:-1] // BLOCK_BYTES):
                yield decode_lists(id_lists[rows], vocabulary)

    return F.arrow_udf(decode_batches, "binary")(ids)


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `ids` as in `encode_documents`, plus their `decoded` bytes, in a single Python UDF pass."""

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = encode_texts(texts, vocabulary)
        return pa.StructArray.from_arrays(
            [ids, decode_lists(ids, vocabulary)], ["ids", "decoded"]
        )

    result = map_texts(
        "text",
        encode_and_decode,
        "struct<ids: array<int>, decoded: binary>",
        ENCODE_BLOCK_BYTES,
    )
    return unwrap(
        wrap(docs, coded=result), ids=F.col("coded.ids"), decoded=F.col("coded.decoded")
    )


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Encode each text in a block as a list of token ids."""
    data, offsets = flatten_bytes(texts)
    boundaries = find_piece_boundaries(data, offsets, vocabulary.specials)
    pieces = to_binary_array(data, boundaries).dictionary_encode()
    id_bytes, id_offsets = flatten_bytes(
        _encode_pieces(pieces.dictionary, vocabulary).take(pieces.indices)
    )
    return pa.ListArray.from_arrays(
        id_offsets[boundaries.searchsorted(offsets)] // 4, id_bytes.view(np.int32)
    )


def decode_lists(id_lists: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    """Decode each list of token ids in a block to bytes."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary.tokens)))
    data, offsets = flatten_bytes(vocabulary.tokens.take(valid_ids))
    return to_binary_array(
        data,
        offsets[lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())],
    )


def _encode_pieces(pieces: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Encode each piece as packed int32 ids, using a padded buffer with one slot per input byte."""
    data, offsets = flatten_bytes(pieces)
    starts, lengths = offsets[:-1], np.diff(offsets)
    symbols = vocabulary.byte_ids[data]
    ids = np.full(len(data), PADDING, np.int32)

    match_idx = (
        pc.index_in(pieces, vocabulary.tokens.take(vocabulary.whole_ids))
        .fill_null(-1)
        .to_numpy()
    )
    ids[starts[match_idx >= 0]] = vocabulary.whole_ids[match_idx[match_idx >= 0]]

    buckets = np.where(match_idx >= 0, -1, np.searchsorted(BUCKET_WIDTHS, lengths))
    for bucket, width in enumerate(BUCKET_WIDTHS):
        piece_indices = np.flatnonzero(buckets == bucket)
        columns = np.arange(width + 1)
        for batch_start in range(0, len(piece_indices), MATRIX_CELLS // width):
            rows = piece_indices[batch_start : batch_start + MATRIX_CELLS // width]
            matrix = symbols.take(starts[rows, None] + columns, mode="clip")
            matrix[columns >= lengths[rows, None]] = PADDING
            merged = _merge_rows(matrix, vocabulary)
            token_mask = merged != PADDING
            ids[(starts[rows, None] + columns)[token_mask]] = merged[token_mask]

    if len(oversized := np.flatnonzero(buckets == len(BUCKET_WIDTHS))):
        entries = vocabulary.pairs.entries[vocabulary.pairs.entries != FREE_SLOT]
        ranks = dict(zip((entries >> ID_BITS).tolist(), (entries & NO_MERGE).tolist()))
        for start, length in zip(starts[oversized], lengths[oversized]):
            merged = _merge_by_heap(
                symbols[start : start + length].tolist(), ranks, vocabulary.merged_ids
            )
            ids[start : start + len(merged)] = merged

    token_mask = ids != PADDING
    return to_binary_array(ids[token_mask], lengths_to_offsets(token_mask)[offsets])


def _merge_rows(matrix: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Apply BPE merges to each row until none remain. Every row ends in padding, so pairs never span rows."""
    result = np.full_like(matrix, PADDING)
    rows = np.arange(len(matrix))
    width = matrix.shape[1]
    tokens = matrix.ravel()
    ranks = vocabulary.pairs.ranks(tokens, np.roll(tokens, -1))
    while len(rows):
        merge_idx = ranks.reshape(-1, width).argmin(axis=1) + np.arange(
            0, len(tokens), width
        )
        can_merge = ranks[merge_idx] != NO_MERGE
        result[rows[~can_merge], :width] = tokens.reshape(-1, width)[~can_merge]

        merge_idx = merge_idx[can_merge]
        tokens[merge_idx] = merged = vocabulary.merged_ids[ranks[merge_idx]]
        ranks[merge_idx - 1] = vocabulary.pairs.ranks(tokens[merge_idx - 1], merged)
        ranks[merge_idx] = vocabulary.pairs.ranks(merged, tokens[merge_idx + 2])

        keep_mask = np.repeat(can_merge, width)
        keep_mask[merge_idx + 1] = False
        tokens = tokens[keep_mask]
        ranks = ranks[keep_mask]
        rows = rows[can_merge]
        width = width - 1
    return result


def _merge_by_heap(
    ids: list[int], ranks: dict[int, int], merged_ids: np.ndarray
) -> list[int]:
    """Apply the same merges as `_merge_rows` to a single long piece in O(n log n) time."""
    ids = [PADDING, *ids, PADDING]
    prev_pos = list(range(-1, len(ids) - 1))
    next_pos = list(range(1, len(ids) + 1))

    def rank_at(position: int) -> int:
        return ranks.get(ids[position] << ID_BITS | ids[next_pos[position]], NO_MERGE)

    heap = sorted((rank_at(position), position) for position in range(len(ids) - 1))
    while heap[0][0] != NO_MERGE:
        rank, position = heapq.heappop(heap)
        if rank == rank_at(position):
            right = next_pos[position]
            ids[position], ids[right] = int(merged_ids[rank]), PADDING
            next_pos[position], prev_pos[next_pos[right]] = next_pos[right], position
            for changed_pos in (prev_pos[position], position):
                heapq.heappush(heap, (rank_at(changed_pos), changed_pos))
    return [token for token in ids if token != PADDING]
