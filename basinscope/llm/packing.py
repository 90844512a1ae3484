"""Packing of documents into training sequences that each mix the sources in fixed proportions.

Each source is a queue of its documents in a seeded random order. Deficit round-robin (see `mixture`)
interleaves the queues, and its output is split into sequences. Spark computes each document's token offset
in its queue, which is all a task needs to assign the document's tokens to sequences. Texts are encoded
once and their token ids shuffled once, and the result doesn't depend on the partitioning.
"""

import math
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basinscope.llm.blocks import (
    to_binary_array,
    split_into_blocks,
    flatten_bytes,
    map_texts,
    lengths_to_offsets,
)
from basinscope.llm.bpe import ENCODE_BLOCK_BYTES, encode_texts
from basinscope.llm.expressions import null_to_empty
from basinscope.llm.mixture import Mixture
from basinscope.llm.vocabulary import Vocabulary
from basinscope.operators.skew import get_shuffle_partitions
from basinscope.sources.scratch import materialize

PIECE_SCHEMA = (
    "doc_id bigint, source string, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)
SPLIT_BLOCK_BYTES = 8 << 20


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    sequence_length: int = 2048,
    weights: Mapping[str, float] | None = None,
    sequences_per_round: int = 1,
    max_queues: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Split documents (`doc_id`, `text`, `source`) into pieces that fill sequences. Only the last may be partly full.

    A piece holds `length` of its document's `doc_tokens` token ids, beginning at `start`, and is placed at
    `offset` in sequence `sequence_id`. Its `ids` are little-endian unsigned 32-bit integers.

    `weights` are the sources' target proportions and default to their shares of all tokens. No tokens are
    dropped or repeated: when a source is exhausted the others take over its share, and sources without a weight
    come last. The proportions hold over every `sequences_per_round` sequences; increase it for longer pieces.
    Without `weights`, all but the `max_queues` largest sources share one queue.

    Each document is encoded as its token ids followed by `end_id`, so a null or empty text is one token. A null
    source is treated as "". Duplicate rows and rows with a null or duplicate id are all packed. Empty input gives
    an empty result, and other columns are ignored.
    """
    if (
        min(sequence_length, sequences_per_round, max_queues) < 1
        or not 0 <= end_id < 2**31
    ):
        raise ValueError(
            "sequence_length, sequences_per_round and max_queues must be positive, and end_id an id"
        )
    if not all(0 <= weight < math.inf for weight in (weights or {}).values()):
        raise ValueError("Weights must be finite and not negative")

    id_type = np.min_scalar_type(max(len(vocabulary.tokens) - 1, end_id))
    encode = partial(
        _encode_compactly, vocabulary=vocabulary, end_id=end_id, id_type=id_type
    )
    encoded_df = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        null_to_empty("source").alias("source"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("lot"),
        map_texts("text", encode, "binary", ENCODE_BLOCK_BYTES).alias("ids"),
    )
    token_count = (F.octet_length("ids") / id_type.itemsize).cast("long")
    encoded_df = materialize(encoded_df.withColumn("tokens", token_count), "token-ids")

    sources = sorted(weights) if weights else _largest_sources(encoded_df, max_queues)
    # All unlisted sources go to queue 0.
    queued_df = encoded_df.withColumn(
        "queue", F.array_position(F.lit(sources).cast("array<string>"), F.col("source"))
    )
    sizes = np.zeros(len(sources) + 1, np.int64)
    n_docs = 0
    for queue, size, count in (
        queued_df.groupBy("queue").agg(F.sum("tokens"), F.count("*")).collect()
    ):
        sizes[queue], n_docs = size, n_docs + count
    queue_weights = (
        np.array([0, *map(weights.get, sources)], float) if weights else sizes
    )
    mixture = Mixture.of(sizes, queue_weights, sequence_length * sequences_per_round)

    split_documents = partial(
        _split_into_pieces,
        mixture=mixture,
        sequence_length=sequence_length,
        id_type=id_type,
    )
    return _with_queue_offsets(queued_df, n_docs).mapInArrow(
        split_documents, PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Return one row per `sequence_id` with `n_tokens`, padded `ids` (encoded as in the input) and `pieces` metadata.

    Sequences whose token count is a power of two are already hardware-friendly and are not padded.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "source", "start", "length", "ids"))
    )
    sequences_df = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("held"), F.sum("length").alias("n_tokens")
    )
    pad_length = (
        F.when(F.bit_count("n_tokens") > 1, sequence_length - F.col("n_tokens"))
        .otherwise(0)
        .cast("int")
    )
    padding = F.unhex(F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), pad_length))
    ids = F.array_join(F.col("held.ids").cast("array<string>"), "").cast("binary")
    metadata = F.transform("held", lambda piece: piece.dropFields("ids"))
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        F.concat(ids, padding).alias("ids"),
        metadata.alias("pieces"),
    )


def _encode_compactly(
    texts: pa.Array, vocabulary: Vocabulary, end_id: int, id_type: np.dtype
) -> pa.Array:
    id_lists = encode_texts(texts, vocabulary)
    offsets = id_lists.offsets.to_numpy()
    ids = np.insert(id_lists.values.to_numpy().astype(id_type), offsets[1:], end_id)
    return to_binary_array(ids, offsets + np.arange(len(offsets)))


def _largest_sources(encoded_df: DataFrame, max_sources: int) -> list[str]:
    sizes_df = encoded_df.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    return [
        row["source"]
        for row in sizes_df.orderBy(F.desc("tokens"), "source").take(max_sources)
    ]


def _with_queue_offsets(queued_df: DataFrame, n_docs: int) -> DataFrame:
    """Add `place`, each document's token offset within its queue when ordered by the seeded hash `lot`.

    The leading bits of the hash partition each queue into segments. One cumulative sum runs over a segment's
    documents and another over a queue's segments, so each window partition has about sqrt(`n_docs`) rows.
    """
    prefix_bits = max(
        math.isqrt(n_docs), 4 * get_shuffle_partitions(queued_df.sparkSession)
    ).bit_length()
    segmented_df = queued_df.withColumn(
        "segment", F.shiftright("lot", 64 - prefix_bits)
    )

    def sum_preceding_tokens(
        partition_cols: list[str], order_cols: list[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("tokens").over(window) - F.col("tokens")

    totals_df = segmented_df.groupBy("queue", "segment").agg(
        F.sum("tokens").alias("tokens")
    )
    starts_df = totals_df.select(
        "queue",
        "segment",
        sum_preceding_tokens(["queue"], ["segment"]).alias("segment_start"),
    )
    offsets_df = segmented_df.withColumn(
        "inside", sum_preceding_tokens(["queue", "segment"], ["lot", "doc_id"])
    )
    queue_offset = F.col("segment_start") + F.col("inside")
    return offsets_df.join(starts_df, ["queue", "segment"]).select(
        "doc_id", "source", "queue", queue_offset.alias("place"), "ids"
    )


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch],
    mixture: Mixture,
    sequence_length: int,
    id_type: np.dtype,
) -> Iterator[pa.RecordBatch]:
    for block in (
        batch[rows]
        for batch in batches
        for rows in split_into_blocks(batch["ids"], SPLIT_BLOCK_BYTES, row_bytes=1024)
    ):
        data, offsets = flatten_bytes(block["ids"])
        sizes = np.diff(offsets) // id_type.itemsize
        queues = block["queue"].to_numpy()
        queue_offsets = block["place"].to_numpy()

        # Each pass takes one piece from every unfinished document, up to the next turn, sequence or document boundary.
        pieces, rows, starts = [], np.arange(len(sizes)), np.zeros(len(sizes), np.int64)
        while len(rows):
            positions, turn_remaining = mixture.turns(
                queues[rows], queue_offsets[rows] + starts
            )
            lengths = np.minimum.reduce(
                [
                    turn_remaining,
                    sequence_length - positions % sequence_length,
                    sizes[rows] - starts,
                ]
            )
            pieces.append((rows, starts, lengths, positions))
            unfinished = starts + lengths < sizes[rows]
            rows, starts = rows[unfinished], (starts + lengths)[unfinished]

        pieces = np.concatenate(pieces, axis=1)
        rows, starts, lengths, positions = pieces[
            :, np.argsort(pieces[0], kind="stable")
        ]
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"].take(rows),
                "source": block["source"].take(rows),
                "start": starts,
                "length": lengths,
                "doc_tokens": sizes[rows],
                "sequence_id": positions // sequence_length,
                "offset": positions % sequence_length,
                "ids": to_binary_array(
                    data.view(id_type).astype("<u4"), lengths_to_offsets(lengths)
                ),
            }
        )
