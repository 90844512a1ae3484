"""Partition text into shards so that identical byte windows are always co-located.

A window's *anchor* is the minimum hash of its k-grams (Schleimer et al., "Winnowing",
2003). Identical windows share an anchor, so a window whose anchor occurs only once in the corpus has no
duplicate, and the rest can be partitioned by anchor. A hash collision only causes extra text to be shuffled.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basinscope.llm.blocks import changes, flatten_bytes, mix64
from basinscope.llm.expressions import merge_spans
from basinscope.llm.frames import KEY_TYPE, salted_join_groups, target_work_size
from basinscope.llm.suffix_array import eight_bytes_at
from basinscope.sources.scratch import materialize

# All windows starting in [`start`, `end`) share the anchor. `recurs` is true if the anchor occurs again nearby.
SEGMENT_SCHEMA = (
    f"document {KEY_TYPE}, start int, end int, anchor bigint, recurs boolean"
)
MAX_ANCHOR_BYTES = 64
HASH_BATCH_WINDOWS = 1 << 16
REGION_WINDOWS = 1 << 15


def plan_regions(texts: DataFrame, window_bytes: int, shard_bytes: int) -> DataFrame:
    """Find the candidate duplicate `regions` of each document in `texts` (`document`, binary `data`).

    A region covers the windows starting in [`start`, `end`); no window belongs to two regions. Identical windows
    share a `family`. A large family is split across several `shards` of at most roughly `shard_bytes` each.
    """
    segments = materialize(
        texts.mapInArrow(
            partial(_find_segments, window_bytes=window_bytes), SEGMENT_SCHEMA
        ),
        "stretches",
    )
    # An anchor's family is one of the passages containing it. Adjacent anchors usually select the same passage,
    # so duplicate text is shuffled as long regions instead of overlapping segments.
    segments = segments.withColumn(
        "passage", F.xxhash64("document", F.floor(F.col("start") / REGION_WINDOWS))
    )
    anchors = segments.groupBy("anchor").agg(
        F.count("*").alias("size"),
        F.max("recurs").alias("recurs"),
        F.min("passage").alias("family"),
    )
    repeated_anchors = materialize(
        anchors.filter("size > 1 OR recurs").drop("recurs"), "anchors"
    )

    candidates = salted_join_groups(
        segments.select("anchor", "document", "start", "end"),
        repeated_anchors,
        ["anchor"],
        "document",
    )
    spans = candidates.groupBy("document", "family").agg(
        F.collect_set(F.struct("start", "end")).alias("stretches")
    )
    merged_spans = merge_spans(F.col("stretches.start"), F.col("stretches.end"))
    starts = F.sequence("start", F.col("end") - 1, F.lit(REGION_WINDOWS))
    regions = materialize(
        spans.select("document", "family", F.inline(merged_spans))
        .withColumn("start", F.explode(starts))
        .withColumn("end", F.least("end", F.col("start") + REGION_WINDOWS)),
        "regions",
    )

    region_bytes = F.col("end") - F.col("start") + window_bytes
    num_shards = F.ceil(
        F.sum(region_bytes) / target_work_size(regions, region_bytes, shard_bytes)
    )
    large_families = (
        regions.groupBy("family")
        .agg(F.count("*").alias("size"), num_shards.alias("shards"))
        .filter("shards > 1")
    )
    region = F.struct(
        "start", "end", "family", F.coalesce("shards", F.lit(1)).alias("shards")
    )
    regions_with_shards = salted_join_groups(
        regions, large_families, ["family"], "document", "left"
    )
    return regions_with_shards.groupBy("document").agg(
        F.collect_list(region).alias("regions")
    )


def _widen_windows(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Extend sliding-window aggregates from `width` to `target_width` positions by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _find_segments(
    batches: Iterator[pa.RecordBatch], window_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = flatten_bytes(batch["data"])
        chunk_starts = range(0, len(data) - window_bytes + 1, HASH_BATCH_WINDOWS)
        if chunk_segments := [
            _find_segments_from(chunk_start, data, offsets, window_bytes)
            for chunk_start in chunk_starts
        ]:
            row_indices, starts, ends, anchors, recurs = map(
                np.concatenate, zip(*chunk_segments)
            )
            columns = [
                batch["document"].take(row_indices),
                starts.astype(np.int32),
                ends.astype(np.int32),
                anchors,
                recurs,
            ]
            yield pa.record_batch(
                columns, names=["document", "start", "end", "anchor", "recurs"]
            )


def _find_segments_from(
    chunk_start: int, data: np.ndarray, offsets: np.ndarray, window_bytes: int
) -> tuple[np.ndarray, ...]:
    """Find segments in the next `HASH_BATCH_WINDOWS` windows, keeping memory use independent of text length."""
    anchor_bytes = min(max(window_bytes // 4, 8), MAX_ANCHOR_BYTES)
    words = eight_bytes_at(
        data[chunk_start : chunk_start + HASH_BATCH_WINDOWS + window_bytes - 1]
    )[:-8]
    hashes = mix64(
        _widen_windows(words, 8, anchor_bytes, lambda left, right: mix64(left) + right)
    )
    min_hashes = _widen_windows(hashes, 1, window_bytes - anchor_bytes + 1, np.minimum)

    is_segment_start = changes(min_hashes)
    offsets = offsets - chunk_start
    is_segment_start[offsets[(offsets >= 0) & (offsets < len(min_hashes))]] = True
    starts = np.flatnonzero(is_segment_start)
    row_indices = offsets.searchsorted(starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(min_hashes)),
        offsets[row_indices + 1] - window_bytes + 1,
    )
    row_indices, starts, ends = (
        column[ends > starts] for column in (row_indices, starts, ends)
    )

    anchors = min_hashes[starts]
    candidate_hashes = np.sort(hashes[hashes <= anchors.max(initial=0)])
    recurs = (
        candidate_hashes.searchsorted(anchors, "right")
        - candidate_hashes.searchsorted(anchors)
        > 1
    )
    return (
        row_indices,
        starts - offsets[row_indices],
        ends - offsets[row_indices],
        anchors.view(np.int64),
        recurs,
    )
