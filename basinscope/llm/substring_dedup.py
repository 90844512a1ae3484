"""Exact substring deduplication: use suffix arrays to remove long substrings that repeat within a corpus.

1. `anchors` extracts candidate regions that may contain a repeat and assigns them to shards of bounded size.
2. Each shard builds its suffix array and longest common prefix (LCP) array. Adjacent suffixes with a long
   enough common prefix are repeats.
3. A region family that is too large for one shard is split across several. Each of these exports a sorted run
   of the 128-bit digests of its distinct windows. The runs are range-partitioned, then merged within each
   range by binary search to find cross-shard repeats.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basinscope.llm.anchors import plan_regions
from basinscope.llm.blocks import (
    changes,
    equal_runs,
    flatten_bytes,
    concat_ranges,
    sorted_groups,
)
from basinscope.llm.expressions import (
    bind,
    extract_span_bytes,
    gaps_between,
    merge_spans,
    null_to_empty,
    span,
)
from basinscope.llm.frames import KEY_TYPE, document_key, unwrap, wrap
from basinscope.llm.suffix_array import longest_common_prefixes, suffix_array

SPAN_SCHEMA = f"document {KEY_TYPE}, start int, end int"
# A shard outputs repeated spans, plus sorted runs to merge with the other runs in the same `range`.
SHARD_RESULT_SCHEMA = f"{SPAN_SCHEMA}, range bigint, run binary"
# One entry of a sorted run. `settled` means its own shard has already marked the window as repeated.
WINDOW_DTYPE = np.dtype(
    [
        ("digest", "S16"),
        ("id", "<i8"),
        ("variant", "<i8"),
        ("start", "<i4"),
        ("settled", "?"),
    ]
)
# Small families are batched into one shard until it reaches this size.
MIN_SHARD_BYTES = 1 << 17
# A shard's run is many times larger than its text, so a family needs more merge ranges than shards.
RANGES_PER_SHARD = 8


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = 400, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Add `spans`: the maximal UTF-8 byte ranges of `text` covered by repeated substrings of length `min_bytes`.

    A substring is repeated if it also starts at any other position, in the same text or another. Occurrences
    may overlap, and all of them are reported. Substrings never cross document boundaries.

    All rows are returned. Null, empty and short texts have no spans. Duplicate rows count as repeats of each
    other, and null or duplicate `doc_id` values don't affect the result. Empty input gives empty output. Other
    columns pass through; an existing `spans` column is overwritten. Each task needs about 100 times
    `shard_bytes` of memory, regardless of text length.
    """
    if min_bytes < 8 or shard_bytes < 1:
        raise ValueError("min_bytes must be at least 8, and shard_bytes positive")
    texts = docs.select(
        document_key().alias("document"), F.col("text").cast("binary").alias("data")
    )
    region_plan = plan_regions(texts, min_bytes, shard_bytes)

    def with_region_bytes(data: Column) -> Column:
        def add_data_field(region: Column) -> Column:
            length = region["end"] - region["start"] + min_bytes - 1
            return region.withField(
                "data", F.substring(data, region["start"] + 1, length)
            )

        return F.transform("regions", add_data_field)

    # Read the text from the full row struct so that this join and the final one reuse the same corpus shuffle.
    corpus = wrap(docs, document=document_key())
    regions_with_bytes = bind(
        F.col("row"), lambda row: bind(row["text"].cast("binary"), with_region_bytes)
    )
    regions = corpus.join(region_plan, "document").select(
        "document", F.inline(regions_with_bytes)
    )
    shard_key = F.xxhash64("family", F.pmod(F.xxhash64("document", "start"), "shards"))
    shards = (
        regions.withColumn("lane", shard_key)
        .repartition("lane")
        .sortWithinPartitions("lane")
    )
    shard_results = shards.mapInArrow(
        partial(_search_shards, min_bytes=min_bytes), SHARD_RESULT_SCHEMA
    )
    results_by_range = shard_results.repartition("range").sortWithinPartitions("range")
    repeated_spans = results_by_range.mapInArrow(
        partial(_merge_shards, min_bytes=min_bytes), SPAN_SCHEMA
    )

    spans_by_doc = repeated_spans.groupBy("document").agg(
        F.collect_set(F.struct("start", "end")).alias("found")
    )
    spans = F.coalesce(merge_spans(F.col("found.start"), F.col("found.end")), F.array())
    return unwrap(corpus.join(spans_by_doc, "document", "left"), spans=spans)


def bytes_outside_spans(text: Column, spans: Column) -> Column:
    """Return the bytes of `text` not covered by `spans`. The result is binary because a span may split a character."""
    return extract_span_bytes(
        null_to_empty(text), gaps_between(spans, F.octet_length(null_to_empty(text)))
    )


def text_outside_spans(text: Column, spans: Column) -> Column:
    """Return `text` with `spans` and any characters they split removed. Nulls are preserved."""

    def extract_complete_chars(data: Column) -> Column:
        def align_to_char_boundary(position: Column, step: int) -> Column:
            def is_char_boundary(offset: Column) -> Column:
                return ~F.substring(data, offset + 1, 1).between(
                    F.lit(b"\x80"), F.lit(b"\xbf")
                )

            candidates = [position + step * distance for distance in range(4)]
            return F.coalesce(
                *(F.when(is_char_boundary(offset), offset) for offset in candidates),
                position,
            )

        gaps = gaps_between(spans, F.octet_length(data))
        return extract_span_bytes(
            data,
            F.transform(
                gaps,
                lambda gap: span(
                    align_to_char_boundary(gap["start"], 1),
                    align_to_char_boundary(gap["end"], -1),
                ),
            ),
        )

    remaining_text = bind(text.cast("binary"), extract_complete_chars).cast("string")
    return F.when(F.size(spans) > 0, remaining_text).otherwise(text)


def remove_repeated_spans(
    docs: DataFrame, min_bytes: int = 400, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Run `find_repeated_spans`, then remove the spans and any split characters from `text`. Nulls are preserved."""
    docs_with_spans = find_repeated_spans(docs, min_bytes, shard_bytes)
    return docs_with_spans.withColumn(
        "text", text_outside_spans(F.col("text"), F.col("spans"))
    )


def _search_shards(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    shard_batches, buffered_bytes = [], 0
    for group in sorted_groups(batches, "lane"):
        for regions in group:
            shard_batches.append(regions)
            buffered_bytes += regions["data"].nbytes
        if buffered_bytes >= MIN_SHARD_BYTES:
            yield from _search_shard(pa.concat_batches(shard_batches), min_bytes)
            shard_batches, buffered_bytes = [], 0
    if shard_batches:
        yield from _search_shard(pa.concat_batches(shard_batches), min_bytes)


def _search_shard(regions: pa.RecordBatch, min_bytes: int) -> Iterator[pa.RecordBatch]:
    """Yield one shard's repeated spans and sorted runs. Identical regions are indexed once and weighted by count."""
    encoded = regions["data"].dictionary_encode()
    codes, (text, offsets) = encoded.indices.to_numpy(), flatten_bytes(
        encoded.dictionary
    )
    ids, variants = (
        regions["document"].field(name).to_numpy() for name in ("id", "variant")
    )
    shifts = regions["start"].to_numpy() - offsets[codes]

    suffixes = suffix_array(text)
    prefix_ids = np.cumsum(
        longest_common_prefixes(text, suffixes, min_bytes) < min_bytes, dtype=np.int32
    )

    # Keep only suffixes with a full window remaining in their region.
    window_counts = np.diff(offsets) - min_bytes + 1
    code_by_pos = np.full(len(text), -1, np.int32)
    code_by_pos[concat_ranges(offsets[:-1], window_counts)] = np.repeat(
        np.arange(len(window_counts)), window_counts
    )
    has_full_window = code_by_pos[suffixes] >= 0
    suffixes = suffixes[has_full_window]
    prefix_ids = prefix_ids[has_full_window]
    is_repeated = np.zeros(len(text), bool)
    is_repeated[suffixes] = (
        np.bincount(prefix_ids, np.bincount(codes)[code_by_pos[suffixes]])[prefix_ids]
        > 1
    )

    starts, ends = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    span_offsets = starts.searchsorted(offsets)
    span_counts = np.diff(span_offsets)[codes]
    rows = np.repeat(np.arange(len(codes)), span_counts)
    spans = concat_ranges(span_offsets[codes], span_counts)
    span_batch = _build_span_batch(
        ids[rows],
        variants[rows],
        starts[spans] + shifts[rows],
        ends[spans] + shifts[rows] + min_bytes - 1,
    )
    yield span_batch.append_column(
        "range", pa.array(ids[rows] ^ variants[rows])
    ).append_column("run", pa.nulls(len(rows), pa.binary()))

    first_row_by_code = np.unique(codes, return_index=True)[1]
    shard_counts = regions["shards"].to_numpy()
    families = regions["family"].to_numpy()
    export_starts = suffixes[changes(prefix_ids)]
    export_starts = export_starts[
        shard_counts[first_row_by_code][code_by_pos[export_starts]] > 1
    ]
    if len(export_starts):
        rows = first_row_by_code[code_by_pos[export_starts]]
        view = text.data
        run = np.empty(len(export_starts), WINDOW_DTYPE)
        run["digest"] = np.fromiter(
            (
                xxhash.xxh3_128_digest(view[pos : pos + min_bytes])
                for pos in export_starts
            ),
            "S16",
        )
        run["id"], run["variant"] = ids[rows], variants[rows]
        run["start"], run["settled"] = (
            export_starts + shifts[rows],
            is_repeated[export_starts],
        )
        yield _range_partition_run(
            run, families[rows], shard_counts[rows], span_batch.schema
        )


def _build_span_batch(
    ids: np.ndarray, variants: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    document = pa.StructArray.from_arrays(
        [pa.array(ids), pa.array(variants)], ["id", "variant"]
    )
    return pa.record_batch(
        {
            "document": document,
            "start": starts.astype(np.int32),
            "end": ends.astype(np.int32),
        }
    )


def _range_partition_run(
    run: np.ndarray,
    families: np.ndarray,
    shard_counts: np.ndarray,
    span_schema: pa.Schema,
) -> pa.RecordBatch:
    """Sort a shard's windows by digest and range-partition them within each family."""
    digest_prefixes = np.ascontiguousarray(run["digest"]).view(">u4")[::4]
    keys = families ^ (digest_prefixes * shard_counts * RANGES_PER_SHARD >> 32)
    order = np.lexsort([run["digest"], keys])
    run, keys = run[order], keys[order]
    partitions = equal_runs(keys)
    null_span_cols = {
        field.name: pa.nulls(len(partitions), field.type) for field in span_schema
    }
    return pa.record_batch(
        null_span_cols
        | {
            "range": keys[changes(keys)],
            "run": [run[part].tobytes() for part in partitions],
        }
    )


def _merge_shards(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Pass through the spans found within shards, and add spans for windows that occur in multiple shards' runs."""
    runs, current_key = [], None
    for batch in batches:
        yield batch.filter(batch["run"].is_null()).select(["document", "start", "end"])
        run_batch = batch.filter(batch["run"].is_valid())
        for key, run in zip(run_batch["range"].to_pylist(), run_batch["run"]):
            if key != current_key and runs:
                yield _find_cross_shard_repeats(runs, min_bytes)
                runs = []
            current_key = key
            runs.append(np.frombuffer(run.as_py(), WINDOW_DTYPE))
    if runs:
        yield _find_cross_shard_repeats(runs, min_bytes)


def _find_cross_shard_repeats(
    runs: Iterable[np.ndarray], min_bytes: int
) -> pa.RecordBatch:
    merge_queue = deque(runs)
    while len(merge_queue) > 1:
        left = merge_queue.popleft()
        right = merge_queue.popleft()
        merge_queue.append(
            np.insert(left, left["digest"].searchsorted(right["digest"]), right)
        )
    merged = merge_queue.pop()
    is_group_start = changes(merged["digest"])
    repeats = merged[
        ~(is_group_start & np.append(is_group_start[1:], True)) & ~merged["settled"]
    ]
    return _build_span_batch(
        repeats["id"],
        repeats["variant"],
        repeats["start"],
        repeats["start"] + min_bytes,
    )
