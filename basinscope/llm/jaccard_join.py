"""Similarity self-join on word n-gram sets, using MinHash LSH banding and exact verification.

1. Compute an n-gram set digest and band hashes for each text. Texts with the same set are treated as exact
   duplicates, and only the first is compared.
2. Shuffle on the band hashes to find buckets with multiple distinct sets, without generating pairs.
3. Assign each set to one size-bounded *primary cell*, along with most of its candidates, and replicate it to
   the lower-numbered cells that hold the others. Any two sets in a bucket are thus compared exactly once.
4. Index each cell's primary sets, then probe the index with those sets and the replicas, comparing full n-gram
   sets. A cell with many replicas is split into *shards* (the `shift` column), each a separate work unit. A
   shard emits link counts and only enough edges to preserve the connected components.

A large group of near-duplicates is therefore distributed across executors and produces few rows, but exact
per-document link counts take time quadratic in the group's number of distinct texts.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basinscope.llm.blocks import split_into_blocks, map_texts, lengths_to_offsets
from basinscope.llm.frames import (
    KEY_TYPE,
    NO_ID,
    document_key,
    salted_join_groups,
    deduplicate_documents,
    target_work_size,
    unwrap,
    wrap,
)
from basinscope.llm.minhash import Banding, SetIndex, ngram_sets
from basinscope.operators.graphs import find_connected_components
from basinscope.sources.scratch import materialize

# `digest` and `check` are the halves of a 128-bit hash. Partitioning uses only `digest`, since a collision
# just causes an extra comparison. Exact duplicates must match on both.
SIGNATURE_TYPE = "struct<digest: bigint, check: bigint, bands: array<bigint>>"
SET_KEY_COLUMNS = ["digest", "check"]
# `links` is a set's link count within one cell; `partner` is a document in the same connected component.
VERIFIED_SCHEMA = f"document {KEY_TYPE}, links bigint, partner {KEY_TYPE}"
# Minimum weight of a text, which bounds the number of indexed sets per cell.
MIN_RESIDENT_BYTES = 1024
# A set's role in a shard: indexed and self-joined (a cell's first shard), indexed only (later shards), or probe.
RESIDES, HOSTS, VISITS = range(3)


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    words_per_gram: int = 5,
    recall: float = 0.99999,
    max_hashes: int = 160,
    cell_bytes: int = 4 << 20,
) -> DataFrame:
    """Return `doc_id`, `class_id` and `n_links` for each row of `docs` (`doc_id`, `text`).

    Two rows are linked if the Jaccard similarity of their n-gram sets (see `minhash.ngram_sets`) is at least
    `threshold`. There are no false positives. A pair at the threshold is found with probability `recall`, and more
    similar pairs with higher probability. A class is a connected component, identified by its lowest `doc_id`.

    Null texts and texts without words have no links. Duplicate rows are linked to each other, and each gets its own
    output row. Null ids sort last, so `class_id` is null only if no member has an id. Empty input produces no
    rows, and other columns are ignored. A task holds `cell_bytes` of text in memory, or a single longer text.
    """
    banding = Banding.for_recall(threshold, recall, max_hashes)
    classes = _assign_classes(docs, threshold, words_per_gram, banding, cell_bytes)
    class_id = F.when(F.col("first.id") == NO_ID, F.col("doc_id")).otherwise(
        F.col("first.id")
    )
    return classes.select("doc_id", class_id.alias("class_id"), "n_links")


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    words_per_gram: int = 5,
    recall: float = 0.99999,
    max_hashes: int = 160,
    cell_bytes: int = 4 << 20,
) -> DataFrame:
    """Keep the row with the lowest `doc_id` in each `jaccard_join` class, preserving all columns."""
    banding = Banding.for_recall(threshold, recall, max_hashes)
    duplicates = _assign_classes(
        docs, threshold, words_per_gram, banding, cell_bytes
    ).filter("document <> first")
    return unwrap(
        deduplicate_documents(wrap(docs, document=document_key())).join(
            duplicates, "document", "anti"
        )
    )


def _assign_classes(
    docs: DataFrame,
    threshold: float,
    words_per_gram: int,
    banding: Banding,
    cell_bytes: int,
) -> DataFrame:
    """Return each row's `doc_id`, `document` key, class representative (`first`) and `n_links`."""
    signature = map_texts(
        "text",
        partial(_compute_signatures, words_per_gram=words_per_gram, banding=banding),
        SIGNATURE_TYPE,
    )
    weight = F.greatest(F.octet_length("text"), F.lit(MIN_RESIDENT_BYTES))
    keyed_docs = docs.select("doc_id", document_key().alias("document"), "text")
    signatures = keyed_docs.select(
        "doc_id", "document", weight.alias("weight"), signature.alias("signature")
    )
    signatures = materialize(
        signatures.select("doc_id", "document", "weight", "signature.*"), "signatures"
    )
    grouped_by_set = signatures.filter(F.size("bands") > 0).groupBy(SET_KEY_COLUMNS)
    distinct_sets = materialize(
        grouped_by_set.agg(
            F.min("document").alias("document"), F.count("*").alias("size")
        ),
        "sets",
    )

    candidates = materialize(_assign_home_cells(signatures), "homes")
    target_bytes = target_work_size(candidates, F.col("weight"), cell_bytes)
    shard_assignments = _split_cell_workloads(
        materialize(_expand_cell_assignments(candidates, target_bytes), "stays"),
        target_bytes,
    )
    candidate_docs = keyed_docs.join(
        distinct_sets.join(shard_assignments, "digest"), "document"
    )
    shard_rows = candidate_docs.select(
        "document", "size", F.make_valid_utf8("text").alias("text"), F.inline("stops")
    )
    partitioned = shard_rows.repartition("shift").sortWithinPartitions(
        "shift", "role", "document"
    )
    verify = partial(
        _verify_candidates, threshold=threshold, words_per_gram=words_per_gram
    )
    verified = materialize(partitioned.mapInArrow(verify, VERIFIED_SCHEMA), "verified")

    endpoints = [
        F.greatest("document", "partner").alias("high"),
        F.least("document", "partner").alias("low"),
    ]
    components = find_connected_components(
        verified.filter("document <> partner").select(endpoints)
    ).toDF("document", "first")
    link_counts = verified.groupBy("document").agg(F.sum("links").alias("links"))
    set_classes = (
        distinct_sets.join(components, "document", "left")
        .join(link_counts, "document", "left")
        .selectExpr(
            *SET_KEY_COLUMNS,
            "size",
            "coalesce(first, document) AS first",
            "size - 1 + coalesce(links, 0) AS n_links",
        )
    )
    linked_sets = materialize(set_classes.filter("n_links > 0"), "classes")
    return salted_join_groups(
        signatures.select("doc_id", "document", *SET_KEY_COLUMNS),
        linked_sets,
        SET_KEY_COLUMNS,
        "document",
        "left",
    ).selectExpr(
        "doc_id",
        "document",
        "coalesce(first, document) AS first",
        "coalesce(n_links, 0) AS n_links",
    )


def _assign_home_cells(signatures: DataFrame) -> DataFrame:
    """Return `home`, the shared `bands` and `weight` for each `digest` that shares an LSH bucket with another.

    `home` is the minimum digest across those buckets.
    """
    band_rows = signatures.select(
        "digest", "document", "weight", F.explode("bands").alias("band")
    )
    buckets = band_rows.groupBy("band").agg(
        F.count("*").alias("size"),
        F.min("digest").alias("lowest"),
        F.max("digest").alias("highest"),
    )
    buckets = materialize(buckets.filter("lowest < highest").drop("highest"), "buckets")

    # Near-duplicates almost always share the same minimum digest, which makes it a good partition key.
    return (
        salted_join_groups(band_rows, buckets, ["band"], "document")
        .groupBy("digest")
        .agg(
            F.min("lowest").alias("home"),
            F.collect_set("band").alias("bands"),
            F.max("weight").alias("weight"),
        )
    )


def _expand_cell_assignments(candidates: DataFrame, target_bytes: int) -> DataFrame:
    """Return one row per `digest` and `cell`: its primary cell, plus each cell it probes (flagged by `visits`)."""
    num_cells = F.ceil(F.sum("weight") / target_bytes)
    large_groups = (
        candidates.groupBy("home")
        .agg(F.count("*").alias("size"), num_cells.alias("cells"))
        .filter("cells > 1")
    )
    primary_cell = F.xxhash64(
        "home", F.pmod("digest", F.coalesce("cells", F.lit(1)))
    ).alias("own")
    assigned = salted_join_groups(
        candidates, large_groups, ["home"], "digest", "left"
    ).select("digest", "weight", primary_cell, "bands")
    band_rows = materialize(assigned, "cells").select(
        "digest", "weight", "own", F.explode("bands").alias("band")
    )

    cells_by_band = band_rows.groupBy("band").agg(
        F.count("*").alias("size"), F.collect_set("own").alias("cells")
    )
    joined = salted_join_groups(
        band_rows, cells_by_band.filter(F.size("cells") > 1), ["band"], "digest", "left"
    )
    lower_cells = F.flatten(
        F.collect_list(F.filter("cells", lambda cell: cell < F.col("own")))
    )
    probe_targets = joined.groupBy("digest", "weight", "own").agg(
        lower_cells.alias("lower")
    )
    cell_assignments = probe_targets.withColumn(
        "cell", F.explode(F.array_union(F.array("own"), "lower"))
    )
    return cell_assignments.selectExpr(
        "digest", "weight", "cell", "cell <> own AS visits"
    )


def _split_cell_workloads(cell_assignments: DataFrame, target_bytes: int) -> DataFrame:
    """Split cells into shards and return the assignments of each `digest` as `stops` (`shift`, `role`).

    A probe set is hashed to one of the cell's shards, while an indexed set is replicated to all of them.
    """
    required_shards = F.ceil(
        F.sum(F.when(F.col("visits"), F.col("weight"))) / target_bytes
    )
    hot_cells = (
        cell_assignments.groupBy("cell")
        .agg(F.count("*").alias("size"), required_shards.alias("shifts"))
        .filter("shifts > 1")
    )
    num_shards = F.coalesce("shifts", F.lit(1))
    is_probe = F.col("visits")
    probe_shard = F.array(F.pmod(F.xxhash64("digest"), num_shards))
    shard_indices = F.when(is_probe, probe_shard).otherwise(
        F.sequence(F.lit(0), num_shards - 1)
    )
    role = F.when(is_probe, VISITS).when(F.col("number") == 0, RESIDES).otherwise(HOSTS)
    assignment = F.struct(
        F.xxhash64("cell", "number").alias("shift"), role.alias("role")
    )
    sharded = salted_join_groups(
        cell_assignments, hot_cells, ["cell"], "digest", "left"
    ).withColumn("number", F.explode(shard_indices))
    return sharded.groupBy("digest").agg(F.collect_list(assignment).alias("stops"))


def _compute_signatures(
    texts: pa.Array, words_per_gram: int, banding: Banding
) -> pa.Array:
    sets = ngram_sets(texts, words_per_gram)
    digests = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, sets)), "<i8").reshape(
        -1, 2
    )
    hashes = banding.hashes([ngrams for ngrams in sets if len(ngrams)])
    bands = pa.ListArray.from_arrays(
        lengths_to_offsets([banding.bands * bool(len(ngrams)) for ngrams in sets]),
        hashes.ravel(),
    )
    return pa.StructArray.from_arrays(
        [*map(pa.array, digests.T), bands], [*SET_KEY_COLUMNS, "bands"]
    )


class VerificationCell:
    """Index of one cell's primary sets that tracks their link counts and connected components."""

    def __init__(self, indexed_rows: list[dict], threshold: float):
        self.documents = [row["document"] for row in indexed_rows]
        self.copies = np.array([row["size"] for row in indexed_rows])
        self.index = SetIndex([row["set"] for row in indexed_rows])
        self.threshold = threshold
        self.links = np.zeros_like(self.copies)
        self.groups = np.arange(len(indexed_rows))
        if indexed_rows[0]["role"] == RESIDES:
            for row in indexed_rows:
                self.meet(row)
            # Exclude self-matches.
            self.links -= self.copies

    def meet(self, probe: dict) -> list[dict]:
        """Probe the index, updating link counts and merging matched components. Return the probe's row, if it matched."""
        is_match = self.index.similarities(probe["set"]) >= self.threshold
        if not is_match.any():
            return []
        self.links[is_match] += probe["size"]
        matched_groups = (
            np.bincount(self.groups[is_match], minlength=len(self.groups)) > 0
        )
        self.groups[matched_groups[self.groups]] = root = matched_groups.argmax()
        return [
            {
                "document": probe["document"],
                "links": self.copies[is_match].sum(),
                "partner": self.documents[root],
            }
        ]

    def reports(self) -> list[dict]:
        """Return an output row for each indexed set with at least one link."""
        return [
            {"document": document, "links": link_count, "partner": self.documents[root]}
            for document, link_count, root in zip(
                self.documents, self.links.tolist(), self.groups.tolist()
            )
            if link_count
        ]


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], threshold: float, words_per_gram: int
) -> Iterator[pa.RecordBatch]:
    def iter_input_rows() -> Iterator[dict]:
        for block in (
            batch[rows]
            for batch in batches
            for rows in split_into_blocks(batch["text"])
        ):
            for row, ngrams in zip(
                block.drop_columns("text").to_pylist(),
                ngram_sets(block["text"], words_per_gram),
            ):
                yield row | {"set": ngrams}

    def iter_output_rows() -> Iterator[dict]:
        # Drop duplicate input rows, which are already counted in `size`.
        distinct_rows = (
            next(rows)
            for _, rows in groupby(iter_input_rows(), itemgetter("shift", "document"))
        )
        for _, rows in groupby(distinct_rows, itemgetter("shift")):
            by_role = groupby(rows, itemgetter("role"))
            _, indexed_rows = next(by_role)
            cell = VerificationCell(list(indexed_rows), threshold)
            for _, probe_rows in by_role:
                yield from chain.from_iterable(map(cell.meet, probe_rows))
            yield from cell.reports()

    for rows in batched(iter_output_rows(), 10_000):
        yield pa.RecordBatch.from_pylist(list(rows))
