"""Locality-sensitive hashing (LSH) to find highly correlated series across markets without comparing all pairs.

Pearson's r is the cosine similarity of centred vectors, so random hyperplanes (Charikar, 2002) hash
similar series to the same bucket far more often than other series. A vector is shuffled once for each
of its buckets, so a larger catalogue gets larger buckets rather than more bands. A task splits a large
bucket into *cells* using additional hyperplanes, which needs no shuffle, and searches those exactly.
There are no false positives, and a match is missed only if the two series share no cell.
"""

import math
from collections.abc import Callable, Iterator
from datetime import date
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basinscope.functions.columns import with_columns_evaluated_once
from basinscope.functions.history import month_start_date, month_number, value_at
from basinscope.functions.numeric import percent_change
from basinscope.functions.statistics import highest
from basinscope.operators.series import collect_histories, build_series_years
from basinscope.operators.skew import split_groups_into_blocks, salted_join
from basinscope.sources.scratch import materialize

# A task holds at most about `BLOCK_SIZE` vectors of a bucket, and compares them one pair of tiles at a time.
BLOCK_SIZE = 50_000
TILE_SIZE = 1_000
# Signatures get longer as the catalogue grows, to keep an average cell at about this size.
CELL_SIZE = 256
MIN_BITS = 4
# Bucket signatures are capped at this many bits, unless an average bucket would then exceed `BUCKET_SIZE`.
BUCKET_BITS = 7
BUCKET_SIZE = 16_384


def change_vectors(
    observations: DataFrame, catalog: DataFrame, first: date, last: date
) -> DataFrame:
    """Return each catalogued series' month-over-month changes in a date range, if complete and not constant."""
    start_month, end_month = (
        F.lit(month_number(day.year, day.month)) for day in (first, last)
    )
    history = F.col("history")
    vector = F.col("changes")

    def monthly_change(month: Column) -> Column:
        return percent_change(value_at(history, month), value_at(history, month - 1))

    in_range = observations.filter(
        F.col("period").between(
            month_start_date(start_month - 1), month_start_date(end_month)
        )
    )
    changes = F.transform(F.sequence(start_month, end_month), monthly_change)
    return (
        with_columns_evaluated_once(
            collect_histories(build_series_years(in_range)), changes=changes
        )
        .filter(
            F.forall(vector, lambda change: change.isNotNull())
            & (F.array_min(vector) < F.array_max(vector))
        )
        .join(catalog, "series_id")
        .select("series_id", "market_id", "changes")
    )


def find_similar_series(
    vectors: DataFrame,
    expected_series: int,
    min_r: float = 0.95,
    recall: float = 0.995,
    block_size: int = BLOCK_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Return a `match_id` in another market with `r` of at least `min_r`, for each series that has one.

    A pair exactly at `min_r` is found with probability `recall`, and more correlated pairs with higher probability.
    `expected_series` is only used to size the buckets.
    """
    bits = min(_num_hyperplanes(expected_series, CELL_SIZE), BUCKET_BITS)
    bits = max(bits, _num_hyperplanes(expected_series, BUCKET_SIZE), MIN_BITS)
    bands = _num_bands(min_r, bits, recall)
    # Rounding up the number of bands gives surplus recall, which is all that the cell search may lose.
    cell_recall = (1 - (1 - recall) ** (1 / bands)) / _collision_probability(
        min_r, bits
    )
    search = partial(_search_blocks, min_r=min_r, recall=cell_recall, seed=seed)
    hashed = materialize(
        vectors.withColumn("buckets", _lsh_buckets(bands, bits, seed)), "signatures"
    )
    members = hashed.select(*vectors.columns, F.explode("buckets").alias("bucket"))

    # Each large bucket holds more than a block of vectors, so there are few enough to broadcast.
    block_counts = members.groupBy("bucket").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    large_buckets = materialize(block_counts.filter("blocks > 1"), "large-buckets")
    block = F.pmod(F.xxhash64("series_id"), F.coalesce("blocks", F.lit(1)))
    blocked = members.join(F.broadcast(large_buckets), "bucket", "left").withColumn(
        "block", block
    )

    # Searching each block independently resolves all single-block buckets and any large group of near-duplicates.
    matches = search(
        blocked.selectExpr("*", "true AS seeks", "true AS hosts"), ["bucket", "block"]
    )
    if not large_buckets.isEmpty():
        matches = materialize(matches, "matches")
        large_bucket_members = blocked.filter("blocks > 1").select(members.columns)
        unmatched = large_bucket_members.join(matches, "series_id", "left_anti")
        matches = matches.unionByName(
            _search_whole_buckets(unmatched, large_bucket_members, search, block_size)
        )

    best_match = highest(F.col("r"), "match_id", "r")
    return matches.groupBy("series_id").agg(
        best_match["match_id"].alias("match_id"), best_match["r"].alias("r")
    )


def _num_hyperplanes(num_vectors: int, size: int) -> int:
    """Return the number of hyperplanes needed to split `num_vectors` vectors into groups of about `size`."""
    return math.ceil(math.log2(max(num_vectors, 1) / size))


def _collision_probability(r: float, bits: int) -> float:
    """Return the probability that none of `bits` hyperplanes separates two vectors with correlation `r`."""
    return (1 - math.acos(r) / math.pi) ** bits


def _num_bands(r: float, bits: int, recall: float) -> int:
    """Return the number of bands needed for two vectors with correlation `r` to collide with probability `recall`."""
    probability = _collision_probability(r, bits)
    return (
        math.ceil(math.log1p(-recall) / math.log1p(-probability))
        if probability < 1
        else 1
    )


def _search_whole_buckets(
    queries: DataFrame,
    members: DataFrame,
    search: Callable[[DataFrame, list[str]], DataFrame],
    block_size: int,
) -> DataFrame:
    """Match each query against every block of its bucket that may hold another market's series.

    A market with more than one block in a bucket gets a dedicated block group (`shelf`), which its own series skip.
    """
    owner = F.when(F.col("blocks") > 1, F.col("market_id"))
    grouped_members = split_groups_into_blocks(
        members, ["bucket", "market_id"], "series_id", block_size
    ).select(
        *members.columns,
        owner.alias("owner"),
        F.concat_ws("/", "bucket", owner).alias("shelf"),
    )
    candidates = split_groups_into_blocks(
        materialize(grouped_members, "shelves"), ["shelf"], "series_id", block_size
    )
    replicated_queries = (
        salted_join(
            queries,
            candidates.select("bucket", "owner", "shelf", "blocks").distinct(),
            ["bucket"],
            "series_id",
        )
        .filter("owner IS DISTINCT FROM market_id")
        .selectExpr(
            "*",
            "explode(sequence(0, blocks - 1)) AS block",
            "true AS seeks",
            "false AS hosts",
        )
    )
    search_rows = replicated_queries.unionByName(
        candidates.selectExpr("*", "false AS seeks", "true AS hosts")
    )
    return search(search_rows, ["shelf", "block"])


def _search_blocks(
    rows: DataFrame, block: list[str], min_r: float, recall: float, seed: int
) -> DataFrame:
    """Within each block, match each query (`seeks`) to the best candidate (`hosts`) found in another market."""

    def find_best_matches(members: pa.Table) -> pa.Table:
        members = members.sort_by("series_id")
        unit_vectors = _normalize_vectors(members["changes"].combine_chunks())
        markets = members["market_id"].to_numpy()
        is_query, is_candidate = (
            members[role].to_numpy() for role in ("seeks", "hosts")
        )
        best_r = np.full(len(members), -np.inf)
        match_indices = np.zeros(len(members), np.int64)

        def update_best_matches(queries: np.ndarray, candidates: np.ndarray) -> None:
            r = unit_vectors[queries] @ unit_vectors[candidates].T
            r[markets[queries, None] == markets[candidates]] = -np.inf
            max_r = r.max(axis=1, initial=-np.inf).clip(max=1.0)
            if (improved := max_r > best_r[queries]).any():
                best_r[queries[improved]], match_indices[queries[improved]] = (
                    max_r[improved],
                    candidates[r[improved].argmax(axis=1)],
                )

        rng = np.random.default_rng(
            np.random.SeedSequence(seed, spawn_key=[members["bucket"][0].as_py()])
        )
        for cell in _generate_candidate_cells(unit_vectors, min_r, recall, rng):
            for tile in _split_into_tiles(cell):
                update_best_matches(tile[is_query[tile]], tile[is_candidate[tile]])
            # Large groups of near-duplicates match within their tiles. Only unmatched queries scan the whole cell.
            if len(cell) > TILE_SIZE:
                for candidates in _split_into_tiles(cell[is_candidate[cell]]):
                    for unmatched in _split_into_tiles(
                        cell[is_query[cell] & (best_r[cell] < min_r)]
                    ):
                        update_best_matches(unmatched, candidates)
        matched = np.flatnonzero(best_r >= min_r)
        ids = members["series_id"]
        return pa.table(
            {
                "series_id": ids.take(matched),
                "match_id": ids.take(match_indices[matched]),
                "r": best_r[matched],
            }
        )

    return rows.groupBy(block).applyInArrow(
        find_best_matches, "series_id string, match_id string, r double"
    )


def _generate_candidate_cells(
    unit_vectors: np.ndarray, min_r: float, recall: float, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield cells of row indices such that a pair at `min_r` shares at least one with probability `recall`."""
    if len(unit_vectors) <= TILE_SIZE or recall >= 1:
        yield np.arange(len(unit_vectors))
        return
    bits = _num_hyperplanes(len(unit_vectors), CELL_SIZE)
    for band in rng.standard_normal(
        (_num_bands(min_r, bits, recall), unit_vectors.shape[1], bits)
    ):
        signatures = _signatures(unit_vectors, band)
        order = signatures.argsort(kind="stable")
        yield from np.split(order, np.flatnonzero(np.diff(signatures[order])) + 1)


def _split_into_tiles(rows: np.ndarray) -> list[np.ndarray]:
    return np.array_split(rows, math.ceil(len(rows) / TILE_SIZE)) if len(rows) else []


def _signatures(unit_vectors: np.ndarray, hyperplanes: np.ndarray) -> np.ndarray:
    """Return an integer per vector whose bits encode which side of each hyperplane it lies on."""
    return (unit_vectors @ hyperplanes > 0) @ (1 << np.arange(hyperplanes.shape[1]))


def _lsh_buckets(bands: int, bits: int, seed: int) -> Column:
    """Hash the `changes` column to one bucket per band, using its signature under that band's hyperplanes."""

    @F.arrow_udf("array<bigint>")
    def hash_to_buckets(changes: pa.Array) -> pa.Array:
        unit_vectors = _normalize_vectors(changes)
        hyperplanes = np.random.default_rng(seed).standard_normal(
            (bands, unit_vectors.shape[1], bits)
        )
        signatures = np.stack(
            [_signatures(unit_vectors, band) for band in hyperplanes], axis=1
        )
        return pa.array(list(signatures * bands + np.arange(bands)))

    return hash_to_buckets("changes")


def _normalize_vectors(changes: pa.ListArray) -> np.ndarray:
    """Centre equal-length vectors and scale them to unit norm, so that their dot products are Pearson's r."""
    matrix = changes.flatten().to_numpy().reshape(len(changes), -1)
    centred = matrix - matrix.mean(axis=1, keepdims=True)
    return centred / np.linalg.norm(centred, axis=1, keepdims=True)
