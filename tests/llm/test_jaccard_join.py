"""Tests for the n-gram Jaccard join against a brute-force all-pairs comparison."""

import re

import numpy as np
import pyarrow as pa
import pytest

from basinscope.llm.jaccard_join import drop_near_duplicates, jaccard_join
from basinscope.llm.minhash import Banding, ngram_sets
from tests.helpers import get_physical_plan, rows_of
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    replace_random_words,
    generate_text,
    add_conflicting_columns,
)


def make_numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


def test_chooses_most_selective_banding_that_meets_target_recall():
    assert Banding.for_recall(0.8, 0.99999, 160) == (29, 5)
    assert (
        Banding(28, 5).recall(0.8) < 0.99999
        and Banding(160 // 6, 6).recall(0.8) < 0.99999
    )
    with pytest.raises(ValueError, match="more than 4 hashes"):
        Banding.for_recall(0.5, 0.999, 4)


def test_band_collision_rate_matches_expected_probability():
    # Each pair shares 80 of its 100 shingles.
    texts = [
        make_numbered_words(start + shift, start + shift + 94)
        for start in range(0, 200_000, 200)
        for shift in (0, 10)
    ]
    hashes = Banding(4, 5).hashes(ngram_sets(pa.array(texts), 5))
    collisions = hashes[::2] == hashes[1::2]
    assert collisions.mean() == pytest.approx(0.8**5, abs=0.02)
    assert collisions.any(axis=1).mean() == pytest.approx(
        Banding(4, 5).recall(0.8), abs=0.04
    )


@pytest.mark.parametrize("cell_bytes", [4 << 20, 5000])
def test_dense_clusters_chains_and_exact_duplicates_match_brute_force(
    spark, cell_bytes
):
    base = generate_text(1, 150)
    texts = (
        [replace_random_words(base, seed, 1 + seed % 4) for seed in range(90)]
        + [base] * 20
        + [base.upper()]
    )
    texts += [make_numbered_words(start, start + 104) for start in range(0, 200, 8)] * 2
    texts += [generate_text(seed, 80) for seed in range(2, 30)]
    rows = list(zip(np.random.default_rng(1).permutation(len(texts)).tolist(), texts))
    assert rows_of(
        jaccard_join(documents(spark, rows), cell_bytes=cell_bytes)
    ) == brute_force.cluster_by_similarity(rows)


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        make_numbered_words(0, 94),
        make_numbered_words(10, 104),
        make_numbered_words(500, 594),
        make_numbered_words(510, 605),
    ]
    assert rows_of(jaccard_join(documents(spark, enumerate(texts)))) == [
        (0, 0, 1),
        (1, 0, 1),
        (2, 2, 0),
        (3, 3, 0),
    ]


def test_handles_null_short_duplicate_and_long_rows(spark):
    long_text = generate_text(1, 250_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "two words"),
        (5, "Two\twords "),
        (6, "two words more"),
    ]
    rows += [
        (7, "same row"),
        (7, "same row"),
        (None, "same row"),
        (None, "alone"),
        (8, long_text),
        (9, replace_random_words(long_text, 1, 50)),
    ]
    unmatched = [(doc_id, doc_id, 0) for doc_id in (None, 1, 2, 3, 6)]
    matched = [
        (4, 4, 1),
        (5, 4, 1),
        (7, 7, 2),
        (7, 7, 2),
        (None, 7, 2),
        (8, 8, 1),
        (9, 8, 1),
    ]
    assert sorted(rows_of(jaccard_join(documents(spark, rows))), key=repr) == sorted(
        unmatched + matched, key=repr
    )

    deduped_df = drop_near_duplicates(
        add_conflicting_columns(documents(spark, rows), "first", "place", "digest")
    )
    assert rows_of(deduped_df, "doc_id") == [
        (doc_id,) for doc_id in (None, 1, 2, 3, 4, 6, 7, 8)
    ]
    assert_conflicting_columns_preserved(deduped_df, "first", "place", "digest")


def test_handles_empty_input(spark):
    assert jaccard_join(documents(spark, [])).collect() == []


def test_drop_near_duplicates_shuffles_input_once(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_physical_plan(
        drop_near_duplicates(documents(spark, [(1, "one text"), (2, "one text")]))
    )
    assert len(re.findall(r"\) Exchange\nInput .*row#", plan)) == 1
