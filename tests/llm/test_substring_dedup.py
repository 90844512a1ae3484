"""Tests for suffix arrays and substring deduplication against a brute-force reference."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basinscope.llm import suffix_array
from basinscope.llm.substring_dedup import find_repeated_spans, remove_repeated_spans
from tests.helpers import get_physical_plan
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    replace_random_words,
    generate_text,
    add_conflicting_columns,
)


def assert_spans_match_brute_force(spark, rows, min_bytes, **options):
    actual = find_repeated_spans(documents(spark, rows), min_bytes, **options).collect()
    expected = zip(
        rows, brute_force.repeated_spans([text for _, text in rows], min_bytes)
    )
    assert sorted(
        (repr(row[:2]), list(map(tuple, row.spans))) for row in actual
    ) == sorted((repr(row), spans) for row, spans in expected)


@pytest.mark.parametrize("packed_bits", [suffix_array.PACKED_BITS, 0])
@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"\xff", b"a", b"ab" * 20, b"\0" * 70]), max_size=25
    ),
    st.integers(1, 200),
)
def test_suffix_and_lcp_arrays_match_brute_force(packed_bits, chunks, max_lcp):
    data = b"".join(chunks)
    text = np.frombuffer(data, np.uint8)
    suffixes = sorted(data[start:] for start in range(len(data)))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_array, "PACKED_BITS", packed_bits)
        order = suffix_array.suffix_array(text)
    assert [data[start:] for start in order] == suffixes
    expected_lcp = [
        min(len(os.path.commonprefix(pair)), max_lcp)
        for pair in zip([b"", *suffixes], suffixes)
    ]
    assert (
        suffix_array.longest_common_prefixes(text, order, max_lcp).tolist()
        == expected_lcp
    )


def test_min_bytes_is_exact_and_matches_do_not_cross_documents(spark):
    text = generate_text(1, 400)
    texts = [text[:400], f"1{text[:400]}2", f"3{text[500:899]}4", f"5{text[500:899]}6"]
    texts += [
        text[1000:1200],
        text[1200:1400],
        text[1000:1400],
        "x" * 400,
        "y" * 401,
        text[1500:1950] * 2,
    ]
    actual = (
        find_repeated_spans(documents(spark, enumerate(texts)).coalesce(1))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.spans for row in actual] == [
        [(0, 400)],
        [(1, 401)],
        [],
        [],
        [],
        [],
        [],
        [],
        [(0, 401)],
        [(0, 900)],
    ]


@pytest.mark.parametrize(
    ("min_bytes", "shard_bytes"), [(8, 300), (50, 1 << 20), (50, 500), (400, 2000)]
)
def test_finds_duplicates_within_and_across_shards(spark, min_bytes, shard_bytes):
    rng = random.Random(2)
    base_text = generate_text(1, 300, "es")
    passage = generate_text(2, 120, "el")
    texts = (
        [replace_random_words(base_text, seed, 3) for seed in range(25)]
        + [base_text] * 5
        + ["la " * 300, "la " * 150 + "end"]
    )
    for seed in range(25):
        start = rng.randrange(200)
        texts.append(
            f"{generate_text(seed, 20)} {passage[start : start + rng.randrange(20, 400)]} {generate_text(-seed, 20)}"
        )
    assert_spans_match_brute_force(
        spark, list(enumerate(texts)), min_bytes, shard_bytes=shard_bytes
    )


def test_merge_finds_duplicates_in_separate_shards(spark):
    texts = [
        f"{side} {generate_text(seed, 30)} {side}"
        for seed in range(20)
        for side in ("left", "right")
    ]
    assert_spans_match_brute_force(spark, list(enumerate(texts)), 40, shard_bytes=1)


def test_handles_null_duplicate_and_very_long_rows(spark):
    long_text = generate_text(1, 60_000)
    duplicate_text = generate_text(2, 100)
    rows = [
        (1, None),
        (2, ""),
        (3, duplicate_text),
        (3, duplicate_text),
        (3, generate_text(3, 100)),
        (None, generate_text(4, 100)),
        (None, None),
    ]
    assert_spans_match_brute_force(
        spark,
        [
            *rows,
            (4, long_text),
            (5, replace_random_words(long_text[100_000:250_000], 1, 10)),
        ],
        400,
    )


def test_removes_multibyte_characters_split_by_span_boundaries(spark):
    # In UTF-8, the characters before the shared substring have the same last byte, and those after it the same first byte.
    rows = [
        (1, "one é-shared part-é two"),
        (2, "six ũ-shared part-è ten"),
        (3, None),
        (4, "untouched"),
    ]
    actual = (
        remove_repeated_spans(documents(spark, rows), min_bytes=10)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in actual] == ["one  two", "six  ten", None, "untouched"]
    assert actual[0].spans == [(5, 20)]


def test_handles_empty_input_and_column_conflicts(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []
    docs_df = add_conflicting_columns(
        documents(spark, [(1, "z" * 500)]), "spans", "data", "found", "regions"
    )
    result_df = remove_repeated_spans(docs_df)
    assert_conflicting_columns_preserved(result_df, "data", "found", "regions")
    assert result_df.select("text", "spans").first() == ("", [(0, 500)])


def test_corpus_is_shuffled_once(spark, sample_tables, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    docs_df = spark.read.parquet(str(sample_tables / "sf0.001" / "documents.parquet"))
    assert (
        get_physical_plan(remove_repeated_spans(docs_df)).count("documents.parquet")
        == 1
    )
