"""Tests for sliding-window line deduplication against hand-written cases and a sequential reference implementation."""

import random

import pytest

from basinscope.llm.line_dedup import drop_repeated_lines
from tests.helpers import rows_of
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    assert_native_plan,
    documents,
    add_conflicting_columns,
)


def deduplicate_lines_reference(texts, window_lines):
    seen, deduped_texts = set(), []
    for text in texts:
        lines, duplicate_indices = text.split("\n"), set()
        non_blank_indices = [index for index, line in enumerate(lines) if line.strip()]
        for window_indices in zip(
            *(non_blank_indices[offset:] for offset in range(window_lines))
        ):
            window = tuple(lines[index].strip() for index in window_indices)
            if window in seen:
                duplicate_indices.update(
                    range(window_indices[0], window_indices[-1] + 1)
                )
            seen.add(window)
        deduped_texts.append(
            "\n".join(
                line
                for index, line in enumerate(lines)
                if index not in duplicate_indices
            )
        )
    return deduped_texts


def test_removes_later_occurrences_and_merges_overlapping_windows(spark):
    rows = [
        (2, "x\na\nb\nc\nd\ny"),
        (1, "a\nb\nc\nd"),
        (3, "a\nb\nz\nc\nd"),
        (4, " b\r\n\nc\nd"),
        (5, "ab\n\nc\nd"),
    ]
    result = drop_repeated_lines(documents(spark, rows))
    assert_native_plan(result)
    assert rows_of(result) == [
        (1, "a\nb\nc\nd", 4, 0),
        (2, "x\ny", 6, 4),
        (3, "a\nb\nz\nc\nd", 5, 0),
        (4, "", 4, 4),
        (5, "ab\n\nc\nd", 4, 0),
    ]


@pytest.mark.parametrize("window_lines", [1, 3, 4])
def test_random_and_long_texts_match_reference(spark, window_lines):
    rng = random.Random(3)
    texts = [
        "\n".join(rng.choices([*"abcde", "", " a"], k=rng.randrange(12)))
        for _ in range(200)
    ]
    texts.append("\n".join(str(rng.randrange(90)) for _ in range(100_000)))
    result = drop_repeated_lines(
        documents(spark, enumerate(texts)).repartition(5), window_lines
    )
    assert rows_of(result, "doc_id", "text") == list(
        enumerate(deduplicate_lines_reference(texts, window_lines))
    )


def test_handles_null_and_duplicate_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "a\nb\nc"),
        (3, "a\nb\nc"),
        (3, "a\nb\nc"),
        (4, "d\ne\nf\n1"),
        (4, "d\ne\nf\n2"),
    ]
    result = drop_repeated_lines(documents(spark, rows))
    assert rows_of(result)[:4] == [
        (None, "", 3, 3),
        (1, None, 0, 0),
        (2, "", 1, 0),
        (3, "a\nb\nc", 3, 0),
    ]
    assert rows_of(result.filter("doc_id = 4"), "n_removed_lines") == [(0,), (3,)]


def test_handles_empty_input_and_conflicting_columns(spark):
    assert drop_repeated_lines(documents(spark, [])).collect() == []
    result = drop_repeated_lines(
        add_conflicting_columns(
            documents(spark, [(1, "a")]), "n_lines", "lines", "own", "hash"
        )
    )
    assert_conflicting_columns_preserved(result, "lines", "own", "hash")
    assert result.first()["n_lines"] == 1
