"""Tests for sequence packing, comparing the schedule to a reference simulation and pieces to tokenizer output."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basinscope.llm.mixture import UNIT, Mixture
from basinscope.llm.packing import assemble_sequences, pack_documents
from tests.helpers import rows_of
from tests.llm.corpus import make_dataframe, generate_text, add_conflicting_columns

EOS_TOKEN_ID = 1


def make_documents_with_source(spark, rows):
    return make_dataframe(spark, rows, "doc_id bigint, text string, source string")


def make_corpus(spark, **documents):
    sources = [source for source, count in documents.items() for _ in range(count)]
    return make_documents_with_source(
        spark,
        [
            (doc_id, generate_text(doc_id, 20 + doc_id % 60), source)
            for doc_id, source in enumerate(sources)
        ],
    )


def unpack_token_ids(blob):
    return np.frombuffer(blob, "<u4").tolist()


def validate_and_get_source_mixes(pieces, sequence_length):
    """Return token counts by source per sequence, asserting that pieces are contiguous and only the last sequence may be partial."""
    mixes = defaultdict(Counter)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == mixes[piece.sequence_id].total() and piece.length > 0
        mixes[piece.sequence_id][piece.source] += piece.length
    assert list(mixes) == list(range(len(mixes)))
    *full_mixes, last_mix = mixes.values()
    assert (
        all(mix.total() == sequence_length for mix in full_mixes)
        and last_mix.total() <= sequence_length
    )
    return [*full_mixes, last_mix]


def simulate_deficit_round_robin(sizes, weights, round_tokens):
    """Simulate deficit round-robin sequentially and return (queue, token index) pairs in scheduling order."""
    sent = np.zeros_like(sizes)
    deficits = np.zeros_like(sizes)
    schedule = []
    while (active := sent < sizes).any():
        shares = (weights if weights[active].any() else sizes) * active
        for queue, quantum in enumerate(
            np.ceil(shares / shares.sum() * round_tokens * UNIT)
        ):
            deficits[queue] += quantum
            while deficits[queue] >= UNIT and sent[queue] < sizes[queue]:
                schedule.append((queue, sent[queue]))
                deficits[queue] -= UNIT
                sent[queue] += 1
    return schedule


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 60), st.sampled_from([0, 0.05, 1, 2, 7])), max_size=5
    ),
    st.integers(1, 20),
)
def test_schedule_matches_sequential_deficit_round_robin(queues, round_tokens):
    sizes, weights = map(np.array, zip((3, 1.0), *queues))
    queues, tokens = np.array(
        simulate_deficit_round_robin(sizes, weights, round_tokens)
    ).T
    positions, turn_lengths = Mixture.of(sizes, weights, round_tokens).turns(
        queues, tokens
    )
    assert positions.tolist() == list(range(sizes.sum()))
    assert all(
        len(set(queues[start : start + length])) == 1
        for start, length in enumerate(turn_lengths)
    )


def test_packs_each_token_exactly_once_for_edge_case_rows(
    spark, vocabulary, library_ids
):
    rows = [
        (1, None, "a"),
        (2, "", None),
        (3, "twice", "a"),
        (3, "twice", "a"),
        (None, "no id", "b"),
    ]
    rows += [(4, generate_text(4, 40_000), "b"), (5, "<|endoftext|> é", "c")]
    pieces = pack_documents(
        add_conflicting_columns(
            make_documents_with_source(spark, rows), "ids", "queue"
        ),
        vocabulary,
        EOS_TOKEN_ID,
        512,
    ).collect()
    assert set().union(*validate_and_get_source_mixes(pieces, 512)) == {
        "a",
        "b",
        "c",
        "",
    }

    expected = [
        (doc_id, [*library_ids(text), EOS_TOKEN_ID]) for doc_id, text, _ in rows
    ]
    assert Counter(
        (piece.doc_id, piece.doc_tokens, *indexed_token)
        for piece in pieces
        for indexed_token in enumerate(unpack_token_ids(piece.ids), piece.start)
    ) == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in expected
        for indexed_token in enumerate(ids)
    )


def test_sequences_match_corpus_source_proportions(spark, vocabulary):
    *full_mixes, last_mix = validate_and_get_source_mixes(
        pack_documents(
            make_corpus(spark, web=200, books=80, code=20),
            vocabulary,
            EOS_TOKEN_ID,
            256,
        ).collect(),
        256,
    )
    corpus_mix = sum(full_mixes, last_mix)
    assert all(
        abs(mix[source] - 256 * corpus_mix[source] / corpus_mix.total()) < 3
        for mix in full_mixes
        for source in corpus_mix
    )


def test_weights_apply_until_source_is_exhausted(spark, vocabulary):
    docs_df = make_corpus(spark, web=200, books=30, other=10)
    mixes = validate_and_get_source_mixes(
        pack_documents(
            docs_df, vocabulary, EOS_TOKEN_ID, 100, {"web": 1, "books": 3, "absent": 5}
        ).collect(),
        100,
    )
    with_books = [mix for mix in mixes if mix["books"]]
    assert (
        with_books[:-1]
        == mixes[: len(with_books) - 1]
        == [{"web": 25, "books": 75}] * (len(with_books) - 1)
    )
    assert mixes[len(with_books) + 1] == {"web": 100} and set(mixes[-1]) == {"other"}


def test_result_is_independent_of_partitioning(spark, vocabulary, settings):
    docs_df = make_corpus(spark, **{f"site{i}": 6 for i in range(20)})
    expected = rows_of(
        pack_documents(docs_df.coalesce(1), vocabulary, EOS_TOKEN_ID, 128, max_queues=4)
    )
    settings(
        {"spark.sql.shuffle.partitions": "37", "spark.sql.adaptive.enabled": "false"}
    )
    assert (
        rows_of(
            pack_documents(
                docs_df.repartition(5), vocabulary, EOS_TOKEN_ID, 128, max_queues=4
            )
        )
        == expected
    )


def test_longer_rounds_produce_longer_pieces(spark, vocabulary):
    docs_df = make_corpus(spark, a=40, b=40, c=40, d=40)
    short_pieces, long_pieces = (
        pack_documents(
            docs_df, vocabulary, EOS_TOKEN_ID, 64, sequences_per_round=count
        ).collect()
        for count in (1, 16)
    )
    assert (
        len(validate_and_get_source_mixes(short_pieces, 64))
        == len(validate_and_get_source_mixes(long_pieces, 64))
        and len(long_pieces) < len(short_pieces) / 2
    )


@pytest.mark.parametrize(("text", "padding"), [("a b", 5), ("a b c", 0)])
def test_pads_sequence_unless_length_is_power_of_two(
    spark, vocabulary, library_ids, text, padding
):
    pieces_df = pack_documents(
        make_documents_with_source(spark, [(7, text, "a")]), vocabulary, EOS_TOKEN_ID, 8
    )
    sequence = assemble_sequences(pieces_df, 50_256, 8).first()
    ids = [*library_ids(text), EOS_TOKEN_ID]
    assert (unpack_token_ids(sequence.ids), sequence.pieces) == (
        ids + [50_256] * padding,
        [(0, 7, "a", 0, len(ids))],
    )


def test_handles_empty_input_and_rejects_invalid_options(spark, vocabulary):
    assert (
        pack_documents(
            make_documents_with_source(spark, []), vocabulary, EOS_TOKEN_ID
        ).collect()
        == []
    )
    for invalid_options in ({"sequence_length": 0}, {"weights": {"a": -1}}):
        with pytest.raises(ValueError):
            pack_documents(
                make_documents_with_source(spark, []),
                vocabulary,
                EOS_TOKEN_ID,
                **invalid_options,
            )
