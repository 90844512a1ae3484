"""Tests for byte-level BPE: parity with the tiktoken and tokenizers libraries, and round trips."""

import base64
import json
from itertools import pairwise

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from basinscope.llm.blocks import flatten_bytes
from basinscope.llm.bpe import (
    decode_ids,
    decode_lists,
    encode_documents,
    encode_texts,
    round_trip,
)
from basinscope.llm.pieces import SPLIT_PATTERN, find_piece_boundaries
from basinscope.llm.vocabulary import (
    read_rank_file,
    read_tokenizer_json,
    tokenizer_file,
)
from tests.helpers import get_physical_plan, rows_of
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    add_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    "'",
    "s",
    "re",
    "l",
    "d",
    "S",
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    "　",
    "1",
    "½",
    "é",
    "é",
]
FRAGMENTS = st.sampled_from(
    [*EDGE_CASE_FRAGMENTS, "日本", "😀", ".", "\x00", "<|endoftext|>", "the"]
)
TEXTS = st.lists(
    st.lists(
        FRAGMENTS | st.characters(exclude_categories=["Cs", "Cn"]), max_size=12
    ).map("".join)
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)
# Cover every length bucket and longer pieces, using single-byte runs (where all pairs tie) and text without spaces.
LONG_PIECES = [
    unit * count
    for unit in ("a", " ", "=", "ab", "語")
    for count in (3, 17, 100, 1024, 1025, 9000)
]


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def encoders(request):
    path = tokenizer_file(request.param)
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    reference = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return read_rank_file(path), reference.encode_ordinary


@settings(HYPOTHESIS_SETTINGS, max_examples=1500)
@given(TEXTS)
def test_pre_tokenization_matches_split_pattern(texts):
    data, offsets = flatten_bytes(pa.array(texts, pa.string()))
    pieces = [
        data[start:end].tobytes().decode()
        for start, end in pairwise(find_piece_boundaries(data, offsets))
    ]
    assert pieces == [
        piece for text in texts for piece in regex.findall(SPLIT_PATTERN, text)
    ]


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_rank_file_encoding_matches_tiktoken_and_round_trips(encoders, texts):
    vocabulary, reference_encode = encoders
    ids = encode_texts(pa.array(texts, pa.string()), vocabulary)
    assert ids.to_pylist() == list(map(reference_encode, texts))
    assert decode_lists(ids, vocabulary).to_pylist() == [
        text.encode() for text in texts
    ]


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_json_file_encoding_matches_tokenizers(vocabulary, library_ids, texts):
    assert encode_texts(pa.array(texts, pa.string()), vocabulary).to_pylist() == list(
        map(library_ids, texts)
    )


def test_tied_pairs_merge_left_to_right_at_any_piece_length(encoders):
    vocabulary, reference_encode = encoders
    texts = [
        *LONG_PIECES,
        *(
            generate_text(n_words, n_words).replace(" ", "")
            for n_words in (5, 30, 150, 3000)
        ),
    ]
    assert encode_texts(pa.array(texts), vocabulary).to_pylist() == list(
        map(reference_encode, texts)
    )


def test_handles_null_empty_duplicate_and_long_texts(spark, vocabulary, library_ids):
    rows = [
        (1, None),
        (2, ""),
        (3, "same row"),
        (3, "same row"),
        (None, " "),
        (4, generate_text(1, 900_000)),
        (5, "end"),
    ]
    result = round_trip(documents(spark, rows).coalesce(1), vocabulary)
    assert "Exchange" not in get_physical_plan(result)
    actual = result.toArrow()
    assert actual["ids"].to_pylist() == [library_ids(text) for _, text in rows]
    assert actual["decoded"].to_pylist() == [(text or "").encode() for _, text in rows]


def test_invalid_utf8_becomes_replacement_character(spark, vocabulary):
    # The malformed text is synthetic.
    malformed_df = spark.range(1).select(F.lit(b"a\xffb").cast("string").alias("text"))
    assert (
        round_trip(malformed_df, vocabulary).select("decoded").first()[0]
        == "a�b".encode()
    )


def test_decode_skips_null_and_unknown_ids(spark, vocabulary):
    ids_df = spark.sql(
        "VALUES (1, array(64, NULL, -5, 999999, 65)), (2, NULL), (3, array()) AS t(n, ids)"
    )
    assert rows_of(ids_df.select("n", decode_ids("ids", vocabulary))) == [
        (1, b"ab"),
        (2, b""),
        (3, b""),
    ]


def test_handles_empty_input_and_conflicting_columns(spark, vocabulary):
    assert encode_documents(documents(spark, []), vocabulary).collect() == []
    encoded_df = encode_documents(
        add_conflicting_columns(documents(spark, [(1, "a")]), "IDS", "coded"),
        vocabulary,
    )
    assert_conflicting_columns_preserved(encoded_df, "coded")
    assert encoded_df.first()["ids"] == [64]


def test_rejects_unsupported_tokenizer_and_unset_tokenizer_dir(tmp_path, monkeypatch):
    config = {
        "model": {},
        "pre_tokenizer": {"type": "Whitespace"},
        "added_tokens": [],
        "normalizer": None,
    }
    (tmp_path / "words.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer_json(tokenizer_file("words.json", str(tmp_path)))
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        tokenizer_file("words.json")
