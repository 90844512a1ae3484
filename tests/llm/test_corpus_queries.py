"""Tests for the corpus queries on the sample tables, against reference SQL, public tokenizers or brute force."""

import zlib
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from basinscope.llm import queries, queries_sql
from basinscope.llm.__main__ import main
from basinscope.llm.tables import COLUMNS
from tests.helpers import assert_rows, rows_of
from tests.llm import brute_force
from tests.llm.corpus import make_dataframe, generate_text


@pytest.fixture(autouse=True)
def no_table_counts_as_small(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(scope="module")
def folder(sample_tables):
    return str(sample_tables / "sf0.01")


@pytest.fixture(scope="module")
def select(folder):
    connection = duckdb.connect()
    for name in COLUMNS:
        connection.register(name, pq.read_table(f"{folder}/{name}.parquet"))
    return lambda sql: connection.sql(sql).fetchall()


@pytest.fixture(scope="module")
def texts(select):
    return dict(select("SELECT doc_id, text FROM documents"))


def test_url_verdicts(spark, folder, select):
    verdicts_df = queries.url_verdicts(spark, folder)
    rule_matches_df = verdicts_df.selectExpr(
        "page_id", "host", "path", "rule", "nvl2(rule, verdict, NULL)"
    )
    assert_rows(rule_matches_df, select(queries_sql.URL_RULE_MATCHES))
    assert not verdicts_df.filter("purity IS NOT NULL").isEmpty()


def test_language_predictions(spark, folder, select):
    languages = dict(select("SELECT doc_id, lang FROM documents"))
    result = queries.language_predictions(spark, folder)
    assert_rows(
        result["doc_id", "held_out"],
        [(doc_id, zlib.crc32(b"%d" % doc_id) % 3 == 1) for doc_id in languages],
    )
    assert (
        np.mean(
            [
                row.lang_pred == languages[row.doc_id]
                for row in result.filter("held_out").collect()
            ]
        )
        > 0.98
    )


def test_quality_verdicts(spark, folder, select):
    verdicts_df = queries.quality_verdicts(spark, folder)
    assert_rows(
        verdicts_df.drop("kept", "quality"), select(queries_sql.BASE_QUALITY_MEASURES)
    )
    predictions = dict(rows_of(verdicts_df.filter("NOT base_failed"), "doc_id", "kept"))
    labels = select("SELECT doc_id, quality FROM labels")
    assert (
        np.mean(
            [
                predictions[doc_id] == label
                for doc_id, label in labels
                if doc_id in predictions
            ]
        )
        > 0.98
    )


def test_token_digests(spark, folder, texts, library_ids):
    def compute_digests(text):
        ids = library_ids(text)
        return (
            len(ids),
            sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    assert_rows(
        queries.token_digests(spark, folder),
        [(doc_id, *compute_digests(text)) for doc_id, text in texts.items()],
    )


def test_nearest_embeddings(spark, folder, select):
    vectors = dict(select("SELECT vec_id, embedding FROM embeddings"))
    query_ids = [vec_id for vec_id in vectors if vec_id % 20 == 0]
    expected = {
        (query_id, vec_id)
        for query_id in query_ids
        for vec_id, _ in brute_force.find_nearest_neighbours(vectors, query_id, 20)
    }
    actual = rows_of(queries.nearest_embeddings(spark, folder), "query_id", "vec_id")
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.95 * len(expected)


def test_deduplicated_lines(spark, folder, select):
    assert_rows(
        queries.deduplicated_lines(spark, folder),
        select(queries_sql.DEDUPLICATED_LINES),
    )


def test_repeated_substrings(spark, folder, texts):
    expected = []
    for (doc_id, text), spans in zip(
        texts.items(), brute_force.repeated_spans(list(texts.values()), 400)
    ):
        n_bytes = len(text.encode())
        deduped_bytes = b"".join(brute_force.get_bytes_outside_spans(text, spans))
        deduped_text = "".join(
            part.decode(errors="ignore")
            for part in brute_force.get_bytes_outside_spans(text, spans)
        )
        expected.append(
            (
                doc_id,
                n_bytes,
                n_bytes - len(deduped_bytes),
                len(spans),
                sha256(deduped_bytes).hexdigest(),
                deduped_text,
            )
        )
    assert_rows(queries.repeated_substrings(spark, folder), expected)


def test_repeated_substrings_returns_deduplicated_text(spark, tmp_path):
    # The texts are synthetic. "é" and "è" share their first UTF-8 byte, so the repeated span ends mid-character.
    passage = generate_text(1, 200)[:400]
    short_passage = generate_text(2, 200)[:399]
    texts = [
        f"one{passage}é two",
        f"six{passage}è ten",
        passage,
        f"1{short_passage}2",
        f"3{short_passage}4",
        "",
        None,
    ]
    rows = [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    docs_df = make_dataframe(
        spark,
        rows,
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    result = queries.repeated_substrings(spark, str(tmp_path))
    assert result.columns == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
        "text",
    ]
    expected = [
        (0, 409, 401, 1, b"one\xa9 two", "one two"),
        (1, 409, 401, 1, b"six\xa8 ten", "six ten"),
        (2, 400, 400, 1, b"", ""),
        (3, 401, 0, 0, texts[3].encode(), texts[3]),
        (4, 401, 0, 0, texts[4].encode(), texts[4]),
        (5, 0, 0, 0, b"", ""),
        (6, 0, 0, 0, b"", None),
    ]
    assert_rows(
        result,
        [
            (*counts, sha256(deduped_bytes).hexdigest(), text)
            for *counts, deduped_bytes, text in expected
        ],
    )


def test_near_duplicate_classes(spark, folder, texts):
    assert_rows(
        queries.near_duplicate_classes(spark, folder),
        brute_force.cluster_by_similarity(list(texts.items())),
    )


def test_packed_pieces(spark, folder, texts, library_ids):
    ids = {
        doc_id: np.array([*library_ids(text), 1], "<u4")
        for doc_id, text in texts.items()
    }
    packed_counts, position = dict.fromkeys(ids, 0), 0
    for piece in (
        queries.packed_pieces(spark, folder).orderBy("sequence_id", "offset").collect()
    ):
        assert (piece.sequence_id, piece.offset) == divmod(
            position, 2048
        ) and piece.offset + piece.length <= 2048
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(ids[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id], position = (
            piece.start + piece.length,
            position + piece.length,
        )
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids.items()
    }


def test_cli_formats_tables_and_json_lines(spark, folder, select, tmp_path):
    def run_job(job, input_path):
        main([job, "--input", input_path, "--output", str(tmp_path / job)], spark)
        return spark.read.parquet(str(tmp_path / job))

    formatted_df = run_job("formatted_conversations", folder).filter(
        "formatted IS NOT NULL"
    )
    assert_rows(
        formatted_df.select("conv_id"),
        select("SELECT DISTINCT conv_id FROM conversations"),
    )
    # The chat is synthetic.
    (tmp_path / "chats.jsonl").write_text('{"prompt": "Hi", "completion": "Hello"}\n')
    assert rows_of(
        run_job("formatted_records", str(tmp_path / "chats.jsonl")), "layout"
    ) == [("prompt",)]
