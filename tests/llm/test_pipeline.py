"""Per-stage and end-to-end tests for the corpus pipeline on synthetic documents."""

import numpy as np
import pytest

import corpus_pipeline
from basinscope.llm import stages
from basinscope.sources.scratch import materialize
from tests.helpers import rows_of
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    replace_random_words,
    make_dataframe,
    generate_text,
    add_conflicting_columns,
)

CLEAN_DOCUMENTS = {
    doc_id: generate_text(doc_id, 120, ("en", "nl", "es", "pt")[doc_id % 4])
    for doc_id in range(100)
}
FOOTER = "\n".join(generate_text(f"footer {line}", 5) for line in range(3))
PASSAGE = generate_text("passage", 51)
DIRTY_DOCUMENTS = {
    100: None,
    101: "12 345 ###",
    102: f"{generate_text(102, 60)}\n{FOOTER}",
    103: f"{generate_text(103, 60)}\n{FOOTER}",
    104: FOOTER,
    105: CLEAN_DOCUMENTS[0],
    106: replace_random_words(CLEAN_DOCUMENTS[4], 1, 1),
    107: f"{generate_text(107, 80)}.{PASSAGE}",
    108: f"{PASSAGE};{generate_text(108, 80)}",
}


def make_corpus(spark, texts):
    def get_language(doc_id):
        return (
            ("en", "nl", "es", "pt")[doc_id % 4] if doc_id in CLEAN_DOCUMENTS else None
        )

    rows = [
        (doc_id, text, get_language(doc_id), f"site{doc_id % 3}", len(text or ""))
        for doc_id, text in texts.items()
    ]
    return make_dataframe(
        spark,
        rows,
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
    )


def test_each_stage_changes_only_expected_documents(spark, library_ids):
    expected_changes = {
        "language_id": {100: None, 101: None},
        "line_dedup": {103: generate_text(103, 60), 104: None},
        "near_duplicates": {105: None, 106: None},
        "suffix_array_dedup": {
            107: f"{generate_text(107, 80)}.",
            108: f";{generate_text(108, 80)}",
        },
    }
    texts, extra_columns = CLEAN_DOCUMENTS | DIRTY_DOCUMENTS, (
        "score",
        "spans",
        "n_lines",
    )
    docs_df = input_df = add_conflicting_columns(
        make_corpus(spark, texts), *extra_columns
    )
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs_df = materialize(stage(spark, docs_df, "unused"), name)
        texts = {
            doc_id: text
            for doc_id, text in (texts | expected_changes[name]).items()
            if text is not None
        }
        assert rows_of(docs_df, "doc_id", "text", "n_chars") == [
            (*doc, len(doc[1])) for doc in texts.items()
        ]
        assert (
            docs_df.dtypes == input_df.dtypes
            and docs_df.filter("lang IS NULL").isEmpty()
        )
        assert_conflicting_columns_preserved(docs_df, *extra_columns)

    packed = dict.fromkeys(texts, b"")
    for doc_id, _, ids in rows_of(
        pack_stage(spark, docs_df, "unused"), "doc_id", "start", "ids"
    ):
        packed[doc_id] += ids
    assert packed == {
        doc_id: np.array([*library_ids(text), 1], "<u4").tobytes()
        for doc_id, text in texts.items()
    }


def test_unlabelled_corpus_drops_only_texts_without_letters(spark):
    filtered_df = stages.keep_known_languages(
        spark, make_corpus(spark, DIRTY_DOCUMENTS), "unused"
    )
    assert rows_of(filtered_df, "doc_id", "lang") == [
        (doc_id, "und") for doc_id in range(102, 109)
    ]


@pytest.mark.parametrize(
    "texts", [{}, CLEAN_DOCUMENTS], ids=["empty", "every row twice"]
)
def test_pipeline_end_to_end(spark, tmp_path, texts):
    make_corpus(spark, texts).union(make_corpus(spark, texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert {
        doc_id
        for (doc_id,) in rows_of(corpus_pipeline.run(spark, str(tmp_path)), "doc_id")
    } == set(texts)
