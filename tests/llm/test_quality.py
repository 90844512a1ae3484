"""Tests for text metrics against hand-computed values and for the label model on votes of known accuracy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from basinscope.llm.label_model import fit_label_model
from basinscope.llm.quality import RULES, Rule, assess_quality
from basinscope.llm.text_measures import with_measures
from tests.helpers import rows_of
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    assert_native_plan,
    documents,
    make_dataframe,
    generate_text,
    add_conflicting_columns,
)

EIGHT_WORD_TEXT = "a b c d e f g h"


def test_text_metrics_match_hand_computed_values(spark):
    texts = [None, "", " \n\t", "Öl 😀#\x0b<5>!!\xa0?", "x\n\nx\n \n \nx \nx"]
    texts += ["z " * 8, "z " * 9, f"{EIGHT_WORD_TEXT} - {EIGHT_WORD_TEXT}\ni"]
    metrics_df = with_measures(documents(spark, enumerate(texts)), F.col("text"))
    assert_native_plan(metrics_df)
    assert [row[1:] for row in rows_of(metrics_df.drop("text"))] == [
        *[(0,) * 12] * 3,
        (3, 11, 3, 0, 0, 1, 3, 2, 1, 1, 1, 1),
        (4, 4, 0, 2, 0, 4, 1, 4, 0, 0, 4, 4),
        (8, 8, 0, 0, 0, 1, 1, 8, 0, 0, 8, 8),
        (9, 9, 0, 0, 9, 1, 1, 9, 0, 0, 9, 9),
        (18, 18, 0, 0, 16, 2, 10, 17, 0, 0, 17, 17),
    ]


def test_label_model_learns_accuracies_without_labels(spark):
    rng = np.random.default_rng(1)
    accuracy_on_good = [0.98, 0.95, 0.9, 0.7, 0.6]
    accuracy_on_bad = [0.9, 0.6, 0.8, 0.7, 0.45]
    is_good = rng.random((30_000, 1)) < 0.7
    is_correct = rng.random((30_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((30_000, 5)) < 0.8)
    votes_df = make_dataframe(
        spark,
        zip(votes.tolist(), is_good[:, 0].tolist()),
        "votes array<tinyint>, good boolean",
    )

    model = fit_label_model(votes_df, 5)
    np.testing.assert_allclose(
        [model.good_share, *model.on_good, *model.on_bad],
        [0.7, *accuracy_on_good, *accuracy_on_bad],
        atol=0.09,
    )
    correct_prediction_count = votes_df.filter(
        (model.probability(F.col("votes")) >= 0.5) == F.col("good")
    ).count()
    assert (
        correct_prediction_count
        > 1.4 * ((votes >= 0).all(axis=1) == is_good[:, 0]).sum()
    )


def test_rejects_only_low_quality_texts_despite_noisy_rule(spark):
    # The low-quality texts are synthetic.
    corruptions = [
        lambda text: text.replace(" ", "$$$ "),
        lambda text: text.upper().replace(" ", "!! "),
    ]
    texts = [generate_text(seed, 100 + seed % 2) for seed in range(200)]
    texts += [
        corrupt(generate_text(seed, 100))
        for seed in range(20)
        for corrupt in corruptions
    ]
    noisy_rule = Rule("even", good="n_words % 2 = 0", bad="n_words % 2 = 1")
    result_df = assess_quality(documents(spark, enumerate(texts)), [*RULES, noisy_rule])
    assert_native_plan(result_df)
    assert rows_of(result_df, "doc_id", "kept") == [
        (doc_id, doc_id < 200) for doc_id in range(240)
    ]


def test_keeps_all_documents_in_clean_corpus(spark):
    repeated_line_text = "\n".join(
        [generate_text(1, 9), generate_text(2, 50), generate_text(1, 9)]
    )
    result_df = assess_quality(
        documents(
            spark,
            enumerate(
                [repeated_line_text, *(generate_text(n, n) for n in range(20, 300))]
            ),
        )
    )
    assert result_df.filter("NOT kept").isEmpty()


def test_base_thresholds_are_exact_and_override_votes(spark):
    repeated = generate_text(1, 15)
    long_text = generate_text(2, 150_000)
    rows = [
        (1, generate_text(3, 19)),
        (2, generate_text(3, 20)),
        (2, generate_text(3, 20)),
        (None, None),
        (5, f"{long_text} {long_text}"),
    ]
    rows += [
        (3, f"{repeated} {generate_text(4, 70)} {repeated}"),
        (4, f"{repeated} {generate_text(4, 69)} {repeated}"),
    ]
    result_df = assess_quality(documents(spark, rows), min_probability=0)
    assert rows_of(result_df, "doc_id", "n_repeat_words", "base_failed", "kept") == [
        (None, 0, True, False),
        (1, 0, True, False),
        (2, 0, False, True),
        (2, 0, False, True),
        (3, 30, False, True),
        (4, 30, True, False),
        (5, 300_000, True, False),
    ]


def test_handles_empty_input_and_column_conflicts_and_rejects_too_many_rules(spark):
    assert assess_quality(documents(spark, [])).collect() == []
    result_df = assess_quality(
        add_conflicting_columns(
            documents(spark, [(1, "a b")]), "n_words", "words", "kept"
        )
    )
    assert_conflicting_columns_preserved(result_df, "words")
    assert result_df.select("text", "n_words", "kept").first() == ("a b", 2, False)
    with pytest.raises(ValueError, match="rules"):
        assess_quality(documents(spark, []), RULES * 2)
