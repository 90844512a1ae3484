"""Tests for language identification on held-out texts in synthetic languages, including two similar pairs."""

import numpy as np
import pytest

from basinscope.llm.language_id import fit_language_model, identify_language
from tests.helpers import get_physical_plan, rows_of
from tests.llm.corpus import (
    SYLLABLES,
    assert_conflicting_columns_preserved,
    documents,
    make_dataframe,
    generate_text,
    add_conflicting_columns,
)


def labelled(spark, seeds, extra_rows=()):
    rows = [
        (generate_text(seed, 40, lang), lang) for lang in SYLLABLES for seed in seeds
    ]
    return make_dataframe(spark, [*rows, *extra_rows], "text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        labelled(spark, range(80), [(None, "xx"), ("123", "yy"), ("no label", None)])
    )


def test_model_groups_languages_by_family_with_one_classifier_per_pair(model):
    assert dict(
        zip(
            model.families.entrants,
            (classifier.entrants for classifier in model.within),
        )
    ) == {
        "other": ("el",),
        "germanic": ("en", "nl"),
        "romance": ("es", "pt"),
    }
    assert [
        len(classifier.weights) for classifier in (model.families, *model.within)
    ] == [3, 0, 1, 1]


def test_distinguishes_similar_languages_on_held_out_texts(spark, model):
    result = identify_language(labelled(spark, range(1000, 1100)), model)
    assert "Exchange" not in get_physical_plan(result)
    assert result.filter("lang_pred = lang AND score BETWEEN 0.5 AND 1").count() >= 495


def test_long_text_is_not_truncated(spark, model):
    text = f"{generate_text(1, 200_000, 'en')} {generate_text(1, 700_000, 'pt')}"
    assert (
        identify_language(documents(spark, [(1, text)]), model)
        .select("lang_pred")
        .first()[0]
        == "pt"
    )


def test_handles_non_alphabetic_text_and_unknown_scripts(spark, model):
    rows = [(1, None), (2, ""), (3, "12 + 3 = ½ 😀"), (None, None), (None, None)]
    result = identify_language(
        documents(spark, [*rows, (4, "これは未知の言語で書かれた文です")]), model
    )
    *non_alphabetic_rows, (_, _, unknown_script_score) = rows_of(
        result, "doc_id", "lang_pred", "score"
    )
    assert [row[1:] for row in non_alphabetic_rows] == [
        ("und", 0.0)
    ] * 5 and unknown_script_score < 0.6


def test_capped_training_sample_is_independent_of_duplicates_and_partitioning(spark):
    train_df = labelled(spark, range(60))
    duplicated_df = train_df.unionByName(
        make_dataframe(
            spark, [(generate_text(1, 40), "en")] * 500, "text string, lang string"
        )
    ).repartition(7)
    base_model, model_with_duplicates = (
        fit_language_model(df, texts_per_side=20) for df in (train_df, duplicated_df)
    )
    np.testing.assert_array_equal(
        base_model.families.weights, model_with_duplicates.families.weights
    )


def test_smallest_training_sample_covers_every_language(spark):
    model = fit_language_model(labelled(spark, range(60)), texts_per_side=1)
    assert all(
        np.abs(classifier.weights).max(axis=1).all()
        for classifier in (model.families, *model.within)
    )
    assert identify_language(labelled(spark, range(5)), model).select(
        "lang_pred"
    ).distinct().count() == len(SYLLABLES)


def test_handles_single_language_and_empty_training_sets(spark):
    train_df = labelled(spark, range(3))
    for predicate, expected in (("lang = 'en'", ("en", 1.0)), ("false", ("und", 0.0))):
        result = identify_language(
            train_df, fit_language_model(train_df.filter(predicate))
        )
        assert set(rows_of(result, "lang_pred", "score")) == {expected}


def test_handles_empty_input_and_conflicting_columns(spark, model):
    assert identify_language(documents(spark, []), model).collect() == []
    result = identify_language(
        add_conflicting_columns(
            documents(spark, [(1, generate_text(1, 50))]), "lang_pred", "guess"
        ),
        model,
    )
    assert_conflicting_columns_preserved(result, "guess")
    assert result.first()["lang_pred"] == "en"
