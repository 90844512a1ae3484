"""Two-stage language identification: predict a text's language family, then the language within that family.

Both stages use one-vs-one linear support vector machines (SVMs) over the hashed byte n-grams of the
whole text. Each within-family SVM is trained on only its two languages, so its weights focus on the
features that distinguish closely related languages.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basinscope.llm.blocks import BLOCK_BYTES, to_binary_array, flatten_bytes, map_texts
from basinscope.llm.frames import unwrap, wrap

UNDETERMINED = "und"
# The ISO 639-1 codes of related languages, by family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-iranian": ("bn", "fa", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
}
MAX_LANGUAGES = 200

FEATURE_BITS = 12
FEATURES = 1 << FEATURE_BITS
GRAM_BYTES = (2, 3, 4)
# The SVM cost parameter C (margin errors versus weight size), and the number of passes over the sample.
SVM_COST = 10.0
SVM_EPOCHS = 12
# A margin of 1 maps to a confidence of 98%.
LOG_ODDS_PER_MARGIN = 4.0


class OneVsOneClassifier(NamedTuple):
    """A classifier over the classes in `entrants`. `weights` has a row per pair; positive margins favour the first."""

    entrants: tuple[str, ...]
    weights: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each text, return the index of the class with the largest minimum pairwise margin, and its confidence."""
        margins = np.asarray(features, np.float64) @ self.weights.T
        min_margins = np.full((len(self.entrants), len(features)), np.inf)
        for (i, j), margin in zip(
            combinations(range(len(self.entrants)), 2), margins.T
        ):
            min_margins[i], min_margins[j] = np.minimum(
                min_margins[i], margin
            ), np.minimum(min_margins[j], -margin)
        return (
            min_margins.argmax(axis=0),
            (1 + np.tanh(LOG_ODDS_PER_MARGIN * min_margins.max(axis=0) / 2)) / 2,
        )


class LanguageModel(NamedTuple):
    """A family classifier, plus one language classifier per family."""

    families: OneVsOneClassifier
    within: tuple[OneVsOneClassifier, ...]

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return `lang_pred` and `score` for a block of texts."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.within:
            features = _extract_features(texts)
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            family_preds, family_scores = self.families.decide(features)
            for family, classifier in enumerate(self.within):
                mask = has_letter & (family_preds == family)
                language_preds, confidence = classifier.decide(features[mask])
                languages[mask] = np.array(classifier.entrants, object)[language_preds]
                scores[mask] = family_scores[mask] * confidence
        # Round because the lowest bits of a matrix product depend on the other rows in the block.
        return pa.StructArray.from_arrays(
            [pa.array(languages), pa.array(scores.round(9))], ["lang_pred", "score"]
        )


def fit_language_model(
    labelled_df: DataFrame,
    texts_per_side: int = 1000,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageModel:
    """Fit a model on the rows that have a `lang` label and at least one letter in `text`.

    The training sample is bounded: each side of each binary SVM uses at most `texts_per_side` distinct whole texts,
    sampled by hash. Each SVM is trained in its own task, and only the weights are collected to the driver.
    Languages missing from `families` are grouped into one family. With no valid rows, the model is empty.
    """
    valid_df = labelled_df.select("lang", "text").filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    counts = dict(
        valid_df.groupBy("lang")
        .agg(F.approx_count_distinct("text"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    family_by_language = {
        language: family
        for family, languages in families.items()
        for language in languages
    }
    members: dict[str, list[str]] = {}
    for language in sorted(counts):
        members.setdefault(family_by_language.get(language, "other"), []).append(
            language
        )
    class_sets = [
        members,
        *(
            {language: [language] for language in languages}
            for languages in members.values()
        ),
    ]
    class_pairs = [
        pair for classes in class_sets for pair in combinations(classes.values(), 2)
    ]
    weights = iter(
        _train_pairwise_classifiers(
            _sample_training_data(valid_df, counts, texts_per_side),
            class_pairs,
            texts_per_side,
        )
        if class_pairs
        else []
    )

    def build_classifier(classes: Mapping[str, list[str]]) -> OneVsOneClassifier:
        return OneVsOneClassifier(
            tuple(classes),
            np.reshape(
                [next(weights) for _ in combinations(classes, 2)], (-1, FEATURES)
            ),
        )

    family_classifier, *language_classifiers = map(build_classifier, class_sets)
    return LanguageModel(family_classifier, tuple(language_classifiers))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and a confidence `score` from 0 to 1, based only on the full `text`. Does not shuffle.

    Texts that are null or have no letters get "und" with score 0, as do all texts if the model is empty.
    Ties go to the alphabetically first class. Each row, including duplicates, is classified independently, with
    memory use independent of its length. Other columns pass through; existing `lang_pred` and `score` are replaced.
    """
    prediction = map_texts(
        "text",
        model.predict,
        "struct<lang_pred: string, score: double>",
        row_bytes=FEATURES,
    )
    return unwrap(
        wrap(docs, guess=prediction),
        lang_pred=F.col("guess.lang_pred"),
        score=F.col("guess.score"),
    )


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return the square roots of each text's relative n-gram frequencies, giving unit L2 norm at any text length."""
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(
            " ", pc.utf8_lower(texts).cast(pa.string()), "   ", ""
        )
    )
    # Map ASCII digits and punctuation to spaces.
    byte_map = np.array(
        [byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)],
        np.uint8,
    )
    counts = np.zeros(len(texts) * FEATURES, np.float32)
    for start in range(0, len(data) - 3, BLOCK_BYTES):
        chunk = byte_map[data[start : start + BLOCK_BYTES + 3]]
        ngrams = np.ndarray(len(chunk) - 3, "<u4", chunk, strides=1)
        row_offsets = np.repeat(
            np.arange(len(texts)) * FEATURES,
            np.diff(np.clip(offsets - start, 0, len(ngrams))),
        )
        has_letter = ngrams & 0xFFFF != 0x2020
        ngrams = ngrams[has_letter]
        row_offsets = row_offsets[has_letter]
        for length in GRAM_BYTES:
            hashes = (ngrams & np.uint32(256**length - 1)) * np.uint32(
                0x9E3779B1
            ) >> 32 - FEATURE_BITS
            counts += np.bincount(row_offsets + hashes, minlength=len(counts))
    counts = counts.reshape(-1, FEATURES)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _sample_training_data(
    valid_df: DataFrame, counts: Mapping[str, int], texts_per_side: int
) -> DataFrame:
    """Return `features` for up to `texts_per_side` distinct texts per `lang`, with the row number in `place`."""

    def serialize_features(texts: pa.Array) -> pa.Array:
        return to_binary_array(
            _extract_features(texts).astype("<f2").ravel(),
            np.arange(len(texts) + 1) * FEATURES,
        )

    text_count = F.map_from_arrays(F.lit(list(counts)), F.lit(list(counts.values())))[
        F.col("lang")
    ]
    hashed_df = valid_df.withColumn("lot", F.pmod(F.xxhash64("text"), 2**53) / 2**53)
    # Oversample slightly, since the counts are approximate and the hashes are not evenly spaced.
    sampled_df = hashed_df.filter(F.col("lot") * text_count < 1.2 * texts_per_side + 20)
    ranked_df = sampled_df.distinct().withColumn(
        "place", F.row_number().over(Window.partitionBy("lang").orderBy("lot"))
    )
    features = map_texts("text", serialize_features, "binary", row_bytes=FEATURES)
    return ranked_df.filter(F.col("place") <= texts_per_side).select(
        "lang", "place", features.alias("features")
    )


def _train_pairwise_classifiers(
    sample_df: DataFrame,
    class_pairs: list[tuple[list[str], list[str]]],
    texts_per_side: int,
) -> list[list[float]]:
    """Train one SVM per class pair and return the weights. A class's quota is split evenly among its languages."""
    assignments = [
        (language, pair_id, label, max(texts_per_side // len(languages), 1))
        for pair_id, pair in enumerate(class_pairs)
        for languages, label in zip(pair, (1, -1))
        for language in languages
    ]
    # Small enough to broadcast: fewer than 2 * MAX_LANGUAGES**2 rows.
    assignments_df = sample_df.sparkSession.createDataFrame(
        pa.table(list(zip(*assignments)), ["lang", "duel", "sign", "quota"])
    )

    def train_pair(table: pa.Table) -> pa.Table:
        table = table.sort_by([("place", "ascending"), ("lang", "ascending")])
        features = (
            flatten_bytes(table["features"].combine_chunks())[0]
            .view("<f2")
            .reshape(-1, FEATURES)
        )
        weights = _fit_linear_svm(features.astype(np.float32), table["sign"].to_numpy())
        return pa.table({"duel": table["duel"][:1], "weights": [weights]})

    training_df = sample_df.join(F.broadcast(assignments_df), "lang").filter(
        "place <= quota"
    )
    weights_df = training_df.groupBy("duel").applyInArrow(
        train_pair, "duel bigint, weights array<float>"
    )
    return [weights for _, weights in sorted(weights_df.collect())]


def _fit_linear_svm(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Minimise the squared hinge loss by dual coordinate descent (Hsieh et al., 2008).

    There is no intercept, so a text that resembles neither class gets a margin near zero.
    """
    weights = np.zeros(FEATURES, np.float32)
    duals = np.zeros(len(labels))
    ridge = 1 / (2 * SVM_COST)
    rng = np.random.default_rng(0)
    for _ in range(SVM_EPOCHS):
        for row in rng.permutation(len(labels)):
            gradient = labels[row] * (features[row] @ weights) - 1 + ridge * duals[row]
            if step := max(-gradient / (1 + ridge), -duals[row]):
                duals[row] += step
                weights += np.float32(step * labels[row]) * features[row]
    return weights
