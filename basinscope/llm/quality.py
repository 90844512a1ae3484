"""Judging the quality of texts by weak supervision, with built-in functions only.

Each rule votes good, votes bad or abstains. `label_model` learns from their agreement over the whole
corpus how accurate each one is, and turns a text's votes into a probability. So one broken rule can be
outvoted, and a rule that fires on good texts loses its say.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basinscope.llm.frames import unwrap, wrap
from basinscope.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from basinscope.llm.text_measures import MEASURES, with_measures
from basinscope.sources.scratch import materialize


class Rule(NamedTuple):
    """SQL conditions on the measures of `text_measures`. A rule abstains where neither holds."""

    name: str
    good: str
    bad: str

    def vote(self) -> Column:
        """The rule's vote."""
        return (
            F.when(F.expr(self.bad), BAD)
            .when(F.expr(self.good), GOOD)
            .otherwise(ABSTAIN)
            .cast("tinyint")
        )


RULES = (
    Rule("length", "n_words >= 50", "n_words < 10"),
    Rule(
        "word_length",
        "word_chars BETWEEN 3 * n_words AND 7 * n_words",
        "word_chars > 10 * n_words",
    ),
    Rule("symbols", "n_symbols < 0.02 * n_words", "n_symbols > 0.2 * n_words"),
    Rule("letters", "n_letters > 0.92 * word_chars", "n_letters < 0.8 * word_chars"),
    Rule(
        "lettered_words",
        "n_lettered_words > 0.9 * n_words",
        "n_lettered_words < 0.8 * n_words",
    ),
    Rule(
        "function_words",
        "n_short_words > 0.2 * n_words",
        "n_short_words < 0.08 * n_words",
    ),
    Rule("capitals", "n_capitals < 0.15 * n_letters", "n_capitals > 0.4 * n_letters"),
    Rule("shouting", "n_shouts < 0.005 * n_words", "n_shouts > 0.1 * n_words"),
    # One repeated line is a large share of a short text, but little evidence.
    Rule(
        "repeated_lines",
        "n_lines >= 5 AND n_dup_lines < 0.1 * n_lines",
        "n_dup_lines > greatest(0.3 * n_lines, 2)",
    ),
    Rule(
        "repeated_words",
        "n_repeat_words < 0.05 * n_words",
        "n_repeat_words > greatest(0.2 * n_words, 40)",
    ),
    # A text's vocabulary grows as a power of its length.
    Rule(
        "vocabulary",
        "n_distinct_words > pow(n_words, 0.85)",
        "n_distinct_words < pow(n_words, 0.65)",
    ),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    keep_text: bool = True,
) -> DataFrame:
    """Add the measures of each whole `text`, the rules' `votes`, its `quality` probability, `base_failed` and `kept`.

    A text fails at the base if it has fewer than `min_words` words, or if repeated windows cover more than
    `max_repeat_percent` of them. Any other text is kept if its quality is at least `min_probability`.

    A null or empty text has no words, and so fails. Every row comes back and has one ballot, repeated or not.
    No documents give no rows. Other columns pass through, except those named like a result. Texts are measured
    once, into a scratch table; without `keep_text` they are left out of it and of the result.
    """
    measured = with_measures(wrap(docs), F.col("row.text"))
    if not keep_text:
        measured = measured.withColumn("row", F.col("row").dropFields("text"))
    voted = materialize(measured, "measures").withColumn(
        "votes", F.array(*(rule.vote() for rule in rules))
    )

    quality = fit_label_model(voted, len(rules)).probability(F.col("votes"))
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    results = {name: F.col(name) for name in (*MEASURES, "votes")}
    return unwrap(
        voted,
        **results,
        quality=quality,
        base_failed=failed,
        kept=~failed & (quality >= min_probability)
    )
