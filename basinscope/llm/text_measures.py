"""Counts that describe a whole text, from built-in functions only, in time n log n of its length."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basinscope.llm.expressions import (
    WORD_PATTERN,
    bind,
    merge_spans,
    null_to_empty,
    total_length,
)

SYMBOL_PATTERN = "[#*$%&|<>]+"
REPEATED_PUNCTUATION_PATTERN = r"[!?]{2,}"
FROM_FIRST_LETTER_PATTERN = r"\p{L}[^\x20\x09-\x0D]*"
# In most languages the function words are the short ones, so no list of stop words is needed.
SHORT_WORD_PATTERN = r"(?<!\p{L})\p{L}{1,3}+(?!\p{L})"
REPEAT_WINDOW = 8

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_letters",
    "n_capitals",
    "n_shouts",
    "n_lettered_words",
    "n_short_words",
)


def with_measures(rows: DataFrame, text: Column) -> DataFrame:
    """Add the `MEASURES` of `text`, all 0 for a null or empty one.

    Words are runs of anything but ASCII white space, and `word_chars` are their code points. `n_lines` are the
    lines with a word, and `n_dup_lines` those of them that equal an earlier one. `n_repeat_words` lie in a
    window of 8 words that the text holds more than once. `n_shouts` are runs like "!!" and "?!".
    `n_lettered_words` have a letter, and `n_short_words` are runs of one to three letters.
    """
    text, words, lines = null_to_empty(text), F.col("words"), F.col("lines")
    split = {
        "words": F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
        "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
    }

    def characters_in(pattern: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))

    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": characters_in(SYMBOL_PATTERN),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _repeated_words(words),
        "n_lines": F.size(lines),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_letters": characters_in(r"[\p{L}\p{M}]+"),
        "n_capitals": characters_in(r"\p{Lu}+"),
        "n_shouts": F.regexp_count(text, F.lit(REPEATED_PUNCTUATION_PATTERN)),
        "n_lettered_words": F.regexp_count(text, F.lit(FROM_FIRST_LETTER_PATTERN)),
        "n_short_words": F.regexp_count(text, F.lit(SHORT_WORD_PATTERN)),
    }
    return rows.withColumns(split).select(
        *rows.columns, *(counts[name].cast("long").alias(name) for name in MEASURES)
    )


def _combine_windows(
    items: Column, combine: Callable[[Column, Column], Column], reach: int = 1
) -> Column:
    """One value for each window of `REPEAT_WINDOW` items, by combining windows of half the width."""
    if reach == REPEAT_WINDOW:
        return items

    def doubled(items: Column) -> Column:
        count = F.greatest(F.size(items) - reach, F.lit(0))
        return F.zip_with(
            F.slice(items, 1, count), F.slice(items, reach + 1, count), combine
        )

    return _combine_windows(bind(items, doubled), combine, 2 * reach)


def _repeated_words(words: Column) -> Column:
    """Hashes show cheaply that most texts repeat no window. The others have their windows sorted and compared."""

    def covered(ordered: Column) -> Column:
        def equals_neighbour(item: Column, i: Column) -> Column:
            return item["window"].isin(
                F.get(ordered, i - 1)["window"], F.get(ordered, i + 1)["window"]
            )

        starts = F.filter(ordered, equals_neighbour)["start"]
        return bind(
            starts,
            lambda starts: merge_spans(
                starts, F.transform(starts, lambda at: at + REPEAT_WINDOW)
            ),
        )

    hashes = _combine_windows(words, lambda left, right: F.xxhash64(left, right))
    spelled = _combine_windows(
        words, lambda left, right: F.concat(left, F.lit(" "), right)
    )
    ordered = F.sort_array(
        F.transform(
            spelled,
            lambda window, at: F.struct(window.alias("window"), at.alias("start")),
        )
    )
    repeats = bind(
        hashes, lambda hashes: F.size(F.array_distinct(hashes)) < F.size(hashes)
    )
    return F.when(repeats, total_length(bind(ordered, covered))).otherwise(0)
