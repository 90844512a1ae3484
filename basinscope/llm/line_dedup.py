"""Removing runs of lines that occurred earlier in the corpus, with built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basinscope.llm.expressions import bind, gaps_between, merge_spans, total_length
from basinscope.llm.frames import document_key, deduplicate_documents, unwrap, wrap

TRIM_CHARS = " \t\r\x0b\x0c"


def drop_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Cut from each `text` the lines that a later occurrence of a window covers. Adds `n_lines` and `n_removed_lines`.

    A window is `window_lines` consecutive lines, and windows overlap. Lines are split at "\\n" and compared
    without outer white space. Blank lines don't count towards a window, but go with one that spans them.
    The first occurrence is that with the lowest `doc_id`, null last, and then the lowest line.

    Every document comes back, with an empty text if all its lines went. A null text stays null and has no
    lines. A text with fewer lines than a window stays as it is. Rows that repeat both id and text come back
    once; different texts that share an id are ordered by their hash. No documents give no rows. Other columns
    pass through, except those named like the two counts.

    One aggregate picks each window's first occurrence, and every other occurrence is thereby a later one.
    Nothing is joined on the window, so a window that a third of the corpus holds costs no more than any other.
    """
    if window_lines < 1:
        raise ValueError("window_lines must be positive")
    lines = F.coalesce(F.split("text", "\n"), F.array())
    occurrences = docs.select(
        document_key().alias("document"), F.inline(_hashed_windows(lines, window_lines))
    )
    firsts = occurrences.groupBy("hash", "check").agg(
        F.min(F.struct("document", "start")).alias("first")
    )
    own = firsts.groupBy("first.document").agg(
        F.collect_list("first.start").alias("own")
    )

    corpus = deduplicate_documents(wrap(docs, document=document_key())).join(
        own, "document", "left"
    )
    corpus = corpus.withColumn("text", F.col("row.text")).withColumn("lines", lines)
    corpus = corpus.withColumn(
        "covered",
        _duplicate_window_spans(
            F.col("lines"), F.coalesce("own", F.array()), window_lines
        ),
    )

    gaps = gaps_between(F.col("covered"), F.size("lines"))
    kept = F.flatten(
        F.transform(
            gaps,
            lambda gap: F.slice("lines", gap["start"] + 1, gap["end"] - gap["start"]),
        )
    )
    return unwrap(
        corpus,
        text=F.when(F.size("covered") > 0, F.array_join(kept, "\n")).otherwise(
            F.col("text")
        ),
        n_lines=F.size("lines").cast("long"),
        n_removed_lines=total_length(F.col("covered")),
    )


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(TRIM_CHARS))


def _window_starts(filled: Column, window_lines: int) -> Column:
    return F.slice(
        F.sequence(F.lit(0), F.size(filled)),
        1,
        F.greatest(F.size(filled) - window_lines + 1, F.lit(0)),
    )


def _hashed_windows(lines: Column, window_lines: int) -> Column:
    """Each window's `start` among the lines that aren't blank, and 128 bits of hash."""

    def windows(filled: Column) -> Column:
        def window(start: Column) -> Column:
            held = [filled[start + step] for step in range(window_lines)]
            hashes = [
                F.xxhash64(*held).alias("hash"),
                F.xxhash64(F.lit(1), *held).alias("check"),
            ]
            return F.struct(start.alias("start"), *hashes)

        return F.transform(_window_starts(filled, window_lines), window)

    return bind(F.array_remove(F.transform(lines, _trim_line), ""), windows)


def _duplicate_window_spans(lines: Column, own: Column, window_lines: int) -> Column:
    """The merged spans of lines under all windows but those that start at `own`."""

    def covered(filled: Column) -> Column:
        later = F.array_except(_window_starts(filled, window_lines), own)
        first_lines = F.transform(later, lambda start: filled[start])
        return merge_spans(
            first_lines,
            F.transform(later, lambda start: filled[start + window_lines - 1] + 1),
        )

    return bind(
        F.array_compact(
            F.transform(
                lines, lambda line, number: F.when(_trim_line(line) != "", number)
            )
        ),
        covered,
    )
