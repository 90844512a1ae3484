"""Column expressions for words, arrays and spans. A span is a struct of zero-based `start` and exclusive `end`."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if `func` reuses it or uses it in nested lambdas."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def span(start: Column, end: Column) -> Column:
    """Build a span struct for the half-open interval [`start`, `end`)."""
    return F.struct(start.alias("start"), end.alias("end"))


def merge_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent spans into sorted, disjoint spans. `starts` and `ends` may be in any order."""

    def merge_sorted(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(merged_starts, merged_ends, span)

    return bind(
        F.sort_array(starts),
        lambda starts: bind(
            F.sort_array(ends), lambda ends: merge_sorted(starts, ends)
        ),
    )


def gaps_between(spans: Column, length: Column) -> Column:
    """Return the complement of already merged spans within [0, `length`)."""
    gaps = F.zip_with(
        F.array_prepend(spans["end"], 0), F.array_append(spans["start"], length), span
    )
    return F.filter(gaps, lambda gap: gap["end"] > gap["start"])


def total_length(spans: Column) -> Column:
    """Sum the lengths of already merged spans."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )


def extract_span_bytes(data: Column, spans: Column) -> Column:
    """Extract and concatenate the bytes of `data` covered by the spans."""

    def slice_spans(data: Column) -> Column:
        return F.transform(
            spans,
            lambda s: F.substring(data, s["start"] + 1, s["end"] - s["start"]).cast(
                "string"
            ),
        )

    # Only string arrays can be concatenated in a single pass. The casts do not change the underlying bytes.
    return F.array_join(bind(data.cast("binary"), slice_spans), "").cast("binary")


def running_totals(numbers: Column) -> Column:
    """Compute inclusive prefix sums with a Hillis-Steele scan; appending one total at a time would be quadratic."""
    steps = F.sequence(
        F.lit(0), F.log2(F.greatest(F.size(numbers), F.lit(1))).cast("int")
    )
    strides = F.transform(steps, lambda step: F.pow(2, step).cast("int"))

    def add_shifted(totals: Column, stride: Column) -> Column:
        return F.transform(
            totals,
            lambda total, i: total + F.coalesce(F.get(totals, i - stride), F.lit(0)),
        )

    return F.aggregate(strides, numbers, add_shifted)
