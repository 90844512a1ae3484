"""Tests for the span and array expressions and the salted join shared by the operators."""

import random
import re
from itertools import accumulate

from pyspark.sql import functions as F

from basinscope.llm.expressions import (
    gaps_between,
    merge_spans,
    running_totals,
    total_length,
)
from basinscope.llm.frames import salted_join_groups
from tests.helpers import rows_of
from tests.llm.corpus import make_dataframe


def test_merged_spans_match_covered_positions(spark):
    rng, cases = random.Random(1), []
    for n_spans in list(range(8)) * 10:
        starts = [rng.randrange(25) for _ in range(n_spans)]
        cases.append((starts, [start + rng.randint(1, 6) for start in starts]))
    merged = merge_spans(F.col("starts"), F.col("ends"))
    result = make_dataframe(spark, cases, "starts array<int>, ends array<int>").select(
        "*", merged, gaps_between(merged, F.lit(30)), total_length(merged)
    )
    for starts, ends, spans, gaps, length in result.collect():
        mask = "".join(
            "x" if any(start <= pos < end for start, end in zip(starts, ends)) else "-"
            for pos in range(30)
        )
        assert spans == [match.span() for match in re.finditer("x+", mask)]
        assert gaps == [match.span() for match in re.finditer("-+", mask)]
        assert length == mask.count("x")


def test_running_totals_across_array_lengths(spark):
    arrays_df = make_dataframe(
        spark,
        [(list(range(1, length + 1)),) for length in range(35)],
        "numbers array<int>",
    )
    for numbers, totals in arrays_df.select(
        "numbers", running_totals(F.col("numbers"))
    ).collect():
        assert totals == list(accumulate(numbers))


def test_salted_join_spreads_skewed_key_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    skewed_df = spark.range(90_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    joined_df = salted_join_groups(
        skewed_df,
        skewed_df.groupBy("key").agg(F.count("*").alias("size")),
        ["key"],
        "id",
    )
    partition_sizes = [
        count for _, count in rows_of(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 20_000
