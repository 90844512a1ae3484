"""Tests for numeric, parsing and formatting column expressions."""

import math
import random
from datetime import date

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from basinscope.functions import columns, formatting, numeric, parsing, statistics
from tests.helpers import INF, NAN, rows_of


def evaluate_expression(spark, function, values, data_type="double"):
    """Apply a column function to each value and return the results in input order."""
    df = spark.createDataFrame(
        pa.table({"x": pa.array(values, pa.type_for_alias(data_type))})
    )
    return [row[0] for row in df.select(function(F.col("x"))).collect()]


def assert_expression_results(spark, function, cases, data_type="double"):
    assert (
        dict(zip(cases, evaluate_expression(spark, function, list(cases), data_type)))
        == cases
    )


def test_round_half_even_matches_numpy_on_ties(spark):
    ties = np.arange(-2005, 2006, 10) / 1000
    assert (
        evaluate_expression(spark, lambda x: numeric.round_half_even(x, 2), ties)
        == np.round(ties, 2).tolist()
    )


def test_round_half_even_normalizes_negative_zero(spark):
    assert list(
        map(
            str,
            evaluate_expression(
                spark, lambda x: numeric.round_half_even(x, 2), [-0.005, -0.0]
            ),
        )
    ) == ["0.0", "0.0"]


def test_division_by_zero_returns_null(spark):
    assert_expression_results(
        spark,
        lambda x: numeric.percent_of(F.lit(1.0), x),
        {4.0: 25.0, 0.0: None, None: None},
    )
    assert_expression_results(
        spark,
        lambda x: numeric.percent_change(F.lit(1.0), x),
        {4.0: -75.0, 0.0: None, None: None},
    )


def test_stable_mean_is_independent_of_partitioning(spark):
    rng = random.Random(1)
    df = spark.createDataFrame(
        pa.table({"x": [rng.uniform(1, 90) for _ in range(5000)]})
    )
    means = {
        df.repartition(num_partitions).agg(numeric.stable_mean(F.col("x"))).first()[0]
        for num_partitions in (1, 3, 7)
    }
    assert len(means) == 1


def test_mean_of_identical_values_is_exact(spark):
    values = [0.1, -61.7, 1e-300, 1.7e301]
    df = spark.range(1001).select(F.explode(F.lit(values)).alias("x"))
    assert rows_of(df.groupBy("x").agg(numeric.stable_mean(F.col("x")))) == [
        (x, x) for x in sorted(values)
    ]
    assert evaluate_expression(
        spark, lambda _: numeric.array_mean("array(x, NULL, x, x)"), [*values, None]
    ) == [*values, None]


def test_array_mean_does_not_accumulate_rounding_error(spark):
    arrays = (
        np.random.default_rng(1).integers(-500, 12_000, (2000, 12)) / 100
    ).tolist() + [[1e300, 3e300]]
    actual = rows_of(
        spark.createDataFrame(pa.table({"months": arrays})).select(
            numeric.array_mean("months")
        )
    )
    assert sorted(actual) == sorted(
        (math.fsum(values) / len(values),) for values in arrays
    )


def test_pearson_uses_complete_pairs_and_returns_null_for_zero_variance(spark):
    groups = {
        "far from zero": [
            (1e9 + 1, 2.0),
            (1e9 + 2, 4.0),
            (1e9 + 3, 6.0),
            (None, 0.0),
            (7.0, None),
        ],
        "constant where paired": [(0.1, 1.0), (0.1, 2.0), (0.1, 5.0), (9.0, None)],
        "one pair": [(1.0, 1.0)],
    }
    rows = [(name, *pair) for name in groups for pair in groups[name]]
    df = spark.createDataFrame(rows, "g string, x double, y double")
    actual = dict(rows_of(df.groupBy("g").agg(statistics.pearson("x", "y"))))
    assert actual == {
        "far from zero": pytest.approx(1.0),
        "constant where paired": None,
        "one pair": None,
    }


def test_parse_period_requires_strict_year_month_format(spark):
    invalid = [
        "2027-13",
        "2027-00",
        "2020-1",
        "2020-01-15",
        " 2020-01",
        "2020-01\n",
        "0000-01",
        "２０２０-０１",
        "",
        None,
    ]
    cases = {"2027-12": date(2027, 12, 1), "1990-01": date(1990, 1, 1)} | dict.fromkeys(
        invalid
    )
    assert_expression_results(spark, parsing.parse_period, cases, "string")


def test_parse_value_accepts_only_finite_decimals(spark):
    valid = {
        "1.5": 1.5,
        " +2 ": 2.0,
        "-.5": -0.5,
        "3.": 3.0,
        "1.2E-3": 0.0012,
        "1e308": 1e308,
        "007": 7.0,
    }
    invalid = [
        "1.5d",
        "0x1p3",
        "1,204.5",
        "Infinity",
        "NaN",
        "1e999",
        "1e",
        ".",
        "\t1",
        "1\n",
        "１.５",
        "",
        None,
    ]
    assert_expression_results(
        spark, parsing.parse_value, valid | dict.fromkeys(invalid), "string"
    )


def test_display_formatting(spark):
    assert_expression_results(
        spark,
        formatting.format_percent,
        {7.0: "7.0%", -12.34: "-12.3%", -0.04: "0.0%", 1e7: "10000000.0%"},
    )
    assert_expression_results(spark, formatting.format_percent, {None: None, INF: None})
    assert_expression_results(
        spark,
        formatting.format_fixed,
        {0.5: "0.50", -3.41: "-3.41", -0.001: "0.00", None: "", NAN: ""},
    )
    assert_expression_results(
        spark, formatting.format_flag, {True: "True", False: "", None: ""}, "bool"
    )
    assert_expression_results(
        spark,
        formatting.format_boolean,
        {True: "True", False: "False", None: None},
        "bool",
    )


def test_format_exact_round_trips_and_avoids_scientific_notation_for_moderate_values(
    spark,
):
    rng = random.Random(2)
    values = [rng.uniform(-1, 1) * 10.0 ** rng.randint(-8, 20) for _ in range(3000)]
    assert (
        list(map(float, evaluate_expression(spark, formatting.format_exact, values)))
        == values
    )
    moderate_values = [0.0001, -0.00025, 5.0, 1e7, 12345678.5, 1e15]
    assert evaluate_expression(spark, formatting.format_exact, moderate_values) == list(
        map(repr, moderate_values)
    )


def test_column_helpers_insert_by_name_and_map_by_type(spark):
    df = spark.sql("SELECT 1 AS id, 0.125d AS wide, 'x' AS text, 2.5f AS narrow")
    assert columns.insert_after(df, "id", "new", F.lit(0)).columns == [
        "id",
        "new",
        "wide",
        "text",
        "narrow",
    ]
    assert rows_of(columns.map_floats(df, formatting.format_fixed)) == [
        (1, "0.12", "x", "2.50")
    ]
