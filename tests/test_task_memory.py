"""Tests that per-task Python memory usage stays bounded regardless of the number of series."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from basinscope.functions import in_task
from basinscope.models import maturity, regression
from basinscope.operators import price_links
from tests.helpers import make_market, get_physical_plan, rows_of, table

SERIES, MONTHS, MB = 8000, 480, 1 << 20


@pytest.fixture
def many_series(spark):
    """Return 40-year series, each with one missing month and paired with the same price series (60 MB total)."""

    def build_history_expr(seed):
        values_expr = f"transform(sequence(1, {MONTHS}), m -> if(m = 30, NULL, 2 + sin(m * m + {seed})))"
        return f"named_struct('start', 23880, 'values', {values_expr})"

    columns = (
        "string(id) AS series_id",
        "'P' AS price_id",
        f"{build_history_expr('id')} AS history",
        f"{build_history_expr('m')} AS price",
    )
    return spark.range(SERIES).selectExpr(*columns)


@pytest.fixture
def as_one_batch(spark, monkeypatch):
    """Profile an operator's mapInArrow function with all input in one batch, reporting output row count and peak memory in MB."""
    captured_calls = []
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def map_in_arrow_spy(df, func, schema):
        captured_calls.append((df, func))
        return original_map_in_arrow(df, func, schema)

    def profile_operator(operator, *input_dfs):
        operator(*input_dfs)
        ((df, func),) = captured_calls
        batches = df.toArrow().combine_chunks().to_batches()
        tracemalloc.start()
        try:
            baseline_bytes = pa.total_allocated_bytes()
            batch_stats = [
                (len(batch), pa.total_allocated_bytes() - baseline_bytes)
                for batch in func(iter(batches))
            ]
            row_counts, arrow_bytes = zip(*batch_stats)
            return (
                sum(row_counts),
                (tracemalloc.get_traced_memory()[1] + max(arrow_bytes)) / MB,
            )
        finally:
            tracemalloc.stop()

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_in_arrow_spy)
    return profile_operator


def test_large_market_correlations_use_bounded_memory(spark, as_one_batch):
    catalog_df = spark.range(SERIES).selectExpr(
        "string(id) AS series_id", "1L AS market_id"
    )
    boundary_months_df = catalog_df.selectExpr(
        "series_id", f"explode(array(0, 1, {MONTHS - 1})) AS m"
    )
    observations_df = boundary_months_df.union(
        spark.range(MONTHS).selectExpr("'P'", "int(id)")
    ).selectExpr(
        "series_id", "add_months(DATE '1990-01-01', m) AS period", "sin(m) AS value"
    )
    markets_df = table(spark, "markets", [make_market()])
    row_count, peak_mb = as_one_batch(
        price_links.kept_month_correlations, observations_df, catalog_df, markets_df
    )
    assert row_count == 5 * SERIES and peak_mb < 30


@pytest.mark.parametrize(
    ("own_limit", "limit"), [(None, str(4 * MB)), ("100m", "100m")]
)
def test_map_slices_limits_batch_size_without_splitting_rows(spark, own_limit, limit):
    def summarize_batches(batches):
        for batch in batches:
            sums = [values.sum() for values in in_task.to_arrays(batch["values"])]
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "total": sums,
                    "together": [len(batch)] * len(batch),
                }
            )

    session = spark.newSession()
    if own_limit:
        session.conf.set(in_task.BATCH_BYTES_SETTING, own_limit)
    input_df = session.range(0, 30, 1, 1).selectExpr(
        "id", "if(id = 7, NULL, array_repeat(double(id), 200000)) AS values"
    )
    result_rows = rows_of(
        in_task.map_slices(
            input_df, summarize_batches, "id bigint, total double, together bigint"
        )
    )
    assert [row[:2] for row in result_rows] == [
        (row_id, 0 if row_id == 7 else row_id * 200_000) for row_id in range(30)
    ]
    assert max(row[2] for row in result_rows) <= 4
    assert session.conf.get(in_task.BATCH_BYTES_SETTING) == limit


def test_change_correlations_with_shared_price_use_bounded_memory(
    many_series, as_one_batch
):
    row_count, peak_mb = as_one_batch(price_links.change_correlations, many_series)
    assert row_count == 5 * SERIES and peak_mb < 30


def test_price_response_regression_uses_bounded_memory(many_series, as_one_batch):
    row_count, peak_mb = as_one_batch(regression.price_responses, many_series)
    assert row_count == SERIES and peak_mb < 30


def test_price_versus_maturity_aggregates_without_exploding_months(
    spark, many_series, as_one_batch
):
    catalog_df = spark.range(SERIES).selectExpr(
        "string(id) AS series_id", "if(id % 2 = 0, 'basin', NULL) AS kind"
    )
    row_count, peak_mb = as_one_batch(
        maturity.price_versus_maturity, many_series, catalog_df
    )
    assert row_count < SERIES and peak_mb < 60

    # The first 24 months lack a lagged change. The missing month nulls two changes per lag, with one overlap (9 cases).
    expected_cases = (MONTHS - 24 - 9) * SERIES // 2
    fits_df = maturity.price_versus_maturity(many_series, catalog_df)
    assert "Generate" not in get_physical_plan(fits_df)
    assert rows_of(fits_df, "kind", "cases") == [
        (None, expected_cases),
        ("basin", expected_cases),
    ]
