"""Tests comparing each registered query with its reference SQL on sample, edge-case and empty tables."""

import pytest

from basinscope.plans.registry import discover_queries
from tests.helpers import (
    assert_matches_sql,
    run_checks_concurrently,
    rows_of,
    get_query_sql,
)

QUERIES = discover_queries()
EMPTY_INPUT_RESULTS = {"approx_coverage_counts": [("all", 0, 0, 0)]}
CASES = [
    (name, tables)
    for name, query in QUERIES.items()
    for tables in ("sample", "awkward", "empty")
    if get_query_sql(query) or tables == "empty"
]


@pytest.fixture(scope="module")
def checks(request, spark, as_if_large, folders):
    def check_query(name: str, tables: str) -> None:
        result_df = QUERIES[name](
            as_if_large if tables == "awkward" else spark, folders[tables]
        )
        if sql := get_query_sql(QUERIES[name]):
            row_count = assert_matches_sql(result_df, folders[tables], sql)
            assert (row_count == 0) == (tables == "empty")
        else:
            assert rows_of(result_df) == EMPTY_INPUT_RESULTS.get(name, [])

    yield from run_checks_concurrently(request, check_query)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_query(request, checks, name, tables):
    checks[request.node.name].result()
