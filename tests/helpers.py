"""Helpers for building small test tables and comparing results."""

import importlib
import json
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import redirect_stdout
from datetime import date, datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basinscope.plans.registry import Query
from basinscope.plans.shared_sql import build_query
from basinscope.sources.tables import SCHEMAS

NOON = datetime(2025, 1, 15, 12)
NAN, INF = math.nan, math.inf


def month(year_month: str, offset: int = 0) -> date:
    """Return the first day of the month `offset` months after `year_month` (YYYY-MM)."""
    year, month_index = divmod(
        int(year_month[:4]) * 12 + int(year_month[5:7]) - 1 + offset, 12
    )
    return date(year, month_index + 1, 1)


def monthly(
    series_id: str, start: str, values: Iterable[float | None], step: int = 1, **fields
) -> list[dict]:
    """Build observations `step` months apart, beginning at `start`. A None value skips that month."""
    return [
        {
            "series_id": series_id,
            "period": month(start, index * step),
            "value": float(value),
            "loaded_at": NOON,
        }
        | fields
        for index, value in enumerate(values)
        if value is not None
    ]


def yearly(
    series_id: str, first_year: int, values: Iterable[float | None], **fields
) -> list[dict]:
    """Build one January observation per year. A None value skips that year."""
    return monthly(series_id, f"{first_year}-01", values, step=12, **fields)


def make_market(
    market_id: int = 1, a: str = "A", b: str = "B", total: str = "T", price: str = "P"
) -> dict:
    return {
        "market_id": market_id,
        "basin_a": a,
        "basin_b": b,
        "total_series": total,
        "price_series": price,
    }


def listed(series_id: str, market_id: int = 1, kind: str = "basin", **fields) -> dict:
    return {"series_id": series_id, "market_id": market_id, "kind": kind} | fields


def update(
    update_id: int,
    released: str,
    value: float | None,
    series_id: str = "A",
    period: str = "2025-06",
) -> dict:
    return {
        "update_id": update_id,
        "series_id": series_id,
        "release_date": date.fromisoformat(released),
        "period": month(period),
        "value": value,
        "received_at": NOON,
    }


def record(series_id: str, period: str, value: object) -> dict:
    """Build one element of an API response's `data` array."""
    return {"period": period, "seriesId": series_id, "value": value}


def make_response_body(records: Sequence[object]) -> str:
    return json.dumps(
        {"response": {"total": str(len(records)), "data": records}, "request": {}}
    )


def response(response_id: int, body: str | None, **fields) -> dict:
    return {
        "response_id": response_id,
        "market_id": 1,
        "request_kind": "production",
        "requested_series": ["A", "B", "T"],
        "fetched_at": NOON,
        "status": 200,
        "body": body,
    } | fields


def _to_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the named input table's schema. Missing fields are null."""
    return spark.createDataFrame(_to_arrow_table(name, rows), SCHEMAS[name])


def add_file(data_dir: Path, name: str, rows: Iterable[dict]) -> None:
    """Append a Parquet part file to an input table."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Streaming sources ignore hidden files, so writing to one and renaming it prevents partial reads.
    temp_path = table_dir / ".arriving"
    pq.write_table(_to_arrow_table(name, rows), temp_path)
    temp_path.rename(table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet")


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[dict]]) -> str:
    """Write all input tables to `data_dir` and return its path. Tables missing from `tables` are empty."""
    for name in SCHEMAS:
        add_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def connect_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def get_query_sql(query: Query) -> str | None:
    """Return a query's reference SQL from its companion `_sql` module, or None if it has no statement."""
    return getattr(
        importlib.import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


def _to_tuples(arrow_table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: Sequence) -> tuple:
        return tuple(
            (value is not None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        )

    return sorted(map(tuple, rows), key=sort_key)


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only `columns`."""
    return _sort_rows(_to_tuples((df.select(*columns) if columns else df).toArrow()))


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def assert_rows(
    df: DataFrame, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that `df` has exactly the expected rows, in any order, comparing floats within `tolerance`."""
    actual_rows = rows_of(df)
    expected_rows = _sort_rows(expected)
    mismatches = [
        (row, expected_row)
        for row, expected_row in zip(actual_rows, expected_rows)
        if row != expected_row
        and not all(
            _values_match(x, y, tolerance)
            for x, y in zip(row, expected_row, strict=True)
        )
    ]
    assert (len(actual_rows), mismatches[:3]) == (len(expected_rows), [])


def assert_matches_sql(df: DataFrame, data_dir: Path | str, sql: str) -> int:
    """Assert that `df` matches the columns, types and rows of `sql` run in DuckDB. Return the row count."""
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert [(field.name, field.type) for field in to_arrow_schema(df.schema)] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert_rows(df, _to_tuples(expected))
    return len(expected)


def query_by_series(data_dir: Path | str, select_sql: str) -> dict[str, dict]:
    """Run a (series, key, value) query over the shared CTEs and return a sorted {series: {key: value}} dict."""
    values_by_series = {}
    for series_id, key, value in sorted(
        connect_duckdb(data_dir).sql(build_query(select_sql)).fetchall()
    ):
        values_by_series.setdefault(series_id, {})[key] = value
    return values_by_series


def get_values_by_month(
    data_dir: Path | str, step: str = "monthly"
) -> dict[str, dict[int, float]]:
    """Return each series' values keyed by month index (year * 12 + month - 1)."""
    return query_by_series(
        data_dir,
        f"SELECT series_id, year(period) * 12 + month(period) - 1, value FROM {step}",
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's formatted physical plan."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def run_checks_concurrently(
    request: pytest.FixtureRequest, check: Callable[..., None]
) -> Iterator[dict[str, Future]]:
    """Run `check` for a module's selected tests in a thread pool, since one small query leaves most cores idle."""
    selected = [item for item in request.session.items if item.module is request.module]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {item.name: pool.submit(check, **item.callspec.params) for item in selected}
    pool.shutdown(cancel_futures=True)
