"""Helpers for adding, positioning and selecting DataFrame columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basinscope.functions.numeric import round_half_even


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated only once per row.

    Predicate pushdown inlines a column's expression into each filter on it, which would parse the
    same string repeatedly. Emitting the columns from a generator acts as an optimization barrier.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )


def insert_after(df: DataFrame, after_col: str, name: str, column: Column) -> DataFrame:
    """Insert a column immediately after `after_col`."""
    position = df.columns.index(after_col) + 1
    return df.select(*df.columns[:position], column.alias(name), *df.columns[position:])


def float_columns(df: DataFrame) -> list[str]:
    """Return the names of the floating-point columns."""
    return [name for name, data_type in df.dtypes if data_type in ("double", "float")]


def map_floats(df: DataFrame, func: Callable[[Column], Column]) -> DataFrame:
    """Apply `func` to every floating-point column, leaving other columns unchanged."""
    return df.withColumns({name: func(F.col(name)) for name in float_columns(df)})


def round_floats(df: DataFrame, places: int) -> DataFrame:
    """Round every floating-point column using half-even rounding."""
    return map_floats(df, lambda column: round_half_even(column, places))
