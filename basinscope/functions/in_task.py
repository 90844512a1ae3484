"""Arrow helpers for processing whole series with numpy on executors, where Spark has no built-in."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Approximate number of array elements that a task receives and unpacks at a time (4 MB).
SLICE_VALUES = 1 << 19
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


class History(NamedTuple):
    """Monthly values of one series from month number `start`, with NaN for missing months."""

    start: int
    values: np.ndarray

    def months(self) -> np.ndarray:
        """Return the month numbers that have a value."""
        return self.start + np.flatnonzero(~np.isnan(self.values))

    def at(self, months: np.ndarray) -> np.ndarray:
        """Look up the values for an array of month numbers; NaN for months out of range."""
        indices = months - self.start
        in_bounds = (indices >= 0) & (indices < len(self.values))
        return np.append(self.values, np.nan)[np.where(in_bounds, indices, -1)]

    def changes(self, lag_months: int) -> "History":
        """Return the percent changes over `lag_months` calendar months; NaN where the base is zero."""
        lagged = np.concatenate([np.full(lag_months, np.nan), self.values])[
            : len(self.values)
        ]
        return History(
            self.start, (self.values / np.where(lagged == 0, np.nan, lagged) - 1) * 100
        )


def map_slices(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `mapInArrow` to rows that hold whole series, a few hundred rows at a time.

    By default Spark sends thousands of histories per batch, and numpy needs several times their size
    in memory. This sets a batch byte limit on the session if none is configured. An existing limit is
    preserved, and oversized batches are sliced within the task.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, 8 * SLICE_VALUES)
    return df.mapInArrow(lambda batches: func(_slice_batches(batches)), schema)


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices of about `SLICE_VALUES` array and history elements."""
    for batch in batches:
        columns = (
            column.field("values") if pa.types.is_struct(column.type) else column
            for column in batch.columns
        )
        lengths = (
            np.diff(column.offsets)
            for column in columns
            if pa.types.is_list(column.type)
        )
        row_sizes = sum(lengths, np.ones(len(batch), np.int64))
        _, starts, counts = np.unique(
            row_sizes.cumsum() // SLICE_VALUES, return_index=True, return_counts=True
        )
        yield from map(batch.slice, starts, counts)


def to_arrays(lists: pa.ListArray) -> list[np.ndarray]:
    """Convert an array column to one numpy view per row, with NaN for null elements."""
    # On a sliced array, `values` still covers the entire original batch.
    offsets = lists.offsets.to_pylist()
    flat = lists.values[offsets[0] : offsets[-1]].to_numpy(zero_copy_only=False)
    return [
        flat[begin - offsets[0] : end - offsets[0]]
        for begin, end in zip(offsets, offsets[1:])
    ]


def to_histories(column: pa.StructArray) -> list[History]:
    """Convert a history column to `History` objects. Nulls become empty histories."""
    return list(
        map(
            History,
            column.field("start").fill_null(0).to_pylist(),
            to_arrays(column.field("values")),
        )
    )


def values_at(
    column: pa.StructArray, row_indices: np.ndarray, months: np.ndarray
) -> np.ndarray:
    """Return a matrix of each selected history's values for its row of `months`, with NaN where missing."""
    lists = column.field("values").take(row_indices)
    offsets = lists.offsets.to_numpy()[:, None]
    flat = lists.values.to_numpy(zero_copy_only=False)
    indices = (
        offsets[:-1] + months - column.field("start").to_numpy()[row_indices, None]
    )
    return np.append(flat, np.nan)[
        np.where((indices >= offsets[:-1]) & (indices < offsets[1:]), indices, -1)
    ]


def group_by_length(
    column: pa.StructArray, max_values: int = 1 << 16
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and month number matrix for each chunk of equal-length histories."""
    lengths = column.field("values").value_lengths().to_numpy()
    starts = column.field("start").to_numpy()
    for length in np.unique(lengths):
        group = np.flatnonzero(lengths == length)
        for row_indices in np.array_split(
            group, min(len(group) * int(length) // max_values + 1, len(group))
        ):
            yield row_indices, starts[row_indices, None] + np.arange(
                length, dtype=np.int32
            )


def map_series(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map `func` over the rows, passing it every column except the leading `series_id`.

    Array columns are passed as numpy arrays and history columns as `History`. The result has
    `series_id` and the columns of `schema`.
    """
    output_schema = StructType.fromDDL(f"series_id string, {schema}")
    arrow_schema = to_arrow_schema(output_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, *columns = batch.columns
            inputs = [
                (to_histories if pa.types.is_struct(column.type) else to_arrays)(column)
                for column in columns
            ]
            results = [
                (series_id, *row)
                for series_id, *data in zip(ids.to_pylist(), *inputs)
                for row in func(*data)
            ]
            if results:
                yield pa.record_batch(
                    list(map(list, zip(*results))), schema=arrow_schema
                )

    return map_slices(df, process_batches, output_schema)
