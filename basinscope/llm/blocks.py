"""NumPy helpers for processing Arrow batches in blocks of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from basinscope.llm.expressions import null_to_empty

BLOCK_BYTES = 1 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from the previous value. The first element is always true."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def equal_runs(values: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive equal values."""
    return [
        slice(*bounds)
        for bounds in pairwise([*np.flatnonzero(changes(values)).tolist(), len(values)])
    ]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    mixed = values * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the slices between consecutive offsets, without copying `data`."""
    byte_offsets = pa.array(offsets.astype(np.int64) * data.itemsize).cast(pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(data)],
    )


def split_into_blocks(
    values: pa.Array, block_bytes: int = BLOCK_BYTES, row_bytes: int = 64
) -> list[slice]:
    """Split rows into blocks that exceed `block_bytes` by at most one row. `row_bytes` is the per-row overhead."""
    row_sizes = pc.binary_length(values).fill_null(0).to_numpy() + row_bytes
    return equal_runs(lengths_to_offsets(row_sizes)[:-1] // block_bytes)


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
    row_bytes: int = 64,
) -> Column:
    """Apply `func` to blocks of whole texts, after replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""

    def map_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block in split_into_blocks(texts, block_bytes, row_bytes):
                yield func(texts[block])

    # The UDF is deterministic, but is marked otherwise so Spark doesn't evaluate it twice when filtering on its result.
    return F.arrow_udf(map_blocks, return_type).asNondeterministic()(
        F.make_valid_utf8(null_to_empty(text))
    )


def sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Group the rows of batches already sorted by a numeric `key`. Groups are streamed, so they can be any size."""

    def iter_keyed_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            yield from ((keys[run.start], batch[run]) for run in equal_runs(keys))

    for _, group in groupby(iter_keyed_slices(), lambda pair: pair[0]):
        yield (batch_slice for _, batch_slice in group)
