"""NumPy views of a task's Arrow batches.

A ragged array is flat ``values`` plus ``bounds``: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text a task processes at a time. Intermediate arrays are about 20 times as large.
WINDOW_BYTES = 4 << 20


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged array bounds."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged integer array."""
    return np.diff(lengths_to_bounds(values)[bounds])


def unpack_ragged(
    values: pa.Array, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a string or binary array to a ragged array of ``dtype``. Nulls become empty rows."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    flat = np.frombuffer(data[int(bounds[0]) : int(bounds[-1])], dtype)
    return flat, (bounds - bounds[0]) // flat.itemsize


def pack_ragged(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack a ragged array into an Arrow binary array with one element per row."""
    offsets = (bounds * values.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def padded_bytes(texts: pa.Array, padding: int) -> tuple[np.ndarray, np.ndarray]:
    """Convert texts to a ragged byte array, appending ``padding`` spaces to keep them separate."""
    return unpack_ragged(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b" " * padding, b"")
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def iter_text_slices(texts: pa.Array, max_bytes: int = WINDOW_BYTES) -> Iterator[slice]:
    """Yield row slices with about ``max_bytes`` of text each, without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    for start, end in pairwise(
        run_bounds(lengths_to_bounds(sizes)[:-1] // max_bytes).tolist()
    ):
        yield slice(start, end)


def iter_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = WINDOW_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a task's batches so that each has about ``max_bytes`` in its ``text`` column."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], max_bytes):
            yield batch[row_slice]
