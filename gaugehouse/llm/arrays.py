"""Conversions between Arrow columns and flat NumPy arrays within a task.

Ragged data is stored as one flat array plus `offsets`: item i is `flat[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts are processed in chunks of this size, so task memory is bounded by the chunk size or the longest text.
MAX_CHUNK_BYTES = 2 << 20


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of contiguous items to offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent item index for each element of a flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of several ranges."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each item as a double, independently of neighbouring items. Empty items sum to 0."""
    totals = np.zeros(len(offsets) - 1)
    is_nonempty = np.diff(offsets) > 0
    totals[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=np.float64
    )
    return totals


def flatten_binary_column(
    column: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary column's bytes as a flat `dtype` array plus offsets. Nulls are treated as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a column with one binary value per item. Inverse of `flatten_binary_column`."""
    byte_offsets = pa.array(np.asarray(offsets) * values.itemsize, pa.int32())
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(byte_offsets) - 1, [None, byte_offsets.buffers()[1], data]
    )


def list_column(offsets: np.ndarray, **fields) -> pa.Array:
    """Build a column with one list of structs per item from flat field arrays."""
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), struct_column(**fields)
    )


def struct_column(**fields) -> pa.Array:
    """Build a struct column from one array per field."""
    return pa.record_batch(fields).to_struct_array()


def chunk_slices(texts: pa.Array, max_bytes: int = MAX_CHUNK_BYTES) -> Iterator[slice]:
    """Return consecutive slices of whole texts. A slice may exceed `max_bytes` by less than its last text's size."""
    starts = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    return (
        slice(start, end)
        for start, end in pairwise(run_offsets(starts // max_bytes).tolist())
    )


@contextmanager
def returning_memory() -> Iterator[None]:
    """Release freed memory to the OS after the block, since an idle worker would retain it through later stages."""
    yield
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def make_text_udf(
    process_chunk: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that calls `process_chunk` on one chunk of whole texts at a time."""

    @F.arrow_udf(return_type)
    def apply(texts: pa.Array) -> pa.Array:
        with returning_memory():
            return pa.concat_arrays(
                [process_chunk(texts[chunk]) for chunk in chunk_slices(texts)]
            )

    return apply
