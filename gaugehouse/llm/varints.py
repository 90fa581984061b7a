"""Compact binary encoding of integer lists, using one or two bytes per value when consecutive values are close.

Each list is delta-encoded, zigzag-encoded, and stored as varints with seven payload bits per byte.
"""

import numpy as np
import pyarrow as pa

from gaugehouse.llm.arrays import binary_column, sizes_to_offsets, flatten_binary_column

# The smallest values that need two, three and more bytes.
VARINT_THRESHOLDS = np.uint64(1) << np.arange(7, 64, 7, dtype=np.uint64)


def encode(values: np.ndarray, list_offsets: np.ndarray) -> pa.Array:
    """Encode each list of 64-bit integers as one binary value."""
    deltas = np.diff(values, prepend=0)
    list_starts = list_offsets[list_offsets < len(values)]
    deltas[list_starts] = values[list_starts]
    remaining = (deltas << 1 ^ deltas >> 63).view(np.uint64)
    byte_offsets = sizes_to_offsets(
        1 + np.searchsorted(VARINT_THRESHOLDS, remaining, side="right")
    )
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(positions):
        has_more = remaining > 127
        data[positions] = (
            remaining.astype(np.uint8) & 127 | has_more.view(np.uint8) << 7
        )
        positions = positions[has_more] + 1
        remaining = remaining[has_more] >> 7
    return binary_column(data, byte_offsets[list_offsets])


def decode(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode all lists into a single flat array."""
    data, byte_offsets = flatten_binary_column(column)
    last_byte_indices = np.flatnonzero(data < 128)
    sizes = np.diff(last_byte_indices, prepend=-1)
    zigzag = data[last_byte_indices].astype(np.uint64)
    for lookback in range(1, sizes.max(initial=1)):
        pending = np.flatnonzero(sizes > lookback)
        zigzag[pending] = (
            zigzag[pending] << 7 | data[last_byte_indices[pending] - lookback] & 127
        )
    prefix_sums = sizes_to_offsets(
        (zigzag >> 1).view(np.int64) ^ -(zigzag & 1).view(np.int64)
    )
    list_offsets = np.searchsorted(last_byte_indices, byte_offsets)
    return prefix_sums[1:] - np.repeat(
        prefix_sums[list_offsets[:-1]], np.diff(list_offsets)
    )
