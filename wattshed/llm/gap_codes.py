"""Delta and varint encoding for rows of sorted integers.

Each row is stored as its first value followed by the deltas between consecutive values. These are written
as LEB128 varints: seven bits per byte, least significant first, with the high bit as the continuation flag.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from wattshed.llm.arrays import to_binary_column, lengths_to_bounds, flatten_bytes


def delta_encode(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each row as one binary value. A row's values must be non-negative and non-decreasing."""
    deltas = np.diff(values, prepend=0)
    row_starts = offsets[:-1][np.diff(offsets) > 0]
    deltas[row_starts] = values[row_starts]
    byte_lengths = np.ones(len(deltas), np.int8)
    for shift in range(7, int(deltas.max(initial=0)).bit_length(), 7):
        byte_lengths += deltas >= 1 << shift
    byte_offsets = lengths_to_bounds(byte_lengths)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(deltas):
        data[positions] = deltas
        remaining = np.flatnonzero(deltas > 0x7F)
        data[positions[remaining]] |= 0x80
        positions = positions[remaining] + 1
        deltas = deltas[remaining] >> 7
    return to_binary_column(data, byte_offsets[offsets])


def decode_gaps(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column into flattened deltas and row offsets. Nulls are treated as empty rows."""
    data, byte_offsets = flatten_bytes(column)
    end_positions = np.flatnonzero(data <= 0x7F)
    deltas = data[end_positions].astype(np.int64)
    byte_lengths = np.diff(end_positions, prepend=-1)
    for i in range(1, byte_lengths.max(initial=0)):
        remaining = np.flatnonzero(byte_lengths > i)
        deltas[remaining] = (
            deltas[remaining] << 7 | data[end_positions[remaining] - i] & 0x7F
        )
    return deltas, np.searchsorted(end_positions, byte_offsets)


def delta_decode(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``delta_encode`` into the original values and row offsets."""
    deltas, offsets = decode_gaps(column)
    prefix_sums = lengths_to_bounds(deltas)
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)),
        offsets,
    )
