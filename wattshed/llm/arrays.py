"""Helpers for working with NumPy and Arrow arrays within a task.

Variable-length rows are stored as a flat array of values plus an array of offsets, ``bounds``, where
row i runs from ``bounds[i]`` to ``bounds[i + 1]``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(keys: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 mixer, which is bijective and well distributed."""
    keys = keys.view(np.uint64) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), HASH_MULTIPLIERS):
        keys ^= keys >> shift
        keys *= multiplier
    keys ^= keys >> 31
    return keys


def uniform(keys: np.ndarray) -> np.ndarray:
    """Map each key to a deterministic pseudorandom number in the open interval (0, 1)."""
    return ((mix64(keys) >> 12).view(np.int64) + 0.5) * 2.0**-52


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to row bounds."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ..., start + length - 1`` in order."""
    ends = np.cumsum(lengths, dtype=np.int64)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of runs of consecutive rows that are equal in every column."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of runs of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2] - boundaries[::2]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Sorting is many times faster than the hash table in ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[run_bounds(sorted_values)[:-1]]


def reduce_rows(
    ufunc: np.ufunc, values: np.ndarray, bounds: np.ndarray, fill_value: float
) -> np.ndarray:
    """Reduce each row's values to a double with ``ufunc``, using ``fill_value`` for empty rows."""
    has_values = np.diff(bounds) > 0
    reduced = np.full((len(has_values), *values.shape[1:]), fill_value, np.float64)
    reduced[has_values] = ufunc.reduceat(
        values, bounds[:-1][has_values], dtype=np.float64
    )
    return reduced


def component_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node in its connected component, given the edges (left, right)."""
    root = np.arange(n_nodes)
    while (is_unmerged := root[left] != root[right]).any():
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
    return root


def chunk_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into consecutive slices whose total weight, excluding the last row, is below ``limit``."""
    bounds = run_bounds(lengths_to_bounds(weights)[:-1] // limit).tolist()
    return (slice(start, end) for start, end in zip(bounds, bounds[1:]))


def text_chunk_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Group whole texts into slices of about ``max_bytes`` each to bound a task's working memory."""
    return chunk_slices(pc.binary_length(texts).fill_null(0).to_numpy() + 1, max_bytes)


def single(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return a column as one contiguous array, combining chunks if needed."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def flatten_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a column of numeric lists into values and bounds, treating null lists as empty."""
    lists = single(column)
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_bounds(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def flatten_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a string or binary column into bytes and bounds, treating nulls as empty."""
    binary = single(column).cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    values, bounds = flatten_lists(column)
    return values.reshape(len(column), bounds[1])


def to_list_column(
    values: np.ndarray | pa.Array, bounds: np.ndarray, nulls: np.ndarray | None = None
) -> pa.Array:
    """Build a list column from flat values and row bounds."""
    mask = None if nulls is None else pa.array(nulls)
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values, mask=mask)


def to_binary_column(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary column from flat bytes and row bounds."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def sliding_uint64(data: np.ndarray, padding: int = 0) -> np.ndarray:
    """Read a zero-padded, little-endian uint64 at every byte offset, including ``padding`` offsets past the end."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding, "<u8", padded, strides=(1,))


def byte_masks(counts: np.ndarray | int) -> np.ndarray:
    """Return bitmasks that keep the first ``counts`` bytes of an integer from ``sliding_uint64``."""
    return np.array([256**count - 1 for count in range(9)], np.uint64).take(
        counts, mode="clip"
    )
