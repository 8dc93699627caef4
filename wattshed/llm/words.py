"""64-bit hashing of the words and word shingles in a batch of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from wattshed.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    byte_masks,
    sliding_uint64,
    flatten_bytes,
    mix64,
    owners,
    concat_ranges,
    run_bounds,
    true_runs,
)

# Words are delimited by ASCII whitespace: the space and the control characters from tab to carriage return.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"
SHINGLE_BITS = 56


def is_space(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes or code points that are ASCII whitespace."""
    return (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and per-text offsets, padding each text with a space on both sides."""
    padded = [f" {text or ''} " for text in texts.to_pylist()]
    return np.frombuffer(
        "".join(padded).encode("utf-32-le"), np.uint32
    ), lengths_to_bounds([len(text) for text in padded])


def word_hashes(texts: pa.Array, *, lower_case: bool) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash of every word and the per-text offsets. ``lower_case`` only affects A-Z."""
    data, bounds = flatten_bytes(texts)
    data = np.insert(data, bounds[1:], 0x20)
    if lower_case:
        data |= ((data >= ord("A")) & (data <= ord("Z"))).view(np.uint8) * 0x20
    starts, lengths = true_runs(~is_space(data))
    chunk_counts = (lengths + 7) >> 3
    chunk_offsets = 8 * concat_ranges(0, chunk_counts)
    remaining = np.repeat(lengths, chunk_counts) - chunk_offsets
    chunks = sliding_uint64(data)[
        np.repeat(starts, chunk_counts) + chunk_offsets
    ] & byte_masks(remaining)
    hashes = np.add.reduceat(
        mix64(chunks ^ mix64(remaining)), lengths_to_bounds(chunk_counts)[:-1]
    )
    return hashes, np.searchsorted(starts, bounds + np.arange(len(bounds)))


def word_grams(
    hashes: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of all ``width``-word n-grams and per-text offsets. A shorter, non-empty text yields one hash."""
    word_counts = np.diff(bounds)
    starts = bounds + (width - 1) * np.arange(len(bounds))
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = hashes
    ngrams = np.zeros(starts[-1], np.uint64)
    for offset in range(width):
        ngrams *= GOLDEN_GAMMA
        ngrams += padded[offset : offset + len(ngrams)]
    ngram_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    return mix64(ngrams[concat_ranges(starts[:-1], ngram_counts)]), lengths_to_bounds(
        ngram_counts
    )


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct lower-cased shingles as sorted ``SHINGLE_BITS``-bit hashes, and per-text offsets."""
    ngrams, bounds = word_grams(*word_hashes(texts, lower_case=True), width)
    shingles = (ngrams >> (64 - SHINGLE_BITS)).view(np.int64)
    for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
        shingles[start:end].sort()
    unique_indices = run_bounds(shingles, owners(bounds))[:-1]
    return shingles[unique_indices], np.searchsorted(unique_indices, bounds)
