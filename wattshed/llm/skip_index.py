"""Exact Jaccard similarity join within one tile of sets, using set-relation skipping.

Implements both optimisations from Wang et al., "Leveraging set relations in exact set similarity
join", 2017. Index-level skipping partitions each posting list into blocks by set size, sorted by token
position, so a probe can skip the rest of a block once an entry fails the position filter. Answer-level
skipping avoids probing for a set that is highly similar to a preceding one: its overlaps are computed
incrementally from that set's results and the few tokens in which the two differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from wattshed.llm.arrays import (
    lengths_to_bounds,
    flatten_lists,
    owners,
    concat_ranges,
    run_bounds,
)

# A set reuses another set's results if their Jaccard distance is at most this fraction of the threshold.
GROUP_RADIUS_FACTOR = 0.4
# Filters use doubles, so their bounds are relaxed by this much to avoid false negatives; the final check uses integers.
BOUND_TOLERANCE = 1e-6


@dataclass(frozen=True)
class TokenSets:
    """Sets whose tokens are sorted by a shared global order.

    Tokens unique to one set sort first. They are counted in ``sizes`` but omitted from ``tokens``.
    """

    ids: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, table: pa.Table | pa.RecordBatch) -> TokenSets:
        """Build token sets from the set_id, size and tokens columns."""
        return cls(
            table["set_id"].to_numpy(),
            table["size"].to_numpy(),
            *flatten_lists(table["tokens"]),
        )

    def __getitem__(self, index: int) -> np.ndarray:
        return self.tokens[self.bounds[index] : self.bounds[index + 1]]


class SkipIndex:
    """Inverted index over token sets, with postings sorted by token, set size and position."""

    def __init__(self, sets: TokenSets) -> None:
        self.sets = sets
        self.vocabulary, self.terms = np.unique(sets.tokens, return_inverse=True)
        set_indices = owners(sets.bounds)
        positions = (
            np.arange(len(set_indices)) + (sets.sizes - sets.bounds[1:])[set_indices]
        )
        sizes, size_indices = np.unique(sets.sizes, return_inverse=True)
        size_starts = lengths_to_bounds(sizes)
        block_keys = (
            self.terms * size_starts[-1] + size_starts[size_indices][set_indices]
        )
        order = np.argsort(block_keys + positions)
        block_keys = block_keys[order]
        self.entries = set_indices[order]
        self.keys = block_keys + positions[order]
        self.block_starts = run_bounds(block_keys)
        self.block_keys = block_keys[self.block_starts[:-1]]
        self.block_sizes = sets.sizes[self.entries[self.block_starts[:-1]]]
        self.list_blocks = run_bounds(self.terms[order[self.block_starts[:-1]]])
        self.list_starts = self.block_starts[self.list_blocks]
        self._marks = np.zeros(len(self.vocabulary), bool)

    def answers(
        self, probes: TokenSets, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (probe index, indices of the sets that meet the threshold, overlap counts) for each probe."""
        for base, neighbours, distance in _group_similar_sets(
            probes, GROUP_RADIUS_FACTOR * threshold
        ):
            # Jaccard distance obeys the triangle inequality, so the relaxed threshold covers every neighbour's matches.
            candidates = self.probe(
                probes[base], probes.sizes[base], threshold - distance
            )
            base_overlaps = self.verify(probes[base], candidates)
            sizes = self.sets.sizes[candidates]
            for member in (base, *neighbours):
                overlaps = base_overlaps
                if member != base:
                    added = _set_difference(probes[member], probes[base])
                    removed = _set_difference(probes[base], probes[member])
                    overlaps = (
                        base_overlaps
                        + (self.hits(added) - self.hits(removed))[candidates]
                    )
                union_sizes = probes.sizes[member] + sizes - overlaps
                is_match = (
                    overlaps * threshold.denominator
                    >= union_sizes * threshold.numerator
                )
                yield member, candidates[is_match], overlaps[is_match]

    def probe(self, tokens: np.ndarray, size: int, threshold: float) -> np.ndarray:
        """Return the candidate sets that pass the prefix, length and position filters for the threshold."""
        positions, terms = self._find(
            tokens[
                : max(
                    len(tokens) - int(np.ceil(threshold * size - BOUND_TOLERANCE)) + 1,
                    0,
                )
            ]
        )
        block_counts = self.list_blocks[terms + 1] - self.list_blocks[terms]
        blocks = concat_ranges(self.list_blocks[terms], block_counts)
        min_overlap = np.ceil(
            threshold / (1 + threshold) * (size + self.block_sizes[blocks])
            - BOUND_TOLERANCE
        ).astype(np.int64)
        feasible = min_overlap <= np.minimum(
            np.repeat(len(tokens) - positions, block_counts), self.block_sizes[blocks]
        )
        blocks = blocks[feasible]
        min_overlap = min_overlap[feasible]
        ends = np.searchsorted(
            self.keys,
            self.block_keys[blocks] + self.block_sizes[blocks] - min_overlap,
            "right",
        )
        starts = self.block_starts[blocks]
        return np.flatnonzero(
            np.bincount(self.entries[concat_ranges(starts, ends - starts)])
        )

    def verify(self, tokens: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Count each candidate's overlap with ``tokens`` by scanning the candidate sets."""
        _, terms = self._find(tokens)
        starts = self.sets.bounds[candidates]
        lengths = self.sets.bounds[candidates + 1] - starts
        self._marks[terms] = True
        is_shared = self._marks[self.terms[concat_ranges(starts, lengths)]]
        self._marks[terms] = False
        return np.add.reduceat(
            is_shared, lengths_to_bounds(lengths)[:-1], dtype=np.int64
        )

    def hits(self, tokens: np.ndarray) -> np.ndarray:
        """Count each indexed set's overlap with a small set of tokens by scanning their posting lists."""
        _, terms = self._find(tokens)
        starts = self.list_starts[terms]
        postings = self.entries[
            concat_ranges(starts, self.list_starts[terms + 1] - starts)
        ]
        return np.bincount(postings, minlength=len(self.sets.ids))

    def _find(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input positions and term ids of the tokens present in the index."""
        terms = np.searchsorted(self.vocabulary, tokens)
        positions = np.flatnonzero(self.vocabulary.take(terms, mode="clip") == tokens)
        return positions, terms[positions]


def _group_similar_sets(
    sets: TokenSets, radius: float
) -> Iterator[tuple[int, range, float]]:
    """Group consecutive sets within ``radius`` of the group's first set, yielding (base, neighbours, max distance)."""
    base, max_distance = 0, 0.0
    for member in range(1, len(sets.ids)):
        overlap = len(sets[member]) - len(_set_difference(sets[member], sets[base]))
        distance = 1 - overlap / (sets.sizes[member] + sets.sizes[base] - overlap)
        if distance <= radius:
            max_distance = max(max_distance, distance)
        else:
            yield base, range(base + 1, member), max_distance
            base, max_distance = member, 0.0
    yield base, range(base + 1, len(sets.ids)), max_distance


def _set_difference(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left[right.take(np.searchsorted(right, left), mode="clip") != left]
