"""A cover tree over one shard of integer vectors, for inner product search within score windows.

Each vector x is augmented with the component ``sqrt(R ** 2 - |x| ** 2)``, where R is the shard's largest norm,
and each query with a 0. This preserves inner products and places all points on one sphere, where the inner product
decreases with distance (Bachrach et al., 2014). A node's points lie within a radius of its centre, so a query's
inner product with the centre gives lower and upper bounds on its inner products with those points.

The children of a node at level i are more than ``BASE ** (i - 1)`` apart and cover its points within that
distance. The first child shares its parent's centre (Beygelzimer, Kakade and Langford, 2006).
"""

from __future__ import annotations

import heapq
import io
import math
from collections import deque
from typing import NamedTuple

import numpy as np

from wattshed.llm.arrays import concat_ranges, run_bounds
from wattshed.llm.routing import BOUND_TOLERANCE, MAX_SCORE, windows_overlap, norms

BASE = 1.3
# Points closer than this on the unit sphere are not split into separate nodes.
SMALLEST_RADIUS = 1e-6
# Sentinel for an empty result slot. Scores are clamped, so this is the only long below their range.
NO_SCORE = -MAX_SCORE - 1


class CoverTree(NamedTuple):
    """An array-backed cover tree, with rows stored in leaf order and nodes stored root first.

    A node covers the rows from ``starts`` to ``ends``, which lie within ``radii`` (at most ``BASE ** levels``) of
    the row at ``centres``. Its children run from its ``first_children`` entry up to the next node's entry. Rows from
    ``leaf_starts`` to ``ends`` belong to no child and form the node's leaf.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    centres: np.ndarray
    levels: np.ndarray
    radii: np.ndarray
    starts: np.ndarray
    leaf_starts: np.ndarray
    ends: np.ndarray
    first_children: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, leaf_rows: int
    ) -> CoverTree:
        """Build a tree from at least one row. Children too small to be worth traversing stay in the parent's leaf."""
        points = lift_to_unit_sphere(vectors)
        order = np.arange(len(ids))
        nodes, queue = [], deque([(0, 0, len(ids))])
        while queue:
            centre, start, end = queue.popleft()
            members = order[start:end].copy()
            first_child = len(nodes) + len(queue) + 1
            leaf_start = start
            distances = _chord_distances(points[members] @ points[centre])
            level = math.ceil(math.log(max(distances.max(), SMALLEST_RADIUS), BASE))
            if len(members) > leaf_rows and distances.max() > SMALLEST_RADIUS:
                new_centres, nearest = _select_cover_centres(
                    points[members], distances, BASE ** (level - 1)
                )
                sizes = np.bincount(nearest)
                is_child = sizes > leaf_rows // 8
                order[start:end] = members[np.lexsort((nearest, ~is_child[nearest]))]
                for child, size in zip(
                    np.append(centre, members[new_centres])[is_child], sizes[is_child]
                ):
                    queue.append((child, leaf_start, leaf_start + size))
                    leaf_start += size
            nodes.append(
                (centre, level, distances.max(), start, leaf_start, end, first_child)
            )
        centres, *columns, first_children = map(np.array, zip(*nodes))
        rows = ids[order], labels[order], _downcast_vectors(vectors[order])
        return cls(
            *rows,
            np.argsort(order)[centres],
            *columns,
            np.append(first_children, len(nodes)),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> CoverTree:
        stream = io.BytesIO(data)
        return cls(*[np.load(stream) for _ in cls._fields])

    def to_bytes(self) -> bytes:
        stream = io.BytesIO()
        for array in self:
            np.save(stream, array)
        return stream.getvalue()


class QueryBlock(NamedTuple):
    """A batch of queries, each with a row of score windows from ``lows`` to ``highs`` inclusive."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


class WindowSearch:
    """Best-first search of a cover tree for a batch of queries that share one priority queue.

    Finds the top ``k`` rows in each score window, breaking ties by smaller id. With ``same_label``, candidates are
    rows with the query's label, excluding the query itself; otherwise they are rows with a different label. After
    ``run``, ``scores`` and ``ids`` hold the results indexed by query, window and rank, and ``computed`` counts the
    inner products evaluated.
    """

    def __init__(
        self,
        tree: CoverTree,
        queries: QueryBlock,
        k: int,
        same_label: bool,
        leaf_rows: int,
    ) -> None:
        self._tree = tree
        self._queries = queries
        self._same_label = same_label
        self._leaf_rows = leaf_rows
        self._vectors = tree.vectors.astype(np.float64)
        self._reach = norms(queries.vectors) * norms(self._vectors).max()
        self.scores = np.full((*queries.lows.shape, k), NO_SCORE)
        self.ids = np.zeros_like(self.scores)
        self.computed = 0

    def run(self) -> WindowSearch:
        tree, heap = self._tree, []
        self._consider(np.arange(1), np.arange(len(self._reach)), heap)
        while heap:
            _, node, active, lower, upper = heapq.heappop(heap)
            # Results found since this node was queued may have raised the score thresholds above its upper bound.
            active = active[self._may_improve(active, lower, upper)]
            if len(active):
                for start in range(
                    tree.leaf_starts[node], tree.ends[node], self._leaf_rows
                ):
                    self._verify(
                        active,
                        slice(start, min(start + self._leaf_rows, tree.ends[node])),
                    )
                self._consider(
                    np.arange(*tree.first_children[node : node + 2]), active, heap
                )
        return self

    def _consider(self, nodes: np.ndarray, active: np.ndarray, heap: list) -> None:
        """Push each node onto the heap with the queries whose windows overlap its score bounds, if any."""
        scale = np.maximum(self._reach[active], 1)
        cosines = (
            self._vectors[self._tree.centres[nodes]]
            @ self._queries.vectors[active].T
            / scale
        )
        self.computed += cosines.size
        angles = np.arccos(cosines.clip(-1, 1))
        half_angles = 2 * np.arcsin(np.minimum(self._tree.radii[nodes] / 2, 1))
        for node, angle, half_angle in zip(nodes, angles, half_angles):
            lower = scale * (
                np.cos(np.minimum(angle + half_angle, np.pi)) - BOUND_TOLERANCE
            )
            upper = scale * (
                np.cos(np.maximum(angle - half_angle, 0)) + BOUND_TOLERANCE
            )
            if (can_improve := self._may_improve(active, lower, upper)).any():
                # Prioritise nodes whose centres score closest to a window's upper bound.
                target_cosines = np.minimum(
                    self._queries.highs[active].max(axis=1) / scale, 1
                )
                priority = np.abs(target_cosines - np.cos(angle))[can_improve].min()
                heapq.heappush(
                    heap,
                    (
                        priority,
                        node,
                        active[can_improve],
                        lower[can_improve],
                        upper[can_improve],
                    ),
                )

    def _floors(self, active: np.ndarray) -> np.ndarray:
        """Return the minimum score that can still enter each window's top k."""
        return np.maximum(self._queries.lows[active], self.scores[active, :, -1])

    def _may_improve(
        self, active: np.ndarray, lower: np.ndarray, upper: np.ndarray
    ) -> np.ndarray:
        return windows_overlap(
            self._floors(active),
            self._queries.highs[active],
            lower[:, None],
            upper[:, None],
        ).any(axis=1)

    def _verify(self, active: np.ndarray, rows: slice) -> None:
        """Compute exact scores and merge the rows that fall within each window into its top k."""
        queries, ids, (_, n_windows, k) = (
            self._queries,
            self._tree.ids[rows],
            self.scores.shape,
        )
        scores = exact_inner_products(queries.vectors[active], self._vectors[rows])
        self.computed += scores.size
        labels_match = queries.labels[active, None] == self._tree.labels[rows]
        is_allowed = (
            labels_match & (queries.ids[active, None] != ids)
            if self._same_label
            else ~labels_match
        )
        lows = self._floors(active)[..., None]
        highs = queries.highs[active, :, None]
        query, window, row = np.nonzero(
            (scores[:, None] >= lows) & (scores[:, None] <= highs) & is_allowed[:, None]
        )
        slots = active[query] * n_windows + window
        updated_slots = np.unique(slots)
        best_scores = self.scores.reshape(-1, k)
        best_ids = self.ids.reshape(-1, k)
        slots = np.concatenate([np.repeat(updated_slots, k), slots])
        scores = np.concatenate(
            [best_scores[updated_slots].ravel(), scores[query, row]]
        )
        ids = np.concatenate([best_ids[updated_slots].ravel(), ids[row]])
        order = np.lexsort((ids, ~scores, slots))
        top_k = order[
            concat_ranges(run_bounds(slots[order])[:-1], np.full(len(updated_slots), k))
        ].reshape(-1, k)
        best_scores[updated_slots], best_ids[updated_slots] = scores[top_k], ids[top_k]


def lift_to_unit_sphere(vectors: np.ndarray) -> np.ndarray:
    """Divide the vectors by the largest norm and append a component that gives each one unit norm."""
    vector_norms = norms(vectors)
    max_norm = max(vector_norms.max(), 1)
    return np.column_stack(
        [vectors / max_norm, np.sqrt(1 - np.square(vector_norms / max_norm))]
    )


def exact_inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products of integer-valued double vectors, as longs clamped to +/- ``MAX_SCORE``.

    Doubles are exact for sums below 2 ** 53; pairs that could exceed this fall back to Python integers.
    """
    may_lose_precision = norms(queries)[:, None] * norms(vectors) >= 2.0**52
    products = np.where(may_lose_precision, 0, queries @ vectors.T).astype(np.int64)
    for query, row in zip(*np.nonzero(may_lose_precision)):
        product = math.sumprod(map(int, queries[query]), map(int, vectors[row]))
        products[query, row] = max(-MAX_SCORE, min(product, MAX_SCORE))
    return products


def _select_cover_centres(
    points: np.ndarray, distances: np.ndarray, radius: float
) -> tuple[list[int], np.ndarray]:
    """Add centres by farthest-first traversal until every point is within ``radius`` of one.

    Return the new centres and each point's nearest centre. ``distances`` holds the distances to the initial
    centre, which has index 0.
    """
    new_centres = []
    nearest = np.zeros(len(points), np.int64)
    while not new_centres or distances.max() > radius:
        new_centres.append(distances.argmax())
        new_distances = _chord_distances(points @ points[new_centres[-1]])
        nearest[new_distances < distances] = len(new_centres)
        distances = np.minimum(distances, new_distances)
    return new_centres, nearest


def _chord_distances(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _downcast_vectors(vectors: np.ndarray) -> np.ndarray:
    """Downcast integer-valued doubles to the smallest signed integer type that fits, up to 32 bits."""
    max_abs = np.abs(vectors).max(initial=0)
    return (
        vectors.astype(np.min_scalar_type(-int(max_abs) - 1))
        if max_abs < 2**31
        else vectors
    )
