"""Exact top-k maximum inner product search using M-trees.

Vectors are sharded by routing object, and each shard is bulk-loaded into an M-tree stored as one row per
page (Ciaccia, Patella and Zezula, 1997). Queries are sent in batches to the shards that ``routing`` cannot
prune. Each tree is searched best-first, and Spark merges the per-shard results.

An M-tree requires a metric, so the problem is reduced to Euclidean nearest neighbour search. Each vector x is
augmented with the component ``sqrt(R^2 - |x|^2)``, where R is the largest norm in its shard, and each query q
with 0. Their squared distance is then ``|q|^2 + R^2 - 2 * dot(q, x)``, so the nearest vectors have the largest
inner products (Bachrach et al., 2014).

Vectors large enough to overflow an inner product are flagged as ``wide``. Pairs that include one are scored
separately, in tiles, using arbitrary-precision integers.
"""

from __future__ import annotations

import heapq
import math
from collections import deque
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.llm.arrays import (
    lengths_to_bounds,
    flatten_lists,
    to_list_column,
    to_matrix,
)
from wattshed.llm.frames import is_finite, tiles
from wattshed.llm.routing import BOUND_TOLERANCE, MAX_SCORE, RoutedIndex
from wattshed.operators.ranking import top_n_per_group
from wattshed.workspace import checkpoint

# The inner product of two vectors cannot overflow a long if both squared norms are below this threshold.
MAX_SQUARED_NORM = 2.0**62
NO_SCORE = -MAX_SCORE
# Scores are clamped to this magnitude, which preserves their order against any that fit a long. Never returned.
OVERFLOW_SENTINEL = 2**64
WIDE_TILE_ROWS = 2048
PAGE_SCHEMA = (
    "key long, shard long, page long, reach double, ids array<long>, vectors array<long>, "
    "to_parent array<double>, radii array<double>, children array<long>"
)


class Page(NamedTuple):
    """An M-tree node, storing each entry's distance to the parent routing object and its covering radius.

    Leaf entries have radius 0 and no children.
    """

    ids: np.ndarray
    vectors: np.ndarray
    to_parent: np.ndarray
    radii: np.ndarray
    children: np.ndarray


def quantise(vector: Column, scale: int) -> Column:
    """Quantise each component x to ``floor(scale * x)``, or to null if x is null or non-finite.

    Results are integer-valued doubles because they may overflow a long. Overflowing a double raises an error.
    """

    def quantise_component(value: Column) -> Column:
        scaled = value * scale
        # ``floor`` would clamp to the long range, and doubles of magnitude 2 ** 53 or more are already integers.
        floored = F.when(
            F.abs(scaled) < 2.0**53, F.floor(scaled).cast("double")
        ).when(is_finite(scaled), scaled)
        return floored.when(
            is_finite(value), F.raise_error("a scaled component does not fit a double")
        )

    return F.transform(vector.cast("array<double>"), quantise_component)


def top_k_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    *,
    skip_own_id: bool = True,
    shard_rows: int = 8192,
    query_rows: int = 16_384,
    page_entries: int = 128,
) -> DataFrame:
    """Return the ``k`` largest inner products for each query as (query_id, rank, vec_id, score).

    Both inputs need ``vec_id`` and an integer-valued ``embedding``; other columns are ignored. Scores are
    exact, and ties are broken by ascending id. ``skip_own_id`` excludes candidates with the query's id.
    A query with fewer than ``k`` candidates returns all of them, and a query with none returns no rows.

    Only vectors of the same dimension are compared. Rows with a null id, a null vector, or a null or
    non-finite component are dropped. Any norm is supported, and an error is raised only if a score in the
    result overflows a long. Duplicate candidates get consecutive ranks. Identical queries are
    deduplicated, and distinct queries with the same id share one ranking.
    """
    if min(k, shard_rows, query_rows, page_entries - 1) < 1:
        raise ValueError(
            "k and the block sizes must be positive, and a page must hold two entries"
        )
    queries, vectors = (
        checkpoint(df.withColumn("row_no", F.monotonically_increasing_id()))
        for df in (_prepare_vectors(queries).distinct(), _prepare_vectors(vectors))
    )
    wide_queries = queries.filter("wide")
    wide_vectors = vectors.filter("wide")
    candidates = _search_trees(
        _select_narrow_vectors(queries),
        _select_narrow_vectors(vectors),
        k,
        skip_own_id,
        shard_rows,
        query_rows,
        page_entries,
    )
    wide_pairs = [] if wide_queries.isEmpty() else [(wide_queries, vectors)]
    wide_pairs += (
        [] if wide_vectors.isEmpty() else [(queries.filter("NOT wide"), wide_vectors)]
    )
    for left, right in wide_pairs:
        scored = tiles(
            left, right, F.lit(1), min(shard_rows, query_rows, WIDE_TILE_ROWS), "row_no"
        ).applyInArrow(
            lambda query_batch, vector_batch: _score_wide_tile(
                query_batch, vector_batch, k, skip_own_id
            ),
            "query_id long, vec_id long, score decimal(20, 0)",
        )
        candidates = candidates.union(scored)
    top_k = top_n_per_group(
        candidates, ["query_id"], [F.desc("score"), F.asc("vec_id")], k
    )
    overflow_message = F.format_string(
        "the score of query %d and vector %d does not fit a long", "query_id", "vec_id"
    )
    score = F.coalesce(F.col("score").try_cast("long"), F.raise_error(overflow_message))
    return top_k.select(
        "query_id", F.col("rank_no").alias("rank"), "vec_id", score.alias("score")
    )


def _search_trees(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    skip_own_id: bool,
    shard_rows: int,
    query_rows: int,
    page_entries: int,
) -> DataFrame:
    """Return each query's top ``k`` candidates from every unpruned shard as (query_id, vec_id, score)."""
    index = RoutedIndex.build(
        vectors,
        F.lit(1),
        shard_rows,
        lambda shard: _bulk_load(shard, page_entries),
        PAGE_SCHEMA,
    )
    queries = queries.withColumnRenamed("row_no", "query")
    unbounded = queries.withColumns(
        {"lows": F.lit([NO_SCORE]), "highs": F.lit([MAX_SCORE])}
    )
    matches = index.search(
        unbounded,
        k,
        F.lit(1),
        query_rows,
        lambda batch, tree: _search_tile(batch, tree, k, skip_own_id),
    )
    with_query_ids = matches.join(
        queries.selectExpr("query", "id AS query_id"), "query"
    )
    return with_query_ids.selectExpr("query_id", "id AS vec_id", "score")


def build_tree(
    ids: np.ndarray, vectors: np.ndarray, page_entries: int
) -> tuple[list[Page], float]:
    """Build an M-tree and return its pages, root first, along with the maximum vector norm.

    A set too large for a leaf is split by sampling routing objects and assigning each vector to the nearest one.
    """
    squared_norms = np.square(vectors, dtype=np.float64).sum(axis=1)
    points = np.column_stack([vectors, np.sqrt(squared_norms.max() - squared_norms)])
    rng = np.random.default_rng(0)
    pages = []
    queue = deque([(np.arange(len(ids)), None)])
    while queue:
        entries, parent = queue.popleft()
        radii = np.zeros(len(entries))
        children = np.zeros(0, np.int64)
        if len(entries) > page_entries:
            members = rng.permutation(entries)
            entries = members[: min(page_entries, 2 * len(members) // page_entries)]
            # All norms are equal, so the nearest point has the largest inner product. Break ties round-robin.
            products = points[members] @ points[entries].T
            round_robin = np.arange(len(members)) % len(entries)
            is_tied = products[np.arange(len(members)), round_robin] == products.max(
                axis=1
            )
            is_tied[: len(entries)] = True
            nearest = np.where(is_tied, round_robin, products.argmax(axis=1))
            radii = np.zeros(len(entries))
            np.maximum.at(
                radii,
                nearest,
                np.linalg.norm(points[members] - points[entries[nearest]], axis=1),
            )
            children = len(pages) + len(queue) + 1 + np.arange(len(entries))
            queue.extend(
                (members[nearest == i], entry) for i, entry in enumerate(entries)
            )
        pivot = points[entries] if parent is None else points[parent]
        pages.append(
            Page(
                ids[entries],
                vectors[entries],
                np.linalg.norm(points[entries] - pivot, axis=1),
                radii,
                children,
            )
        )
    return pages, float(np.sqrt(squared_norms.max()))


class MTreeSearch:
    """Batched best-first search of one M-tree, always visiting the page nearest to any query next.

    After ``run``, ``scores`` and ``ids`` hold each query's results, and ``computed`` is the number of inner
    products evaluated.
    """

    def __init__(
        self, queries: np.ndarray, own_ids: np.ndarray | None, k: int, reach: float
    ) -> None:
        self.queries = queries
        self.own_ids = own_ids
        self.computed = 0
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.ids = np.zeros((len(queries), k), np.int64)
        self._squares = np.square(queries, dtype=np.float64).sum(axis=1) + reach**2
        self._limit = np.full(len(queries), np.inf)
        # Doubles multiply much faster than longs, and are exact while all sums stay below 2 ** 53.
        self._number = np.float64 if self._squares.max() < 2.0**53 else np.int64

    def run(self, pages: list[Page]) -> None:
        query_indices = np.arange(len(self.queries))
        heap = [(0.0, 0, query_indices, np.zeros(len(query_indices)), 0.0)]
        while heap:
            _, page_index, active, pivot_distances, radius = heapq.heappop(heap)
            page = pages[page_index]
            search_radius = self._limit[active]
            # Prune entries using stored distances and the triangle inequality before computing inner products.
            is_candidate = (
                np.abs(pivot_distances[:, None] - page.to_parent) - page.radii
                <= search_radius[:, None]
            )
            is_candidate[pivot_distances - radius > search_radius] = False
            active = active[is_candidate.any(axis=1)]
            entries = np.flatnonzero(is_candidate.any(axis=0))
            products = (
                self.queries[active].astype(self._number)
                @ page.vectors[entries].astype(self._number).T
            )
            self.computed += products.size
            if not len(page.children):
                self._offer(active, page.ids[entries], products.astype(np.int64))
                continue
            for entry, distances in zip(entries, self._distances(active, products.T)):
                child = page.children[entry]
                radius = page.radii[entry]
                if (in_range := distances - radius <= self._limit[active]).any():
                    lower_bound = distances[in_range].min() - radius
                    heapq.heappush(
                        heap,
                        (
                            lower_bound,
                            child,
                            active[in_range],
                            distances[in_range],
                            radius,
                        ),
                    )

    def require(self, active: np.ndarray, min_scores: np.ndarray) -> None:
        """Tighten the search radius of the active queries to prune entries that cannot reach ``min_scores``."""
        radius = self._distances(active, min_scores) + BOUND_TOLERANCE * np.sqrt(
            self._squares[active]
        )
        self._limit[active] = np.minimum(
            self._limit[active], np.where(min_scores == NO_SCORE, np.inf, radius)
        )

    def _distances(self, active: np.ndarray, products: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self._squares[active] - 2.0 * products, 0))

    def _offer(self, active: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        if self.own_ids is not None:
            scores[self.own_ids[active, None] == ids] = NO_SCORE
        can_improve = (scores >= self.scores[active, -1:]).any(axis=1)
        active = active[can_improve]
        scores = scores[can_improve]
        ids = np.hstack([self.ids[active], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self.scores[active], scores])
        top_k = np.lexsort((ids, -scores))[:, : self.scores.shape[1]]
        self.ids[active], self.scores[active] = np.take_along_axis(
            ids, top_k, 1
        ), np.take_along_axis(scores, top_k, 1)
        self.require(active, self.scores[active, -1])


def _prepare_vectors(df: DataFrame) -> DataFrame:
    """Return valid rows as (id, vector, key, wide), where ``key`` is the dimension and ``wide`` flags overflow risk."""
    df = df.select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector")
    )
    values = F.col("vector").cast("array<double>")
    squared_norm = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x * x)
    df = df.filter(F.col("id").isNotNull() & F.forall(values, is_finite))
    return df.withColumns(
        {"key": F.size("vector"), "wide": squared_norm >= MAX_SQUARED_NORM}
    )


def _select_narrow_vectors(df: DataFrame) -> DataFrame:
    return (
        df.filter("NOT wide")
        .drop("wide", "key")
        .withColumn("vector", F.col("vector").cast("array<long>"))
    )


def _score_wide_tile(
    query_batch: pa.Table, vector_batch: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    queries, candidates = (
        [(row["id"], [int(x) for x in row["vector"]]) for row in batch.to_pylist()]
        for batch in (query_batch, vector_batch)
    )
    results = []
    for query_id, query in queries:
        neg_scores = (
            (-math.sumprod(query, vector), vec_id)
            for vec_id, vector in candidates
            if not skip_own_id or vec_id != query_id
        )
        for neg_score, vec_id in heapq.nsmallest(k, neg_scores):
            results.append(
                {
                    "query_id": query_id,
                    "vec_id": vec_id,
                    "score": max(
                        -OVERFLOW_SENTINEL, min(-neg_score, OVERFLOW_SENTINEL)
                    ),
                }
            )
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.decimal128(20, 0)}
    )
    return pa.Table.from_pylist(results, schema)


def _bulk_load(shard: pa.Table, page_entries: int) -> pa.Table:
    # Input order is nondeterministic. Sort the rows so that a retried task builds identical pages.
    ids = shard["id"].to_numpy()
    vectors = to_matrix(shard["vector"])
    order = np.lexsort((*vectors.T, ids))
    pages, max_norm = build_tree(ids[order], vectors[order], page_entries)
    columns = {name: pa.repeat(shard[name][0], len(pages)) for name in ("key", "shard")}
    columns |= {"page": np.arange(len(pages)), "reach": np.full(len(pages), max_norm)}
    for name, arrays in zip(Page._fields, zip(*pages)):
        columns[name] = to_list_column(
            np.concatenate(arrays).ravel(),
            lengths_to_bounds([array.size for array in arrays]),
        )
    return pa.table(columns)


def _search_tile(
    batch: pa.Table, tree: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    tree, query_ids, queries = (
        tree.sort_by("page"),
        batch["id"].to_numpy(),
        to_matrix(batch["vector"]),
    )
    fields = (
        np.split(values, bounds[1:-1])
        for values, bounds in (flatten_lists(tree[name]) for name in Page._fields)
    )
    pages = [
        Page(ids, flat.reshape(len(ids), queries.shape[1]), *rest)
        for ids, flat, *rest in zip(*fields)
    ]
    search = MTreeSearch(
        queries, query_ids if skip_own_id else None, k, tree["reach"][0].as_py()
    )
    min_scores = to_matrix(batch["lows"])
    search.require(np.arange(len(batch)), min_scores[:, 0])
    search.run(pages)
    matches = query_indices, _ = np.nonzero(
        (search.scores != NO_SCORE) & (search.scores >= min_scores)
    )
    results = {
        "window": np.zeros_like(query_indices),
        "id": search.ids[matches],
        "score": search.scores[matches],
    }
    return pa.table({"query": batch["query"].take(query_indices)} | results)
