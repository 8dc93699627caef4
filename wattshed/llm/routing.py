"""Query routing for sharded exact inner-product search, which prunes most shards for each query.

Each vector is assigned to the cell of its nearest pivot, and oversized cells are split into shards. A cell's
covering radius bounds its inner products with a query, like a node's radius in a metric tree. Each query first
searches its most promising (home) shard. Those results raise its minimum score, and it then probes only the
cells that can reach that score.

Pivots are chosen by farthest-first traversal of a bounded sample, but radii are computed over all rows, so
results are exact. If the vectors are not clustered, no cell can be pruned and every shard receives every query.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.llm.arrays import (
    lengths_to_bounds,
    flatten_lists,
    to_list_column,
    to_matrix,
    owners,
    chunk_slices,
    concat_ranges,
    single,
)
from wattshed.llm.frames import (
    block_counts,
    cogroup_by_keys,
    replicate_across_salts,
    salt_rows,
    is_sample_candidate,
)
from wattshed.workspace import checkpoint

# A cell's key is its vector dimension * MAX_CELLS + its pivot index.
MAX_CELLS = 4096
SAMPLE_ROWS_PER_CELL = 16
# Maximum number of vector components in the sample, which also bounds the size of the broadcast pivots.
MAX_SAMPLE_VALUES = 1 << 22
# Bounds are widened by this fraction of the largest possible inner product, well above any rounding error.
BOUND_TOLERANCE = 1e-6
MAX_SCORE = np.iinfo(np.int64).max
MATCHES_SCHEMA = "query long, window long, id long, score long"
# Maps vector dimension to (pivots, covering radii). An empty cell has radius -inf.
Cells = dict[int, tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class RoutedIndex:
    """A checkpointed ``index`` per (key, shard), the number of ``shards`` per oversized cell, and the cell bounds.

    Queries are rows of (query, vector, lows, highs, ...), where ``query`` is a unique id. Each requests the top
    scores within one or more score windows, from ``lows`` to ``highs`` inclusive.
    """

    index: DataFrame
    shards: DataFrame
    cells: Broadcast[Cells]

    @classmethod
    def build(
        cls,
        df: DataFrame,
        weight: Column,
        target_weight: int,
        index_shard: Callable[[pa.Table], pa.Table],
        schema: str,
    ) -> RoutedIndex:
        """Index materialized rows with a ``vector`` and a unique ``row_no``, in shards of about ``target_weight``."""
        sc = df.sparkSession.sparkContext
        pivots_by_dim = sc.broadcast(_select_routers(df, weight, target_weight))

        @F.arrow_udf("key long, distance double")
        def assign_cell(vectors: pa.Array) -> pa.Array:
            return _nearest_router(vectors, pivots_by_dim.value)

        assigned = checkpoint(
            df.withColumn("cell", assign_cell("vector")).select(*df.columns, "cell.*")
        )
        cells = {
            dim: (pivots, np.full(len(pivots), -np.inf))
            for dim, pivots in pivots_by_dim.value.items()
        }
        routed = assigned.filter(F.size("vector").isin(list(cells)))
        for key, radius in routed.groupBy("key").agg(F.max("distance")).collect():
            _, radii = cells[key // MAX_CELLS]
            radii[key % MAX_CELLS] = radius
        shard_counts = block_counts(assigned, weight, target_weight)
        sharded = salt_rows(assigned, shard_counts, "shard", "row_no").groupBy(
            "key", "shard"
        )
        return cls(
            checkpoint(sharded.applyInArrow(index_shard, schema)),
            shard_counts,
            sc.broadcast(cells),
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        weight: Column,
        target_weight: int,
        search_shard: Callable[..., pa.Table],
    ) -> DataFrame:
        """Return ``MATCHES_SCHEMA`` rows that include the top ``k`` for each window of the materialized ``queries``.

        ``search_shard`` returns one shard's matches, given a query block of about ``target_weight`` and the shard's index.
        """

        def run_probes(probes: DataFrame) -> DataFrame:
            key_columns = {"cell": F.col("key"), "key": F.xxhash64("key", "shard")}
            probes = probes.withColumns(key_columns)
            index = self.index.withColumns(key_columns)
            salt_counts = block_counts(probes, weight, target_weight)
            sides = salt_rows(
                probes, salt_counts, "block", "query"
            ), replicate_across_salts(index, salt_counts, "block")
            return cogroup_by_keys(*sides, "cell", "shard", "block").applyInArrow(
                lambda block, shard: (
                    search_shard(block, shard)
                    if len(block) and len(shard)
                    else _empty_matches()
                ),
                MATCHES_SCHEMA,
            )

        home_probes = checkpoint(
            salt_rows(
                self.visits(queries, best_only=True), self.shards, "shard", "query"
            )
        )
        home_matches = checkpoint(run_probes(home_probes))
        min_scores = (
            home_matches.groupBy("query", "window")
            .agg(F.when(F.count("*") == k, F.min("score")).alias("floor"))
            .groupBy("query")
            .agg(
                F.map_from_entries(F.collect_list(F.struct("window", "floor"))).alias(
                    "floors"
                )
            )
        )
        narrowed = home_probes.join(min_scores, "query", "left").selectExpr(
            *(name for name in queries.columns if name != "lows"),
            "transform(lows, (low, window) -> greatest(low, floors[bigint(window)])) AS lows",
            "struct(key, shard) AS home",
        )
        remaining_probes = replicate_across_salts(
            self.visits(narrowed), self.shards, "shard"
        ).filter("struct(key, shard) <> home")
        return home_matches.union(run_probes(checkpoint(remaining_probes.drop("home"))))

    def visits(self, queries: DataFrame, best_only: bool = False) -> DataFrame:
        """Pair each query with the ``key`` of every cell whose bounds overlap one of its windows, or only the best cell."""
        cells = self.cells

        @F.arrow_udf("array<long>")
        def find_cell_keys(
            vectors: pa.Array, lows: pa.Array, highs: pa.Array
        ) -> pa.Array:
            return _cells_to_probe(
                vectors, *window_matrices(lows, highs), cells.value, best_only
            )

        return queries.withColumn(
            "key", F.explode(find_cell_keys("vector", "lows", "highs"))
        )


def norms(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row."""
    return np.linalg.norm(vectors, axis=1)


def windows_overlap(
    lows: np.ndarray, highs: np.ndarray, min_scores: np.ndarray, max_scores: np.ndarray
) -> np.ndarray:
    """Return whether each window overlaps ``[min_scores, max_scores]``, whose bounds saturate at the int64 limits."""
    return np.maximum(lows, np.minimum(min_scores, MAX_SCORE)) <= np.minimum(
        highs, np.maximum(max_scores, -MAX_SCORE)
    )


def window_matrices(lows: pa.Array, highs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert lists of window bounds to low and high matrices, padded with empty windows."""
    (low_values, bounds), (high_values, _) = flatten_lists(lows), flatten_lists(highs)
    shape = (len(lows), np.diff(bounds).max())
    indices = (owners(bounds), concat_ranges(0, np.diff(bounds)))
    low_matrix = np.full(shape, MAX_SCORE)
    high_matrix = np.full(shape, -MAX_SCORE)
    low_matrix[indices], high_matrix[indices] = low_values, high_values
    return low_matrix, high_matrix


def _empty_matches() -> pa.Table:
    return pa.table(
        dict.fromkeys(("query", "window", "id", "score"), np.zeros(0, np.int64))
    )


def _select_routers(
    df: DataFrame, weight: Column, target_weight: int
) -> dict[int, np.ndarray]:
    """Select about one pivot per shard, keyed by vector dimension. Dimensions missing from the sample get none."""
    num_rows, total_weight, max_width = df.agg(
        F.count("*"), F.sum(weight), F.max(F.size("vector")) + 1
    ).first()
    if not num_rows:
        return {}
    sample_size = min(
        min(math.ceil(total_weight / target_weight), MAX_CELLS) * SAMPLE_ROWS_PER_CELL,
        MAX_SAMPLE_VALUES // max_width,
    )
    row_hash = F.xxhash64("row_no")
    sample = (
        df.filter(is_sample_candidate(row_hash, sample_size, F.lit(num_rows)))
        .orderBy(row_hash)
        .limit(sample_size)
        .select("vector")
        .toArrow()
    )
    pivots_by_dim = {}
    for dim, _, vectors in _batch_by_length(
        single(sample["vector"]), MAX_SAMPLE_VALUES
    ):
        selected = [0]
        distances = norms(vectors - vectors[0])
        while (
            len(selected) * SAMPLE_ROWS_PER_CELL < len(vectors) and distances.max() > 0
        ):
            selected.append(distances.argmax())
            distances = np.minimum(distances, norms(vectors - vectors[selected[-1]]))
        pivots_by_dim[dim] = vectors[selected]
    return pivots_by_dim


def _batch_by_length(
    vectors: pa.Array, batch_size: int = 512
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (dimension, row indices, matrix) for each batch of vectors with the same dimension."""
    dims = vectors.value_lengths().to_numpy()
    for dim in np.unique(dims).tolist():
        rows = np.flatnonzero(dims == dim)
        for chunk in chunk_slices(np.ones(len(rows), np.int64), batch_size):
            yield dim, rows[chunk], to_matrix(vectors.take(rows[chunk])).astype(
                np.float64
            )


def _nearest_router(column: pa.Array, pivots_by_dim: dict[int, np.ndarray]) -> pa.Array:
    keys = np.zeros(len(column), np.int64)
    distances = np.zeros(len(column))
    for dim, rows, vectors in _batch_by_length(column):
        pivots = pivots_by_dim.get(dim, np.zeros((1, dim)))
        nearest = (np.square(norms(pivots)) - 2 * vectors @ pivots.T).argmin(axis=1)
        keys[rows], distances[rows] = dim * MAX_CELLS + nearest, norms(
            vectors - pivots[nearest]
        )
    return pa.StructArray.from_arrays([keys, distances], ["key", "distance"])


def _cells_to_probe(
    column: pa.Array, lows: np.ndarray, highs: np.ndarray, cells: Cells, best_only: bool
) -> pa.Array:
    """Return the cell keys to probe per query q. A vector within r of pivot c scores within ``|q| * r`` of ``dot(q, c)``."""
    query_indices, keys = [], []
    for dim, rows, vectors in _batch_by_length(column):
        should_probe = np.ones((len(rows), 1), bool)
        if dim in cells:
            pivots, radii = cells[dim]
            products = vectors @ pivots.T
            margins = np.maximum(norms(vectors), 1)[:, None] * (
                radii + BOUND_TOLERANCE * (radii + norms(pivots))
            )
            windows = zip(lows[rows].T[..., None], highs[rows].T[..., None])
            should_probe = np.any(
                [
                    windows_overlap(low, high, products - margins, products + margins)
                    for low, high in windows
                ],
                axis=0,
            )
            if best_only:
                target_scores = np.minimum(
                    highs[rows].max(axis=1), products.max(axis=1)
                )
                best_cell = np.where(
                    should_probe, np.abs(target_scores[:, None] - products), np.inf
                ).argmin(axis=1)
                should_probe &= np.arange(len(pivots)) == best_cell[:, None]
        row, cell = np.nonzero(should_probe)
        query_indices.append(rows[row])
        keys.append(dim * MAX_CELLS + cell)
    query_indices = np.concatenate(query_indices)
    keys = np.concatenate(keys)
    return to_list_column(
        keys[np.argsort(query_indices)],
        lengths_to_bounds(np.bincount(query_indices, minlength=len(lows))),
    )
