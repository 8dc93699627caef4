"""Compute Voronoi cells: for each site, the area closer to it than to any other site.

Each cell starts as the bounding box of all sites and is clipped by its bisectors with the sites in the
surrounding 3x3 grid squares. A cell is finished once its radius is less than half a square's side, at which
point its site has also clipped every adjacent cell. Finished sites are therefore removed, and the rest are
processed on a coarser grid. Dense urban areas finish on fine grids and sparse rural areas on coarse ones, so
the number of sites per square stays small unless very many are exactly collinear or cocircular.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.operators.edges import Bounds
from wattshed.session import register_pickle_by_value
from wattshed.workspace import checkpoint

register_pickle_by_value(__name__)

SITES_PER_SQUARE = 500
GRID_GROWTH = 8
MIN_SQUARE_SIDE = 2.0**-40
DISTANCES_PER_BATCH = 1 << 21
# Cell vertices are stored as (x, y, x, y, ...) offsets from the cell's site to limit floating-point error.
CLIPPED_CELLS_SCHEMA = (
    "lon double, lat double, corners array<double>, is_finished boolean"
)


def voronoi_cells(
    sites: DataFrame, bounds: Bounds, sites_per_square: int = SITES_PER_SQUARE
) -> DataFrame:
    """Return (lon, lat, rings) with each cell clipped to ``bounds``. Sites (lon, lat) must be distinct and finite.

    Sites outside the bounds are treated like any other. Cells that don't intersect the bounds are omitted.
    """
    pending = checkpoint(
        sites.selectExpr("lon", "lat", "CAST(NULL AS array<double>) AS corners")
    )
    envelope = west, south, east, north = Bounds.of_points(pending).joined(bounds)
    outline = [(west, south), (west, north), (east, north), (east, south)]
    corners = [
        offset for x, y in outline for offset in (x - F.col("lon"), y - F.col("lat"))
    ]
    pending = pending.withColumn("corners", F.array(*corners))
    finished = []
    side = _initial_side_length(pending, envelope, sites_per_square)
    while True:
        clipped = checkpoint(_clip_cells_on_grid(pending, side, bounds))
        finished.append(clipped.filter("is_finished AND size(corners) >= 6"))
        pending = clipped.filter("NOT is_finished").drop("is_finished")
        if not (remaining := pending.count()):
            break
        side = side * GRID_GROWTH if remaining > sites_per_square else math.inf
    vertex_expr = "struct(lon + corners[n % size(corners)] AS x, lat + corners[n % size(corners) + 1] AS y)"
    ring_expr = f"transform(sequence(0, size(corners), 2), n -> {vertex_expr})"
    return reduce(DataFrame.union, finished).selectExpr(
        "lon", "lat", f"array({ring_expr}) AS rings"
    )


def _initial_side_length(sites: DataFrame, envelope: Bounds, limit: int) -> float:
    """Return a power-of-two side length with at most ``limit`` sites per square, or infinity if all fit in one."""
    side, max_count = math.inf, sites.count()
    while max_count > limit and side > MIN_SQUARE_SIDE:
        side = 2.0 ** math.floor(
            math.log2(
                max(
                    min(side, envelope.extent) * math.sqrt(limit / max_count),
                    MIN_SQUARE_SIDE,
                )
            )
        )
        max_count = (
            _assign_squares(sites, side)
            .groupBy("column", "row")
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
    return side


def _assign_squares(sites: DataFrame, side: float) -> DataFrame:
    return sites.withColumns(
        {"column": F.floor(F.col("lon") / side), "row": F.floor(F.col("lat") / side)}
    )


def _clip_cells_on_grid(cells: DataFrame, side: float, bounds: Bounds) -> DataFrame:
    """Clip cells per grid square, replicating each site to the eight neighbouring squares."""
    bbox = tuple(bounds)
    num_partitions = cells.sparkSession.sparkContext.defaultParallelism
    replicated = _assign_squares(cells, side).selectExpr(
        "*", "explode(sequence(0, 8)) AS n"
    )
    replicated = replicated.selectExpr(
        "column + n % 3 - 1 AS column",
        "row + n div 3 - 1 AS row",
        "lon",
        "lat",
        "if(n = 4, corners, NULL) AS corners",
    )
    squares = replicated.repartition(num_partitions, "column", "row").groupBy(
        "column", "row"
    )
    return squares.applyInArrow(
        lambda square: _clip_cells_in_square(square, side, bbox), CLIPPED_CELLS_SCHEMA
    )


def _clip_cells_in_square(
    square: pa.Table, side: float, bbox: tuple[float, ...]
) -> pa.Table:
    """Clip one square's cells. Points are complex numbers, and each polygon is a row padded with its last vertex."""
    square = square.sort_by([("lon", "ascending"), ("lat", "ascending")])
    neighbours = _sites_as_complex(square)
    local_cells = square.filter(square["corners"].is_valid())
    polygons, is_finished = [], []
    for batch in local_cells.to_batches(max(DISTANCES_PER_BATCH // len(neighbours), 1)):
        rings, sites = [
            np.array(row).view(complex) for row in batch["corners"].to_pylist()
        ], _sites_as_complex(batch)
        width = max(map(len, rings))
        clipped = _clip_by_bisectors(
            np.array([_pad_polygons(row, width) for row in rings]),
            neighbours - sites[:, None],
        )
        done = 2 * np.abs(clipped).max(axis=1) < side
        for normal, limit in zip(
            (-1, -1j, 1, 1j), (-bbox[0], -bbox[1], bbox[2], bbox[3])
        ):
            clipped = _clip_to_half_plane(
                clipped,
                np.where(
                    done[:, None],
                    _dot_product(clipped + sites[:, None], normal) - limit,
                    0,
                ),
            )
        polygons += [row[row != np.roll(row, -1)].view(float) for row in clipped]
        is_finished += done.tolist()
    results = {
        "corners": pa.array(polygons, pa.list_(pa.float64())),
        "is_finished": pa.array(is_finished, pa.bool_()),
    }
    return pa.table({"lon": local_cells["lon"], "lat": local_cells["lat"]} | results)


def _clip_by_bisectors(polygons: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
    """Clip each polygon (site at the origin) by its neighbours' bisectors, nearest first, until none can intersect."""
    neighbours = np.take_along_axis(
        neighbours, np.argsort(np.abs(neighbours), axis=1), axis=1
    )
    active = np.arange(len(polygons))
    for rank in range(1, neighbours.shape[1]):
        active = active[
            np.abs(neighbours[active, rank]) < 2 * np.abs(polygons[active]).max(axis=1)
        ]
        if not len(active):
            break
        nearest = neighbours[active, rank, None]
        signed_dist = _dot_product(polygons[active] - nearest / 2, nearest)
        if (needs_clip := (signed_dist > 0).any(axis=1)).any():
            clipped = _clip_to_half_plane(
                polygons[active[needs_clip]], signed_dist[needs_clip]
            )
            polygons = _pad_polygons(polygons, clipped.shape[1])
            polygons[active[needs_clip]] = clipped
    return polygons


def _clip_to_half_plane(polygons: np.ndarray, signed_dist: np.ndarray) -> np.ndarray:
    """Clip convex polygons to a half-plane, given each vertex's signed distance from its edge (positive is outside)."""
    next_vertices = np.roll(polygons, -1, axis=1)
    next_dist = np.roll(signed_dist, -1, axis=1)
    crosses = (signed_dist > 0) != (next_dist > 0)
    intersections = polygons + (next_vertices - polygons) * (
        signed_dist / np.where(crosses, signed_dist - next_dist, 1)
    )
    vertices = np.stack([polygons, intersections], axis=2).reshape(len(polygons), -1)
    keep_mask = np.stack(
        [(signed_dist <= 0) & (polygons != next_vertices), crosses], axis=2
    ).reshape(vertices.shape)
    counts = keep_mask.sum(axis=1, keepdims=True)
    indices = np.minimum(
        np.arange(max(counts.max(), polygons.shape[1])), np.maximum(counts - 1, 0)
    )
    return np.take_along_axis(
        vertices,
        np.take_along_axis(np.argsort(~keep_mask, axis=1, stable=True), indices, 1),
        1,
    )


def _sites_as_complex(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return rows["lon"].to_numpy() + 1j * rows["lat"].to_numpy()


def _dot_product(points: np.ndarray, direction: np.ndarray | complex) -> np.ndarray:
    return (points * np.conj(direction)).real


def _pad_polygons(polygons: np.ndarray, width: int) -> np.ndarray:
    return (
        polygons
        if polygons.shape[-1] == width
        else polygons.take(np.arange(width), axis=-1, mode="clip")
    )
