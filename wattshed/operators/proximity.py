"""Distance join between points and feature borders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.functions.coordinates import require_points_in_crs, get_crs
from wattshed.functions.geometry import (
    EDGE_COLUMNS,
    distance_to_edge,
    has_finite_coordinates,
)
from wattshed.operators.edges import feature_edges
from wattshed.operators.joins import broadcast_if_small

# At about 100 bytes per (edge, cell) row, this caps the broadcast at roughly 200 MB.
BROADCAST_EDGE_LIMIT = 2_000_000


def border_distances(
    points: DataFrame, features: DataFrame, radius: float
) -> DataFrame:
    """Return (lon, lat, feature_id, region_id, distance) for each feature border within ``radius`` of a point.

    Coordinates are deduplicated before distances are computed. Grid cells are slightly wider than
    the radius, so every edge in range falls in the 3x3 neighbourhood of a point's cell.
    """
    require_points_in_crs(get_crs(features, "rings"), points)
    cell_size = radius * 1.001
    edges = broadcast_if_small(
        _edges_by_cell(features, cell_size), BROADCAST_EDGE_LIMIT
    )
    cell_x = F.floor(F.col("lon") / cell_size)
    cell_y = F.floor(F.col("lat") / cell_size)
    return (
        points.filter(has_finite_coordinates())
        .select("lon", "lat")
        .distinct()
        .withColumn("cell_x", _explode_with_neighbours(cell_x))
        .withColumn("cell_y", _explode_with_neighbours(cell_y))
        .join(edges, ["cell_x", "cell_y"])
        .groupBy("lon", "lat", "feature_id", "region_id")
        .agg(F.min(distance_to_edge()).alias("distance"))
        .filter(F.col("distance") <= radius)
    )


def _explode_with_neighbours(cell: Column) -> Column:
    return F.explode(
        F.array(*[F.try_add(cell, F.lit(offset)) for offset in (-1, 0, 1)])
    )


def _edges_by_cell(features: DataFrame, cell_size: float) -> DataFrame:
    """Assign each edge to the cells along it, using segments of at most one cell rather than its bounding box."""

    def explode_segment_cells(axis: str) -> Column:
        start, stop = (
            f"{axis}1 + ({axis}2 - {axis}1) * {step} / pieces"
            for step in ("(piece - 1)", "piece")
        )
        return F.explode(
            F.sequence(
                F.floor(F.expr(start) / cell_size), F.floor(F.expr(stop) / cell_size)
            )
        )

    return (
        feature_edges(features.select("feature_id", "region_id", "rings"))
        .withColumn(
            "pieces", F.floor(F.expr("greatest(abs(x2 - x1), y2 - y1)") / cell_size) + 1
        )
        .withColumn("piece", F.expr("explode(sequence(1, pieces))"))
        .withColumn("cell_x", explode_segment_cells("x"))
        .withColumn("cell_y", explode_segment_cells("y"))
        .select("cell_x", "cell_y", "feature_id", "region_id", *EDGE_COLUMNS)
    )
