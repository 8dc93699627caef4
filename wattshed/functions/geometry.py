"""Planar geometry in unprojected degrees, with x as longitude and y as latitude.

Points use the columns (lon, lat). Edges use the columns (x1, y1, x2, y2), with the lower endpoint
first, or the western endpoint if the edge is horizontal. Orientation tests are exact; lengths,
distances and areas are computed in double precision.

Formulas are written as SQL strings, which stay close to the mathematical notation and are sent to
the JVM in a single call.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattshed.functions.coordinates import WGS84, CoordinateSystem
from wattshed.functions.orientation import orientation

EDGE_COLUMNS = ("x1", "y1", "x2", "y2")


def has_finite_coordinates() -> Column:
    """Check that both coordinates are finite. NaN fails because Spark orders it above infinity."""
    return F.expr("abs(lon) < double('inf') AND abs(lat) < double('inf')")


def point() -> Column:
    """Return the coordinates as a ``struct<x, y>``, or null unless both are finite."""
    return F.when(has_finite_coordinates(), F.expr("struct(lon AS x, lat AS y)"))


def point_columns(crs: CoordinateSystem = WGS84) -> list[Column]:
    """Return the ``x`` and ``y`` columns of :func:`point` with coordinate system metadata."""
    return [point()[axis].alias(axis, metadata=crs.metadata) for axis in "xy"]


def is_valid_lon_lat() -> Column:
    """Check that longitude and latitude are within their valid ranges."""
    return F.expr("abs(lon) <= 180 AND abs(lat) <= 90")


def edge_length() -> Column:
    """Return the Euclidean distance between an edge's endpoints."""
    return F.expr(_norm("x2 - x1", "y2 - y1"))


def count_ray_crossings(edges: str) -> Column:
    """Count the edges in an array crossed by a ray cast east from the point; null if the point is on an edge.

    Each edge includes its lower endpoint and excludes its upper one, so a ray through a vertex counts once.
    """
    side = orientation(("e.x1", "e.y1"), ("e.x2", "e.y2"), ("lon", "lat"))
    return F.expr(f"""aggregate({edges}, 0, (crossed, e) -> crossed + CASE
        WHEN lat < e.y1 OR lat > e.y2 OR lon > greatest(e.x1, e.x2) THEN 0
        WHEN lon < least(e.x1, e.x2) THEN int(lat < e.y2)
        ELSE map(-1, 0, 1, int(lat < e.y2))[{side}]
    END)""")


def distance_to_edge() -> Column:
    """Return the shortest distance from the point to the edge; exactly 0 if the point is on the edge."""
    dot_product = "(lon - x1) * (x2 - x1) + (lat - y1) * (y2 - y1)"
    return F.expr(f"""CASE
        WHEN {dot_product} <= 0 THEN {_norm("lon - x1", "lat - y1")}
        WHEN {dot_product} >= (x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1) THEN {_norm("lon - x2", "lat - y2")}
        ELSE try_divide(abs((x2 - x1) * (lat - y1) - (y2 - y1) * (lon - x1)), {_norm("x2 - x1", "y2 - y1")})
    END""")


def mean_horizontal_distance(side: str, other_side: str) -> Column:
    """Return the mean horizontal distance between two sides that span the same y range.

    Each argument is a column prefix: the side's x coordinate runs from ``<side>_low`` to ``<side>_high``.
    """
    dx_low = f"({side}_low - {other_side}_low)"
    dx_high = f"({side}_high - {other_side}_high)"
    return F.expr(f"""CASE
        WHEN {dx_low} * {dx_high} >= 0 THEN abs({dx_low} + {dx_high}) / 2
        ELSE try_divide({dx_low} * {dx_low} + {dx_high} * {dx_high}, 2 * abs({dx_low} - {dx_high}))
    END""")


def area_moments(rings: str) -> Column:
    """Compute area moments with the shoelace formula, as ``struct<weight, x, y>``.

    Holes must have the opposite winding order to their exterior rings. The centroid lies ``x / weight``
    east and ``y / weight`` north of the first vertex. Using that vertex as the origin keeps the products
    small, which limits rounding error.
    """
    ax, ay, bx, by = (
        f"(ring[{i}].{axis} - {rings}[0][0].{axis})"
        for i in ("i - 1", "i")
        for axis in "xy"
    )
    cross = f"({ax} * {by} - {bx} * {ay})"
    return F.expr(
        f"""aggregate({rings}, struct(0D AS weight, 0D AS x, 0D AS y), (so_far, ring) ->
        aggregate(sequence(1, size(ring) - 1), so_far, (sums, i) -> struct(
            sums.weight + 3 * {cross} AS weight,
            sums.x + ({ax} + {bx}) * {cross} AS x,
            sums.y + ({ay} + {by}) * {cross} AS y)))"""
    )


def _norm(dx: str, dy: str) -> str:
    return f"sqrt(({dx}) * ({dx}) + ({dy}) * ({dy}))"
