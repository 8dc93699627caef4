"""Point-in-polygon spatial join.

A feature contains a point that lies inside an odd number of its rings and on none of them (even-odd rule).
Islands are included; holes, edges and vertices are excluded; ring order and orientation are
irrelevant (Hormann and Agathos, "The point in polygon problem for arbitrary polygons", 2001).
The test is exact for any finite coordinates, however close a point is to an edge.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.functions.coordinates import (
    CoordinateSystem,
    require_points_in_crs,
    get_crs,
)
from wattshed.functions.geometry import count_ray_crossings, point
from wattshed.operators.edges import Grid
from wattshed.operators.quadtree import Quadtree
from wattshed.workspace import checkpoint

# An indexed edge takes 48 bytes, so the grid's size bound keeps a broadcast under about 220 MB.
BROADCAST_EDGE_LIMIT = 500_000


@dataclass(frozen=True)
class RegionIndex:
    """A grid index of a layer's edges, for joining to rows that have ``lon`` and ``lat``.

    A ray cast due east from a point can only cross edges in the point's own band, so each point is tested
    against only a few edges. A layer within ``edge_limit`` is broadcast, which avoids shuffling the
    points. A larger layer is joined by cell, and adaptive query execution splits skewed cells.
    """

    grid: Grid
    cells: DataFrame
    edge_limit: int
    system: CoordinateSystem

    @classmethod
    def build(
        cls, features: DataFrame, edge_limit: int = BROADCAST_EDGE_LIMIT
    ) -> RegionIndex:
        """Index features that have the columns feature_id, region_id and rings."""
        grid = Grid.fit(features)
        cells = grid.cells(
            grid.strips(features.select("feature_id", "region_id", "rings"))
        )
        return cls(grid, cells, edge_limit, get_crs(features, "rings"))

    def stored(self) -> RegionIndex:
        """Return a checkpointed copy of the index, for jobs that join it many times."""
        return replace(self, cells=checkpoint(self.cells))

    def locate(self, points: DataFrame, how: str = "left") -> DataFrame:
        """Return one row per point and containing feature, with that feature's ``region_id``.

        With "left", an unmatched point is kept once with a null region; with "inner" it is dropped.
        """
        return self._join(points, _is_inside(), how).select(
            *points.columns, "region_id"
        )

    def with_names(self, points: DataFrame, column: str) -> DataFrame:
        """Deduplicate the points and add ``column``, a sorted array of the region ids of the containing features."""
        return (
            self.locate(points)
            .groupBy(*points.columns)
            .agg(F.sort_array(F.collect_list("region_id")).alias(column))
        )

    def outside(self, points: DataFrame) -> DataFrame:
        """Return the points that are not contained in any feature."""
        return self._join(points, _is_inside(), "left_anti")

    def relate(self, points: DataFrame) -> DataFrame:
        """Return one row per point and feature that contains or touches it, keeping unmatched points once.

        Adds ``region_id`` and ``relation``, which is 'inside', 'border' or 'outside'.
        """
        relation = (
            F.when(F.col("edges").isNull(), "outside")
            .when(_is_inside(), "inside")
            .otherwise("border")
        )
        joined = self._join(points, F.coalesce(_is_inside(), F.lit(True)), "left")
        return joined.select(*points.columns, "region_id", relation.alias("relation"))

    def _join(self, points: DataFrame, predicate: Column, how: str) -> DataFrame:
        require_points_in_crs(self.system, points)
        cells = (
            F.broadcast(self.cells)
            if self.grid.edge_count <= self.edge_limit
            else self.cells
        )
        coords = point()
        same_cell = [
            self.grid.band(coords["y"]) == F.col("band"),
            self.grid.column(coords["x"]) == F.col("column"),
        ]
        return points.join(
            cells, [*same_cell, F.expr("west <= lon AND lon <= east"), predicate], how
        )


def locate(
    points: DataFrame,
    features: DataFrame,
    how: str,
    edge_limit: int = BROADCAST_EDGE_LIMIT,
) -> DataFrame:
    """Join as in :meth:`RegionIndex.locate`, using a broadcast grid up to ``edge_limit`` and a quadtree above it."""
    index = RegionIndex.build(features, edge_limit)
    if index.grid.edge_count <= edge_limit:
        return index.locate(points, how)
    return Quadtree.build(features, points).locate(how)


def _is_inside() -> Column:
    """Return whether (lon, lat) is inside the feature that ``edges`` belong to, or null on its boundary."""
    return count_ray_crossings("edges") % 2 == 1
