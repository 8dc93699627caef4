"""Extract edges from boundary features and assign them to grid cells.

Spark has no spatial join, so each spatial operator here uses an equi-join on grid cells
followed by an exact geometric test.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.functions.geometry import EDGE_COLUMNS, edge_length

# A detailed layer often arrives as a single file, so it is repartitioned before being exploded into edges.
EDGES_PER_TASK = 200_000
# Replication budget for features that span many grid columns, in extra copies per edge on average.
SPANNING_COPIES = 4


class Bounds(NamedTuple):
    """An inclusive bounding box. Empty input gives a zero-size box at the origin."""

    west: float
    south: float
    east: float
    north: float

    @classmethod
    def of_points(cls, points: DataFrame) -> Bounds:
        """Return the bounding box of the points, which must have finite ``lon`` and ``lat``."""
        return cls(
            *points.selectExpr("min(lon)", "min(lat)", "max(lon)", "max(lat)")
            .fillna(0)
            .first()
        )

    @classmethod
    def of_features(cls, features: DataFrame) -> Bounds:
        """Return the bounding box of all feature rings."""
        return cls.of_points(
            features.selectExpr("inline(flatten(rings)) AS (lon, lat)")
        )

    @property
    def extent(self) -> float:
        """The length of the longer side."""
        return max(self.east - self.west, self.north - self.south)

    def joined(self, other: Bounds) -> Bounds:
        """Return the smallest bounding box that contains both boxes."""
        return Bounds(*map(min, self[:2], other[:2]), *map(max, self[2:], other[2:]))

    def hold_point(self) -> Column:
        """Return a predicate that is true when (lon, lat) is within the bounding box."""
        return F.col("lon").between(self.west, self.east) & F.col("lat").between(
            self.south, self.north
        )


def edge_array(rings_col: str) -> str:
    """Return SQL for an array of (x1, y1, x2, y2) edges, one per pair of consecutive ring vertices."""
    edge = """if(a.y < b.y OR (a.y = b.y AND a.x <= b.x),
        struct(a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2), struct(b.x AS x1, b.y AS y1, a.x AS x2, a.y AS y2))"""
    edges = f"zip_with(slice(ring, 1, size(ring) - 1), slice(ring, 2, size(ring) - 1), (a, b) -> {edge})"
    return f"flatten(transform({rings_col}, ring -> {edges}))"


def feature_edges(features: DataFrame) -> DataFrame:
    """Explode features into one row per edge, replacing ``rings`` with (x1, y1, x2, y2)."""
    other_cols = [name for name in features.columns if name != "rings"]
    return features.selectExpr(*other_cols, f"inline({edge_array('rings')})")


def shared_borders(features: DataFrame) -> DataFrame:
    """Return (feature_a, feature_b, shared_length) for features that have edges with identical endpoints.

    An edge belongs to at most two features unless features overlap, so the number of pairs scales
    with border length rather than quadratically with the number of features.
    """
    features_by_edge = (
        feature_edges(features.select("feature_id", "rings"))
        .filter("x1 <> x2 OR y1 <> y2")
        .groupBy(*EDGE_COLUMNS)
        .agg(F.collect_set("feature_id").alias("owners"))
    )
    return (
        features_by_edge.withColumn("feature_a", F.explode("owners"))
        .withColumn("feature_b", F.explode("owners"))
        .filter("feature_a < feature_b")
        .groupBy("feature_a", "feature_b")
        .agg(F.sum(edge_length()).alias("shared_length"))
    )


@dataclass(frozen=True)
class Grid:
    """A spatial grid of thin latitude bands and longitude columns, sized for a set of features.

    Band height follows the resolution of the borders, so a feature has only a few edges per band even
    if its coastline has thousands. Column width follows the median feature width, so a feature with remote
    islands does not coarsen the whole grid. Both sizes are powers of two, which makes cell indices and
    cell boundaries exact in floating point.
    """

    band_height: float
    column_width: float
    edge_count: int

    @classmethod
    def fit(cls, features: DataFrame, height_factor: float = 2) -> Grid:
        """Size a grid in one aggregation. Band height is at least ``height_factor`` times the mean edge height.

        A wide feature is replicated to every column it spans. Columns are widened only enough to keep the total
        size of all cells within ``2 * (2 + 1 / height_factor) + SPANNING_COPIES`` times the edge count.
        """
        with_width = features.selectExpr(
            "rings",
            "array_max(flatten(rings).x) - array_min(flatten(rings).x) AS width",
        )
        agg_exprs = (
            "avg(y2 - y1)",
            "percentile(width, 0.5)",
            "avg(width)",
            "avg(width * (y2 - y1))",
            "count(*)",
        )
        avg_height, median_width, avg_width, avg_area, count = (
            feature_edges(with_width).selectExpr(*agg_exprs).fillna(0).first()
        )
        band_height = _next_power_of_two(height_factor * (avg_height or 1))
        min_column_width = (2 * avg_width + avg_area / band_height) / SPANNING_COPIES
        return cls(
            band_height,
            _next_power_of_two(max(median_width, min_column_width) or 1),
            count,
        )

    def band(self, y: Column) -> Column:
        """Return the band index for a latitude."""
        return F.floor(y / self.band_height)

    def column(self, x: Column) -> Column:
        """Return the grid column index for a longitude."""
        return F.floor(x / self.column_width)

    def strips(
        self, features: DataFrame, num_partitions: int | None = None
    ) -> DataFrame:
        """Return one row per feature and ``band``, with the band's ``edges`` and their ``west``/``east`` bounds."""
        group_keys = [*(name for name in features.columns if name != "rings"), "band"]
        if self.edge_count > EDGES_PER_TASK:
            features = features.repartition(
                math.ceil(self.edge_count / EDGES_PER_TASK), "feature_id"
            )
        bands = F.sequence(self.band(F.col("y1")), self.band(F.col("y2")))
        edges = feature_edges(features).withColumn("band", F.explode(bands))
        if num_partitions:
            edges = edges.repartition(num_partitions, *group_keys)
        return edges.groupBy(*group_keys).agg(
            F.expr("min(least(x1, x2)) AS west"),
            F.expr("max(greatest(x1, x2)) AS east"),
            F.expr("collect_list(struct(x1, y1, x2, y2)) AS edges"),
        )

    def cells(self, shapes: DataFrame) -> DataFrame:
        """Explode each row into one row per grid ``column`` between its ``west`` and ``east`` bounds."""
        columns = F.sequence(self.column(F.col("west")), self.column(F.col("east")))
        return shapes.withColumn("column", F.explode(columns))


def _next_power_of_two(value: float) -> float:
    return 2.0 ** math.ceil(math.log2(value))
