"""Quadtree point-in-polygon join for layers that are too large to broadcast.

Each feature is tiled with squares. A square that intersects no edge is either fully inside the feature and matches
its points without a test, or fully outside and is dropped. Other squares are subdivided until they are small relative
to the feature and contain few vertices. Squares with very many points are also subdivided, to avoid join key skew.

Each square stores the ``edges`` that intersect it and ``steps``, the y coordinates at which the number of edges to
its east changes parity. Ray crossings can then be counted from the square alone, using the same exact test as
``containment``, so both joins return the same rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.functions.coordinates import require_points_in_crs, get_crs
from wattshed.functions.geometry import count_ray_crossings
from wattshed.functions.orientation import fast_orientation
from wattshed.operators.edges import Bounds, edge_array
from wattshed.operators.joins import broadcast_if_small, join_salted
from wattshed.workspace import checkpoint

FEATURE_COLUMNS = ["feature_id", "region_id", "extent"]
# A square's ``side`` is a power of four and its corner is a multiple of it, so its bounds are exact in floating point.
SQUARE_KEYS = ["side", "west", "south"]
# Each iteration splits squares into quadrants twice, which halves the number of levels probed per point.
SIDE_RATIO = 4
MAX_SPLITS = 10
# Minimum ratio of a feature's extent to the side length of the squares along its border.
SQUARES_ACROSS = 16
VERTICES_PER_SQUARE = 8
POINTS_PER_SQUARE = 250_000
# Dense squares are detected by sampling. A square at the point limit contributes about this many samples.
SAMPLES_PER_DENSE_SQUARE = 256
# Number of 64-bit words in the broadcast bitmap that prefilters probes. It does not grow with the layer.
BITMAP_WORDS = 1 << 18
EMPTY_STEPS_SQL = "CAST(array() AS array<double>)"


@dataclass(frozen=True)
class Quadtree:
    """A spatial index built for a set of points, with checkpointed ``leaves`` and (point, square) ``probes``."""

    leaves: DataFrame
    probes: DataFrame
    points: DataFrame

    @classmethod
    def build(
        cls,
        features: DataFrame,
        points: DataFrame,
        max_vertices: int = VERTICES_PER_SQUARE,
        max_points: int = POINTS_PER_SQUARE,
    ) -> Quadtree:
        """Index features (feature_id, region_id, rings) for joining to points with ``lon`` and ``lat``.

        A square is split if it exceeds ``max_vertices`` of a feature, or roughly ``max_points`` distinct points.
        """
        require_points_in_crs(get_crs(features, "rings"), points)
        bounds = Bounds.of_features(features)
        points = checkpoint(points)
        sides = _side_lengths(bounds)
        distinct_points = checkpoint(
            points.select("lon", "lat").filter(bounds.hold_point()).distinct()
        )
        dense_squares = _find_dense_squares(distinct_points, sides[:-1], max_points)
        is_coarse = f"size(edges) > 0 AND (side * {SQUARES_ACROSS} > extent OR {_vertex_count()} > {max_vertices})"
        split_sql = f"side > {sides[-1]}D AND (is_crowded IS NOT NULL OR {is_coarse})"
        squares = _root_squares(features, sides)
        leaves = []
        leaf_sides = set()
        while True:
            flagged = squares.join(dense_squares, SQUARE_KEYS, "left").selectExpr(
                *squares.columns, f"{split_sql} AS is_split"
            )
            flagged = checkpoint(flagged)
            split_flags = flagged.select("side", "is_split").distinct().collect()
            leaves.append(flagged.filter("NOT is_split").drop("is_split"))
            leaf_sides |= {side for side, needs_split in split_flags if not needs_split}
            if not any(needs_split for _, needs_split in split_flags):
                break
            squares = _split_into_quadrants(
                _split_into_quadrants(
                    _repartition_squares(flagged.filter("is_split").drop("is_split"))
                )
            )
        # A dense square is never a leaf, so drop its probes before the shuffle.
        probes = _assign_squares(distinct_points, sorted(leaf_sides or sides[:1])).join(
            dense_squares, SQUARE_KEYS, "left_anti"
        )
        all_leaves = reduce(DataFrame.union, leaves)
        return cls(all_leaves, _prefilter_probes(probes, all_leaves), points)

    def candidates(self) -> DataFrame:
        """Pair each distinct point with every leaf containing it, using a sort-merge join rather than a broadcast."""
        return self.probes.join(self.leaves.hint("merge"), SQUARE_KEYS)

    def locate(self, how: str = "left") -> DataFrame:
        """Return one row per input row and containing feature, with that feature's ``region_id``.

        A "left" join keeps each unmatched row once with a null region; an "inner" join drops it.
        """
        crossings = count_ray_crossings("edges") + F.expr(
            "size(filter(steps, y -> y <= lat))"
        )
        matches = self.candidates().filter(
            (F.size("edges") == 0) | (crossings % 2 == 1)
        )
        point_regions = matches.select("lon", "lat", "region_id")
        joined = join_salted(
            point_regions,
            self.points,
            ["lon", "lat"],
            "right" if how == "left" else how,
        )
        return joined.select(*self.points.columns, "region_id")


def _side_lengths(bounds: Bounds) -> list[float]:
    """Return side lengths descending from the layer's extent, limited by ``MAX_SPLITS`` and double precision."""
    min_side = math.ulp(max(map(abs, bounds))) * SIDE_RATIO
    max_side = float(SIDE_RATIO) ** math.ceil(
        math.log(max(bounds.extent, min_side), SIDE_RATIO)
    )
    return [
        side
        for level in range(MAX_SPLITS + 1)
        if (side := max_side / SIDE_RATIO**level) >= min_side or not level
    ]


def _snap_to_grid(coordinate: str) -> str:
    """Return SQL that rounds a coordinate down to a multiple of ``side``, even if the division underflows."""
    return f"side * least(floor({coordinate} / side), if({coordinate} < 0, -1L, NULL))"


def _assign_squares(points: DataFrame, sides: Sequence[float]) -> DataFrame:
    with_side = points.withColumn(
        "side", F.explode(F.lit(list(sides)).cast("array<double>"))
    )
    return with_side.selectExpr(
        "*", f"{_snap_to_grid('lon')} AS west", f"{_snap_to_grid('lat')} AS south"
    )


def _find_dense_squares(
    points: DataFrame, sides: Sequence[float], max_points: int
) -> DataFrame:
    sample_factor = max(max_points // SAMPLES_PER_DENSE_SQUARE, 1)
    counts = (
        _assign_squares(
            points.filter(f"pmod(xxhash64(lon, lat), {sample_factor}) = 0"), sides
        )
        .groupBy(*SQUARE_KEYS)
        .count()
    )
    dense_squares = counts.filter(
        F.col("count") * sample_factor > max_points
    ).selectExpr(*SQUARE_KEYS, "true AS is_crowded")
    return broadcast_if_small(checkpoint(dense_squares))


def _prefilter_probes(probes: DataFrame, leaves: DataFrame) -> DataFrame:
    """Keep the probes that may match a leaf, using a single-hash Bloom filter on the leaves' square keys.

    A point falls in one square per level, and usually only one of them is a leaf. The others are dropped before
    the shuffle. Hash collisions can cause false positives, but never false negatives.
    """
    key_hash = f"xxhash64({', '.join(SQUARE_KEYS)})"
    bit_exprs = (
        f"pmod(shiftright({key_hash}, 6), {BITMAP_WORDS}) AS word",
        f"shiftleft(1L, int({key_hash} & 63)) AS bit",
    )
    bitmap = checkpoint(
        leaves.selectExpr(*bit_exprs).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    )
    with_bits = probes.selectExpr("*", *bit_exprs).join(F.broadcast(bitmap), "word")
    return with_bits.filter("(bits & bit) <> 0").select(*probes.columns)


def _repartition_squares(squares: DataFrame) -> DataFrame:
    """Repartition to the default parallelism rather than by data size, as squares are small but costly to split."""
    return squares.repartition(
        squares.sparkSession.sparkContext.defaultParallelism, "feature_id", *SQUARE_KEYS
    )


def _root_squares(features: DataFrame, sides: Sequence[float]) -> DataFrame:
    """Return up to four root squares covering each feature, sized to its extent."""
    xs, ys = "flatten(rings).x", "flatten(rings).y"
    side_literals = ", ".join(f"{side}D" for side in (SIDE_RATIO * sides[0], *sides))
    bounding_squares = (
        features.filter("size(rings) > 0")
        .selectExpr("*", f"array_min({xs}) AS x", f"array_min({ys}) AS y")
        .selectExpr(
            "*", f"greatest(array_max({xs}) - x, array_max({ys}) - y) AS extent"
        )
        .selectExpr(
            "*",
            f"array_min(filter(array({side_literals}), side -> side > extent)) AS side",
        )
        .selectExpr(
            "*",
            f"{_snap_to_grid('x')} AS west",
            f"{_snap_to_grid('y')} AS south",
            f"{edge_array('rings')} AS edges",
        )
        .selectExpr(
            *FEATURE_COLUMNS,
            "2 * side AS side",
            "west",
            "south",
            "edges",
            f"{EMPTY_STEPS_SQL} AS steps",
        )
    )
    return _split_into_quadrants(_repartition_squares(bounding_squares))


def _split_into_quadrants(squares: DataFrame) -> DataFrame:
    """Split each square into quadrants, dropping those fully outside the feature."""
    step_ys = "filter(concat(steps, passed.y1, passed.y2), y -> y < south + side)"
    parity_steps = f"""aggregate(sort_array(transform({step_ys}, y -> greatest(y, south))), {EMPTY_STEPS_SQL},
        (kept, y) -> if(try_element_at(kept, -1) = y, slice(kept, 1, size(kept) - 1), array_append(kept, y)))"""
    corner_exprs = [
        "west + side / 2 * (n % 2) AS west",
        "south + side / 2 * (n div 2) AS south",
    ]
    return (
        squares.selectExpr("*", "explode(sequence(0, 3)) AS n")
        .selectExpr(
            *FEATURE_COLUMNS, *corner_exprs, "side / 2 AS side", "edges", "steps"
        )
        .selectExpr(
            "*", f"explode(array(transform(edges, e -> {_classify_edge()}))) AS places"
        )
        .selectExpr("*", "filter(edges, (e, n) -> places[n] = 1) AS passed")
        .selectExpr(
            *FEATURE_COLUMNS,
            *SQUARE_KEYS,
            f"inline(array(struct(filter(edges, (e, n) -> places[n] = 0) edges, {parity_steps} steps)))",
        )
        .filter("size(edges) > 0 OR size(steps) > 0")
    )


def _classify_edge() -> str:
    """Return SQL giving 1 if edge ``e`` is definitely east of the square, -1 if no ray from it hits ``e``, else 0."""

    def corners_have_orientation(x: str, sign: int) -> str:
        orientations = (
            fast_orientation(("e.x1", "e.y1"), ("e.x2", "e.y2"), (x, y))
            for y in ("south", "(south + side)")
        )
        return " AND ".join(f"{orientation} = {sign}" for orientation in orientations)

    return f"""CASE
        WHEN e.y2 < south OR e.y1 >= south + side OR greatest(e.x1, e.x2) < west THEN -1
        WHEN least(e.x1, e.x2) >= west + side THEN 1
        WHEN least(e.x1, e.x2) >= west AND greatest(e.x1, e.x2) < west + side THEN 0
        WHEN {corners_have_orientation("(west + side)", 1)} THEN 1
        WHEN {corners_have_orientation("west", -1)} THEN -1
        ELSE 0
    END"""


def _vertex_count() -> str:
    """Return SQL counting a square's vertices. Pass-through edges are excluded, as they would be split endlessly."""
    return "size(filter(edges, e -> e.x1 >= west AND e.x1 < west + side AND e.y1 >= south))"
