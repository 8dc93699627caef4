"""Compute feature areas and intersection areas using slab decomposition.

Each feature is split at every vertex's y coordinate into horizontal slabs made up of trapezoids.
The intersection area of two trapezoids has a closed form, so an overlay is a join of slabs on grid cells
followed by a sum. No intersection polygon is built, and shared borders, holes and islands need no
special handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.functions.geometry import mean_horizontal_distance
from wattshed.operators.edges import Grid

# Thin bands limit the number of slabs joined per cell, even along a detailed coastline.
RISES_PER_BAND = 1
# Overlaps below this area, in square degrees, are treated as rounding error.
NEGLIGIBLE_AREA = 1e-9


def overlay_grid(features: DataFrame) -> Grid:
    """Fit a grid to all features that take part in the overlay."""
    return Grid.fit(features, RISES_PER_BAND)


def slabs(features: DataFrame, grid: Grid) -> DataFrame:
    """Decompose features into slabs (feature_id, band, low, high, sides, west, east) using the even-odd rule.

    No edge ends or intersects another between consecutive vertex y coordinates. Sorted from west to east,
    the ``sides`` alternately enter and exit the feature, regardless of ring winding order.
    """
    bottom = f"band * {grid.band_height}D"
    top = f"(band + 1) * {grid.band_height}D"
    clamped_ys = f"transform(concat(edges.y1, edges.y2), y -> greatest({bottom}, least({top}, y)))"
    x_low, x_high = (
        f"e.x1 + (e.x2 - e.x1) * ({y} - e.y1) / (e.y2 - e.y1)" for y in ("low", "high")
    )
    spanning_edges = "filter(edges, e -> e.y1 <= low AND high <= e.y2)"
    sides = f"transform({spanning_edges}, e -> struct({x_low} AS x_low, {x_high} AS x_high))"
    x_comparator = "(a, b) -> int(signum((a.x_low - b.x_low) + (a.x_high - b.x_high)))"
    # Strips are small but expensive to split, so set the partition count explicitly rather than by data size.
    num_partitions = features.sparkSession.sparkContext.defaultParallelism
    return (
        grid.strips(features.select("feature_id", "rings"), num_partitions)
        .selectExpr(
            "feature_id",
            "band",
            "edges",
            f"sort_array(array_distinct({clamped_ys})) AS heights",
        )
        .selectExpr(
            "*", "posexplode(slice(heights, 2, size(heights))) AS (level, high)"
        )
        .selectExpr("feature_id", "band", "edges", "heights[level] AS low", "high")
        .selectExpr(
            "feature_id",
            "band",
            "low",
            "high",
            f"array_sort({sides}, {x_comparator}) AS sides",
        )
        .selectExpr(
            "*",
            "array_min(concat(sides.x_low, sides.x_high)) AS west",
            "array_max(concat(sides.x_low, sides.x_high)) AS east",
        )
    )


def feature_areas(feature_slabs: DataFrame) -> DataFrame:
    """Compute (feature_id, area) from the output of :func:`slabs`."""
    mean_width = "((own_east_low - own_west_low) + (own_east_high - own_west_high)) / 2"
    trapezoids = _explode_trapezoids(feature_slabs, "sides", "own")
    return trapezoids.groupBy("feature_id").agg(
        F.expr(f"sum({mean_width} * (high - low)) AS area")
    )


def common_areas(slabs_a: DataFrame, slabs_b: DataFrame, grid: Grid) -> DataFrame:
    """Return (feature_a, feature_b, area) for each overlapping pair of features in two sets of :func:`slabs`.

    The overlap of two intervals is half the difference between their summed opposite-end distances and summed
    same-end distances. Slab pairs that share several grid columns are counted only where their overlap starts.
    """
    conditions = [
        F.expr("a.band = b.band AND a.column = b.column"),
        F.expr(
            "a.low < b.high AND b.low < a.high AND a.west < b.east AND b.west < a.east"
        ),
        F.col("a.column") == grid.column(F.greatest("a.west", "b.west")),
    ]
    slab_pairs = (
        grid.cells(slabs_a).alias("a").join(grid.cells(slabs_b).alias("b"), conditions)
    )
    clipped = slab_pairs.select(
        F.col("a.feature_id").alias("feature_a"),
        F.col("b.feature_id").alias("feature_b"),
        F.expr("least(a.high, b.high) - greatest(a.low, b.low) AS height"),
        _clipped_sides("a").alias("a_sides"),
        _clipped_sides("b").alias("b_sides"),
    )
    opposite_end_dist = mean_horizontal_distance(
        "a_west", "b_east"
    ) + mean_horizontal_distance("a_east", "b_west")
    same_end_dist = mean_horizontal_distance(
        "a_west", "b_west"
    ) + mean_horizontal_distance("a_east", "b_east")
    return (
        _explode_trapezoids(
            _explode_trapezoids(clipped, "a_sides", "a"), "b_sides", "b"
        )
        .filter("a_west_low < b_east_low OR a_west_high < b_east_high")
        .filter("b_west_low < a_east_low OR b_west_high < a_east_high")
        .groupBy("feature_a", "feature_b")
        .agg(
            F.sum((opposite_end_dist - same_end_dist) / 2 * F.col("height")).alias(
                "area"
            )
        )
        .filter(F.col("area") > NEGLIGIBLE_AREA)
    )


def _explode_trapezoids(df: DataFrame, sides_col: str, prefix: str) -> DataFrame:
    """Explode slabs into one row per trapezoid, with corner x coordinates in ``<prefix>_west_low`` etc."""
    other_cols = [column for column in df.columns if column != sides_col]
    ends = {"west": f"get({sides_col}, crossing - 1)", "east": "side"}
    corners = [
        f"{side}.x_{level} AS {prefix}_{end}_{level}"
        for end, side in ends.items()
        for level in ("low", "high")
    ]
    return (
        df.selectExpr("*", f"posexplode_outer({sides_col}) AS (crossing, side)")
        .filter("crossing % 2 = 1")
        .selectExpr(*other_cols, *corners)
    )


def _clipped_sides(alias: str) -> Column:
    """Clip the sides of the aliased slab to the y range shared by slabs ``a`` and ``b``."""
    slope = f"(side.x_high - side.x_low) / ({alias}.high - {alias}.low)"
    x_low = f"side.x_low + {slope} * (greatest(a.low, b.low) - {alias}.low)"
    x_high = f"side.x_high - {slope} * ({alias}.high - least(a.high, b.high))"
    return F.expr(
        f"transform({alias}.sides, side -> struct({x_low} AS x_low, {x_high} AS x_high))"
    )
