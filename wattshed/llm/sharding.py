"""Partition rows into size-balanced shards, using a k-d tree to co-locate similar rows.

The root holds all rows. Each node is split along its widest metadata dimension at the byte-weighted
median until every leaf reaches the target size. All nodes at the same level are split together,
and exact medians are computed with a distributed sort. Only built-in DataFrame functions are used,
so no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.llm.frames import (
    is_finite,
    unwrap_rows,
    with_cumulative_offset,
    wrap_rows,
)
from wattshed.operators.joins import broadcast_if_small
from wattshed.workspace import checkpoint

# If an item larger than this fraction of a shard straddles a median, its neighbours move to rebalance the split.
HEAVY_SHARE = 1 / 16


def assign_shards(
    df: DataFrame,
    *,
    size: Column,
    dimensions: Sequence[Column],
    identity: Column,
    group: Column | None = None,
    shards: int | None = None,
    target_bytes: int | None = None,
) -> DataFrame:
    """Add a zero-based ``shard`` id and ``slot``, a consecutive zero-based row index within the shard.

    Pass either ``target_bytes`` or ``shards``, which sets the target to the total size divided by that count.
    ``size`` is the row size in bytes. ``dimensions`` must be numeric, and their widths are normalised by
    their global ranges. Rows with the same ``group`` and dimension values go to the same shard, unless
    the group is larger than a shard, in which case it is split by ``identity``. A single row is never split.
    Shard sizes deviate from the target by at most roughly the largest row or unsplit group, usually far less.

    The result is independent of input order and partitioning: ties are broken by hashes of ``group`` and
    ``identity``. Duplicate rows get adjacent slots. Null or negative sizes and null or non-finite
    coordinates are treated as 0. Small inputs may leave some shards empty, and empty input yields empty output.
    Existing ``shard`` and ``slot`` columns are replaced. The input is scanned twice.
    """
    if (
        (shards is None) == (target_bytes is None)
        or (shards or target_bytes or 0) < 1
        or not dimensions
    ):
        raise ValueError(
            "give dimensions, and either a positive number of shards or positive target_bytes"
        )
    coordinates = [dimension.cast("double") for dimension in dimensions]
    points = wrap_rows(
        df,
        size=F.greatest(size.cast("long"), F.lit(0)),
        point=F.array(
            *[F.when(is_finite(value), value).otherwise(0.0) for value in coordinates]
        ),
        group=F.xxhash64(identity if group is None else group),
        member=F.xxhash64(identity),
    )
    metadata = checkpoint(points.drop("row"))
    total_bytes, *extents = metadata.agg(
        F.coalesce(F.sum("size"), F.lit(0)), *_axis_extents(len(dimensions))
    ).first()
    shards = shards or max(-(-total_bytes // target_bytes), 1)

    group_sizes = metadata.groupBy("group").agg(F.sum("size").alias("large"))
    oversized_groups = broadcast_if_small(
        checkpoint(group_sizes.filter(F.col("large") > total_bytes / shards))
    )
    item_keys = ["point", "group", "part"]

    def salt_oversized_groups(members: DataFrame) -> DataFrame:
        salt = F.when(F.col("large").isNull(), 0).otherwise(F.col("member"))
        return (
            members.join(oversized_groups, "group", "left")
            .withColumn("part", salt)
            .drop("large")
        )

    # A node is identified by the first shard id in its subtree; ``leaves`` is the subtree's shard count.
    nodes = (
        salt_oversized_groups(metadata)
        .groupBy(*item_keys)
        .agg(F.sum("size").alias("size"))
    )
    nodes = nodes.withColumns({"shard": F.lit(0), "leaves": F.lit(shards)})
    for _ in range((shards - 1).bit_length()):
        nodes = _split_nodes(
            checkpoint(nodes), extents, total_bytes / shards * HEAVY_SHARE
        )

    sharded = salt_oversized_groups(points).join(
        checkpoint(nodes.select(*item_keys, "shard")), item_keys
    )
    sharded = checkpoint(sharded.select("row", "shard", "group", "member"))
    indexed = with_cumulative_offset(sharded, ["shard"], ["group", "member"], F.lit(1))
    return unwrap_rows(indexed, shard=F.col("shard"), slot=F.col("start"))


def _axis_extents(dimensions: int) -> list[Column]:
    return [
        F.max(F.col("point")[axis]) - F.min(F.col("point")[axis])
        for axis in range(dimensions)
    ]


def _split_nodes(
    nodes: DataFrame, extents: Sequence[float | None], heavy_bytes: float
) -> DataFrame:
    """Assign each item to a child node. Nodes with an odd leaf count split in proportion to each child's leaves."""
    widths = F.array(
        *[
            width / (extent or 1.0)
            for width, extent in zip(_axis_extents(len(extents)), extents)
        ]
    )
    split_axes = nodes.groupBy("shard").agg(
        F.array_position(widths, F.array_max(widths)).cast("int").alias("axis")
    )
    projected = nodes.join(broadcast_if_small(checkpoint(split_axes)), "shard")
    projected = projected.withColumn("value", F.element_at("point", F.col("axis")))
    ordered = with_cumulative_offset(
        projected, ["shard"], ["value", "group", "part", "point"], F.col("size")
    )

    leaves = F.col("leaves")
    left_leaves = F.shiftright("leaves", 1)
    start = F.col("start")
    size = F.col("size")
    median = F.col("group_size").cast("double") * left_leaves / leaves
    heavy_items = ordered.filter(
        (size > heavy_bytes) & (start < median) & (median < start + size)
    )
    heavy_items = broadcast_if_small(
        checkpoint(
            heavy_items.selectExpr(
                "shard", "start AS heavy_start", "size AS heavy_size"
            )
        )
    )
    # Assign the heavy item to the side holding most of its bytes, and shift that side's other items by its size.
    heavy_start = F.col("heavy_start")
    heavy_size = F.col("heavy_size")
    shift = F.when(
        heavy_start + heavy_size / 2 < median, F.when(start < heavy_start, heavy_size)
    )
    is_left = (
        start
        + F.coalesce(shift.when(start > heavy_start, -heavy_size), F.lit(0))
        + size / 2
        < median
    )
    return (
        ordered.join(heavy_items, "shard", "left")
        .withColumns(
            {
                "shard": F.col("shard") + F.when(is_left, 0).otherwise(left_leaves),
                "leaves": F.when(is_left, left_leaves).otherwise(leaves - left_leaves),
            }
        )
        .select(*nodes.columns)
    )
