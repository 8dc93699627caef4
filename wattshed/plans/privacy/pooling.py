"""Pool regions with too few meters so that every published figure covers enough customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattshed.operators import cells
from wattshed.operators.components import connected_components, relabel
from wattshed.operators.edges import shared_borders
from wattshed.period import REPORTING_YEAR, Period
from wattshed.plans import shared
from wattshed.plans.reporting.runs import write_both
from wattshed.sources import Source, Tables
from wattshed.workspace import checkpoint, new_scratch_path


def pooled_report_release(
    spark: SparkSession,
    source: Source,
    *,
    threshold: int = cells.MIN_METERS,
    period: Period = REPORTING_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Write all four reports, pooling cells with fewer than ``threshold`` meters into 'Other'.

    Files are written to ``<output_dir>/pooled`` so they never overwrite unpooled reports. Both layers are
    aggregated in a single pass over the lines and readings. Returns the rows read back from the files.
    """
    tables = Tables(spark, source)
    layers = (tables.lga, tables.postcode)
    folder = f"{output_dir or new_scratch_path(spark, 'release')}/pooled"
    pooled = checkpoint(
        cells.pool_small_cells(
            shared.all_reports(tables, layers, period), "kwh", threshold
        )
    )
    return cells.append(
        write_both(pooled, folder, layer, period).select(
            F.lit(layer.name).alias("layer"), "*"
        )
        for layer in layers
    )


def neighbour_pooling(
    spark: SparkSession,
    source: Source,
    *,
    threshold: int = cells.MIN_METERS,
    period: Period = REPORTING_YEAR,
) -> DataFrame:
    """Merge postcodes that have too few solar exporters with adjacent postcodes.

    This preserves geographic detail that a single pool would lose.
    """
    tables = Tables(spark, source)
    billed_meters = shared.latest_tariffs(tables, period)
    exporter_counts = (
        shared.meter_regions(tables, tables.postcode)
        .join(shared.monthly_export(tables, period), "meter_id", "left_semi")
        .join(billed_meters, "meter_id", "left_semi")
        .groupBy("region_id")
        .agg(F.count("*").alias("meter_count"))
    )
    return pool_with_neighbours(tables.postcode.features, exporter_counts, threshold)


def pool_with_neighbours(
    features: DataFrame, counts: DataFrame, threshold: int
) -> DataFrame:
    """Return (region_id, meter_count, group_id, group_meters, below_threshold) for regions with an ID and geometry.

    In each iteration, every group below the threshold selects the neighbour with the fewest meters,
    breaking ties by lowest ID, and all merges are applied at once. This at least halves the number of
    groups that still need merging, so it converges quickly. A group is identified by its lowest region
    ID. Only groups without neighbours can remain below the threshold.
    """
    # Collapse each region's features into one graph node, identified by the lowest feature ID.
    node_id = F.min("feature_id").over(Window.partitionBy("region_id"))
    regions = features.dropna(subset=["region_id", "rings"]).withColumn(
        "feature_id", node_id
    )
    bidirectional_edges = (
        "stack(2, feature_a, feature_b, feature_b, feature_a) AS (a, b)"
    )
    borders = checkpoint(shared_borders(regions).selectExpr(bidirectional_edges))
    singleton_groups = regions.selectExpr(
        "region_id", "feature_id AS node", "feature_id AS group"
    ).distinct()
    members = _with_group_totals(
        singleton_groups.join(counts, "region_id", "left").fillna({"meter_count": 0})
    )
    while not (
        merge_edges := checkpoint(_select_merge_targets(members, borders, threshold))
    ).isEmpty():
        members = _with_group_totals(
            relabel(members, "group", connected_components(merge_edges))
        )
    flagged = members.withColumn("below_threshold", F.col("group_meters") < threshold)
    return flagged.select(
        "region_id", "meter_count", "group_id", "group_meters", "below_threshold"
    )


def _with_group_totals(members: DataFrame) -> DataFrame:
    group_window = Window.partitionBy("group")
    totals = {
        "group_id": F.min("region_id").over(group_window),
        "group_meters": F.sum("meter_count").over(group_window),
    }
    return checkpoint(members.withColumns(totals))


def _select_merge_targets(
    members: DataFrame, borders: DataFrame, threshold: int
) -> DataFrame:
    """Return edges (a, b) from each group below the threshold to its smallest neighbouring group, if any."""
    small_group_nodes = members.filter(F.col("group_meters") < threshold).selectExpr(
        "node AS a", "group AS picker"
    )
    return (
        borders.join(small_group_nodes, "a")
        .join(members.withColumnRenamed("node", "b"), "b")
        .filter("picker <> group")
        .groupBy("picker")
        .agg(F.min_by("group", F.struct("group_meters", "group_id")))
        .toDF("a", "b")
    )
