"""Mappings between regions, substations and boundary editions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattshed.functions.coordinates import require_compatible_crs, get_crs
from wattshed.functions.energy import safe_divide, total_kwh
from wattshed.operators import cells, meters, overlay
from wattshed.operators.containment import RegionIndex
from wattshed.operators.edges import shared_borders
from wattshed.period import REPORTING_YEAR, Period
from wattshed.plans import shared
from wattshed.sources import Layer, Source, Tables, shapefile
from wattshed.workspace import checkpoint


def substation_region_map(spark: SparkSession, source: Source) -> DataFrame:
    """Map each substation to its meters' most common council and postcode, and count how many of each it spans.

    Ties are broken by lowest name. A region count above 1 indicates inconsistent recorded positions.
    """
    tables = Tables(spark, source)
    locations = tables.meter_locations.filter(meters.is_current()).dropna(
        subset=["meter_id", "substation_id"]
    )
    meter_regions = _join_both_layers(
        locations.select("substation_id", "meter_id", "lat", "lon"), tables, "left"
    )
    # Count each meter once in its substation's total and once for each region that contains it.
    meter_counts = (
        meter_regions.selectExpr(
            "substation_id",
            "meter_id",
            "stack(3, 'all', '', 'lga', lga_name, 'postcode', postcode) AS (layer, region_id)",
        )
        .dropna(subset="region_id")
        .groupBy("substation_id", "layer", "region_id")
        .agg(F.count_distinct("meter_id").alias("meters"))
    )

    def get_most_common_region(layer: str) -> Column:
        return F.min(
            F.when(F.col("layer") == layer, F.struct(-F.col("meters"), "region_id"))
        )["region_id"]

    return meter_counts.groupBy("substation_id").agg(
        F.max("meters").alias("meter_count"),
        get_most_common_region("lga").alias("lga_name"),
        F.count_if(F.col("layer") == "lga").alias("lga_count"),
        get_most_common_region("postcode").alias("postcode"),
        F.count_if(F.col("layer") == "postcode").alias("postcode_count"),
    )


def lga_postcode_meter_shares(spark: SparkSession, source: Source) -> DataFrame:
    """Build a two-way crosswalk between postcodes and councils, weighted by each pair's meter count."""
    tables = Tables(spark, source)
    locations = tables.meter_locations.filter(meters.is_current()).dropna(
        subset="meter_id"
    )
    pairs = (
        _join_both_layers(locations.select("meter_id", "lat", "lon"), tables, "inner")
        .dropna(subset=["lga_name", "postcode"])
        .groupBy("lga_name", "postcode")
        .agg(F.count_distinct("meter_id").alias("meter_count"))
    )

    def get_share(region_col: str) -> Column:
        return safe_divide(
            F.col("meter_count"),
            F.sum("meter_count").over(Window.partitionBy(region_col)),
        )

    return pairs.withColumns(
        {
            "share_of_postcode": get_share("postcode"),
            "share_of_lga": get_share("lga_name"),
        }
    )


def lga_postcode_area_overlay(spark: SparkSession, source: Source) -> DataFrame:
    """Build a postcode-to-council crosswalk weighted by intersection area, including areas with no meters.

    Areas are planar, in square degrees. A postcode's shares sum to less than 1 where the council
    layer has a gap and to more than 1 where it has an overlap.
    """
    tables = Tables(spark, source)
    councils = tables.lga.features
    postcodes = tables.postcode.features
    require_compatible_crs(get_crs(councils, "rings"), get_crs(postcodes, "rings"))
    grid = overlay.overlay_grid(councils.unionByName(postcodes))
    postcode_slabs = checkpoint(overlay.slabs(postcodes, grid))
    return (
        overlay.common_areas(overlay.slabs(councils, grid), postcode_slabs, grid)
        .toDF("lga_feature", "postcode_feature", "common_area")
        .join(
            overlay.feature_areas(postcode_slabs).toDF(
                "postcode_feature", "postcode_area"
            ),
            "postcode_feature",
        )
        .join(
            postcodes.selectExpr(
                "feature_id AS postcode_feature", "region_id AS postcode"
            ),
            "postcode_feature",
        )
        .join(
            councils.selectExpr("feature_id AS lga_feature", "region_id AS lga_name"),
            "lga_feature",
        )
        .withColumn(
            "share_of_postcode",
            safe_divide(F.col("common_area"), F.col("postcode_area")),
        )
        .select(
            "lga_feature",
            "postcode_feature",
            "lga_name",
            "postcode",
            "common_area",
            "share_of_postcode",
        )
    )


def boundary_topology_check(spark: SparkSession, source: Source) -> DataFrame:
    """Find feature pairs within each layer that share a border or overlap. Meters in overlaps are double-counted."""
    tables = Tables(spark, source)
    return cells.append(
        _layer_topology(layer) for layer in (tables.lga, tables.postcode)
    )


def boundary_edition_changes(
    spark: SparkSession,
    source: Source,
    *,
    dataset: str = shared.NEW_LGA_DATASET,
    region_attribute: str = shared.NEW_LGA_ATTRIBUTE,
    period: Period = REPORTING_YEAR,
) -> DataFrame:
    """Aggregate the meters and energy that change council when a downloaded edition replaces the stored boundaries.

    A point in multiple features is assigned the lowest name. Region renames and points entering or
    leaving the layer's coverage also count as changes.
    """
    tables = Tables(spark, source)
    edition = shapefile.read_layer(
        tables.boundary_files, dataset, region_attribute, "lga"
    )
    points = RegionIndex.build(tables.lga.features).with_names(
        meters.meter_points(tables.meter_locations), "old"
    )
    region_changes = (
        RegionIndex.build(edition.features)
        .with_names(points, "new")
        .selectExpr(
            "meter_id", "array_min(old) AS old_region", "array_min(new) AS new_region"
        )
        .filter("old_region IS DISTINCT FROM new_region")
        .distinct()
    )
    return (
        region_changes.join(
            shared.period_consumption(tables, period), "meter_id", "left"
        )
        .groupBy("old_region", "new_region")
        .agg(F.count("*").alias("meter_count"), total_kwh("kwh").alias("kwh"))
    )


def _join_both_layers(points: DataFrame, tables: Tables, how: str) -> DataFrame:
    with_lga = (
        RegionIndex.build(tables.lga.features)
        .locate(points, how)
        .withColumnRenamed("region_id", "lga_name")
    )
    with_postcode = RegionIndex.build(tables.postcode.features).locate(with_lga, how)
    return with_postcode.withColumnRenamed("region_id", "postcode")


def _layer_topology(layer: Layer) -> DataFrame:
    grid = overlay.overlay_grid(layer.features)
    slabs = checkpoint(overlay.slabs(layer.features, grid))
    overlaps = overlay.common_areas(slabs, slabs, grid).filter("feature_a < feature_b")
    return (
        shared_borders(layer.features)
        .join(
            overlaps.withColumnRenamed("area", "overlap_area"),
            ["feature_a", "feature_b"],
            "full",
        )
        .fillna(0.0, ["shared_length", "overlap_area"])
        .select(F.lit(layer.name).alias("layer"), "*")
    )
