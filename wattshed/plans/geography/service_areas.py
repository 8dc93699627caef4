"""Energy apportionment by substation service area rather than substation location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattshed.functions.coordinates import require_points_in_crs, get_crs
from wattshed.functions.energy import total_kwh
from wattshed.functions.geometry import is_valid_lon_lat
from wattshed.operators import meters, overlay
from wattshed.operators.edges import Bounds
from wattshed.operators.joins import join_salted
from wattshed.operators.voronoi import voronoi_cells
from wattshed.period import REPORTING_YEAR, Period
from wattshed.plans import shared
from wattshed.sources import Source, Tables
from wattshed.workspace import checkpoint

SITE_COLUMNS = ["lon", "lat"]


def service_area_apportionment(
    spark: SparkSession, source: Source, *, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Apportion each site's meters and consumption across the councils that its service area intersects.

    Meters are recorded at their substation's position (the site) rather than their own. A site's service area is
    its Voronoi cell, even if the site is outside every council. Each council feature's ``share`` is its fraction
    of the cell's total intersection area with all councils. A meter with multiple sites is counted in full at each.
    """
    tables = Tables(spark, source)
    councils = tables.lga.features
    points = meters.meter_points(tables.meter_locations).filter(is_valid_lon_lat())
    require_points_in_crs(get_crs(councils, "rings"), points)
    usage = join_salted(
        shared.period_consumption(tables, period),
        points,
        ["meter_id"],
        "right",
        repeats=False,
    )
    sites = checkpoint(
        usage.groupBy(*SITE_COLUMNS).agg(
            F.count("*").alias("meters"), total_kwh("kwh").alias("kwh")
        )
    )
    service_areas = voronoi_cells(sites, Bounds.of_features(councils)).join(
        sites, SITE_COLUMNS
    )
    service_areas = checkpoint(
        service_areas.withColumn("feature_id", F.monotonically_increasing_id())
    )
    grid = overlay.overlay_grid(
        service_areas.select("rings").union(councils.select("rings"))
    )
    intersections = overlay.common_areas(
        overlay.slabs(service_areas, grid), overlay.slabs(councils, grid), grid
    )
    share = F.col("area") / F.sum("area").over(Window.partitionBy("feature_a"))
    return (
        intersections.withColumn("share", share)
        .join(
            service_areas.selectExpr(
                "feature_id AS feature_a", *SITE_COLUMNS, "meters", "kwh"
            ),
            "feature_a",
        )
        .join(councils.selectExpr("feature_id AS feature_b", "region_id"), "feature_b")
        .selectExpr(
            *SITE_COLUMNS,
            "feature_b AS lga_feature",
            "region_id",
            "area AS common_area",
            "share",
            "share * meters AS meters",
            "share * double(kwh) AS kwh",
        )
    )
