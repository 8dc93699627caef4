"""Meters on or near council borders, where a small error in position changes the report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattshed.functions.energy import total_kwh
from wattshed.functions.geometry import has_finite_coordinates
from wattshed.operators import meters
from wattshed.operators.containment import RegionIndex
from wattshed.operators.joins import join_salted
from wattshed.operators.proximity import border_distances
from wattshed.period import REPORTING_YEAR, Period
from wattshed.plans import shared
from wattshed.sources import Source, Tables
from wattshed.workspace import checkpoint

# Floating-point tolerance, in degrees, within which two distances are treated as equal.
DISTANCE_TOLERANCE = 1e-12


def nearest_lga_fallback(
    spark: SparkSession, source: Source, *, max_degrees: float = 0.05
) -> DataFrame:
    """Find the nearest council for each location not inside one, e.g. on a border, in a lake or offshore.

    Ties are broken by lowest feature_id. Region and distance are null beyond ``max_degrees``.
    """
    tables = Tables(spark, source)
    councils = tables.lga.features.dropna(subset="region_id")
    points = meters.meter_points(tables.meter_locations).filter(
        has_finite_coordinates()
    )
    unmatched_points = checkpoint(RegionIndex.build(councils).outside(points))
    nearest = (
        border_distances(unmatched_points, councils, max_degrees + DISTANCE_TOLERANCE)
        .withColumn("least", F.min("distance").over(Window.partitionBy("lon", "lat")))
        .filter(
            (F.col("least") <= max_degrees)
            & (F.col("distance") <= F.col("least") + DISTANCE_TOLERANCE)
        )
        .groupBy("lon", "lat")
        .agg(
            F.min_by("region_id", "feature_id").alias("region_id"),
            F.min("distance").alias("distance"),
        )
    )
    fallback_matches = join_salted(nearest, unmatched_points, ["lon", "lat"], "right")
    return fallback_matches.select("meter_id", "lat", "lon", "region_id", "distance")


def near_border_energy(
    spark: SparkSession,
    source: Source,
    *,
    margins_millidegrees: Sequence[int] = (1, 5, 20),
    period: Period = REPORTING_YEAR,
) -> DataFrame:
    """Aggregate meter count and energy within each margin on either side of a council's borders and coastline."""
    tables = Tables(spark, source)
    points = meters.meter_points(tables.meter_locations)
    councils = tables.lga.features.dropna(subset="region_id")
    distances = border_distances(points, councils, max(margins_millidegrees) / 1000)
    return (
        join_salted(distances, points, ["lon", "lat"])
        .groupBy("meter_id", "region_id")
        .agg(F.min("distance").alias("distance"))
        .join(shared.period_consumption(tables, period), "meter_id", "left")
        .withColumn("margin_millidegrees", F.explode(F.lit(list(margins_millidegrees))))
        .filter("distance <= margin_millidegrees / 1000")
        .groupBy("region_id", "margin_millidegrees")
        .agg(F.count("*").alias("meter_count"), total_kwh("kwh").alias("kwh"))
    )
