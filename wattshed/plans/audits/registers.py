"""Audits of the two versioned (SCD Type 2) tables: meter locations and meter status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.functions.clock import day_count
from wattshed.operators import intervals, meters, solar
from wattshed.period import REPORTING_YEAR, Period
from wattshed.sources import Source, Tables


def location_version_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find meters with zero or multiple current points, conflicting current-row markers, or overlapping versions.

    Overlapping pairs are counted without a self-join: versions that start on the same day overlap
    each other and every version that is still active.
    """
    versions = (
        Tables(spark, source).meter_locations.filter("meter_id IS NOT NULL").distinct()
    )
    markers_differ = meters.is_open().eqNullSafe(
        True
    ) != meters.is_flagged().eqNullSafe(True)
    marker_counts = versions.groupBy("meter_id").agg(
        F.count_distinct(F.when(meters.is_current(), F.struct("lat", "lon"))).alias(
            "current_points"
        ),
        F.count_if(markers_differ).alias("marker_mismatches"),
    )
    overlaps = (
        intervals.depth_changes(versions, ["meter_id"], "effective_on", "expires_on")
        .groupBy("meter_id")
        .agg(
            F.expr(
                "sum(opened * (opened - 1) div 2 + opened * (depth - opened)) AS overlapping_pairs"
            )
        )
    )
    return (
        marker_counts.join(overlaps, "meter_id", "left")
        .fillna({"overlapping_pairs": 0})
        .filter("current_points <> 1 OR marker_mismatches > 0 OR overlapping_pairs > 0")
    )


def meter_history_conflicts(
    spark: SparkSession, source: Source, *, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Count each meter's days in the period with overlapping, conflicting or missing status versions.

    A day without a version counts only if it lies between two of the meter's versions.
    """
    versions = (
        Tables(spark, source).meter_history.filter("meter_id IS NOT NULL").distinct()
    )
    meter_keys = ["meter_id"]
    status_keys = ["meter_id", "supply_connected", "solar_installed"]
    changes = (
        intervals.depth_changes(versions, status_keys, "valid_from", "valid_to")
        .groupBy(*meter_keys, "day")
        .agg(
            F.sum("step").alias("step"),
            F.expr("sum(int(depth > 0) - int(depth - step > 0)) AS status_step"),
        )
        .withColumn("versions", intervals.running_sum("step", meter_keys))
        .withColumn("statuses", intervals.running_sum("status_step", meter_keys))
    )
    days = day_count(
        F.greatest("first_day", F.lit(period.from_date)),
        F.least("last_day", F.lit(period.to_date)),
    )

    def count_days_where(condition: str) -> Column:
        return F.sum(F.when(F.expr(condition), days).otherwise(0))

    return (
        intervals.changes_to_intervals(changes, meter_keys)
        .filter((days > 0) & (F.col("versions") != 1))
        .groupBy(*meter_keys)
        .agg(
            count_days_where("versions > 1").alias("overlap_days"),
            count_days_where("statuses > 1").alias("conflict_days"),
            count_days_where("versions = 0").alias("gap_days"),
        )
    )


def solar_eligibility_spans(
    spark: SparkSession, source: Source, *, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Merge each meter's energised solar versions into contiguous date ranges, clipped to the period."""
    versions = (
        Tables(spark, source)
        .meter_history.filter(
            solar.is_connected() & solar.has_solar() & solar.is_valid_during(period)
        )
        .filter("meter_id IS NOT NULL")
        .withColumn("valid_from", F.greatest("valid_from", F.lit(period.from_date)))
        .withColumn("valid_to", F.least("valid_to", F.lit(period.to_date)))
    )
    spans = intervals.runs_by_depth(
        versions,
        ["meter_id"],
        "valid_from",
        "valid_to",
        lambda n: F.when(n > 0, "solar"),
    )
    return spans.selectExpr(
        "meter_id", "first_day AS span_start", "last_day AS span_end", "day_count"
    )
