"""Data quality checks and gap filling for interval readings.

Readings are first reduced to one row per meter and half-hour, day or month, using map-side partial
aggregation. The date range then bounds the size of each per-meter window partition, even for a
gateway that reports every second.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattshed.functions.bits import bitset_agg, longest_unset_run
from wattshed.functions.clock import (
    SLOT_MINUTES,
    SLOTS_PER_DAY,
    day_of,
    in_period,
    minutes,
    month_start,
    overlapping_months,
    slot_of_day,
    slot_start,
)
from wattshed.functions.energy import wh_to_kwh
from wattshed.functions.rules import first_failed_check
from wattshed.operators import solar
from wattshed.period import REPORTING_YEAR, Period
from wattshed.sources import Source, Tables

# Inclusive hour range (10:00 to 14:59) in which a working system exports in any season.
MIDDAY_HOURS = (10, 14)


def interval_read_completeness(
    spark: SparkSession, source: Source, *, late_after_hours: int = 48
) -> DataFrame:
    """Compute filled half-hour slots, the longest gap, and duplicate and late row counts per meter and day.

    Each time of day is split into a slot and an offset within it. Distinct timestamps are counted with one
    slot bitset per offset, so a meter that reports on slot boundaries shuffles only one row per day.
    """
    slot = slot_of_day("read_at")
    filled_mask = F.bit_or("filled")
    return (
        Tables(spark, source)
        .interval_reads.filter(solar.has_meter_and_time())
        .withColumn("offset", F.col("read_at") - slot_start("read_at"))
        .groupBy("meter_id", day_of("read_at").alias("read_date"), "offset")
        .agg(
            (F.count("*") - F.bit_count(bitset_agg(slot))).alias("surplus"),
            F.count_if(
                F.col("received_at") > F.col("read_at") + minutes(late_after_hours * 60)
            ).alias("late"),
            bitset_agg(F.when(F.col("export_wh").isNotNull(), slot)).alias("filled"),
        )
        .groupBy("meter_id", "read_date")
        .agg(
            F.bit_count(filled_mask).alias("filled_slots"),
            longest_unset_run(filled_mask, SLOTS_PER_DAY).alias("longest_gap"),
            F.sum("surplus").alias("surplus_rows"),
            F.sum("late").alias("late_rows"),
        )
    )


def interval_gap_fill(
    spark: SparkSession, source: Source, *, max_gap_slots: int = 4
) -> DataFrame:
    """Linearly interpolate gaps of up to ``max_gap_slots`` half-hour slots between two known readings.

    Only the latest version of each slot-aligned reading is used. Null or negative values count as missing.
    """
    aligned_readings = (
        Tables(spark, source)
        .interval_reads.withColumn("slot", slot_start("read_at"))
        .filter("slot = read_at")
    )
    by_time = Window.partitionBy("meter_id").orderBy("read_at")
    slots_to_next = F.floor(
        (F.lead("read_at").over(by_time) - F.col("read_at")).cast("long")
        / (SLOT_MINUTES * 60)
    )
    return (
        solar.latest_readings(aligned_readings)
        .filter("export_wh >= 0")
        .withColumns(
            {
                "gap_slots": (slots_to_next - 1).cast("int"),
                "next_wh": F.lead("export_wh").over(by_time),
            }
        )
        .filter(F.col("gap_slots").between(1, max_gap_slots))
        .withColumn("step", F.expr("explode(sequence(1, gap_slots))"))
        .select(
            "meter_id",
            (F.col("read_at") + minutes(SLOT_MINUTES) * F.col("step")).alias("read_at"),
            F.expr(
                "export_wh + double(next_wh - export_wh) * step / (gap_slots + 1) AS estimated_wh"
            ),
            "gap_slots",
        )
    )


def silent_solar_meters(
    spark: SparkSession,
    source: Source,
    *,
    min_days: int = 3,
    period: Period = REPORTING_YEAR,
) -> DataFrame:
    """Find runs of at least ``min_days`` observed days on which a registered system had no midday export.

    Days without midday readings are skipped and do not break a run. ``recovered`` is true if export resumed.
    """
    tables = Tables(spark, source)
    observed_days = (
        tables.reads_for(period)
        .filter(
            in_period("read_at", period.whole_months()) & F.col("export_wh").isNotNull()
        )
        .filter(F.hour("read_at").between(*MIDDAY_HOURS))
        .groupBy("meter_id", day_of("read_at").alias("day"))
        .agg(F.max(solar.is_exporting()).alias("exported"))
        .withColumn("the_month", month_start("day"))
    )
    by_day = Window.partitionBy("meter_id").orderBy("day")
    return (
        solar.filter_eligible(observed_days, tables.meter_history, period)
        .withColumns(
            {
                "run": F.count_if("exported").over(by_day),
                "followed": F.lead("day").over(by_day).isNotNull(),
            }
        )
        .filter("NOT exported")
        .groupBy("meter_id", "run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").alias("silent_days"),
            F.every("followed").alias("recovered"),
        )
        .filter(F.col("silent_days") >= min_days)
        .drop("run")
    )


def unregistered_solar_exporters(
    spark: SparkSession, source: Source, *, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Find monthly export that the reports omit because the meter was not registered as energised solar."""
    tables = Tables(spark, source)
    monthly_export = (
        tables.reads_for(period)
        .filter(solar.has_meter_and_time() & solar.is_exporting())
        .filter(in_period("read_at", period.whole_months()))
        .groupBy(month_start("read_at").alias("the_month"), "meter_id")
        .agg(
            wh_to_kwh(F.sum("export_wh")).alias("kwh"),
            F.bit_count(bitset_agg(F.dayofmonth("read_at")))
            .cast("long")
            .alias("export_days"),
        )
    )
    # Clipping versions to the period's months keeps each meter's collected set small, regardless of history length.
    version = F.struct(
        overlapping_months("valid_from", "valid_to", period).alias("months"),
        solar.has_solar().alias("solar"),
        solar.is_connected().alias("connected"),
    )
    versions = tables.meter_history.groupBy("meter_id").agg(
        F.collect_set(version).alias("versions")
    )
    reason = first_failed_check(
        unknown_meter=F.expr("touching IS NOT NULL"),
        no_version=F.expr("size(touching) > 0"),
        no_solar=F.expr("exists(touching, v -> v.solar)"),
        not_connected=F.expr("exists(touching, v -> v.solar AND v.connected)"),
    )
    return (
        monthly_export.join(versions, "meter_id", "left")
        .withColumn(
            "touching",
            F.expr("filter(versions, v -> array_contains(v.months, the_month))"),
        )
        .select("the_month", "meter_id", reason.alias("reason"), "kwh", "export_days")
        .dropna(subset="reason")
    )
