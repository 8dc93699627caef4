"""Rooftop solar analyses: uptake over time, daily export profiles and substation load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.functions.bits import bitset_agg
from wattshed.functions.clock import in_period, month_start, slot_of_day, slot_start
from wattshed.functions.energy import KWH, safe_divide, total_kwh, wh_to_kwh
from wattshed.operators import cells, meters, solar
from wattshed.period import REPORTING_YEAR, Period, month_after
from wattshed.plans import shared
from wattshed.sources import Source, Tables


def solar_uptake_by_lga(
    spark: SparkSession, source: Source, *, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Count energised, solar and new solar meters (no solar in the previous month) per month and council."""
    tables = Tables(spark, source)
    extended_period = Period(
        month_after(period.whole_months().from_date, -1), period.to_date
    )
    is_solar = F.array_contains("solar", F.col("the_month"))
    was_solar = F.array_contains("solar", F.add_months("the_month", -1))
    return (
        solar.version_months(
            tables.meter_history.filter(solar.is_connected()), extended_period
        )
        .groupBy("meter_id")
        .agg(
            F.collect_set("the_month").alias("connected"),
            F.collect_set(F.when(solar.has_solar(), F.col("the_month"))).alias("solar"),
        )
        .join(shared.meter_regions(tables, tables.lga), "meter_id")
        .withColumn("the_month", F.explode("connected"))
        .filter(F.col("the_month") >= period.from_date)
        .groupBy("the_month", "region_id")
        .agg(
            F.count("*").alias("connected_meters"),
            F.count_if(is_solar).alias("solar_meters"),
            F.count_if(is_solar & ~was_solar).alias("new_solar_meters"),
        )
        .withColumn(
            "solar_share", safe_divide(F.col("solar_meters"), F.col("connected_meters"))
        )
    )


def export_daily_profile(
    spark: SparkSession, source: Source, *, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Compute total export and mean kW per solar meter by council, month and half-hour ``slot`` of the day.

    Zero readings count as observations, so the mean is over all meter-days with a reading in the slot.
    """
    tables = Tables(spark, source)
    meter_slots = (
        tables.reads_for(period)
        .filter((F.col("export_wh") >= 0) & in_period("read_at", period.whole_months()))
        .groupBy(
            "meter_id",
            month_start("read_at").alias("the_month"),
            slot_of_day("read_at").alias("slot"),
        )
        .agg(
            F.sum("export_wh").alias("wh"),
            F.bit_count(bitset_agg(F.dayofmonth("read_at"))).alias("days"),
        )
    )
    # Join eligibility to regions first so that the much larger side is shuffled only once.
    eligible = solar.eligible_meter_months(tables.meter_history, period)
    return (
        meter_slots.join(
            eligible.join(shared.meter_regions(tables, tables.lga), "meter_id"),
            solar.METER_MONTH_KEYS,
        )
        .groupBy("region_id", "the_month", "slot")
        .agg(wh_to_kwh(F.sum("wh")).alias("kwh"), F.sum("days").alias("meter_days"))
        .withColumn("mean_kw", safe_divide(2 * F.col("kwh"), F.col("meter_days")))
    )


def substation_monthly_energy(
    spark: SparkSession, source: Source, *, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Compare billed consumption with solar export per substation and month, including unbilled exporting meters."""
    tables = Tables(spark, source)
    facts = cells.append(
        [
            shared.monthly_consumption(tables, period),
            shared.monthly_export(tables, period),
        ]
    )
    return (
        meters.with_substation(facts, tables.meter_locations)
        .groupBy("substation_id", "the_month")
        .agg(
            F.count_if(F.col("solar_kwh_export").isNull()).alias("billed_meters"),
            F.count("solar_kwh_export").alias("exporting_meters"),
            total_kwh("kwh").alias("kwh"),
            total_kwh("solar_kwh_export").alias("solar_kwh_export"),
        )
        .withColumn("net_kwh", (F.col("kwh") - F.col("solar_kwh_export")).cast(KWH))
    )


def substation_peak_export(spark: SparkSession, source: Source) -> DataFrame:
    """Find each substation's peak half-hour of export per month, breaking ties by earliest start.

    ``own_peaks_wh`` is the non-coincident peak: the sum of each meter's individual peak. Readings are
    included whether or not the meter is registered as solar.
    """
    tables = Tables(spark, source)
    meter_slots = (
        tables.interval_reads.filter(solar.is_exporting())
        .select("meter_id", slot_start("read_at").alias("start"), "export_wh")
        .groupBy("meter_id", "start")
        .agg(F.sum("export_wh").alias("wh"))
    )
    enriched = meters.with_substation(meter_slots, tables.meter_locations).withColumn(
        "the_month", month_start("start")
    )
    keys = ["substation_id", "the_month"]
    slot_totals = (
        enriched.groupBy(*keys, F.col("start").alias("peak_start"))
        .agg(F.sum("wh").alias("peak_wh"), F.count("*").alias("peak_meters"))
        .selectExpr(*keys, "struct(-peak_wh, peak_start, peak_wh, peak_meters) AS peak")
    )
    meter_peaks = enriched.groupBy(*keys, "meter_id").agg(F.max("wh").alias("own_peak"))
    return (
        cells.append([slot_totals, meter_peaks])
        .groupBy(*keys)
        .agg(F.min("peak").alias("peak"), F.sum("own_peak").alias("own_peaks_wh"))
        .select(
            *keys, "peak.peak_start", "peak.peak_wh", "peak.peak_meters", "own_peaks_wh"
        )
    )
