"""Audits of energy that the council reports omit or double-count.

The reports silently drop rows with no customer class or region and duplicate rows that match several.
These jobs quantify the discrepancies and identify their causes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattshed.functions.clock import in_period, month_start
from wattshed.functions.energy import KWH, kwh_or_zero, total_kwh, wh_to_kwh
from wattshed.functions.geometry import has_finite_coordinates
from wattshed.functions.rules import first_failed_check
from wattshed.operators import billing, meters, solar
from wattshed.operators.containment import RegionIndex
from wattshed.operators.joins import join_null_safe
from wattshed.period import REPORTING_YEAR, Period
from wattshed.plans import shared
from wattshed.sources import Source, Tables


def consumption_reconciliation(
    spark: SparkSession, source: Source, *, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Aggregate the period's billing lines by month and ``outcome``: 'reported' or the exclusion reason.

    ``volume`` sums to the total line volume, and ``reported_kwh`` to the council report total.
    """
    tables = Tables(spark, source)
    line_outcome = first_failed_check(
        not_energy=billing.is_energy(),
        reversed=billing.is_unreversed(),
        excluded_block=billing.is_consumption_block(),
        no_meter=F.col("meter_id").isNotNull(),
    )
    candidates = billing.tariff_candidates(
        tables.lines_for(period).filter(billing.ends_in(period.whole_months())),
        period,
        [month_start("end_date").alias("the_month"), line_outcome.alias("outcome")],
        line_count=F.count("*"),
        volume=F.sum("volume"),
    )
    best_candidate = F.min("claim").over(Window.partitionBy("meter_id"))
    line_totals = candidates.withColumn("claim", best_candidate).withColumn(
        "tariff", F.col("claim.tariff")
    )
    meter_outcome = first_failed_check(
        no_class=F.col("claim").isNotNull() & (F.col("class_rows") > 0),
        no_region=F.col("placements") > 0,
    )
    return (
        _with_multipliers(line_totals, tables)
        .withColumn("outcome", F.coalesce("outcome", meter_outcome, F.lit("reported")))
        .groupBy("the_month", "outcome")
        .agg(
            F.sum("line_count").alias("line_count"),
            total_kwh("volume").alias("volume"),
            _reported_kwh(F.expr("volume * (class_rows * placements)")),
        )
    )


def export_reconciliation(
    spark: SparkSession, source: Source, *, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Aggregate the period's readings by month and ``outcome``: 'reported' or the exclusion reason.

    ``kwh`` sums to the readings' total energy, and ``reported_kwh`` to the council solar report total.
    """
    tables = Tables(spark, source)
    reading_outcome = first_failed_check(
        no_meter=F.col("meter_id").isNotNull(),
        not_positive=solar.is_exporting(),
        after_cutoff=solar.is_before_cutoff(),
    )
    reading_totals = (
        tables.reads_for(period)
        .filter(in_period("read_at", period.whole_months()))
        .groupBy(
            "meter_id",
            month_start("read_at").alias("the_month"),
            reading_outcome.alias("outcome"),
        )
        .agg(
            F.count("*").alias("reading_count"),
            wh_to_kwh(F.sum("export_wh")).alias("kwh"),
        )
    )
    eligible = solar.eligible_meter_months(tables.meter_history, period).withColumn(
        "eligible", F.lit(True)
    )
    billed_meters = _with_multipliers(shared.latest_tariffs(tables, period), tables)
    meter_outcome = first_failed_check(
        not_eligible=F.col("eligible"),
        unbilled=F.col("billed"),
        no_region=F.col("placements") > 0,
    )
    return (
        reading_totals.join(eligible, solar.METER_MONTH_KEYS, "left")
        .join(billed_meters.withColumn("billed", F.lit(True)), "meter_id", "left")
        .withColumn("outcome", F.coalesce("outcome", meter_outcome, F.lit("reported")))
        .groupBy("the_month", "outcome")
        .agg(
            F.sum("reading_count").alias("reading_count"),
            total_kwh("kwh").alias("kwh"),
            _reported_kwh(F.expr("kwh * (coalesce(list_rows, 1) * placements)")),
        )
    )


def unmapped_meters(
    spark: SparkSession, source: Source, *, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Return billed meters that map to no council, with the ``reason`` and their unreported consumption."""
    tables = Tables(spark, source)
    region_matches = (
        RegionIndex.build(tables.lga.features)
        .relate(tables.meter_locations.filter(meters.is_current()))
        .groupBy("meter_id")
        .agg(
            F.expr(
                "count_if(relation = 'inside' AND region_id IS NOT NULL) AS placements"
            ),
            first_failed_check(
                no_coordinates=F.bool_or(has_finite_coordinates()),
                unnamed_region=F.expr("every(relation <> 'inside')"),
                on_border=F.expr("every(relation <> 'border')"),
                outside=F.lit(False),
            ).alias("reason"),
        )
    )
    return (
        shared.billed_meters(tables, period)
        .join(region_matches, "meter_id", "left")
        .fillna({"placements": 0, "reason": "no_location"})
        .filter("placements = 0")
        .select("meter_id", "reason", kwh_or_zero("kwh").alias("kwh"))
    )


def double_counted_meters(
    spark: SparkSession, source: Source, *, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Return meters duplicated in the council report by class or region join fan-out, with the excess kWh."""
    tables = Tables(spark, source)
    return (
        _with_multipliers(shared.billed_meters(tables, period), tables)
        .selectExpr(
            "meter_id",
            "class_rows",
            "placements",
            "class_rows * placements AS copies",
            "kwh",
        )
        .filter("copies > 1")
        .withColumn("kwh", kwh_or_zero("kwh"))
        .withColumn("excess_kwh", F.expr("kwh * (copies - 1)").cast(KWH))
    )


def tariff_map_problems(
    spark: SparkSession, source: Source, *, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Return billed tariffs with missing or duplicate class mappings, with the affected meter count and energy."""
    tables = Tables(spark, source)
    tariff_usage = (
        shared.billed_meters(tables, period)
        .groupBy("tariff")
        .agg(F.count("*").alias("meter_count"), total_kwh("kwh").alias("kwh"))
    )
    problem = first_failed_check(
        unlisted=F.col("list_rows") > 0,
        null_class=F.col("class_rows") > 0,
        conflicting=F.col("one_class"),
        repeated=F.col("class_rows") == 1,
    )
    return (
        join_null_safe(
            tariff_usage, _summarise_tariff_classes(tables), ["tariff"], "left"
        )
        .select("tariff", problem.alias("problem"), "meter_count", "kwh")
        .dropna(subset="problem")
    )


def _summarise_tariff_classes(tables: Tables) -> DataFrame:
    return tables.tariff_classes.groupBy("tariff").agg(
        F.count("*").alias("list_rows"),
        F.count("customer_class").alias("class_rows"),
        F.expr("min(customer_class) = max(customer_class) AS one_class"),
    )


def _with_multipliers(df: DataFrame, tables: Tables) -> DataFrame:
    """Add each row's match counts for the tariff class and council joins; null if unmatched."""
    match_counts = (
        shared.meter_regions(tables, tables.lga)
        .groupBy("meter_id")
        .agg(F.sum("placements").alias("placements"))
    )
    return meters.with_class(df, _summarise_tariff_classes(tables)).join(
        match_counts, "meter_id", "left"
    )


def _reported_kwh(kwh: Column) -> Column:
    return total_kwh(F.when(F.col("outcome") == "reported", kwh)).alias("reported_kwh")
