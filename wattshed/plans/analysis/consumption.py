"""Variants of the council consumption report: rollups, trends and alternative attribution rules."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattshed.functions.clock import day_count, overlapping_months
from wattshed.functions.energy import KWH, safe_divide, total_kwh
from wattshed.operators import billing, cells, meters
from wattshed.operators.containment import RegionIndex
from wattshed.period import REPORTING_YEAR, Period, month_after
from wattshed.plans import shared
from wattshed.plans.reporting.reports import multi_year_consumption
from wattshed.sources import Source, Tables


def consumption_rollup(
    spark: SparkSession, source: Source, *, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Roll up consumption by month, quarter and year, with subtotals (null keys) and exact customer counts.

    Distinct counts are not additive, but first-occurrence counts are: a meter is counted only in its first
    month of a period and its first class and region of a subtotal. This lets meters be aggregated once,
    with all twelve grouping sets derived from that small result.
    """
    tables = Tables(spark, source)

    def is_first(*keys: str) -> Column:
        return (
            F.row_number().over(
                Window.partitionBy("meter_id", *keys).orderBy(
                    "region_id", "customer_class"
                )
            )
            == 1
        )

    first_row_flags = {
        "leads_region": is_first("region_id"),
        "leads_class": is_first("customer_class"),
        "leads_all": is_first(),
    }
    is_new_quarter = (
        "trunc(month.the_month, 'quarter') > get(months, position - 1).the_month"
    )
    base = (
        cells.drop_unmapped(
            shared.meter_dimension_with_usage(tables, tables.lga, period),
            ["customer_class"],
        )
        .withColumns({**first_row_flags, "months": F.sort_array("months")})
        .selectExpr("*", "posexplode(months) AS (position, month)")
        .selectExpr(
            "*",
            "position = 0 AS opens_year",
            f"position = 0 OR {is_new_quarter} AS opens_quarter",
        )
        .groupBy(
            "month.the_month",
            "region_id",
            "customer_class",
            *first_row_flags,
            "opens_year",
            "opens_quarter",
        )
        .agg(
            total_kwh(F.col("month.kwh") * F.col("copies")).alias("kwh"),
            F.sum("copies").alias("meter_months"),
            F.count("*").alias("meters"),
        )
    )
    grains = f"""stack(3,
        'month', the_month, true,
        'quarter', trunc(the_month, 'quarter'), opens_quarter,
        'year', DATE '{period.from_date}', opens_year) AS (grain, period_start, opens)"""
    levels = """stack(4,
        region_id, customer_class, true,
        region_id, NULL, leads_region,
        NULL, customer_class, leads_class,
        NULL, NULL, leads_all) AS (region, class, leads)"""
    return (
        base.selectExpr("*", grains)
        .selectExpr("*", levels)
        .groupBy(
            "grain",
            "period_start",
            F.col("region").alias("region_id"),
            F.col("class").alias("customer_class"),
        )
        .agg(
            total_kwh("kwh").alias("kwh"),
            F.sum("meter_months").alias("meter_months"),
            F.expr("sum(if(opens AND leads, meters, 0)) AS distinct_meters"),
        )
    )


def consumption_year_on_year(
    spark: SparkSession, source: Source, *, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Return each council's monthly consumption with its year-on-year change and rolling twelve-month total.

    Months without bills count as 0. The change is null unless the prior-year value is positive.
    """
    periods = [Period.of_months(month_after(period.from_date, -12), 12), period]
    months = [month for year in periods for month in year.months()]
    region_window = Window.partitionBy("region_id").orderBy("the_month")
    kwh, prior = F.col("kwh"), F.col("prior_year_kwh")
    return (
        cells.monthly_series(
            multi_year_consumption(spark, source, periods=periods), months
        )
        .drop("billed")
        .withColumn("prior_year_kwh", F.lag(kwh, 12).over(region_window))
        .withColumn("change_ratio", F.when(prior > 0, safe_divide(kwh - prior, prior)))
        .withColumn(
            "rolling_12_kwh",
            F.sum(kwh).over(region_window.rowsBetween(-11, 0)).cast(KWH),
        )
        .filter(F.col("the_month") >= period.from_date)
    )


def calendarised_consumption(
    spark: SparkSession, source: Source, *, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Build the council report with each billing line prorated by day, to avoid spikes from quarterly bills.

    Bills that end after the period contribute the days that fall within it. A line without a valid start date
    is allocated entirely to its end date. Prorated volumes and tariffs come from a single scan of the lines.
    """
    tables = Tables(spark, source)
    days_in_month = day_count(
        F.greatest("first_day", "the_month"),
        F.least("end_date", F.last_day("the_month")),
    )
    prorated = (
        F.coalesce(F.col("volume").cast("double"), F.lit(0.0))
        * days_in_month
        / day_count("first_day", "end_date")
    )
    line_months = (
        billing.energy_lines(tables.lines_for(Period(period.from_date, date.max)))
        .filter(F.col("meter_id").isNotNull() & (F.col("end_date") >= period.from_date))
        .withColumn("first_day", F.least("start_date", "end_date"))
        .withColumn(
            "the_month", F.explode(overlapping_months("first_day", "end_date", period))
        )
    )
    consumed_kwh = F.sum(F.when(billing.is_consumption_block(), prorated))
    meter_months = (
        billing.tariff_candidates(line_months, period, ["the_month"], kwh=consumed_kwh)
        .repartition("meter_id")
        .groupBy("meter_id", "the_month")
        .agg(F.sum("kwh").alias("kwh"), F.min("claim").alias("claim"))
        .withColumn("claim", F.min("claim").over(Window.partitionBy("meter_id")))
        .filter("kwh IS NOT NULL AND claim IS NOT NULL")
        .select("meter_id", "the_month", "kwh", "claim.tariff")
    )
    entries = shared.enrich_meters(meter_months, tables, tables.lga)
    return (
        cells.drop_unmapped(entries, cells.CONSUMPTION_KEYS)
        .groupBy(*cells.CONSUMPTION_KEYS)
        .agg(
            F.sum(F.col("kwh") * F.col("copies")).alias("kwh"),
            F.sum("copies").alias("meter_count"),
        )
    )


def consumption_by_monthly_class(
    spark: SparkSession, source: Source, *, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Build the council report using each meter's customer class as of each month.

    ``year_class_kwh`` is the standard report's value, which uses the class as of the period end. The
    difference between the two is the consumption reclassified by tariff changes.
    """
    tables = Tables(spark, source)
    attributions = (
        billing.combine_months(billing.billing_months(tables.lines_for(period), period))
        .withColumn("year_claim", F.min("claim").over(Window.partitionBy("meter_id")))
        .filter("consumed")
        .selectExpr(
            "*", "stack(2, true, claim, false, year_claim) AS (monthly, chosen)"
        )
        .filter("chosen IS NOT NULL")
        .select("meter_id", "the_month", "kwh", "monthly", "chosen.tariff")
    )
    is_monthly = F.col("monthly")
    weighted_kwh = F.col("kwh") * F.col("copies")
    return (
        cells.drop_unmapped(
            shared.enrich_meters(attributions, tables, tables.lga),
            cells.CONSUMPTION_KEYS,
        )
        .groupBy(*cells.CONSUMPTION_KEYS)
        .agg(
            total_kwh(F.when(is_monthly, weighted_kwh)).alias("kwh"),
            F.expr("sum(if(monthly, copies, 0)) AS meter_count"),
            total_kwh(F.when(~is_monthly, weighted_kwh)).alias("year_class_kwh"),
        )
    )


def consumption_at_historic_location(
    spark: SparkSession, source: Source, *, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Build the council report using each meter's registered location as of month end instead of its current one."""
    tables = Tables(spark, source)
    location_months = (
        tables.meter_locations.filter(F.col("expires_on") >= period.from_date)
        .withColumn(
            "the_month",
            F.explode(overlapping_months("effective_on", "expires_on", period)),
        )
        .filter("last_day(the_month) <= expires_on")
        .groupBy("meter_id", "lat", "lon")
        .agg(F.sort_array(F.collect_set("the_month")).alias("months_there"))
    )
    regions = (
        RegionIndex.build(tables.lga.features)
        .locate(location_months, "inner")
        .groupBy("meter_id", "region_id", "months_there")
        .agg(F.count("*").alias("placements"))
    )
    meter_dim = meters.meter_dimension(
        shared.billed_meters(tables, period), tables.tariff_classes, regions
    )
    entries = cells.consumption_entries(meter_dim).filter(
        "array_contains(months_there, the_month)"
    )
    return cells.summarise(entries, cells.CONSUMPTION_KEYS, "kwh")
