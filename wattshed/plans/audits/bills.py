"""Billing data quality audits: unpaired reversals, coverage gaps and overlaps, and anomalous volumes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattshed.functions.clock import day_count, day_of
from wattshed.functions.energy import KWH, safe_divide, total_kwh, wh_to_kwh
from wattshed.functions.rules import first_failed_check
from wattshed.operators import billing, intervals
from wattshed.operators.joins import broadcast_if_small, join_salted
from wattshed.period import REPORTING_YEAR, Period
from wattshed.sources import Source, Tables
from wattshed.workspace import checkpoint

# Line IDs are longs, so this limit caps the broadcast at a few tens of megabytes.
BROADCAST_ID_LIMIT = 2_000_000


def reversal_pair_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return each line that has a reversal ID, with its pairing ``status`` and the pair's net volume.

    The reports only exclude lines that have a reversal ID themselves, so they still include the
    cancelled energy of a 'one_sided' reversal.
    """
    lines = Tables(spark, source).billing_lines.select(
        "line_id", "reversal_id", "meter_id", "volume"
    )
    reversals = checkpoint(lines.filter(~billing.is_unreversed()).distinct())
    # If the ID set is small enough to broadcast, only the referenced lines are shuffled.
    referenced_ids = broadcast_if_small(
        reversals.selectExpr("reversal_id AS line_id").distinct(), BROADCAST_ID_LIMIT
    )
    referenced_lines = (
        lines.dropDuplicates(["line_id"])
        .join(referenced_ids, "line_id", "left_semi")
        .selectExpr(
            "line_id AS reversal_id", "struct(reversal_id, meter_id, volume) AS partner"
        )
    )
    status = first_failed_check(
        missing=F.expr("partner IS NOT NULL"),
        other_meter=F.expr("meter_id <=> partner.meter_id"),
        unbalanced=F.expr("volume + partner.volume = 0"),
        one_sided=F.expr("partner.reversal_id = line_id"),
    )
    paired = join_salted(
        referenced_lines, reversals, ["reversal_id"], "right", repeats=False
    )
    return paired.withColumn(
        "partner", F.expr("if(reversal_id = line_id, NULL, partner)")
    ).select(
        "line_id",
        "reversal_id",
        "meter_id",
        F.coalesce(status, F.lit("paired")).alias("status"),
        F.expr("volume + partner.volume").cast(KWH).alias("net_volume"),
    )


def billing_coverage_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find date ranges between a meter's first and last bill covered by no bill ('gap') or several ('overlap')."""

    def classify_coverage(bill_count: Column) -> Column:
        return F.when(bill_count == 0, "gap").when(bill_count > 1, "overlap")

    bills = billing.bills(Tables(spark, source).billing_lines)
    return intervals.runs_by_depth(
        bills, ["meter_id"], "start_date", "end_date", classify_coverage
    )


def bill_outliers(
    spark: SparkSession, source: Source, *, factor: float = 4.0, min_bills: int = 6
) -> DataFrame:
    """Find bills whose daily consumption is more than ``factor`` times above or below the meter's exact median.

    The median is computed over bills rather than lines, so the date range bounds each window partition's size.
    """
    meter_window = Window.partitionBy("meter_id")
    daily = F.col("daily_kwh")
    median = F.col("median_daily_kwh")
    # Whole watt-hours are exact as doubles, so bills with equal daily consumption get identical values.
    daily_kwh = safe_divide(F.col("kwh") * 1000, F.col("days") * 1000)
    return (
        billing.bills(Tables(spark, source).billing_lines.filter("volume IS NOT NULL"))
        .select("meter_id", "start_date", "end_date", daily_kwh.alias("daily_kwh"))
        .withColumns(
            {
                "median_daily_kwh": F.median(daily).over(meter_window),
                "bills": F.count("*").over(meter_window),
            }
        )
        .withColumn(
            "direction",
            F.when(daily > median * factor, "high").when(
                daily < median / factor, "low"
            ),
        )
        .filter(
            (F.col("bills") >= min_bills)
            & (median > 0)
            & F.col("direction").isNotNull()
        )
        .drop("bills")
    )


def feed_in_credit_check(
    spark: SparkSession, source: Source, *, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Reconcile the solar energy credited on each bill in the period with the meter's readings for those dates.

    A positive ``gap_kwh`` is export missing from reading-based reports, often explained by ``unread_days``.
    Each bill's metered total is the difference between the meter's cumulative daily export at its two
    endpoints. This avoids a range join between bills and days, regardless of bill length or overlap.
    """
    tables = Tables(spark, source)
    bill_keys = ["meter_id", "start_date", "end_date"]
    bill_endpoints = (
        billing.energy_lines(tables.lines_for(period))
        .filter(
            billing.ends_in(period) & F.col("time_block").isin(*billing.FEED_IN_BLOCKS)
        )
        .filter("meter_id IS NOT NULL AND start_date <= end_date")
        .groupBy(*bill_keys)
        .agg(total_kwh("volume").alias("credited_kwh"))
        .selectExpr(
            "*",
            "stack(2, unix_date(start_date) - 1, -1, unix_date(end_date), 1) AS (day, sign)",
        )
    )
    daily_export = (
        tables.interval_reads.filter(
            "meter_id IS NOT NULL AND read_at IS NOT NULL AND export_wh IS NOT NULL"
        )
        .groupBy("meter_id", F.unix_date(day_of("read_at")).alias("day"))
        .agg(F.expr("sum(greatest(export_wh, 0)) AS wh"))
    )
    meter_window = Window.partitionBy("meter_id").orderBy("day")
    return (
        bill_endpoints.unionByName(daily_export, allowMissingColumns=True)
        .withColumns(
            {
                "wh_so_far": F.sum("wh").over(meter_window),
                "days_so_far": F.count("wh").over(meter_window),
            }
        )
        .filter("sign IS NOT NULL")
        .groupBy(*bill_keys, "credited_kwh")
        .agg(
            wh_to_kwh(F.expr("sum(sign * nvl(wh_so_far, 0))")).alias("metered_kwh"),
            F.expr("sum(sign * days_so_far) AS read_days"),
        )
        .withColumn("gap_kwh", F.expr("credited_kwh - metered_kwh").cast(KWH))
        .withColumn(
            "unread_days", day_count("start_date", "end_date") - F.col("read_days")
        )
        .drop("read_days")
    )
