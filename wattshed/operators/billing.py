"""Derive each meter's tariff and monthly consumption from invoice lines.

Every operator starts with an aggregation that combines map-side, so a skewed meter id (such as
null) shuffles only a few rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.functions.clock import day_count, month_start
from wattshed.functions.energy import KWH
from wattshed.functions.tariffs import tariff_priority, tariff_code
from wattshed.period import Period

# The billing system's codes for energy charges, and the time blocks that are not consumption.
ENERGY_CATEGORY = "100"
ENERGY_UNITS = "KWH"
FEED_IN_BLOCKS = ("PFI", "GOP", "GPK")

MONTHS_SCHEMA = (
    "meter_id string, the_month date, kwh decimal(28,3), consumed boolean, "
    "claim struct<age:int,uncoded:boolean,tariff:string>"
)


def ends_in(period: Period) -> Column:
    """Return whether a line's last billed day falls within the period."""
    return F.col("end_date").between(period.from_date, period.to_date)


def is_energy(category: str = ENERGY_CATEGORY, units: str = ENERGY_UNITS) -> Column:
    """Return whether a line charges for energy rather than for demand, supply or a levy."""
    return (F.col("category_id") == category) & (F.col("units") == units)


def is_unreversed() -> Column:
    """Return whether a line has no reversal id. The line that a reversal references is not affected."""
    return F.col("reversal_id").isNull()


def is_consumption_block(excluded: Sequence[str] = FEED_IN_BLOCKS) -> Column:
    """Return whether a line's time block counts as consumption. A null block yields null, so filters drop it."""
    return ~F.col("time_block").isin(*excluded)


def energy_lines(lines: DataFrame) -> DataFrame:
    """Filter to unreversed energy lines. Any of them can determine a tariff, regardless of time block."""
    return lines.filter(is_energy() & is_unreversed())


def consumption_lines(lines: DataFrame) -> DataFrame:
    """Filter to the energy lines whose volume counts as consumption."""
    return energy_lines(lines).filter(is_consumption_block())


def tariff_candidates(
    lines: DataFrame, period: Period, keys: Sequence[Column | str] = (), **aggs: Column
) -> DataFrame:
    """Group lines by meter_id, ``keys`` and tariff code, computing ``aggs`` and the tariff priority ``claim``.

    A meter's minimum ``claim`` determines its tariff; it is null for a group with no energy line in the
    period. Grouping by the code makes the full scan a numeric hash aggregate. String comparison,
    which needs a sort, is deferred to the few rows that remain per meter.
    """
    latest_end_date = F.max(
        F.when(is_energy() & is_unreversed() & ends_in(period), F.col("end_date"))
    )
    return (
        lines.groupBy("meter_id", *keys, tariff_code("tariff_block").alias("code"))
        .agg(
            latest_end_date.alias("claimed_on"),
            *[expr.alias(name) for name, expr in aggs.items()],
        )
        .withColumn("claim", tariff_priority("claimed_on", "code"))
        .drop("claimed_on", "code")
    )


def latest_tariffs(lines: DataFrame, period: Period) -> DataFrame:
    """Return (meter_id, tariff) from each meter's latest energy line in the period."""
    candidates = tariff_candidates(energy_lines(lines).filter(ends_in(period)), period)
    return candidates.groupBy("meter_id").agg(F.expr("min(claim).tariff AS tariff"))


def monthly_consumption(lines: DataFrame, period: Period) -> DataFrame:
    """Return (the_month, meter_id, kwh), attributing each line's full volume to the month of its end date."""
    return (
        consumption_lines(lines)
        .filter(ends_in(period.whole_months()))
        .groupBy(month_start("end_date").alias("the_month"), "meter_id")
        .agg(F.sum("volume").cast(KWH).alias("kwh"))
    )


def period_consumption(lines: DataFrame, period: Period) -> DataFrame:
    """Return (meter_id, kwh) summed over all of the period's months; kwh is null if all volumes are null."""
    return (
        consumption_lines(lines)
        .filter(ends_in(period.whole_months()))
        .groupBy("meter_id")
        .agg(F.sum("volume").cast(KWH).alias("kwh"))
    )


def billing_months(
    lines: DataFrame, period: Period, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the lines for all reports in one scan: (meter_id, the_month, *by, kwh, consumed, claim).

    Each month has one row per tariff code, and results from different sets of lines can simply
    be unioned. ``consumed`` indicates whether there is a consumption line. If the period ends mid-month,
    all of that month's energy is included, but only lines up to the period's end contribute to ``claim``.
    """
    is_consumption = is_consumption_block().eqNullSafe(True)
    return tariff_candidates(
        energy_lines(lines)
        .filter(ends_in(period.whole_months()))
        .filter("meter_id IS NOT NULL"),
        period,
        [month_start("end_date").alias("the_month"), *by],
        kwh=F.sum(F.when(is_consumption, F.col("volume"))),
        consumed=F.max(is_consumption),
    )


def combine_months(months: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate :func:`billing_months` to one row per month, partitioned by meter to avoid later shuffles."""
    return (
        months.repartition("meter_id")
        .groupBy("meter_id", *by, "the_month")
        .agg(
            F.sum("kwh").cast(KWH).alias("kwh"),
            F.max("consumed").alias("consumed"),
            F.min("claim").alias("claim"),
        )
    )


def collect_months_by_meter(months: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate :func:`billing_months` to one row per meter (and ``by``) with its tariff, total kwh and ``months``.

    ``months`` is an array of (the_month, kwh), bounded by the period's length. Nesting it lets classes
    and regions be joined once per meter instead of once per meter and month; Catalyst prunes the
    column when it is unused.
    """
    return (
        combine_months(months, by)
        .groupBy("meter_id", *by)
        .agg(
            F.min("claim").alias("claim"),
            F.sum("kwh").cast(KWH).alias("kwh"),
            F.expr(
                "collect_list(struct(the_month, kwh)) FILTER (WHERE consumed) AS months"
            ),
        )
        .filter("claim IS NOT NULL")
        .select("meter_id", *by, "claim.tariff", "kwh", "months")
    )


def billed_meters(lines: DataFrame, period: Period) -> DataFrame:
    """Return (meter_id, tariff, kwh, months) for every non-null meter id with an energy line in the period."""
    return collect_months_by_meter(billing_months(lines, period))


def bills(lines: DataFrame) -> DataFrame:
    """Sum consumption lines per meter and date range into (meter_id, start_date, end_date, kwh, days).

    Lines with a null meter id or an invalid date range are dropped. Each meter has at most one bill
    per date range, regardless of its line count. kwh is null if all volumes are null.
    """
    return (
        consumption_lines(lines)
        .filter(
            F.col("meter_id").isNotNull() & (F.col("start_date") <= F.col("end_date"))
        )
        .groupBy("meter_id", "start_date", "end_date")
        .agg(F.sum("volume").alias("kwh"))
        .withColumn("days", day_count("start_date", "end_date"))
    )
