"""Compute monthly export per solar meter from status history and interval readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.functions.clock import (
    day_of,
    in_period,
    month_cutoff,
    month_start,
    overlapping_months,
)
from wattshed.functions.energy import wh_to_kwh
from wattshed.operators.grouping import aggregate_in_ranges
from wattshed.period import Period

# Status history values that mark a meter as energised and as having solar.
CONNECTED = "TRUE"
SOLAR_INSTALLED = "Yes"

METER_MONTH_KEYS = ["the_month", "meter_id"]


def is_connected() -> Column:
    """Whether a status version shows the meter as energised."""
    return F.col("supply_connected") == CONNECTED


def has_solar() -> Column:
    """Whether a status version shows solar as installed."""
    return F.col("solar_installed") == SOLAR_INSTALLED


def is_valid_during(period: Period) -> Column:
    """Whether a status version's validity range overlaps the period."""
    return (F.col("valid_to") >= period.from_date) & (
        F.col("valid_from") <= period.to_date
    )


def has_meter_and_time() -> Column:
    """Whether a reading has a non-null meter ID and timestamp."""
    return F.col("meter_id").isNotNull() & F.col("read_at").isNotNull()


def is_exporting() -> Column:
    """Whether a reading records energy exported to the grid."""
    return F.col("export_wh") > 0


def is_before_cutoff() -> Column:
    """Whether a reading is no later than 23:59:00 on the last day of its month."""
    # The hour check short-circuits for nearly every row and is much cheaper than computing the month end.
    return (F.hour("read_at") < 23) | (F.col("read_at") <= month_cutoff("read_at"))


def in_reading_window(period: Period) -> Column:
    """Whether a reading falls within one of the period's monthly reporting windows."""
    return in_period("read_at", period.whole_months()) & is_before_cutoff()


def version_months(history: DataFrame, period: Period) -> DataFrame:
    """Explode status versions with a non-null meter ID into one row per overlapping month (``the_month``)."""
    overlapping = history.filter(
        F.col("meter_id").isNotNull() & is_valid_during(period.whole_months())
    )
    return overlapping.withColumn(
        "the_month", F.explode(overlapping_months("valid_from", "valid_to", period))
    )


def eligible_meter_months(history: DataFrame, period: Period) -> DataFrame:
    """Return distinct (the_month, meter_id) pairs where a single version is both energised and has solar."""
    return (
        version_months(history.filter(is_connected() & has_solar()), period)
        .select(*METER_MONTH_KEYS)
        .distinct()
    )


def filter_eligible(
    aggregated_reads: DataFrame, history: DataFrame, period: Period
) -> DataFrame:
    """Filter aggregated readings to meters that are eligible on at least one day of ``the_month``.

    Uses an inner join on distinct keys because Catalyst would push a semi-join below the
    upstream aggregation and shuffle every raw reading.
    """
    return aggregated_reads.join(
        eligible_meter_months(history, period), METER_MONTH_KEYS
    )


def eligible_readings(
    reads: DataFrame, history: DataFrame, period: Period
) -> DataFrame:
    """Filter raw readings to meters that are eligible in the month of the reading.

    Joining on day instead of month reduces skew by spreading a gateway's readings over many more tasks.
    The merge hint prevents a broadcast, since Spark's size estimate ignores the explode to one row per day.
    """
    eligible_days = eligible_meter_months(history, period).selectExpr(
        "meter_id",
        "explode(sequence(unix_date(the_month), unix_date(last_day(the_month)))) AS day",
    )
    dated = reads.filter(in_period("read_at", period.whole_months())).withColumn(
        "day", F.unix_date(day_of("read_at"))
    )
    return dated.join(
        eligible_days.hint("merge"), ["meter_id", "day"], "left_semi"
    ).drop("day")


def reading_version() -> Column:
    """Return the ordering key for duplicate readings: arrival time, then export value."""
    return F.struct("received_at", "export_wh")


def latest_readings(
    reads: DataFrame,
    partition_cols: Sequence[str] = (),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Deduplicate readings by meter and timestamp, keeping the latest received, then the largest, with nulls last.

    ``partition_cols`` must be derived from the meter and timestamp. They are retained and used to range-partition
    the result. ``extra_aggs`` are additional aggregations computed per meter and timestamp.
    """
    keys = [*partition_cols, "meter_id", "read_at"]
    aggs = [F.max(reading_version()).alias("latest"), *extra_aggs]
    valid_reads = reads.filter(has_meter_and_time())
    grouped = (
        aggregate_in_ranges(valid_reads, keys, *aggs)
        if partition_cols
        else valid_reads.groupBy(*keys).agg(*aggs)
    )
    return grouped.select("*", "latest.export_wh", "latest.received_at").drop("latest")


def metered_export(reads: DataFrame, period: Period) -> DataFrame:
    """Return (the_month, meter_id, solar_kwh_export) for every exporting meter, regardless of eligibility."""
    return (
        reads.filter(is_exporting() & in_reading_window(period))
        .groupBy(month_start("read_at").alias("the_month"), "meter_id")
        .agg(wh_to_kwh(F.sum("export_wh")).alias("solar_kwh_export"))
    )


def monthly_export(reads: DataFrame, history: DataFrame, period: Period) -> DataFrame:
    """Return (the_month, meter_id, solar_kwh_export) for eligible meters.

    Eligibility applies to a whole month, so readings are aggregated before they are filtered. This
    avoids a full shuffle of the largest table and reduces a gateway's readings to one row per month.
    """
    return filter_eligible(metered_export(reads, period), history, period)
