"""Column expressions for dates and local timestamps.

Timestamps have no time zone (``timestamp_ntz``) and are never converted to instants here, so neither
the session time zone nor daylight saving can shift a reading into another half-hour, day or month.
"""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattshed.period import Period

SLOT_MINUTES = 30
SLOTS_PER_DAY = 48
# Inclusive reporting cutoff on the last day of each month.
CUTOFF_TIME = time(23, 59)


def local_time(moment: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. A date is treated as midnight at the start of that day."""
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def minutes(count: int) -> Column:
    """Return an interval of ``count`` minutes."""
    return F.expr(f"INTERVAL {count:d} MINUTES")


def day_of(moment: Column | str) -> Column:
    """Return the date part of a timestamp."""
    return F.to_date(moment)


def month_start(moment: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(day_of(moment), "MM")


def partition_start(moment: Column | str, granularity: str) -> Column:
    """Truncate a timestamp to the start date of its "day", "week" or "month", the partition key of stored tables."""
    if granularity not in ("day", "week", "month"):
        raise ValueError(f"a stretch is a day, week or month, not {granularity!r}")
    return (
        day_of(moment) if granularity == "day" else F.trunc(day_of(moment), granularity)
    )


def day_count(start_date: Column | str, end_date: Column | str) -> Column:
    """Count the days from ``start_date`` to ``end_date``, inclusive."""
    return (F.datediff(end_date, start_date) + 1).cast("long")


def in_period(moment: str, period: Period) -> Column:
    """Check whether a timestamp falls within the period, using a range filter that allows predicate pushdown."""
    end_exclusive = local_time(period.day_after)
    return (F.col(moment) >= local_time(period.from_date)) & (
        F.col(moment) < end_exclusive
    )


def month_cutoff(moment: Column | str) -> Column:
    """Return the inclusive monthly reporting cutoff: 23:59:00 on the last day of the month."""
    return F.last_day(day_of(moment)).cast("timestamp_ntz") + minutes(
        CUTOFF_TIME.hour * 60 + CUTOFF_TIME.minute
    )


def overlapping_months(
    start_date: Column | str, end_date: Column | str, period: Period
) -> Column:
    """Return the period's months that end on or after ``start_date`` and start on or before ``end_date``.

    The array is null if no months overlap or either date is null. The range is clamped to the period
    before the array is built, so an open-ended record version costs no more than any other.
    """
    months = period.months()
    first_month = month_start(start_date)
    last_month = month_start(end_date)
    overlaps_period = (
        (first_month <= last_month)
        & (first_month <= months[-1])
        & (last_month >= months[0])
    )
    overlap_start = F.greatest(first_month, F.lit(months[0]))
    overlap_end = F.least(last_month, F.lit(months[-1]))
    start_index = F.months_between(overlap_start, F.lit(months[0])).cast("int") + 1
    length = F.months_between(overlap_end, overlap_start).cast("int") + 1
    return F.when(overlaps_period, F.slice(F.lit(months), start_index, length))


def slot_of_day(moment: str) -> Column:
    """Return the index of a timestamp's half-hour slot within its day, from 0 to 47."""
    return F.hour(moment) * 2 + (F.minute(moment) >= SLOT_MINUTES).cast("int")


def slot_start(moment: str) -> Column:
    """Return the start of a timestamp's half-hour tumbling window. Rows with a null timestamp are dropped."""
    return F.window(moment, f"{SLOT_MINUTES} minutes")["start"]
