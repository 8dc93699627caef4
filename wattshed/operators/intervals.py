"""Sweep-line counts of overlapping date ranges per key, without exploding days or self-joining ranges.

Ranges are converted to +1 and -1 deltas that are summed per key and day before any window function runs.
A window partition therefore has at most one row per calendar day, however many ranges the key has.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattshed.functions.clock import day_count


def depth_changes(
    ranges: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Return one row per key and ``day`` that is a range's start date or the day after its end date.

    ``opened`` counts the ranges starting that day, ``step`` is the net change and ``depth`` counts the ranges
    active from that day on. Ranges are inclusive; those with a null date or an end before their start are ignored.
    """
    deltas = f"inline(array(struct({start_col} AS day, 1 AS step), struct(date_add({end_col}, 1) AS day, -1 AS step)))"
    return (
        ranges.filter(f"{start_col} <= {end_col}")
        .selectExpr(*keys, deltas)
        .groupBy(*keys, "day")
        .agg(F.count_if(F.col("step") > 0).alias("opened"), F.sum("step").alias("step"))
        .withColumn("depth", running_sum("step", keys))
    )


def running_sum(delta_col: str, keys: Sequence[str]) -> Column:
    """Return the cumulative sum of ``delta_col`` per key, up to and including each ``day``."""
    return F.sum(delta_col).over(Window.partitionBy(*keys).orderBy("day"))


def changes_to_intervals(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert each change, except a key's last, to the interval [``first_day``, ``last_day``] that it starts."""
    last_day = F.date_sub(
        F.lead("day").over(Window.partitionBy(*keys).orderBy("day")), 1
    )
    return (
        changes.withColumn("last_day", last_day)
        .withColumnRenamed("day", "first_day")
        .dropna(subset="last_day")
    )


def runs_by_depth(
    ranges: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    classify_depth: Callable[[Column], Column],
) -> DataFrame:
    """Return (*keys, kind, first_day, last_day, day_count) for maximal runs of days in the same depth category.

    Only days between a key's first and last covered day are included. Runs with a null ``kind`` are dropped.
    """
    kind = classify_depth(F.col("depth"))
    previous_kind = classify_depth(F.col("depth") - F.col("step"))
    transitions = depth_changes(ranges, keys, start_col, end_col).filter(
        ~kind.eqNullSafe(previous_kind)
    )
    return (
        changes_to_intervals(transitions, keys)
        .select(*keys, kind.alias("kind"), "first_day", "last_day")
        .dropna(subset="kind")
        .withColumn("day_count", day_count("first_day", "last_day"))
    )
