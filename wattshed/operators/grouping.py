"""Aggregation over high-cardinality keys, with task size independent of input size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 500_000
# Approximate number of rows sampled per task when estimating the partition count.
SAMPLES_PER_TASK = 200


def aggregate_in_ranges(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Compute ``df.groupBy(*keys).agg(*agg_exprs)`` over range partitions of about ``ROWS_PER_TASK`` rows.

    A plain groupBy partially aggregates everything a task reads. For a well-compressed file this buffers millions
    of rows, with no benefit when few keys repeat. Here only hot keys that would fill a task are pre-aggregated
    before the shuffle. Sampling determines the hot keys and the partition count, but does not affect the result.

    If the leading keys are a table's partition columns, the result is already clustered for writing to that table.
    The input is scanned at least three times, so cache it if it is expensive to compute.
    """
    fraction = min(SAMPLES_PER_TASK / ROWS_PER_TASK, 1.0)
    key_hash = F.xxhash64(*keys)
    key_counts = df.sample(fraction, seed=0).groupBy(key_hash.alias("key")).count()
    tasks_per_key = F.col("count") / (fraction * ROWS_PER_TASK)
    total_tasks, hot_keys = key_counts.agg(
        F.sum(tasks_per_key), F.collect_list(F.when(tasks_per_key >= 1, F.col("key")))
    ).first()
    num_partitions = max(
        math.ceil(total_tasks or 0), df.sparkSession.sparkContext.defaultParallelism
    )

    is_hot = key_hash.isin(hot_keys)
    non_hot_agg = (
        df.filter(~is_hot)
        .repartitionByRange(num_partitions, *keys)
        .groupBy(*keys)
        .agg(*agg_exprs)
    )
    return (
        non_hot_agg.union(df.filter(is_hot).groupBy(*keys).agg(*agg_exprs))
        if hot_keys
        else non_hot_agg
    )
