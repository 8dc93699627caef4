"""Exact ranks and quantiles within groups that may be far too large for one task.

A window over a whole group sorts it in a single partition. Here each group is split into order-preserving
buckets instead. Rows are ranked within their buckets in parallel, and only the bucket sizes are accumulated
per group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattshed.functions.energy import safe_divide
from wattshed.workspace import checkpoint

# Log-scale buckets have a relative width of about 1/128, so a fixed number of them covers the full range of doubles.
BUCKETS_PER_LOG = 128


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``rank_no``.

    Spark limits each task's output to ``n`` rows per group before the shuffle.
    """
    ranked = df.withColumn(
        "rank_no", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col("rank_no") <= n)


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order_by: Sequence[str],
    weight: Column | None = None,
) -> DataFrame:
    """Add ``rank``, the group's cumulative weight including the current row, and ``group_size``, its total weight.

    ``bucket`` must be non-decreasing when sorted by ``order_by``, and the keys must not be null. The default
    weight is 1, which gives consecutive ranks starting at 1.
    """
    bucketed = checkpoint(
        df.withColumns(
            {"_bucket": bucket, "_weight": F.lit(1) if weight is None else weight}
        )
    )
    group_window = Window.partitionBy(*keys)
    bucket_offsets = (
        bucketed.groupBy(*keys, "_bucket")
        .agg(F.sum("_weight").alias("size"))
        .select(
            *keys,
            "_bucket",
            (F.sum("size").over(group_window.orderBy("_bucket")) - F.col("size")).alias(
                "_before"
            ),
            F.sum("size").over(group_window).alias("group_size"),
        )
    )
    bucket_window = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed.join(bucket_offsets, [*keys, "_bucket"])
        .withColumn("rank", F.col("_before") + F.sum("_weight").over(bucket_window))
        .drop("_bucket", "_weight", "_before")
    )


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute ``count``, ``mean`` and the named quantiles of the non-null values in each group.

    Quantile q is the value at zero-based position ``(count - 1) * q``, with linear interpolation. Duplicate
    values are collapsed into counts before ranking, so a frequent value takes only one row.
    """
    value = F.col(value_col).cast("double")
    frequency = F.col("copies")
    value_counts = (
        df.dropna(subset=value_col)
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("copies"))
    )
    bucket = F.floor(F.signum(value) * F.log1p(F.abs(value)) * BUCKETS_PER_LOG)

    def interpolate_quantile(q: float) -> Column:
        position = (F.col("group_size") - 1) * q
        lower, upper = (
            F.min(F.when(F.col("rank") > index, value))
            for index in (F.floor(position), F.ceil(position))
        )
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return (
        with_rank(value_counts, keys, bucket, [value_col], frequency)
        .groupBy(*keys)
        .agg(
            F.sum(frequency).alias("count"),
            safe_divide(F.sum(F.col(value_col) * frequency), F.sum(frequency)).alias(
                "mean"
            ),
            *[interpolate_quantile(q).alias(name) for name, q in quantiles.items()],
        )
    )
