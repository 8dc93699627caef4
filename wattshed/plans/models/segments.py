"""Cluster meters by their seasonal consumption profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.functions.energy import total_kwh
from wattshed.operators import kmeans
from wattshed.period import REPORTING_YEAR, Period
from wattshed.plans import shared
from wattshed.sources import Source, Tables
from wattshed.workspace import checkpoint


def seasonal_usage_segments(
    spark: SparkSession,
    source: Source,
    *,
    segments: int = 4,
    starts: int = 5,
    period: Period = REPORTING_YEAR,
) -> DataFrame:
    """Return the k-means ``segment`` and distance to its centroid for each meter with consumption in every month.

    Monthly consumption is normalised by the meter's total, so clustering is independent of scale. The
    best of ``starts`` initialisations is used, since outlier bills can trap a single run in a local optimum.
    """
    tables = Tables(spark, source)
    profiles = (
        shared.monthly_consumption(tables, period)
        .filter("meter_id IS NOT NULL AND kwh > 0")
        .groupBy("meter_id")
        .agg(
            total_kwh("kwh").alias("annual_kwh"),
            F.expr("sort_array(collect_list(struct(the_month, kwh))) AS months"),
        )
        .filter(F.size("months") == len(period.months()))
        .selectExpr(
            "meter_id",
            "annual_kwh",
            "transform(months.kwh, kwh -> double(kwh) / double(annual_kwh)) AS shape",
        )
    )
    clustered = kmeans.with_cluster(
        checkpoint(profiles), "shape", segments, starts
    ).withColumnRenamed("cluster", "segment")
    mean_profile = F.array(
        *[F.expr(f"avg(shape[{month}])") for month in range(len(period.months()))]
    )
    # Safe to broadcast, since there is only one row per segment.
    centroids = F.broadcast(
        clustered.groupBy("segment").agg(mean_profile.alias("mean"))
    )
    squared_distance = "aggregate(zip_with(shape, mean, (a, b) -> a - b), 0D, (total, gap) -> total + gap * gap)"
    with_distance = clustered.join(centroids, "segment").withColumn(
        "distance", F.sqrt(F.expr(squared_distance))
    )
    return with_distance.select("meter_id", "annual_kwh", "segment", "distance")
