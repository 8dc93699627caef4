"""Deterministic k-means implemented with DataFrame aggregations.

Initial centres are sampled by hashing the points rather than per partition as in MLlib, so the
same points give the same clusters regardless of partitioning. Multiple runs share each pass over
the data, and only their centres and costs are collected to the driver.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A run has converged when an iteration reduces its sum of squared distances by less than this fraction.
TOLERANCE = 1e-4
# Floating-point sums vary slightly with row order, so results are rounded to this many digits.
DIGITS = 10

Centres = list[list[float]]


class _KMeansRun(NamedTuple):
    cost: float
    centres: Centres


def with_cluster(
    points: DataFrame, vector_col: str, k: int, num_runs: int
) -> DataFrame:
    """Add a zero-based ``cluster`` column from the lowest-cost run. ``points`` is scanned once per iteration."""
    if points.isEmpty():
        return points.withColumn("cluster", F.lit(0))
    active = [
        _KMeansRun(math.inf, centres)
        for centres in _init_centres(points, vector_col, k, num_runs)
    ]
    converged = []
    # A run continues only while its cost drops by a fixed fraction, so the loop always terminates.
    while active:
        updates = zip(active, _run_lloyd_iteration(points, vector_col, active))
        active = []
        for previous, current in updates:
            (
                active if current.cost < previous.cost * (1 - TOLERANCE) else converged
            ).append(current)
    return _assign_nearest_centre(points, vector_col, [min(converged).centres]).select(
        *points.columns, "cluster"
    )


def _init_centres(
    points: DataFrame, vector_col: str, k: int, num_runs: int
) -> list[Centres]:
    """Sample initial centres with k-means++, weighting points by squared distance to the nearest chosen centre.

    Taking the point with the largest ``weight / -ln(uniform)`` gives a weighted sample in a single aggregation.
    """
    first_centres = points.selectExpr(
        *[
            f"min_by({vector_col}, xxhash64({vector_col}, {run_id}))"
            for run_id in range(num_runs)
        ]
    ).first()
    centres = [[point] for point in first_centres]
    for centre_index in range(1, k):
        uniform = f"(shiftrightunsigned(xxhash64({vector_col}, start, {centre_index}), 12) + 0.5D) / pow(2, 52)"
        sample = F.expr(f"max_by({vector_col}, cost / -ln({uniform}))")
        for run_id, point in (
            _assign_nearest_centre(points, vector_col, centres)
            .groupBy("start")
            .agg(sample)
            .collect()
        ):
            centres[run_id].append(point)
    return centres


def _run_lloyd_iteration(
    points: DataFrame, vector_col: str, runs: list[_KMeansRun]
) -> list[_KMeansRun]:
    """Return each run's cost before the update and its updated centres. Empty clusters keep their centre."""
    costs = [0.0] * len(runs)
    means = [list(run.centres) for run in runs]
    mean_sql = ", ".join(
        f"round(avg({vector_col}[{axis}]), {DIGITS})"
        for axis in range(len(means[0][0]))
    )
    stats = (
        _assign_nearest_centre(points, vector_col, means)
        .groupBy("start", "cluster")
        .agg(F.sum("cost"), F.expr(f"array({mean_sql})"))
    )
    for run_id, cluster, cost, mean in stats.collect():
        costs[run_id] += cost
        means[run_id][cluster] = mean
    return [
        _KMeansRun(float(f"{cost:.{DIGITS}g}"), centres)
        for cost, centres in zip(costs, means)
    ]


def _assign_nearest_centre(
    points: DataFrame, vector_col: str, centres_by_run: list[Centres]
) -> DataFrame:
    """Return one row per point and run (``start``), with the nearest ``cluster`` and squared distance (``cost``)."""
    centres = np.array(centres_by_run)

    @F.arrow_udf("array<struct<cluster:int,cost:double>>")
    def find_nearest(batch: pa.Array) -> pa.Array:
        vectors = batch.flatten().to_numpy().reshape(len(batch), 1, 1, -1)
        costs = ((vectors - centres) ** 2).sum(axis=3)
        nearest = [
            costs.argmin(axis=2).astype(np.int32).ravel(),
            costs.min(axis=2).ravel(),
        ]
        offsets = pa.array(np.arange(len(batch) + 1) * len(centres), pa.int32())
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(nearest, ["cluster", "cost"])
        )

    return points.select(
        "*", F.posexplode_outer(find_nearest(vector_col)).alias("start", "nearest")
    ).select("*", "nearest.*")
