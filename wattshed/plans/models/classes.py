"""Predict customer class from billing patterns, for meters whose tariff does not determine one."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wattshed.functions.clock import day_count
from wattshed.functions.tariffs import SECTORS
from wattshed.operators import billing, meters
from wattshed.period import REPORTING_YEAR, Period
from wattshed.sources import Source, Tables
from wattshed.workspace import checkpoint

# Aggregates over a meter's bills. The log transform limits the influence of outlier volumes.
FEATURES = {
    "level": "avg(log_daily_kwh)",
    "seasonal_swing": "covar_pop(log_daily_kwh, cos(2 * pi() * (dayofyear(end_date) - days / 2 - 15) / 365))",
    "demand_billed": "avg(int(has_demand))",
    "months_per_bill": "avg(days) / 30",
}
DEMAND_UNITS = "KVA"
# Regularisation that keeps the covariance matrix invertible when a feature is constant.
RIDGE = 1e-6


def customer_class_prediction(
    spark: SparkSession,
    source: Source,
    *,
    folds: int = 5,
    period: Period = REPORTING_YEAR,
) -> DataFrame:
    """Return each billed meter's ``predicted_class``, and its ``known_class`` if its tariff has exactly one sector.

    Uses linear discriminant analysis (LDA) with equal priors, so the rare industrial class has the
    same weight as the residential class. Predictions are out-of-fold, so agreement with known classes
    is a fair measure of accuracy. A single aggregation computes the sufficient statistics for every
    fold's model. Meters with no usable bills default to residential.
    """
    tables = Tables(spark, source)
    labels = (
        tables.tariff_classes.filter(F.col("customer_class").isin(*SECTORS))
        .groupBy("tariff")
        .agg(
            F.expr(
                "if(min(customer_class) = max(customer_class), min(customer_class), NULL) AS known_class"
            )
        )
    )
    profiles = checkpoint(
        meters.with_class(billing_profiles(tables.billing_lines, period, folds), labels)
    )
    # The Gram matrix of (1, features) holds the count, the sums and the second moments.
    terms = ["1D", *FEATURES]
    moments = F.array(*[F.expr(f"sum({a} * {b})") for a in terms for b in terms]).alias(
        "moments"
    )
    stats = (
        profiles.dropna(subset=["known_class", *FEATURES])
        .groupBy("fold", "known_class")
        .agg(moments)
        .collect()
    )
    predictions = [
        F.when(F.col("fold") == fold, _predict([s for s in stats if s.fold != fold]))
        for fold in range(folds)
    ]
    return profiles.select(
        "meter_id",
        "known_class",
        F.coalesce(*predictions, F.lit(SECTORS[0])).alias("predicted_class"),
    )


def billing_profiles(lines: DataFrame, period: Period, folds: int) -> DataFrame:
    """Return (meter_id, tariff, fold, *FEATURES) for meters billed in the period, using their full billing history."""
    is_consumption = (
        billing.is_energy() & billing.is_unreversed() & billing.is_consumption_block()
    )
    bills = (
        lines.filter("meter_id IS NOT NULL AND start_date <= end_date")
        .groupBy("meter_id", "start_date", "end_date")
        .agg(
            F.sum(F.when(is_consumption, F.col("volume"))).alias("kwh"),
            F.max(F.col("units").eqNullSafe(DEMAND_UNITS)).alias("has_demand"),
        )
        .withColumn("days", day_count("start_date", "end_date"))
        .withColumn("log_daily_kwh", F.expr("ln(double(kwh) / days)"))
    )
    profiles = bills.groupBy("meter_id").agg(
        # Assign meters with identical bills to the same fold to prevent label leakage between duplicates.
        F.pmod(F.xxhash64(F.sum("kwh"), F.count("*")), F.lit(folds)).alias("fold"),
        *[F.expr(formula).alias(name) for name, formula in FEATURES.items()],
    )
    return billing.latest_tariffs(lines.filter("meter_id IS NOT NULL"), period).join(
        profiles, "meter_id", "left"
    )


def _predict(stats: list[Row]) -> Column:
    """Fit LDA from ``stats`` and return the highest-scoring class, or null if features or statistics are missing."""
    size = len(FEATURES) + 1
    moments = {}
    for row in sorted(stats):
        moments[row.known_class] = moments.get(row.known_class, 0) + np.reshape(
            row.moments, (size, size)
        )
    if not moments:
        return F.lit(None).cast("string")
    means = {label: m[0, 1:] / m[0, 0] for label, m in moments.items()}
    class_covariances = [
        m[1:, 1:] / m[0, 0] - np.outer(means[label], means[label])
        for label, m in moments.items()
    ]
    covariance = np.mean(class_covariances, axis=0) + RIDGE * np.eye(len(FEATURES))
    scores = []
    for label, mean in means.items():
        weights = np.linalg.solve(covariance, mean)
        formula = " + ".join(
            f"{weight:.17e} * {feature}" for weight, feature in zip(weights, FEATURES)
        )
        scores.append(
            F.struct(
                F.expr(f"{formula} - {weights @ mean / 2:.17e} AS score"),
                F.lit(label).alias("name"),
            )
        )
    return F.when(F.col("level").isNotNull(), F.array_max(F.array(*scores))["name"])
