"""Forecast each council's billed consumption to give an early estimate of the annual total."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattshed.operators import cells
from wattshed.period import Period
from wattshed.plans import shared
from wattshed.sources import Source, Tables

TRAINING_PERIOD = Period(date(2021, 7, 1), date(2023, 3, 31))
# Year-over-year growth is estimated from this many recent months and clamped to GROWTH_LIMITS.
RECENT_MONTHS = 6
GROWTH_LIMITS = (0.5, 2.0)
# Quarterly billing gives a council's share of network consumption a three-month cycle.
BILLING_CYCLE_MONTHS = 3


def lga_consumption_forecast(
    spark: SparkSession,
    source: Source,
    *,
    learn_from: Period = TRAINING_PERIOD,
    horizon: int = 3,
) -> DataFrame:
    """Return each council's forecast and actual billed consumption for the ``horizon`` months after ``learn_from``.

    For robustness to outlier bills, the forecast is the median of three estimates: the same month a
    year earlier (seasonal naive); that value scaled by the council's recent growth; and the council's
    median share of the network at that point in the billing cycle, applied to the projected network total.
    """
    training_months = len(learn_from.months())
    if training_months < 12 or not 1 <= horizon <= 12:
        raise ValueError(
            "a forecast learns from at least twelve months and reaches one to twelve months ahead"
        )
    tables = Tables(spark, source)
    full_period = Period.of_months(learn_from.from_date, training_months + horizon)
    consumption = shared.monthly_consumption(tables, full_period)
    series = cells.monthly_series(
        consumption.join(shared.meter_regions(tables, tables.lga), "meter_id"),
        full_period.months(),
    )
    forecast = forecast_series(
        series, first_unknown=full_period.months()[training_months]
    )
    return forecast.selectExpr(
        "region_id", "the_month", "kwh AS actual_kwh", "forecast_kwh"
    )


def forecast_series(series: DataFrame, first_unknown: date) -> DataFrame:
    """Return the months from ``first_unknown`` onwards with ``forecast_kwh``, for regions with earlier billing history."""
    region_window = Window.partitionBy("region_id")
    cycle_window = Window.partitionBy(
        "region_id", F.pmod("age", F.lit(BILLING_CYCLE_MONTHS))
    )

    def project_with_growth(column: str) -> Column:
        current = F.col(column)
        prior_year = F.col(f"{column}_before")
        yoy_ratio = F.when(
            (F.col("age") <= RECENT_MONTHS) & (current > 0) & (prior_year > 0),
            F.try_divide(current, prior_year),
        )
        growth = F.coalesce(F.median(yoy_ratio).over(region_window), F.lit(1.0))
        return prior_year * F.least(
            F.greatest(growth, F.lit(GROWTH_LIMITS[0])), F.lit(GROWTH_LIMITS[1])
        )

    median_share = F.median(
        F.expr("if(age <= 12 AND network > 0, try_divide(known, network), NULL)")
    ).over(cycle_window)
    estimates = F.array(
        "known_before",
        project_with_growth("known"),
        F.coalesce(median_share * project_with_growth("network"), "known_before"),
    )
    return (
        series.withColumn(
            "age", F.months_between(F.lit(first_unknown), "the_month").cast("int")
        )
        # To prevent leakage, the estimates use only ``known``, which is null in the forecast months.
        .withColumn("known", F.expr("if(age > 0, double(kwh), NULL)"))
        .withColumn(
            "network",
            F.expr("double(sum(if(age > 0, kwh, NULL)) OVER (PARTITION BY the_month))"),
        )
        .withColumn(
            "known_before", F.lag("known", 12).over(region_window.orderBy("the_month"))
        )
        .withColumn(
            "network_before",
            F.lag("network", 12).over(region_window.orderBy("the_month")),
        )
        .withColumn(
            "has_history", F.max(F.expr("billed AND age > 0")).over(region_window)
        )
        .withColumn("forecast_kwh", F.greatest(F.sort_array(estimates)[1], F.lit(0.0)))
        .filter("has_history AND age <= 0")
    )
