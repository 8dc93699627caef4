"""Customer analyses: top consumers, household percentiles, tariff migration and the impact of solar installation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.functions.energy import safe_divide
from wattshed.operators import billing, cells, ranking, solar
from wattshed.period import REPORTING_YEAR, Period
from wattshed.plans import shared
from wattshed.sources import Source, Tables
from wattshed.workspace import checkpoint


def top_consumers_by_lga(
    spark: SparkSession,
    source: Source,
    *,
    count: int = 10,
    period: Period = REPORTING_YEAR,
) -> DataFrame:
    """Return each council's top consumers and their share of its total across meters with positive consumption."""
    tables = Tables(spark, source)
    totals = shared.period_consumption(tables, period).filter(F.col("kwh") > 0)
    consumers = checkpoint(
        totals.join(shared.meter_regions(tables, tables.lga), "meter_id").drop(
            "placements"
        )
    )
    council_totals = consumers.groupBy("region_id").agg(F.sum("kwh").alias("total"))
    return (
        ranking.top_n_per_group(
            consumers, ["region_id"], [F.desc("kwh"), F.asc("meter_id")], count
        )
        .join(council_totals, "region_id")
        .select(
            "region_id",
            "rank_no",
            "meter_id",
            "kwh",
            safe_divide(F.col("kwh"), F.col("total")).alias("share"),
        )
    )


def household_consumption_percentiles(
    spark: SparkSession,
    source: Source,
    *,
    min_households: int = cells.MIN_METERS,
    period: Period = REPORTING_YEAR,
) -> DataFrame:
    """Compute the mean and exact 10th, 50th and 90th percentiles of household consumption per postcode.

    Postcodes with fewer than ``min_households`` are excluded, since their percentiles would disclose
    individual customers' consumption.
    """
    tables = Tables(spark, source)
    households = shared.meter_dimension_with_usage(
        tables, tables.postcode, period
    ).filter("customer_class = 'Residential'")
    return (
        ranking.exact_quantiles(
            households,
            ["region_id"],
            "kwh",
            {"p10_kwh": 0.1, "p50_kwh": 0.5, "p90_kwh": 0.9},
        )
        .withColumnsRenamed({"count": "meter_count", "mean": "mean_kwh"})
        .filter(F.col("meter_count") >= min_households)
    )


def tariff_migration(
    spark: SparkSession, source: Source, *, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Count the meters that joined, left, kept or changed each tariff since the same period a year earlier."""
    tables = Tables(spark, source)

    def get_tariff_candidates(year: Period, alias: str) -> DataFrame:
        lines = (
            billing.energy_lines(tables.lines_for(year))
            .filter(billing.ends_in(year))
            .filter("meter_id IS NOT NULL")
        )
        return billing.tariff_candidates(lines, year).withColumnRenamed("claim", alias)

    movement_expr = """CASE
        WHEN old IS NULL THEN 'joined'
        WHEN new IS NULL THEN 'left'
        WHEN old.tariff <=> new.tariff THEN 'kept'
        ELSE 'changed'
    END AS movement"""
    return (
        cells.append(
            [
                get_tariff_candidates(period.year_before(), "old"),
                get_tariff_candidates(period, "new"),
            ]
        )
        .groupBy("meter_id")
        .agg(F.min("old").alias("old"), F.min("new").alias("new"))
        .selectExpr(
            movement_expr, "old.tariff AS old_tariff", "new.tariff AS new_tariff"
        )
        .groupBy("movement", "old_tariff", "new_tariff")
        .agg(F.count("*").alias("meter_count"))
    )


def solar_before_after(
    spark: SparkSession, source: Source, *, window_days: int = 365, min_days: int = 90
) -> DataFrame:
    """Compare each meter's billed kWh per day in the ``window_days`` before and after its first solar installation.

    Bills that span the installation date are excluded from both windows, and each window needs at least
    ``min_days`` billed days.
    """
    tables = Tables(spark, source)
    solar_versions = tables.meter_history.filter(solar.has_solar())
    install_dates = solar_versions.groupBy("meter_id").agg(
        F.min("valid_from").alias("solar_from")
    )
    start = F.datediff("start_date", "solar_from")
    end = F.datediff("end_date", "solar_from")
    windows = {
        "before": (start >= -window_days) & (end < 0),
        "after": (start >= 0) & (end < window_days),
    }

    def sum_in_window(column: str, name: str) -> Column:
        return F.sum(F.when(windows[name], F.col(column)))

    return (
        billing.bills(tables.billing_lines.filter("volume IS NOT NULL"))
        .join(install_dates, "meter_id")
        .groupBy("meter_id", "solar_from")
        .agg(
            *[sum_in_window("days", name).alias(f"days_{name}") for name in windows],
            *[
                safe_divide(
                    sum_in_window("kwh", name), sum_in_window("days", name)
                ).alias(f"daily_kwh_{name}")
                for name in windows
            ],
        )
        .filter((F.col("days_before") >= min_days) & (F.col("days_after") >= min_days))
    )
