"""Build and transform report cells: energy totals and meter counts per month and region."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.functions.energy import kwh_or_zero, total_kwh

CONSUMPTION_KEYS = ("the_month", "region_id", "customer_class")
SOLAR_KEYS = ("the_month", "region_id")
CONSUMPTION_SCHEMA = "the_month date, region_id string, customer_class string, kwh decimal(28,3), meter_count bigint"
SOLAR_SCHEMA = "the_month date, region_id string, solar_kwh_export decimal(28,3), meter_count bigint"

# A cell with fewer meters than this could identify a customer, and is not published on its own.
MIN_METERS = 10
POOL_NAME = "Other"


def consumption_entries(dimension: DataFrame) -> DataFrame:
    """Explode the dimension's ``months`` array into one row per month, dropping rows with no customer class."""
    dimension_cols = [
        name for name in dimension.columns if name not in ("kwh", "months")
    ]
    return drop_unmapped(dimension, ["customer_class"]).select(
        *dimension_cols, F.inline("months")
    )


def with_region(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Left-join facts to the dimension on meter_id, giving one row per match, or one with nulls if unmatched."""
    return facts.join(dimension, "meter_id", "left")


def drop_unmapped(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop entries with any null key, since an entry without a region or class belongs to no cell."""
    return entries.filter(
        reduce(lambda a, b: a & b, [F.col(key).isNotNull() for key in keys])
    )


def summarise(entries: DataFrame, keys: Sequence[str], energy: str) -> DataFrame:
    """Sum ``energy`` and count meters per cell, weighting each entry by ``copies``.

    A cell whose energy is all null reports 0 and still counts its meters. Empty cells are omitted.
    """
    return (
        drop_unmapped(entries, keys)
        .groupBy(*keys)
        .agg(
            total_kwh(F.col(energy) * F.col("copies")).alias(energy),
            F.sum("copies").alias("meter_count"),
        )
    )


def consumption_cells(dimension: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate consumption into (*by, the_month, region_id, customer_class, kwh, meter_count)."""
    return summarise(consumption_entries(dimension), [*by, *CONSUMPTION_KEYS], "kwh")


def solar_cells(
    solar_export: DataFrame, dimension: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate solar export into (*by, the_month, region_id, solar_kwh_export, meter_count)."""
    return summarise(
        with_region(solar_export, dimension), [*by, *SOLAR_KEYS], "solar_kwh_export"
    )


def append(reports: Iterable[DataFrame]) -> DataFrame:
    """Union reports by column name, keeping duplicate rows."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), reports)


def add_changes(report: DataFrame, changes: DataFrame, energy: str) -> DataFrame:
    """Apply signed deltas to a report's cells, dropping any cell left with no meters."""
    return _sum_cells(report.unionByName(changes), energy).filter(
        F.col("meter_count") > 0
    )


def monthly_series(df: DataFrame, months: Sequence[date]) -> DataFrame:
    """Return (region_id, the_month, kwh, billed) for each of the given months and each region in ``df``.

    Missing months are filled with 0 kWh and ``billed`` false, so that each window row is one month.
    """
    return (
        df.groupBy("region_id", "the_month")
        .agg(total_kwh("kwh").alias("kwh"))
        .groupBy("region_id")
        .agg(F.expr("map_from_entries(collect_list(struct(the_month, kwh))) AS series"))
        .withColumn("the_month", F.explode(F.lit(list(months))))
        .selectExpr(
            "region_id",
            "the_month",
            "series[the_month] AS kwh",
            "series[the_month] IS NOT NULL AS billed",
        )
        .withColumn("kwh", kwh_or_zero("kwh"))
    )


def stack_measures(consumption: DataFrame, solar: DataFrame) -> DataFrame:
    """Union both reports with a ``measure`` discriminator column. Solar rows have a null customer class."""
    return append(
        [
            consumption.select(F.lit("consumption").alias("measure"), "*"),
            solar.select(F.lit("solar").alias("measure"), "*").withColumnRenamed(
                "solar_kwh_export", "kwh"
            ),
        ]
    )


def split_measures(stacked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of :func:`stack_measures` back into the consumption and solar reports."""
    solar = stacked.filter("measure = 'solar'").drop("measure", "customer_class")
    return stacked.filter("measure = 'consumption'").drop(
        "measure"
    ), solar.withColumnRenamed("kwh", "solar_kwh_export")


def pool_small_cells(
    report: DataFrame, energy: str, threshold: int = MIN_METERS
) -> DataFrame:
    """Merge cells with fewer than ``threshold`` meters into the region 'Other', preserving all totals.

    Only regions are pooled; all other grouping keys are preserved. ``below_threshold`` flags a pooled
    cell that is still too small.
    """
    is_small = F.col("meter_count") < threshold
    relabelled = report.withColumn(
        "region_id", F.when(is_small, POOL_NAME).otherwise(F.col("region_id"))
    )
    return _sum_cells(relabelled, energy).withColumn("below_threshold", is_small)


def _sum_cells(cells: DataFrame, energy: str) -> DataFrame:
    keys = [name for name in cells.columns if name not in (energy, "meter_count")]
    return cells.groupBy(*keys).agg(
        total_kwh(energy).alias(energy), F.sum("meter_count").alias("meter_count")
    )
