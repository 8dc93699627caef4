"""Detect report cells that meet the minimum meter count but still risk disclosing customer data."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattshed.functions.energy import kwh_or_zero, safe_divide, total_kwh
from wattshed.operators import cells, ranking
from wattshed.period import REPORTING_YEAR, Period
from wattshed.plans import shared
from wattshed.sources import Source, Tables
from wattshed.workspace import checkpoint


def dominated_report_cells(
    spark: SparkSession,
    source: Source,
    *,
    threshold: int = cells.MIN_METERS,
    max_share: Decimal = Decimal("0.6"),
    period: Period = REPORTING_YEAR,
) -> DataFrame:
    """Return council cells that reach ``threshold`` only by double counting, or are dominated by their top two meters.

    Each meter is weighted by its absolute energy in the cell, so a large credit counts the same as a large bill.
    """
    tables = Tables(spark, source)
    keys = list(cells.CONSUMPTION_KEYS)
    entries = cells.consumption_entries(
        checkpoint(shared.meter_dimension_with_usage(tables, tables.lga, period))
    )
    contributions = entries.select(
        *keys, "copies", kwh_or_zero(F.abs("kwh") * F.col("copies")).alias("weight")
    )
    top_contributions = ranking.top_n_per_group(
        contributions, keys, [F.desc("weight")], 2
    )
    top_two_totals = top_contributions.groupBy(*keys).agg(
        total_kwh("weight").alias("top")
    )
    top_two_kwh = F.col("top")
    cell_kwh = F.col("whole")
    return (
        contributions.groupBy(*keys)
        .agg(
            F.sum("copies").alias("meter_count"),
            F.count("*").alias("distinct_meters"),
            total_kwh("weight").alias("whole"),
        )
        .filter(F.col("meter_count") >= threshold)
        .join(top_two_totals, keys)
        .filter(
            (F.col("distinct_meters") < threshold)
            | (top_two_kwh > cell_kwh * max_share)
        )
        .select(
            *keys,
            "meter_count",
            "distinct_meters",
            safe_divide(top_two_kwh, cell_kwh).alias("top_two_share"),
        )
    )


def cross_layer_disclosure(
    spark: SparkSession,
    source: Source,
    *,
    threshold: int = cells.MIN_METERS,
    period: Period = REPORTING_YEAR,
) -> DataFrame:
    """Return pairs of council and postcode cells that are vulnerable to a differencing attack.

    Both cells meet ``threshold``, but their difference reveals the usage of fewer meters than that.
    One cell is a subset of the other exactly when their intersection is the size of the smaller cell,
    so counts per council, postcode and overlapping pair are enough, without comparing sets of meters.
    """
    tables = Tables(spark, source)
    layers = (tables.lga, tables.postcode)
    dimension = shared.enrich_meters_by_layers(
        shared.billed_meters(tables, period), tables, layers
    )
    # The null appended to each list is a rollup key meaning "any region in this layer".
    per_meter = dimension.groupBy("meter_id", "customer_class").agg(
        F.first("months").alias("months"),
        F.expr(
            "array_append(collect_list(region_id) FILTER (WHERE layer = 'lga'), NULL) AS councils"
        ),
        F.expr(
            "array_append(collect_list(region_id) FILTER (WHERE layer = 'postcode'), NULL) AS postcodes"
        ),
    )
    keys = ["the_month", "customer_class"]

    def get_meter_count(region_column: str) -> Column:
        return F.max("common").over(Window.partitionBy(*keys, region_column))

    return (
        cells.consumption_entries(per_meter)
        .withColumn("lga_name", F.explode("councils"))
        .withColumn("postcode", F.explode("postcodes"))
        .groupBy(*keys, "lga_name", "postcode")
        .agg(F.count("*").alias("common"))
        .filter(F.col("common") >= threshold)
        .withColumns(
            {
                "lga_meters": get_meter_count("lga_name"),
                "postcode_meters": get_meter_count("postcode"),
            }
        )
        .withColumn("exposed_meters", F.expr("abs(lga_meters - postcode_meters)"))
        .dropna(subset=["lga_name", "postcode"])
        .filter("common = least(lga_meters, postcode_meters)")
        .filter(F.col("exposed_meters").between(1, threshold - 1))
        .drop("common")
    )
