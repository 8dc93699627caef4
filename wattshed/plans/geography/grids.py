"""Spatial aggregations on regular grids, independent of administrative boundaries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.functions.energy import total_kwh
from wattshed.functions.geometry import is_valid_lon_lat
from wattshed.operators import cells, meters, solar
from wattshed.operators.components import connected_components, relabel
from wattshed.operators.joins import join_salted
from wattshed.period import REPORTING_YEAR, Period
from wattshed.plans import shared
from wattshed.sources import Source, Tables
from wattshed.workspace import checkpoint

# A cell's ID is cell_x * COLUMN_STRIDE + cell_y, so each neighbour's ID is at a fixed offset.
COLUMN_STRIDE = 2**32
# North, south-east, east and north-east. Edges are undirected, so this also covers the other four directions.
NEIGHBOUR_OFFSETS = (1, COLUMN_STRIDE - 1, COLUMN_STRIDE, COLUMN_STRIDE + 1)

LAST_MONTH = REPORTING_YEAR.months()[-1]


def energy_grid_map(
    spark: SparkSession,
    source: Source,
    *,
    cells_per_degree: Sequence[int] = (4, 16, 64),
    period: Period = REPORTING_YEAR,
) -> DataFrame:
    """Aggregate the period's meter count, consumption and solar export per grid cell at several resolutions.

    A meter counts once in each cell where it has a point, whether it was billed or not.
    """
    tables = Tables(spark, source)
    energy = (
        cells.append(
            [
                shared.period_consumption(tables, period),
                shared.monthly_export(tables, period),
            ]
        )
        .groupBy("meter_id")
        .agg(
            total_kwh("kwh").alias("kwh"),
            total_kwh("solar_kwh_export").alias("solar_kwh_export"),
        )
    )
    meter_cells = (
        _valid_current_locations(tables)
        .withColumn("cells_per_degree", F.explode(F.lit(list(cells_per_degree))))
        .select(
            "meter_id",
            "cells_per_degree",
            *_grid_cell_columns(F.col("cells_per_degree")),
        )
        .distinct()
    )
    return (
        join_salted(energy, meter_cells, ["meter_id"], "right")
        .groupBy("cells_per_degree", "cell_x", "cell_y")
        .agg(
            F.count("*").alias("meter_count"),
            total_kwh("kwh").alias("kwh"),
            total_kwh("solar_kwh_export").alias("solar_kwh_export"),
        )
    )


def solar_zones(
    spark: SparkSession,
    source: Source,
    *,
    month: date = LAST_MONTH,
    cells_per_degree: int = 32,
) -> DataFrame:
    """Group grid cells with solar meters into contiguous zones (8-connected components).

    Returns one row per cell. A zone is identified by its westernmost cell, with ties broken by the southernmost.
    """
    tables = Tables(spark, source)
    solar_meters = solar.eligible_meter_months(
        tables.meter_history, Period.of_months(month, 1)
    )
    meter_cells = (
        _valid_current_locations(tables)
        .select("meter_id", *_grid_cell_columns(F.lit(cells_per_degree)))
        .distinct()
    )
    cell_id = F.col("cell_x") * COLUMN_STRIDE + F.col("cell_y")
    occupied_cells = checkpoint(
        join_salted(solar_meters, meter_cells, ["meter_id"])
        .groupBy("cell_x", "cell_y")
        .agg(F.count("*").alias("meter_count"))
        .withColumn("zone", cell_id)
    )
    neighbour_id = F.explode(
        F.array(*[F.col("zone") + offset for offset in NEIGHBOUR_OFFSETS])
    )
    edges = occupied_cells.select(
        F.col("zone").alias("a"), neighbour_id.alias("b")
    ).join(occupied_cells.selectExpr("zone AS b"), "b", "left_semi")
    labelled_cells = relabel(occupied_cells, "zone", connected_components(edges))
    zones = labelled_cells.groupBy("zone").agg(
        F.min("cell_x").alias("zone_x"),
        F.min_by("cell_y", cell_id).alias("zone_y"),
        F.count("*").alias("zone_cells"),
        F.sum("meter_count").alias("zone_meters"),
    )
    return join_salted(zones, labelled_cells, ["zone"]).select(
        "cell_x", "cell_y", "meter_count", *zones.columns[1:]
    )


def _valid_current_locations(tables: Tables) -> DataFrame:
    return tables.meter_locations.filter(
        meters.is_current() & is_valid_lon_lat() & F.col("meter_id").isNotNull()
    )


def _grid_cell_columns(cells_per_degree: Column) -> tuple[Column, Column]:
    return (
        F.floor(F.col("lon") * cells_per_degree).alias("cell_x"),
        F.floor(F.col("lat") * cells_per_degree).alias("cell_y"),
    )
