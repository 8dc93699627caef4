"""Intermediate tables shared across jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.operators import billing, cells, meters, solar
from wattshed.period import Period
from wattshed.sources import Layer, Tables
from wattshed.workspace import cached, checkpoint

# The council boundary edition that follows the stored one, and its region name attribute.
NEW_LGA_DATASET = "lga/LGA_2024"
NEW_LGA_ATTRIBUTE = "LGA_NAME24"


def latest_tariffs(tables: Tables, period: Period) -> DataFrame:
    """Return (meter_id, tariff) for meters billed in the period."""
    return billing.latest_tariffs(tables.lines_for(period), period)


def billed_meters(tables: Tables, period: Period) -> DataFrame:
    """Return (meter_id, tariff, kwh, months) for meters billed in the period, excluding those without an ID."""
    return billing.billed_meters(tables.lines_for(period), period)


def period_consumption(tables: Tables, period: Period) -> DataFrame:
    """Return (meter_id, kwh), summed over all months of the period."""
    return billing.period_consumption(tables.lines_for(period), period)


def monthly_consumption(tables: Tables, period: Period) -> DataFrame:
    """Return monthly billed consumption as (the_month, meter_id, kwh)."""
    return billing.monthly_consumption(tables.lines_for(period), period)


def monthly_export(tables: Tables, period: Period) -> DataFrame:
    """Return (the_month, meter_id, solar_kwh_export) for eligible meters."""
    return solar.monthly_export(tables.reads_for(period), tables.meter_history, period)


def meter_regions(tables: Tables, layer: Layer) -> DataFrame:
    """Return (meter_id, region_id, placements) for every located meter, billed or not."""
    return meters.meter_regions(tables.meter_locations, layer.features)


def enrich_meters(billed_df: DataFrame, tables: Tables, layer: Layer) -> DataFrame:
    """Add customer_class, region_id and copies to a DataFrame with meter_id and tariff columns."""
    return meters.meter_dimension(
        billed_df, tables.tariff_classes, meter_regions(tables, layer)
    )


def enrich_meters_by_layers(
    billed_df: DataFrame, tables: Tables, layers: Sequence[Layer]
) -> DataFrame:
    """Like :func:`enrich_meters`, but for several layers at once, identified by the ``layer`` column."""
    regions = cells.append(
        meter_regions(tables, layer).withColumn("layer", F.lit(layer.name))
        for layer in layers
    )
    return meters.meter_dimension(billed_df, tables.tariff_classes, regions)


def meter_dimension(tables: Tables, layer: Layer, period: Period) -> DataFrame:
    """Return (meter_id, customer_class, region_id, copies) for located meters billed in the period."""
    return enrich_meters(latest_tariffs(tables, period), tables, layer)


def meter_dimension_with_usage(
    tables: Tables, layer: Layer, period: Period
) -> DataFrame:
    """Return :func:`meter_dimension` plus each meter's ``kwh`` and ``months``, from the same billing table scan."""
    return enrich_meters(billed_meters(tables, period), tables, layer)


def consumption_report(tables: Tables, layer: Layer, period: Period) -> DataFrame:
    """Build the monthly consumption report for the given layer."""
    return cells.consumption_cells(meter_dimension_with_usage(tables, layer, period))


def solar_report(tables: Tables, layer: Layer, period: Period) -> DataFrame:
    """Build the monthly solar report for the given layer."""
    return cells.solar_cells(
        monthly_export(tables, period), meter_dimension(tables, layer, period)
    )


def all_reports(tables: Tables, layers: Sequence[Layer], period: Period) -> DataFrame:
    """Build both reports for every layer, identified by the ``measure`` and ``layer`` columns.

    They are computed together, from one meter dimension and one scan of each large table.
    """
    return build_reports(
        billed_meters(tables, period), monthly_export(tables, period), tables, layers
    )


def build_reports(
    billed_df: DataFrame, export_df: DataFrame, tables: Tables, layers: Sequence[Layer]
) -> DataFrame:
    """Build :func:`all_reports` from billed meters and monthly export; ``tables`` provides classes and locations."""
    with cached(enrich_meters_by_layers(billed_df, tables, layers)) as dimension:
        consumption_cells = cells.consumption_cells(dimension, by=["layer"])
        solar_cells = cells.solar_cells(export_df, dimension, by=["layer"])
        return checkpoint(cells.stack_measures(consumption_cells, solar_cells))
