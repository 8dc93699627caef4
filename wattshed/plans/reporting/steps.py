"""Individual steps of the report pipeline, each applied to a whole table.

When a council questions a figure, these show the effect of a single filter, join or aggregation.
They call the same operators as the reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.functions.clock import month_cutoff, month_start
from wattshed.functions.coordinates import get_crs
from wattshed.functions.energy import wh_to_kwh
from wattshed.functions.geometry import point_columns
from wattshed.functions.tariffs import tariff_code
from wattshed.operators import billing, cells, meters, solar
from wattshed.operators.containment import RegionIndex
from wattshed.operators.quadtree import Quadtree
from wattshed.period import REPORTING_YEAR, Period
from wattshed.plans import shared
from wattshed.plans.reporting import extracts, reports
from wattshed.sources import Source, Tables, shapefile
from wattshed.storage import csv_reports
from wattshed.storage.issues import IssueStore
from wattshed.storage.stores import open_store

# Column names used when the location extract is delivered to downstream systems.
LOCATION_COLUMN_MAPPING = {"meter_id": "nmi", "lat": "lat", "lon": "long"}


def period_billing_extract(
    spark: SparkSession, source: Source, *, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Read the period's billing extract, with predicate pushdown and column pruning."""
    return period_lines(spark, source, period=period).select(
        *extracts.BILLING_EXTRACT_COLUMNS
    )


def shapefile_vertices(
    spark: SparkSession,
    source: Source,
    *,
    dataset: str = shared.NEW_LGA_DATASET,
    region_attribute: str = shared.NEW_LGA_ATTRIBUTE,
    shapefile_dir: str | None = None,
) -> DataFrame:
    """Explode a downloaded shapefile into one row per vertex, with its feature and 0-based ring and point numbers."""
    files = (
        shapefile.read_folder(spark, shapefile_dir)
        if shapefile_dir
        else Tables(spark, source).boundary_files
    )
    layer = shapefile.read_layer(files, dataset, region_attribute, dataset)
    rings = layer.features.selectExpr(
        "feature_id", "region_id", "posexplode(rings) AS (ring_no, ring)"
    )
    vertices = rings.selectExpr(
        "feature_id", "region_id", "ring_no", "posexplode(ring) AS (point_no, vertex)"
    )
    return vertices.select("*", "vertex.*").drop("vertex")


def postcode_consumption_csv(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = REPORTING_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the postcode consumption report as a single-report CSV issue, and read it back."""
    report = reports.postcode_consumption(spark, source, period=period)
    layer = Tables(spark, source).postcode
    issue_store = IssueStore(
        spark,
        open_store(spark, output_dir, "postcode-consumption-issues", period=period),
    )
    with issue_store.publishing(period=str(period)) as issue:
        issue.add(report, layer, "consumption", period)
    return issue.reports()[layer.name, "consumption"]


def renamed_locations(spark: SparkSession, source: Source) -> DataFrame:
    """Select the meter ID and coordinates of every location version, renamed for downstream systems."""
    return (
        Tables(spark, source)
        .meter_locations.select(*LOCATION_COLUMN_MAPPING)
        .withColumnsRenamed(LOCATION_COLUMN_MAPPING)
    )


def meter_classes(
    spark: SparkSession, source: Source, *, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Return each billed meter's customer classes, without the tariff column."""
    return tariffs_with_classes(spark, source, period=period).drop("tariff")


def lga_consumption_with_headers(
    spark: SparkSession, source: Source, *, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Return the council consumption report with its columns renamed to the CSV headers."""
    return csv_reports.with_headings(
        reports.lga_consumption(spark, source, period=period), Tables(spark, source).lga
    )


def period_lines(
    spark: SparkSession, source: Source, *, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Return the billing lines that end in the period."""
    return Tables(spark, source).lines_for(period).filter(billing.ends_in(period))


def energy_charges(spark: SparkSession, source: Source) -> DataFrame:
    """Return the billing lines that charge for energy."""
    return Tables(spark, source).billing_lines.filter(billing.is_energy())


def unreversed_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return the billing lines with no reversal ID."""
    return Tables(spark, source).billing_lines.filter(billing.is_unreversed())


def usage_block_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return the billing lines with a time block other than feed-in."""
    return Tables(spark, source).billing_lines.filter(billing.is_consumption_block())


def current_location_versions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the location versions that are both open-ended and flagged as current."""
    return (
        Tables(spark, source)
        .meter_locations.filter(meters.is_current())
        .drop("expires_on", "current_flag")
    )


def connected_solar_versions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the status versions of energised meters with solar."""
    return _cast_end_to_string(
        Tables(spark, source).meter_history.filter(
            solar.is_connected() & solar.has_solar()
        )
    )


def period_status_versions(
    spark: SparkSession, source: Source, *, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Return the status versions that overlap the period."""
    return _cast_end_to_string(
        Tables(spark, source).meter_history.filter(solar.is_valid_during(period))
    )


def period_readings(
    spark: SparkSession, source: Source, *, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Return the readings from the start of each month of the period to 23:59:00 on its last day."""
    return (
        Tables(spark, source).reads_for(period).filter(solar.in_reading_window(period))
    )


def exporting_readings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the readings that record energy exported to the grid."""
    return Tables(spark, source).interval_reads.filter(solar.is_exporting())


def reportable_meter_months(
    spark: SparkSession, source: Source, *, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Return the monthly meter consumption rows that have both a council and a class."""
    return cells.drop_unmapped(
        enriched_consumption(spark, source, period=period), cells.CONSUMPTION_KEYS
    )


def tariffs_with_classes(
    spark: SparkSession, source: Source, *, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Join each billed meter and its tariff to every matching class, with a null class if unmatched."""
    tables = Tables(spark, source)
    return meters.with_class(
        shared.latest_tariffs(tables, period), tables.tariff_classes
    )


def tariffs_with_locations(
    spark: SparkSession, source: Source, *, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Join each billed meter and its tariff to all its current locations, with null coordinates if unmatched."""
    tables = Tables(spark, source)
    return meters.with_location(
        shared.latest_tariffs(tables, period), tables.meter_locations
    )


def locations_in_lgas(spark: SparkSession, source: Source) -> DataFrame:
    """Join each current location to every council area that strictly contains it, with a null region if unmatched."""
    return RegionIndex.build(Tables(spark, source).lga.features).locate(
        extracts.current_meter_locations(spark, source)
    )


def locations_in_postcodes(spark: SparkSession, source: Source) -> DataFrame:
    """Join each current location to every postcode that strictly contains it, with a null region if unmatched.

    Uses the same quadtree join that the reports use for layers too large to broadcast.
    """
    points = extracts.current_meter_locations(spark, source)
    return Quadtree.build(Tables(spark, source).postcode.features, points).locate()


def enriched_consumption(
    spark: SparkSession, source: Source, *, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Enrich monthly meter consumption with class, council and ``copies``, each null where unknown."""
    tables = Tables(spark, source)
    return cells.with_region(
        shared.monthly_consumption(tables, period),
        _build_lga_meter_dimension(tables, period),
    )


def enriched_export(
    spark: SparkSession, source: Source, *, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Enrich monthly meter export with class, council and ``copies``, each null where unknown."""
    tables = Tables(spark, source)
    return cells.with_region(
        shared.monthly_export(tables, period),
        _build_lga_meter_dimension(tables, period),
    )


def _build_lga_meter_dimension(tables: Tables, period: Period) -> DataFrame:
    """Build the dimension of all billed meters. The region is null if the location is missing or in no council."""
    located = RegionIndex.build(tables.lga.features).locate(
        meters.meter_points(tables.meter_locations)
    )
    regions = located.groupBy("meter_id", "region_id").agg(
        F.count("*").alias("placements")
    )
    return meters.meter_dimension(
        shared.latest_tariffs(tables, period), tables.tariff_classes, regions, "left"
    )


def eligible_readings(
    spark: SparkSession, source: Source, *, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Return the readings of meters that are eligible in the reading's month."""
    tables = Tables(spark, source)
    return solar.eligible_readings(
        tables.reads_for(period), tables.meter_history, period
    )


def pooled_lga_consumption(
    spark: SparkSession,
    source: Source,
    *,
    threshold: int = cells.MIN_METERS,
    period: Period = REPORTING_YEAR,
) -> DataFrame:
    """Return the council consumption report with its small cells pooled as 'Other'."""
    return cells.pool_small_cells(
        reports.lga_consumption(spark, source, period=period), "kwh", threshold
    )


def sorted_lga_consumption(
    spark: SparkSession, source: Source, *, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Return the council consumption report sorted in CSV output order."""
    return csv_reports.in_report_order(
        reports.lga_consumption(spark, source, period=period)
    )


def line_tariff_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the tariff code from each billing line's tariff block."""
    lines = Tables(spark, source).billing_lines
    return lines.select(
        "line_id", "tariff_block", tariff_code("tariff_block").alias("tariff")
    )


def line_months(spark: SparkSession, source: Source) -> DataFrame:
    """Return the reporting month of each billing line."""
    return Tables(spark, source).billing_lines.select(
        "line_id", "end_date", month_start("end_date").alias("the_month")
    )


def status_months(
    spark: SparkSession, source: Source, *, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Return the first and last day of each month in the period that a status version overlaps."""
    months = solar.version_months(Tables(spark, source).meter_history, period)
    return months.select(
        "meter_id",
        "valid_from",
        "the_month",
        F.last_day("the_month").alias("month_end"),
    )


def reading_month_bounds(spark: SparkSession, source: Source) -> DataFrame:
    """For each month with readings, return its bounds as strings and timestamps, and the reading count within them."""
    return (
        Tables(spark, source)
        .interval_reads.filter(solar.is_before_cutoff())
        .groupBy(month_start("read_at").alias("the_month"))
        .agg(F.count("*").alias("reading_count"))
        .select(
            F.expr("string(the_month) AS from_text"),
            F.expr("string(last_day(the_month)) AS to_text"),
            F.expr(
                "replace(concat(the_month, '_', last_day(the_month)), '-', '') AS stamp"
            ),
            F.col("the_month").cast("timestamp_ntz").alias("opens_at"),
            month_cutoff("the_month").alias("closes_at"),
            "reading_count",
        )
    )


def meter_reading_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Sum all readings per meter, in watt-hours and exact kilowatt-hours."""
    totals = (
        Tables(spark, source)
        .interval_reads.groupBy("meter_id")
        .agg(F.sum("export_wh").alias("total_wh"))
    )
    return totals.withColumn("kwh", wh_to_kwh(F.col("total_wh")))


def location_points(spark: SparkSession, source: Source) -> DataFrame:
    """Return each location version's point (x, y) with CRS metadata; null unless both coordinates are finite."""
    locations = Tables(spark, source).meter_locations
    return locations.select("meter_id", *point_columns(get_crs(locations, "lon")))


def _cast_end_to_string(history: DataFrame) -> DataFrame:
    """Cast ``valid_to`` to string, since open-ended versions use year 9999, which many clients cannot represent."""
    return history.withColumn("valid_to", F.col("valid_to").cast("string"))
