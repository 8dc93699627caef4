"""Per-meter extracts that the regional reports aggregate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattshed.operators import meters, solar
from wattshed.operators.containment import locate
from wattshed.period import REPORTING_YEAR, Period
from wattshed.plans import shared
from wattshed.sources import Layer, Source, Tables
from wattshed.sources.database import DatabaseTable

BILLING_EXTRACT_COLUMNS = (
    "line_id",
    "meter_id",
    "end_date",
    "volume",
    "category_id",
    "units",
    "reversal_id",
    "time_block",
    "tariff_block",
)


def database_billing_extract(
    spark: SparkSession,
    lines: DatabaseTable,
    *,
    period: Period = REPORTING_YEAR,
    readers: int = 12,
) -> DataFrame:
    """Read a period's billing lines from a database, with predicate pushdown and column pruning."""
    return lines.read_period(
        spark, "end_date", period, readers, BILLING_EXTRACT_COLUMNS
    )


def database_reading_extract(
    spark: SparkSession,
    reads: DatabaseTable,
    *,
    period: Period = REPORTING_YEAR,
    readers: int = 12,
) -> DataFrame:
    """Load the readings for a period's monthly reports from a database, pushing down the date filter."""
    readings = reads.read_period(
        spark,
        "read_at",
        period.whole_months(),
        readers,
        ("meter_id", "read_at", "export_wh"),
    )
    return readings.filter(solar.is_before_cutoff())


def meter_latest_tariff(
    spark: SparkSession, source: Source, *, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Return each meter's tariff code from its latest bill in the period, sorted by meter."""
    return shared.latest_tariffs(Tables(spark, source), period).orderBy("meter_id")


def meter_monthly_consumption(
    spark: SparkSession, source: Source, *, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Return billed kWh, grouped and sorted by month and meter."""
    return shared.monthly_consumption(Tables(spark, source), period).orderBy(
        "the_month", "meter_id"
    )


def meter_monthly_export(
    spark: SparkSession, source: Source, *, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Return solar kWh exported by eligible meters, grouped and sorted by month and meter."""
    return shared.monthly_export(Tables(spark, source), period).orderBy(
        "the_month", "meter_id"
    )


def current_meter_locations(spark: SparkSession, source: Source) -> DataFrame:
    """Return each meter's current coordinates; a meter with two current locations has two rows."""
    return meters.current_locations(Tables(spark, source).meter_locations)


def solar_eligible_meter_months(
    spark: SparkSession, source: Source, *, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Return the meter-months in which the meter was energised and had solar for at least one day."""
    return solar.eligible_meter_months(Tables(spark, source).meter_history, period)


def meter_standing_data(
    spark: SparkSession, source: Source, *, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Return the customer class and coordinates of every meter billed in the period, null where unknown."""
    tables = Tables(spark, source)
    tariffs = shared.latest_tariffs(tables, period)
    return meters.standing_data(tariffs, tables.tariff_classes, tables.meter_locations)


def meter_lga_dimension(
    spark: SparkSession, source: Source, *, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Return every billed meter with its class and each council area that contains it, or a null region."""
    return _assign_regions(
        meter_standing_data(spark, source, period=period), Tables(spark, source).lga
    )


def meter_postcode_dimension(
    spark: SparkSession, source: Source, *, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Return every billed meter with its class and each postcode that contains it, or a null region."""
    return _assign_regions(
        meter_standing_data(spark, source, period=period),
        Tables(spark, source).postcode,
    )


def _assign_regions(standing_data: DataFrame, layer: Layer) -> DataFrame:
    return locate(standing_data, layer.features, "left").drop("lat", "lon")
