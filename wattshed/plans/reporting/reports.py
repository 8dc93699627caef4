"""Monthly reports by council area and by postcode, which councils use to calculate their emissions.

A meter's class comes from its latest tariff in the period and its region from its current location; both
apply to every month of the period. Only meters billed in the period are reported.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.operators import cells
from wattshed.period import REPORTING_YEAR, Period
from wattshed.plans import shared
from wattshed.sources import Source, Tables

YEAR_TO_DATE = Period(REPORTING_YEAR.from_date, date(2023, 2, 10))
LAST_TWO_YEARS = (REPORTING_YEAR.year_before(), REPORTING_YEAR)


def lga_consumption(
    spark: SparkSession, source: Source, *, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Return billed kWh and meter counts per month, council area and customer class."""
    tables = Tables(spark, source)
    return shared.consumption_report(tables, tables.lga, period)


def postcode_consumption(
    spark: SparkSession, source: Source, *, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Return billed kWh and meter counts per month, postcode and customer class."""
    tables = Tables(spark, source)
    return shared.consumption_report(tables, tables.postcode, period)


def lga_solar_export(
    spark: SparkSession, source: Source, *, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Return rooftop solar export in kWh and exporting meter counts per month and council area."""
    tables = Tables(spark, source)
    return shared.solar_report(tables, tables.lga, period)


def postcode_solar_export(
    spark: SparkSession, source: Source, *, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Return rooftop solar export in kWh and exporting meter counts per month and postcode."""
    tables = Tables(spark, source)
    return shared.solar_report(tables, tables.postcode, period)


def year_to_date_consumption(
    spark: SparkSession, source: Source, *, period: Period = YEAR_TO_DATE
) -> DataFrame:
    """Build the council consumption report for a period that ends mid-month.

    Consumption covers the whole final month, but meters and tariffs are determined as of the end date.
    """
    return lga_consumption(spark, source, period=period)


def multi_year_consumption(
    spark: SparkSession, source: Source, *, periods: Sequence[Period] = LAST_TWO_YEARS
) -> DataFrame:
    """Build the council consumption reports for several periods as one series, labelled by ``period_start``.

    Meters and tariffs are selected per period. The spatial join to council areas runs only once.
    """
    tables = Tables(spark, source)
    billed_df = cells.append(
        shared.billed_meters(tables, period).withColumn(
            "period_start", F.lit(period.from_date)
        )
        for period in periods
    )
    return cells.consumption_cells(
        shared.enrich_meters(billed_df, tables, tables.lga), by=["period_start"]
    )
