"""Restate an issued council report to include late-arriving bills."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.functions.clock import local_time
from wattshed.operators import billing, cells
from wattshed.period import REPORTING_YEAR, Period
from wattshed.plans import shared
from wattshed.sources import Source, Tables
from wattshed.storage.stores import open_store
from wattshed.storage.tables import MergeTable, ParquetTable
from wattshed.workspace import checkpoint

FIRST_ISSUED_AT = datetime(2023, 7, 8)


def issued_report(spark: SparkSession, store_dir: str, period: Period) -> MergeTable:
    """Return the table that stores the council consumption report for ``period``."""
    return MergeTable(
        spark,
        f"{store_dir}/lga_consumption_{period.stamp}",
        cells.CONSUMPTION_SCHEMA,
        "the_month",
    )


def changed_cells(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the cells that differ between two report versions, with ``change_kind`` and the old and new values."""
    keys = list(cells.CONSUMPTION_KEYS)
    change_kind = "CASE WHEN old_count IS NULL THEN 'insert' WHEN new_count IS NULL THEN 'delete' ELSE 'update' END"
    return (
        old.selectExpr(*keys, "kwh AS old_kwh", "meter_count AS old_count")
        .join(
            new.selectExpr(*keys, "kwh AS new_kwh", "meter_count AS new_count"),
            keys,
            "full",
        )
        .filter("NOT (old_kwh <=> new_kwh AND old_count <=> new_count)")
        .selectExpr(
            *keys,
            f"{change_kind} AS change_kind",
            "old_kwh",
            "new_kwh",
            "old_count",
            "new_count",
        )
    )


def restate(report: MergeTable, new_version: DataFrame) -> None:
    """Apply the inserts, updates and deletes needed to make a stored report match ``new_version``."""
    changes = checkpoint(changed_cells(report.read(), new_version))
    report.upsert(
        changes.withColumnsRenamed({"new_kwh": "kwh", "new_count": "meter_count"}),
        cells.CONSUMPTION_KEYS,
        delete_when=F.col("change_kind") == "delete",
    )


def late_bill_restatement(
    spark: SparkSession,
    source: Source,
    *,
    first_issued_at: datetime = FIRST_ISSUED_AT,
    period: Period = REPORTING_YEAR,
    store_dir: str | None = None,
) -> DataFrame:
    """Store the report as first issued, restate it from all lines, and return the cells that changed.

    Each version derives tariffs from its own lines, so one late bill can reclassify a meter's whole
    year. Both versions are computed in one scan of the lines. The first version is stored in a
    separate table, so reruns and interrupted runs never revert the live report to it.
    """
    tables = Tables(spark, source)
    lines = tables.lines_for(period).withColumn(
        "on_time", F.col("posted_at") < local_time(first_issued_at)
    )
    months = billing.billing_months(lines, period, by=["on_time"]).withColumn(
        "issue",
        F.expr("explode(if(on_time, array('first', 'restated'), array('restated')))"),
    )
    billed_meters = billing.collect_months_by_meter(months, by=["issue"])
    versions = checkpoint(
        cells.consumption_cells(
            shared.enrich_meters(billed_meters, tables, tables.lga), by=["issue"]
        )
    )
    folder = open_store(spark, store_dir, "restatement")
    restated = versions.filter("issue = 'restated'")
    first_version = ParquetTable(
        spark, f"{folder}/first_issue_{period.stamp}", cells.CONSUMPTION_SCHEMA
    )
    first_version.replace(versions.filter("issue = 'first'"))
    report = issued_report(spark, folder, period)
    if report.read().isEmpty():
        restate(report, first_version.read())
    restate(report, restated)
    return checkpoint(changed_cells(first_version.read(), restated))
