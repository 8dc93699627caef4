"""Publish the four reports atomically as one numbered issue."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.operators import cells
from wattshed.period import REPORTING_YEAR, Period
from wattshed.plans import shared
from wattshed.sources import Source, Tables
from wattshed.storage.issues import Issue, IssueStore
from wattshed.storage.stores import open_store

ISSUE_SCHEMA = f"issue_no int, layer string, measure string, {cells.CONSUMPTION_SCHEMA}"


def publish_report_issue(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = REPORTING_YEAR,
    cut_off: datetime | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Atomically publish the four council and postcode reports as the next issue, and read it back.

    If ``cut_off`` is set, only billing lines and readings that arrived before it are used, including to select tariffs.
    ``output_dir`` holds the issues of one period. If a run fails before committing, the previous issue stays current.
    """
    tables = Tables(spark, source, cut_off)
    layers = (tables.lga, tables.postcode)
    reports = shared.all_reports(tables, layers, period)
    issue_store = IssueStore(
        spark, open_store(spark, output_dir, "report-issues", period=period)
    )
    with issue_store.publishing(
        period=str(period), cut_off=cut_off and str(cut_off)
    ) as issue:
        for layer in layers:
            write_layer_reports(issue, reports, layer, period)
    return read_issue_rows(spark, issue)


def write_layer_reports(
    issue: Issue, reports: DataFrame, layer: Layer, period: Period
) -> None:
    """Write one layer's two reports to an issue. ``reports`` must have ``layer`` and ``measure`` columns."""
    consumption, solar = cells.split_measures(
        reports.filter(F.col("layer") == layer.name).drop("layer")
    )
    issue.add(consumption, layer, "consumption", period)
    issue.add(solar, layer, "solar", period)


def read_issue_rows(spark: SparkSession, issue: Issue | None) -> DataFrame:
    """Union an issue's reports, adding ``issue_no``, ``layer`` and ``measure``; empty if ``issue`` is None."""
    report_dfs = [spark.createDataFrame([], ISSUE_SCHEMA).limit(0)]
    for (layer, measure), report in (issue.reports() if issue else {}).items():
        labels = {
            "issue_no": F.lit(issue.number),
            "layer": F.lit(layer),
            "measure": F.lit(measure),
        }
        report_dfs.append(
            report.withColumnRenamed("solar_kwh_export", "kwh").withColumns(labels)
        )
    return cells.append(report_dfs)
