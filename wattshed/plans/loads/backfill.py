"""Resumable backfill of a persisted solar report in batches of months."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import cached_property
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.operators import cells
from wattshed.period import REPORTING_YEAR, Period, month_end
from wattshed.plans import shared
from wattshed.sources import Layer, Source, Tables
from wattshed.storage import files
from wattshed.storage.stores import open_store
from wattshed.storage.tables import ParquetTable
from wattshed.workspace import checkpoint

REPORT_SCHEMA = f"{cells.SOLAR_SCHEMA}, run_no int"


class BackfillRun:
    """A single backfill run, which derives its progress and run number from stored completion markers.

    A month is marked complete only after its rows are written, so partial output from an interrupted
    run is overwritten. Every month uses the meter dimension for the whole period.
    """

    def __init__(
        self, tables: Tables, layer: Layer, period: Period, store_dir: str | None
    ) -> None:
        self._tables = tables
        self._layer = layer
        self._period = period
        self.store_dir = open_store(tables.spark, store_dir, "backfill")
        self._folder = f"{self.store_dir}/{layer.name}_solar_{period.stamp}"
        self.report = ParquetTable(
            tables.spark, f"{self._folder}/report", REPORT_SCHEMA, ["the_month"]
        )
        self.run_no = max(self.finished().values(), default=0) + 1

    def finished(self) -> dict[date, int]:
        """Return a mapping from each completed month to the number of the run that completed it."""
        markers = {
            month: files.read_text(self._tables.spark, self._record(month))
            for month in self._period.months()
        }
        return {month: int(run_no) for month, run_no in markers.items() if run_no}

    def complete(self, months_per_step: int = 1) -> None:
        """Backfill all pending months. An interruption loses at most one batch of work."""
        pending = sorted(set(self._period.months()) - set(self.finished()))
        for months in batched(pending, months_per_step):
            self.write(months)
            self.record(months)

    def write(self, months: Sequence[date]) -> None:
        """Overwrite the partitions for ``months``, scanning only readings in the date range they span."""
        export = shared.monthly_export(
            self._tables, Period(min(months), month_end(max(months)))
        )
        rows = cells.solar_cells(
            export.filter(F.col("the_month").isin(*months)), self._dimension
        )
        self.report.replace_partitions(
            rows.withColumn("run_no", F.lit(self.run_no)), map(str, months)
        )

    def record(self, months: Sequence[date]) -> None:
        """Write completion markers for months whose rows have been written."""
        for month in months:
            files.write_text(self._tables.spark, self._record(month), str(self.run_no))

    @cached_property
    def _dimension(self) -> DataFrame:
        return checkpoint(
            shared.meter_dimension(self._tables, self._layer, self._period)
        )

    def _record(self, month: date) -> str:
        return f"{self._folder}/finished/{month}"


def fill_solar_report(
    spark: SparkSession,
    source: Source,
    *,
    months_per_step: int = 1,
    period: Period = REPORTING_YEAR,
    store_dir: str | None = None,
) -> DataFrame:
    """Backfill missing months in the persisted postcode solar report and return it with each row's ``run_no``."""
    tables = Tables(spark, source)
    run = BackfillRun(tables, tables.postcode, period, store_dir)
    run.complete(months_per_step)
    return run.report.read()
