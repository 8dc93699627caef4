"""Incrementally maintain the council consumption and solar reports by applying batch deltas to their stored cells."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.functions.energy import total_kwh
from wattshed.operators import billing, cells, meters, solar
from wattshed.period import REPORTING_YEAR, Period
from wattshed.plans import shared
from wattshed.sources import Layer, Source, Tables
from wattshed.storage.stores import HashBuckets, open_store
from wattshed.storage.tables import MergeTable, ParquetTable
from wattshed.streaming.feeds import (
    MAX_BATCH_BYTES,
    process_available_batches,
    read_energy_stream,
    read_export_stream,
    load_or_materialize,
)
from wattshed.workspace import cached


class LiveConsumptionReport:
    """Incremental consumption report over the billing lines processed so far.

    A ledger table holds one aggregate row per meter and month, so it does not grow with the number of batches.
    For the meters in a batch, the report retracts their previous contribution and adds the updated one.
    A tariff change therefore moves all of a meter's months to its new class, without recomputing the class
    or region of any other meter.

    Bills are spread across all meters, so merging each batch would rewrite most of the ledger. Instead, batches go to
    journal partitions (``page``), which are compacted into the ledger and reused every ``journal_batches`` batches.
    """

    def __init__(
        self,
        tables: Tables,
        layer: Layer,
        period: Period,
        store_path: str,
        buckets: int = 0,
        journal_batches: int = 32,
    ) -> None:
        spark = tables.spark
        self._period = period
        self._pages = journal_batches
        self._classes = load_or_materialize(
            spark, f"{store_path}/classes", lambda: tables.tariff_classes
        )
        self._regions = load_or_materialize(
            spark, f"{store_path}/regions", lambda: shared.meter_regions(tables, layer)
        )
        self._ledger = MergeTable(
            spark,
            f"{store_path}/ledger",
            f"{billing.MONTHS_SCHEMA}, bucket int",
            "bucket",
        )
        self._journal = ParquetTable(
            spark,
            f"{store_path}/journal",
            f"{billing.MONTHS_SCHEMA}, page int",
            ["page"],
        )
        self._buckets = HashBuckets(
            spark, store_path, "meter_id", [self._ledger], buckets
        )
        self.report = MergeTable(
            spark, f"{store_path}/report", cells.CONSUMPTION_SCHEMA, "the_month"
        )

    def apply(self, lines: DataFrame, batch_id: int) -> None:
        """Insert, update or delete the report cells affected by a batch of billing lines.

        The ledger is updated only after the report, so a replayed batch computes the same deltas.
        """

        def merge_monthly_totals(existing: DataFrame, incoming: DataFrame) -> DataFrame:
            return billing.combine_months(existing.unionByName(incoming), by=["bucket"])

        page = batch_id % self._pages
        journal_totals = self._journal.read(map(str, range(page))).drop("page")
        with cached(billing.billing_months(lines, self._period)) as batch_totals:
            ledger_totals = self._ledger.read_around(
                self._buckets.added_to(batch_totals)
            ).drop("bucket")
            self._update_report(
                ledger_totals.unionByName(journal_totals), batch_totals, batch_id
            )
            if page < self._pages - 1:
                self._journal.replace_partitions(
                    batch_totals.withColumn("page", F.lit(page)), [str(page)]
                )
            else:
                self._ledger.merge(
                    self._buckets.of(journal_totals.unionByName(batch_totals)),
                    merge_monthly_totals,
                    f"batch-{batch_id}",
                )

    def _update_report(
        self, stored_totals: DataFrame, batch_totals: DataFrame, batch_id: int
    ) -> None:
        before = stored_totals.join(
            batch_totals.select("meter_id"), "meter_id", "left_semi"
        )
        before_and_after = before.withColumn(
            "sign", F.expr("explode(array(-1, 1))")
        ).unionByName(batch_totals.withColumn("sign", F.lit(1)))
        months_by_meter = billing.collect_months_by_meter(before_and_after, by=["sign"])
        meter_dim = meters.meter_dimension(
            months_by_meter, self._classes, self._regions
        )
        signed_meters = meter_dim.withColumn("copies", F.expr("copies * sign"))
        with cached(
            cells.consumption_cells(signed_meters).filter(
                "kwh <> 0 OR meter_count <> 0"
            )
        ) as deltas:
            self.report.merge(
                deltas, partial(cells.add_changes, energy="kwh"), f"batch-{batch_id}"
            )


class LiveSolarReport:
    """Incremental solar report over the readings processed so far.

    Energy is additive, but each meter must be counted only once per month, so counted meter-months are stored.
    """

    def __init__(
        self, tables: Tables, layer: Layer, period: Period, store_path: str
    ) -> None:
        def build_reportable_meter_months() -> DataFrame:
            regions_agg = F.expr("collect_list(struct(region_id, copies)) AS places")
            regions_by_meter = (
                shared.meter_dimension(tables, layer, period)
                .groupBy("meter_id")
                .agg(regions_agg)
            )
            return solar.eligible_meter_months(tables.meter_history, period).join(
                regions_by_meter, "meter_id"
            )

        spark = tables.spark
        self._period = period
        self._reportable = load_or_materialize(
            spark, f"{store_path}/reportable", build_reportable_meter_months
        )
        self._counted = ParquetTable(
            spark,
            f"{store_path}/counted",
            "the_month date, meter_id string",
            ["the_month"],
        )
        self.report = MergeTable(
            spark, f"{store_path}/report", cells.SOLAR_SCHEMA, "the_month"
        )

    def apply(self, readings: DataFrame, batch_id: int) -> None:
        """Update the report cells affected by a batch of readings.

        Meters are marked as counted only after the report is updated, so a replayed batch computes the same deltas.
        """
        with cached(
            solar.metered_export(readings, self._period).join(
                self._reportable, solar.METER_MONTH_KEYS
            )
        ) as export:
            counted = self._counted.read(
                self._counted.partitions_of(export)
            ).withColumn("counted", F.lit(True))
            flagged_export = export.join(counted, solar.METER_MONTH_KEYS, "left")
            deltas = (
                flagged_export.select("*", F.inline("places"))
                .groupBy(*cells.SOLAR_KEYS)
                .agg(
                    total_kwh(F.expr("solar_kwh_export * copies")).alias(
                        "solar_kwh_export"
                    ),
                    F.expr("sum(if(counted, 0, copies)) AS meter_count"),
                )
            )
            self.report.merge(
                deltas,
                partial(cells.add_changes, energy="solar_kwh_export"),
                f"batch-{batch_id}",
            )
            self._counted.append(flagged_export.filter("counted IS NULL"))


def stream_lga_consumption(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = REPORTING_YEAR,
    buckets: int = 0,
    journal_batches: int = 32,
    landing_dir: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
    store_dir: str | None = None,
) -> DataFrame:
    """Update the stored council consumption report from a stream of billing lines and return it."""
    tables = Tables(spark, source)
    store_path = open_store(
        spark,
        store_dir,
        "live-consumption",
        period=period,
        journal_batches=journal_batches,
    )
    live_report = LiveConsumptionReport(
        tables, tables.lga, period, store_path, buckets, journal_batches
    )
    process_available_batches(
        read_energy_stream(tables, period, landing_dir, batch_bytes),
        live_report.apply,
        store_path,
    )
    return live_report.report.read()


def stream_lga_solar_export(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = REPORTING_YEAR,
    landing_dir: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
    store_dir: str | None = None,
) -> DataFrame:
    """Update the stored council solar report from a stream of readings and return it."""
    tables = Tables(spark, source)
    store_path = open_store(spark, store_dir, "live-solar", period=period)
    live_report = LiveSolarReport(tables, tables.lga, period, store_path)
    process_available_batches(
        read_export_stream(tables, landing_dir, batch_bytes),
        live_report.apply,
        store_path,
    )
    return live_report.report.read()
