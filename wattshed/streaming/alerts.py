"""Alerts for substations whose total meter exports exceed a limit within a one-hour sliding window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.functions.clock import SLOT_MINUTES, slot_start, partition_start
from wattshed.operators import meters, solar
from wattshed.operators.grouping import aggregate_in_ranges
from wattshed.sources import Source, Tables
from wattshed.storage.stores import HashBuckets, open_store
from wattshed.storage.tables import MergeTable
from wattshed.streaming.feeds import (
    MAX_BATCH_BYTES,
    process_available_batches,
    read_export_stream,
    load_or_materialize,
)
from wattshed.workspace import cached

ALERT_KEYS = ("substation_id", "hour_start")
HOUR_SCHEMA = "substation_id bigint, hour_start timestamp_ntz, total_wh bigint, reading_count bigint, max_wh bigint"


class ExportAlerts:
    """Maintains one alert per substation and one-hour window above ``limit_wh``. Windows slide every 30 minutes.

    A late reading can push any past window over the limit, so totals are retained for every window.
    Each batch reads only the time partitions and substation buckets that it has readings for.
    """

    def __init__(
        self,
        tables: Tables,
        folder: str,
        limit_wh: int = 10_000,
        stretch: str = "day",
        buckets: int = 0,
    ) -> None:
        spark = tables.spark
        current_locations_df = tables.meter_locations.filter(meters.is_current())
        self._limit_wh, self._stretch = limit_wh, stretch
        self._locations = load_or_materialize(
            spark, f"{folder}/locations", lambda: current_locations_df
        )
        schema = f"{HOUR_SCHEMA}, stretch date, bucket int"
        self._hours = MergeTable(spark, f"{folder}/hours", schema, "stretch", "bucket")
        self._alerts = MergeTable(
            spark, f"{folder}/alerts", schema, "stretch", "bucket"
        )
        self._buckets = HashBuckets(
            spark,
            folder,
            "substation_id",
            [self._hours, self._alerts],
            buckets,
            ALERT_KEYS,
        )

    def apply(self, readings_df: DataFrame, batch_id: int) -> None:
        """Merge a batch into the window totals and upsert alerts for windows over the limit."""

        def merge_totals(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            return aggregate_in_ranges(
                existing_df.unionByName(new_df),
                ["stretch", "bucket", *ALERT_KEYS],
                *_total_aggregations(),
            )

        with cached(self._supplied(readings_df)) as slots_df:
            windows_df = self._buckets.added_to(self._in_hours(slots_df), "stretch")
            self._hours.merge(
                windows_df, merge_totals, f"batch-{batch_id}", arranged=True
            )
            over_limit_df = self._hours.read_around(windows_df).filter(
                F.col("total_wh") > self._limit_wh
            )
        with cached(over_limit_df):
            self._alerts.upsert(over_limit_df, ALERT_KEYS)

    def read(self) -> DataFrame:
        """Return the stored alerts as (substation_id, hour_start, total_wh, reading_count, max_wh)."""
        return self._alerts.read().drop("stretch", "bucket")

    def _supplied(self, readings_df: DataFrame) -> DataFrame:
        """Join exports to substations, pre-aggregating by meter and half-hour to reduce a gateway's row count."""
        slots_df = (
            readings_df.filter(solar.is_exporting())
            .withColumn("slot", slot_start("read_at"))
            .selectExpr(
                "meter_id",
                "slot",
                "export_wh AS total_wh",
                "1 AS reading_count",
                "export_wh AS max_wh",
            )
            .groupBy("meter_id", "slot")
            .agg(*_total_aggregations())
        )
        return meters.with_substation(slots_df, self._locations).drop("meter_id")

    def _in_hours(self, slots_df: DataFrame) -> DataFrame:
        """Assign each half-hour slot to its two sliding windows. Aggregation is deferred until the merge."""
        windows_df = slots_df.withColumn(
            "hour_start", F.window("slot", "1 hour", f"{SLOT_MINUTES} minutes")["start"]
        )
        return windows_df.withColumn(
            "stretch", partition_start("hour_start", self._stretch)
        ).drop("slot")


def stream_substation_export_alerts(
    spark: SparkSession,
    source: Source,
    *,
    limit_wh: int = 10_000,
    stretch: str = "day",
    buckets: int = 0,
    landing_dir: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
    store_dir: str | None = None,
) -> DataFrame:
    """Update the stored export alerts from a stream of readings and return them."""
    tables = Tables(spark, source)
    folder = open_store(
        spark, store_dir, "export-alerts", limit_wh=limit_wh, stretch=stretch
    )
    alerts = ExportAlerts(tables, folder, limit_wh, stretch, buckets)
    process_available_batches(
        read_export_stream(tables, landing_dir, batch_bytes), alerts.apply, folder
    )
    return alerts.read()


def _total_aggregations() -> list[Column]:
    agg_funcs = {"total_wh": F.sum, "reading_count": F.sum, "max_wh": F.max}
    return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
