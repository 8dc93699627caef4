"""Sessionize each meter's stream of readings into continuous export runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattshed.functions.clock import minutes, partition_start
from wattshed.operators import solar
from wattshed.sources import Source, Tables
from wattshed.storage.stores import HashBuckets, open_store
from wattshed.storage.tables import MergeTable
from wattshed.streaming.feeds import (
    MAX_BATCH_BYTES,
    process_available_batches,
    read_export_stream,
)
from wattshed.workspace import cached

RUN_SCHEMA = "meter_id string, run_start timestamp_ntz, run_end timestamp_ntz, reading_count bigint, total_wh bigint"


class ExportRuns:
    """Runs of positive readings at most ``max_gap_minutes`` apart. A late reading can extend a run or merge two.

    Stored runs are split at time partition boundaries (``stretch`` sets the granularity), so a batch reads only
    the time partitions and meter buckets it has readings for. Split runs are merged on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        store_path: str,
        max_gap_minutes: int = 45,
        stretch: str = "day",
        buckets: int = 0,
    ) -> None:
        self._max_gap_minutes = max_gap_minutes
        self._stretch = stretch
        self._runs = MergeTable(
            spark,
            f"{store_path}/runs",
            f"{RUN_SCHEMA}, stretch date, bucket int",
            "stretch",
            "bucket",
        )
        self._buckets = HashBuckets(
            spark, store_path, "meter_id", [self._runs], buckets
        )

    def apply(self, readings: DataFrame, batch_id: int) -> None:
        """Merge a batch into the stored runs.

        Readings in the same ``max_gap_minutes`` tumbling window always belong to one run. They are pre-aggregated
        map-side, so a high-volume gateway meter does not skew the sort.
        """
        partial_runs = (
            readings.filter(solar.has_meter_and_time() & solar.is_exporting())
            .withColumn("stretch", partition_start("read_at", self._stretch))
            .groupBy(
                "meter_id",
                "stretch",
                F.window("read_at", f"{self._max_gap_minutes} minutes"),
            )
            .agg(
                F.min("read_at").alias("run_start"),
                F.max("read_at").alias("run_end"),
                F.count("*").alias("reading_count"),
                F.sum("export_wh").alias("total_wh"),
            )
            .drop("window")
        )
        with cached(partial_runs):
            self._runs.merge(
                self._buckets.added_to(partial_runs, "stretch"),
                self._added,
                f"batch-{batch_id}",
            )

    def read(self) -> DataFrame:
        """Return all runs. Only those within the maximum gap of a partition boundary are shuffled and merged."""
        stored_runs = self._runs.read().drop("stretch", "bucket")
        max_gap = minutes(self._max_gap_minutes)
        padded_start = F.col("run_start") - max_gap
        padded_end = F.col("run_end") + max_gap
        within_partition = partition_start(
            padded_start, self._stretch
        ) == partition_start(padded_end, self._stretch)
        return stored_runs.filter(within_partition).unionByName(
            self._join_up(stored_runs.filter(~within_partition))
        )

    def _added(self, stored_runs: DataFrame, partial_runs: DataFrame) -> DataFrame:
        """Merge partial runs into the stored runs, recomputing only the meters in the batch."""
        batch_keys = partial_runs.select("meter_id", "stretch")
        affected, unaffected = (
            stored_runs.join(batch_keys, batch_keys.columns, how)
            for how in ("left_semi", "left_anti")
        )
        return unaffected.unionByName(
            self._join_up(affected.unionByName(partial_runs), "stretch", "bucket")
        )

    def _join_up(self, runs: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy("meter_id", *partition_cols).orderBy("run_start")
        max_previous_end = F.max("run_end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            runs.withColumn(
                "after_gap",
                F.col("run_start") > max_previous_end + minutes(self._max_gap_minutes),
            )
            .withColumn("run_no", F.count_if("after_gap").over(window))
            .groupBy("meter_id", *partition_cols, "run_no")
            .agg(
                F.min("run_start").alias("run_start"),
                F.max("run_end").alias("run_end"),
                F.sum("reading_count").alias("reading_count"),
                F.sum("total_wh").alias("total_wh"),
            )
            .drop("run_no")
        )


def stream_export_runs(
    spark: SparkSession,
    source: Source,
    *,
    max_gap_minutes: int = 45,
    stretch: str = "day",
    buckets: int = 0,
    landing_dir: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
    store_dir: str | None = None,
) -> DataFrame:
    """Update each meter's stored export runs from a stream of readings and return all runs."""
    store_path = open_store(
        spark,
        store_dir,
        "export-runs",
        max_gap_minutes=max_gap_minutes,
        stretch=stretch,
    )
    runs = ExportRuns(spark, store_path, max_gap_minutes, stretch, buckets)
    process_available_batches(
        read_export_stream(Tables(spark, source), landing_dir, batch_bytes),
        runs.apply,
        store_path,
    )
    return runs.read()
