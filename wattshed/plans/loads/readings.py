"""Upsert batches of readings and corrections into a table with one row per meter and timestamp."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.functions.clock import local_time, partition_start
from wattshed.operators import solar
from wattshed.sources import Source, Tables, schemas
from wattshed.storage.stores import HashBuckets, open_store
from wattshed.storage.tables import MergeTable, ParquetTable
from wattshed.workspace import cached, checkpoint

READING_COLUMNS = tuple(schemas.COLUMNS["interval_reads"])
READING_KEYS = ["meter_id", "read_at"]
DELIVERY_CUTOFFS = (date(2023, 1, 1), date(2023, 7, 1))


class ReadingStore:
    """Stores the latest version of each reading and quarantines rows missing a meter ID or timestamp.

    The table is partitioned by time, at ``stretch`` granularity ("day", "week" or "month"), and by
    meter hash bucket. A merge reads only the partitions its batch touches. New readings are appended,
    and only partitions with corrected readings are rewritten.
    """

    def __init__(
        self, spark: SparkSession, folder: str, stretch: str = "day", buckets: int = 0
    ) -> None:
        schema = f"{schemas.ddl('interval_reads')}, stretch date"
        self._readings = MergeTable(
            spark, f"{folder}/readings", f"{schema}, bucket int", "stretch", "bucket"
        )
        self._stretch, self._buckets = stretch, HashBuckets(
            spark, folder, "meter_id", [self._readings], buckets, READING_KEYS
        )
        self.quarantine = ParquetTable(
            spark, f"{folder}/quarantine", f"{schema}, copies bigint", ["stretch"]
        )

    def merge(self, batch: DataFrame) -> None:
        """Upsert a batch of readings, keeping the most recently received version regardless of batch order."""
        rejected = (
            batch.filter(~solar.has_meter_and_time())
            .groupBy(*READING_COLUMNS)
            .agg(F.count("*").alias("copies"))
        )
        self.quarantine.append_new(
            rejected.withColumn("stretch", partition_start("received_at", "month")),
            READING_COLUMNS,
        )

        valid = batch.filter(solar.has_meter_and_time()).withColumn(
            "stretch", partition_start("read_at", self._stretch)
        )
        with cached(self._changes(self._buckets.added_to(valid, "stretch"))) as changes:
            # Only corrections need a checkpoint, since the upsert overwrites the files they were compared with.
            corrections = checkpoint(changes.filter("NOT is_new"))
            self._readings.insert(changes.filter("is_new"), arranged=True)
        self._readings.upsert(corrections, READING_KEYS)

    def read(self) -> DataFrame:
        """Return the stored readings as (meter_id, read_at, export_wh, received_at)."""
        return self._readings.read().select(*READING_COLUMNS)

    def _changes(self, incoming: DataFrame) -> DataFrame:
        """Return new and corrected readings, using one shuffle to deduplicate, compare and partition them for writing."""
        existing = self._readings.read_around(incoming)
        combined = existing.withColumn("is_stored", F.lit(True)).union(
            incoming.select(*existing.columns, F.lit(False))
        )
        stored_version = F.max(
            F.when(F.col("is_stored"), solar.reading_version())
        ).alias("stored")
        return (
            solar.latest_readings(combined, ["stretch", "bucket"], [stored_version])
            .withColumn("is_new", F.col("stored").isNull())
            .filter(F.col("is_new") | (solar.reading_version() > F.col("stored")))
            .drop("stored")
        )


def interval_reads_upsert(
    spark: SparkSession,
    source: Source,
    *,
    cutoffs: Sequence[date] = DELIVERY_CUTOFFS,
    stretch: str = "day",
    buckets: int = 0,
    store_dir: str | None = None,
) -> DataFrame:
    """Upsert the source's readings in batches split by arrival time at ``cutoffs``, and return the stored readings."""
    store = ReadingStore(
        spark,
        open_store(spark, store_dir, "readings", stretch=stretch),
        stretch,
        buckets,
    )
    remaining = Tables(spark, source).interval_reads
    for cutoff in sorted(cutoffs):
        is_before_cutoff = F.col("received_at") < local_time(cutoff)
        store.merge(remaining.filter(is_before_cutoff))
        remaining = remaining.filter(~is_before_cutoff)
    store.merge(remaining)
    return store.read()
