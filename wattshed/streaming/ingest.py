"""Exactly-once ingestion of a stream of readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.functions.clock import day_of, local_time, minutes, partition_start
from wattshed.functions.rules import first_failed_check
from wattshed.operators.grouping import aggregate_in_ranges
from wattshed.sources import Source, Tables, schemas
from wattshed.storage.stores import open_store
from wattshed.storage.tables import NULL_PARTITION, ParquetTable
from wattshed.streaming.feeds import (
    MAX_BATCH_BYTES,
    process_available_batches,
    read_table_stream,
)

ON_TIME = "on_time"


class ReadingIngestor:
    """Write on-time readings to one table and quarantine 'late' and 'invalid' ones in another, partitioned by route.

    A resent row has the same arrival time as the original, so deduplication scans only the batch's ``received_at``
    range. This catches duplicates after any delay without keeping every reading in streaming state.
    """

    def __init__(
        self,
        spark: SparkSession,
        store_path: str,
        late_after_hours: int = 168,
        stretch: str = "month",
    ) -> None:
        reading_schema = f"{schemas.ddl('interval_reads')}, stretch date"
        self._late_after_hours = late_after_hours
        self._stretch = stretch
        self.on_time = ParquetTable(
            spark, f"{store_path}/on_time", reading_schema, ["stretch"]
        )
        self.set_aside = ParquetTable(
            spark,
            f"{store_path}/set_aside",
            f"{reading_schema}, route string",
            ["stretch", "route"],
        )

    def apply(self, readings: DataFrame, batch_id: int) -> None:
        """Deduplicate a batch against the stored rows and append the rest. Corrections are kept as separate rows."""
        route = first_failed_check(
            invalid=F.expr(
                "meter_id IS NOT NULL AND export_wh >= 0 AND received_at >= read_at"
            ),
            late=F.col("received_at")
            <= F.col("read_at") + minutes(self._late_after_hours * 60),
        )
        partition_col = partition_start("received_at", self._stretch).alias("stretch")
        batch_df = readings.select(
            partition_col, "received_at", "meter_id", "read_at", "export_wh"
        )
        partitions, *received_range = batch_df.selectExpr(
            "collect_set(stretch)", "min(received_at)", "max(received_at)"
        ).first()
        in_range = (
            F.col("received_at").between(*map(local_time, received_range))
            if partitions
            else F.lit(False)
        )
        for table, route_filter in (
            (self.on_time, route.isNull()),
            (self.set_aside, route.isNotNull()),
        ):
            existing = table.read([*map(str, partitions), NULL_PARTITION]).filter(
                in_range | F.col("received_at").isNull()
            )
            table.append(
                _distinct_except(batch_df.filter(route_filter), existing).withColumn(
                    "route", route
                ),
                arranged=True,
            )

    def summary(self) -> DataFrame:
        """Summarize all stored readings as (route, received_date, row_count, total_wh)."""
        return (
            self.set_aside.read()
            .unionByName(self.on_time.read().withColumn("route", F.lit(ON_TIME)))
            .groupBy("route", day_of("received_at").alias("received_date"))
            .agg(
                F.count("*").alias("row_count"),
                F.expr("coalesce(sum(export_wh), 0) AS total_wh"),
            )
        )


def stream_reads_ingest(
    spark: SparkSession,
    source: Source,
    *,
    late_after_hours: int = 168,
    stretch: str = "month",
    landing_dir: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
    store_dir: str | None = None,
) -> DataFrame:
    """Ingest and deduplicate a stream of readings, and return the stored totals by route and arrival date."""
    store_path = open_store(
        spark,
        store_dir,
        "reading-inbox",
        late_after_hours=late_after_hours,
        stretch=stretch,
    )
    ingestor = ReadingIngestor(spark, store_path, late_after_hours, stretch)
    process_available_batches(
        read_table_stream(
            Tables(spark, source), "interval_reads", landing_dir, batch_bytes
        ),
        ingestor.apply,
        store_path,
    )
    return ingestor.summary()


def _distinct_except(df: DataFrame, existing: DataFrame) -> DataFrame:
    """Compute ``df.subtract(existing)`` with one aggregation and one shuffle, range-partitioned in column order."""
    combined = df.withColumn("is_new", F.lit(True)).union(
        existing.select(*df.columns, F.lit(False))
    )
    return (
        aggregate_in_ranges(combined, df.columns, F.every("is_new").alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
