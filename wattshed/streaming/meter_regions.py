"""Maintain each meter's current council and postcode from out-of-order location updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.functions.coordinates import require_points_in_crs, get_crs
from wattshed.operators import meters
from wattshed.operators.containment import RegionIndex
from wattshed.operators.ranking import top_n_per_group
from wattshed.sources import Source, Tables
from wattshed.storage.stores import HashBuckets, open_store
from wattshed.storage.tables import MergeTable, ParquetTable
from wattshed.streaming.feeds import (
    MAX_BATCH_BYTES,
    process_available_batches,
    read_table_stream,
)
from wattshed.workspace import cached

REGIONS_SCHEMA = "meter_id string, update_id bigint, effective_on date, lga_name string, postcode string"


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return each meter's latest update by effective date, breaking ties by latest arrival, then highest ID.

    On a stream this keeps one row of state per meter. A retirement stays in state as a tombstone, so an older
    move that arrives late cannot reactivate the meter.
    """
    return (
        updates.dropna(subset=["meter_id", "effective_on"])
        .filter(F.col("change_type").isin(meters.MOVE, meters.RETIRE))
        .groupBy("meter_id")
        .agg(
            F.max(
                F.struct(
                    "effective_on",
                    "received_at",
                    "update_id",
                    "change_type",
                    "lat",
                    "lon",
                )
            ).alias("deciding")
        )
        .select("meter_id", "deciding.*")
    )


class MeterRegions:
    """Current regions of every active meter. A point in several features gets the name that sorts first.

    Changes are spread across all meters, so merging each batch would rewrite most of the table. Instead, each
    batch is written to a journal partition (``page``) and merged on read. Every ``journal_batches`` batches,
    the journal is compacted into the table and its partitions are reused.
    """

    def __init__(
        self,
        tables: Tables,
        store_path: str,
        journal_batches: int = 32,
        buckets: int = 0,
    ) -> None:
        spark = tables.spark
        journal_schema = f"{REGIONS_SCHEMA}, retired boolean, batch_id bigint, page int"
        self._councils = RegionIndex.build(tables.lga.features).stored()
        self._postcodes = RegionIndex.build(tables.postcode.features).stored()
        self._meters = MergeTable(
            spark, f"{store_path}/meters", f"{REGIONS_SCHEMA}, bucket int", "bucket"
        )
        self._journal = ParquetTable(
            spark, f"{store_path}/journal", journal_schema, ["page"]
        )
        self._pages, self._buckets = journal_batches, HashBuckets(
            spark, store_path, "meter_id", [self._meters], buckets
        )

    def apply(self, updates: DataFrame, batch_id: int) -> None:
        """Insert, update or delete meters using a batch from :func:`get_latest_updates`."""
        page = batch_id % self._pages
        with_regions = self._postcodes.with_names(
            self._councils.with_names(updates, "councils"), "postcodes"
        )
        changes = with_regions.selectExpr(
            "*",
            "array_min(councils) AS lga_name",
            "array_min(postcodes) AS postcode",
            f"change_type = '{meters.RETIRE}' AS retired",
            f"{batch_id} AS batch_id",
            f"{page} AS page",
        )
        with cached(changes):
            self._journal.replace_partitions(changes, [str(page)])
        if page == self._pages - 1:
            with cached(self._latest_changes()) as latest:
                self._meters.upsert(
                    self._buckets.added_to(latest), ["meter_id"], F.col("retired")
                )

    def read(self) -> DataFrame:
        """Return (meter_id, update_id, effective_on, lga_name, postcode) for each active meter."""
        latest = self._latest_changes()
        unchanged = (
            self._meters.read().drop("bucket").join(latest, "meter_id", "left_anti")
        )
        return unchanged.unionByName(
            latest.filter("NOT retired").select(*unchanged.columns)
        )

    def _latest_changes(self) -> DataFrame:
        return top_n_per_group(
            self._journal.read(), ["meter_id"], [F.desc("batch_id")], 1
        )


def stream_meter_regions(
    spark: SparkSession,
    source: Source,
    *,
    journal_batches: int = 32,
    buckets: int = 0,
    landing_dir: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
    store_dir: str | None = None,
) -> DataFrame:
    """Update the stored meter regions from a stream of location updates and return them."""
    tables = Tables(spark, source)
    updates = read_table_stream(tables, "location_updates", landing_dir, batch_bytes)
    # Validate coordinate units before starting: a failed batch stays in the offset log and is retried.
    for layer in (tables.lga, tables.postcode):
        require_points_in_crs(get_crs(layer.features, "rings"), updates)
    store_path = open_store(
        spark, store_dir, "meter-regions", journal_batches=journal_batches
    )
    regions = MeterRegions(tables, store_path, journal_batches, buckets)
    process_available_batches(get_latest_updates(updates), regions.apply, store_path)
    return regions.read()
