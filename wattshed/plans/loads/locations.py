"""Merge location updates into the versioned (SCD Type 2) register."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattshed.functions.coordinates import (
    WGS84,
    CoordinateSystem,
    require_points_in_crs,
    get_crs,
)
from wattshed.functions.rules import first_failed_check
from wattshed.operators import meters
from wattshed.operators.joins import join_salted
from wattshed.sources import Source, Tables, schemas
from wattshed.storage.stores import HashBuckets, open_store
from wattshed.storage.tables import MergeTable, ParquetTable
from wattshed.workspace import checkpoint

# Snapshot date of the source's register. Only updates effective after this date can be applied.
REGISTER_DATE = date(2023, 8, 31)


class LocationStore:
    """Stores a log of valid updates, a quarantine of rejected updates, and the resulting register.

    Each register bucket is rebuilt from its snapshot rows and its full update log, so duplicate and
    out-of-order updates give the same result as in-order delivery. Only buckets whose snapshot or
    log has changed are rebuilt.

    All stored coordinates are tagged with ``crs``. Snapshots or updates in other units are rejected.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        buckets: int = 0,
        crs: CoordinateSystem = WGS84,
    ) -> None:
        update_schema = schemas.ddl("location_updates")
        register_schema = schemas.ddl("meter_locations")
        self._made_from = MergeTable(
            spark, f"{folder}/made_from", "bucket int, checksum decimal(38,0)", "bucket"
        )
        quarantine_schema = f"{update_schema}, reason string"
        metadata = dict.fromkeys(["lon", "lat"], crs.metadata)
        self.updates = MergeTable(
            spark,
            f"{folder}/updates",
            f"{update_schema}, bucket int",
            "bucket",
            metadata=metadata,
        )
        self.quarantine = ParquetTable(
            spark,
            f"{folder}/quarantine",
            quarantine_schema,
            ["reason"],
            metadata=metadata,
        )
        self.register = MergeTable(
            spark,
            f"{folder}/register",
            f"{register_schema}, bucket int",
            "bucket",
            metadata=metadata,
        )
        self._system = crs
        self._buckets = HashBuckets(
            spark, folder, "meter_id", [self.updates, self.register], buckets
        )

    def merge(self, snapshot: DataFrame, as_of: date, updates: DataFrame) -> None:
        """Log the updates and rebuild stale buckets. ``snapshot`` is the state of the register on ``as_of``."""
        for points in (snapshot, updates):
            require_points_in_crs(self._system, points)
        snapshot = self._buckets.added_to(snapshot)
        validated = self._buckets.of(updates.distinct()).withColumn(
            "reason", rejection_reason(as_of)
        )
        self.quarantine.append_new(
            validated.filter("reason IS NOT NULL"), ["update_id"]
        )
        self.updates.insert_new(validated.filter("reason IS NULL"), ["update_id"])

        stored_checksums = self._made_from.read().withColumnRenamed(
            "checksum", "made_from"
        )
        stale = _bucket_checksums(snapshot, self.updates.read()).join(
            stored_checksums, "bucket", "full"
        )
        stale = checkpoint(stale.filter("NOT checksum <=> made_from"))
        stale_bucket_ids = [row.bucket for row in stale.collect()]
        affected_snapshot = snapshot.filter(
            F.col("bucket").isin(stale_bucket_ids)
        ).drop("bucket")
        rebuilt = apply_updates(affected_snapshot, self.updates.read_around(stale))
        self.register.merge(stale, lambda existing, changes: self._buckets.of(rebuilt))
        self._made_from.upsert(stale, ["bucket"])


def _bucket_checksums(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Return (bucket, checksum) over the rows of both tables, independent of row order."""
    snapshot_rows = snapshot.selectExpr("bucket", "to_json(struct(*)) AS row")
    rows = snapshot_rows.union(updates.selectExpr("bucket", "string(update_id)"))
    return rows.groupBy("bucket").agg(
        F.sum(F.xxhash64("row").cast("decimal(28,0)")).alias("checksum")
    )


def rejection_reason(as_of: date) -> Column:
    """Return the reason an update cannot be applied to a snapshot dated ``as_of``, or null if it is valid."""
    return first_failed_check(
        no_meter=F.col("meter_id").isNotNull(),
        unknown_change=F.col("change_type").isin(meters.MOVE, meters.RETIRE),
        no_date=F.col("effective_on").isNotNull(),
        backdated=F.col("effective_on") > as_of,
    )


def apply_updates(register: DataFrame, updates: DataFrame) -> DataFrame:
    """Expire each updated meter's current versions and add a new version for each move.

    Updates are deduplicated to the last received per meter and day, so a meter's window has one row per day.
    """
    daily_updates = (
        updates.groupBy("meter_id", "effective_on")
        .agg(
            F.max(
                F.struct(
                    "received_at",
                    "update_id",
                    "change_type",
                    "substation_id",
                    "lat",
                    "lon",
                )
            ).alias("last")
        )
        .select("meter_id", "effective_on", "last.*")
    )
    next_change = F.lead("effective_on").over(
        Window.partitionBy("meter_id").orderBy("effective_on")
    )
    new_versions = (
        daily_updates.withColumn("superseded_on", next_change)
        .filter(F.col("change_type") == meters.MOVE)
        .withColumns(
            {
                "expires_on": F.lit(meters.OPEN_ENDED),
                "current_flag": F.lit(meters.CURRENT_FLAG),
            }
        )
    )
    first_changes = updates.groupBy("meter_id").agg(
        F.min("effective_on").alias("superseded_on")
    )
    versions = join_salted(first_changes, register, ["meter_id"], "right")
    should_expire = meters.is_current() & F.col("superseded_on").isNotNull()
    return (
        versions.unionByName(new_versions.select(*versions.columns))
        .withColumns(
            {
                "expires_on": F.when(
                    should_expire, F.date_sub("superseded_on", 1)
                ).otherwise(F.col("expires_on")),
                "current_flag": F.when(should_expire, meters.SUPERSEDED_FLAG).otherwise(
                    F.col("current_flag")
                ),
            }
        )
        .select(*register.columns)
    )


def meter_location_merge(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = REGISTER_DATE,
    buckets: int = 0,
    store_dir: str | None = None,
) -> DataFrame:
    """Merge the source's updates into its register and return the stored result.

    ``expires_on`` is returned as a string because many clients cannot represent the year 9999.
    """
    tables = Tables(spark, source)
    snapshot = tables.meter_locations
    crs = get_crs(snapshot, "lon")
    crs_settings = {} if WGS84.has_axes_of(crs) else {"coordinates": crs}
    folder = open_store(
        spark, store_dir, "location-register", as_of=as_of, **crs_settings
    )
    store = LocationStore(spark, folder, buckets, crs)
    store.merge(snapshot, as_of, tables.location_updates)
    return (
        store.register.read()
        .drop("bucket")
        .withColumn("expires_on", F.col("expires_on").cast("string"))
    )
