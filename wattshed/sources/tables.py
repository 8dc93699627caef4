"""Read an electricity network's raw tables using their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.functions.clock import local_time
from wattshed.period import Period
from wattshed.sources import schemas
from wattshed.sources.footers import with_stored_crs

# A folder containing ``<table>.parquet`` for each table, or a mapping of table names to DataFrames.
Source = str | Mapping[str, DataFrame]
# Optional partition column for the two large tables: end_date or read_at truncated to the month.
MONTH_PARTITION = "the_month"


@dataclass(frozen=True)
class Layer:
    """A set of regions used to group reports.

    ``name`` is the report file name prefix and ``region_attribute`` is the region column header.
    ``features`` has the columns feature_id, region_id and rings.
    """

    name: str
    region_attribute: str
    features: DataFrame

    @classmethod
    def of(cls, name: str, region_attribute: str, boundaries_df: DataFrame) -> Layer:
        """Build a layer from a boundary table, using the ``region_attribute`` column as the region ID."""
        region_id = F.col(region_attribute.lower()).cast("string").alias("region_id")
        return cls(
            name,
            region_attribute,
            boundaries_df.select("feature_id", region_id, "rings"),
        )


@dataclass(frozen=True)
class Tables:
    """Lazy access to a source's tables. Only the tables a job reads need to exist.

    If ``cut_off`` is set, billing lines and interval readings are filtered to those that arrived before it.
    """

    spark: SparkSession
    source: Source
    cut_off: datetime | None = None

    def path(self, table: str) -> str | None:
        """Return the table's Parquet path, or None if it was supplied as a DataFrame."""
        return (
            None
            if isinstance(self.source, Mapping)
            else f"{self.source}/{table}.parquet"
        )

    def read(self, table: str, period: Period | None = None) -> DataFrame:
        """Read a table using its declared schema, without schema inference.

        Stored CRS metadata is preserved. A table whose files mix coordinate units is rejected.

        If the table is partitioned by ``the_month``, ``period`` prunes partitions outside its months.
        This is only an optimization, not a row filter: other sources ignore ``period``.
        """
        df = self._rows(table, period)
        arrival_col = schemas.ARRIVAL_TIME_COLUMNS.get(table)
        return (
            df.filter(F.col(arrival_col) < local_time(self.cut_off))
            if arrival_col and self.cut_off
            else df
        )

    def _rows(self, table: str, period: Period | None) -> DataFrame:
        if isinstance(self.source, Mapping):
            return schemas.conform(self.source[table], table)
        df = self.spark.read.schema(schemas.schema_with_crs(table)).parquet(
            self.path(table)
        )
        if period and MONTH_PARTITION in df.columns:
            df = df.filter(
                F.col(MONTH_PARTITION).between(
                    period.from_date.replace(day=1), period.to_date
                )
            )
        return with_stored_crs(df.select(*schemas.COLUMNS[table]))

    def lines_for(self, period: Period) -> DataFrame:
        """Read billing lines ending in the period's months. The result may include other months."""
        return self.read("billing_lines", period)

    def reads_for(self, period: Period) -> DataFrame:
        """Read interval readings for the period's months. The result may include other months."""
        return self.read("interval_reads", period)

    @property
    def billing_lines(self) -> DataFrame:
        return self.read("billing_lines")

    @property
    def interval_reads(self) -> DataFrame:
        return self.read("interval_reads")

    @property
    def meter_locations(self) -> DataFrame:
        return self.read("meter_locations")

    @property
    def location_updates(self) -> DataFrame:
        return self.read("location_updates")

    @property
    def meter_history(self) -> DataFrame:
        return self.read("meter_history")

    @property
    def tariff_classes(self) -> DataFrame:
        return self.read("tariff_classes")

    @property
    def boundary_files(self) -> DataFrame:
        return self.read("boundary_files")

    @property
    def lga(self) -> Layer:
        """Local government (council) areas, identified by name."""
        return Layer.of("lga", "LGA_NAME23", self.read("lga_boundaries"))

    @property
    def postcode(self) -> Layer:
        """Postal areas, identified by postcode."""
        return Layer.of("postcode", "POA_CODE21", self.read("postcode_boundaries"))
