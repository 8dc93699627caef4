"""Schemas for the raw tables. Identifiers and codes are strings, even when they look numeric."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattshed.functions.coordinates import GDA2020, METADATA_KEY, WGS84

RINGS = "array<array<struct<x:double,y:double>>>"

COLUMNS: Mapping[str, Mapping[str, str]] = {
    "billing_lines": {
        "line_id": "bigint",
        "meter_id": "string",
        "start_date": "date",
        "end_date": "date",
        "volume": "decimal(18,3)",
        "category_id": "string",
        "units": "string",
        "reversal_id": "bigint",
        "time_block": "string",
        "tariff_block": "string",
        "posted_at": "timestamp_ntz",
    },
    "interval_reads": {
        "meter_id": "string",
        "read_at": "timestamp_ntz",
        "export_wh": "bigint",
        "received_at": "timestamp_ntz",
    },
    "meter_locations": {
        "meter_id": "string",
        "substation_id": "bigint",
        "lat": "double",
        "lon": "double",
        "effective_on": "date",
        "expires_on": "date",
        "current_flag": "string",
    },
    "location_updates": {
        "update_id": "bigint",
        "meter_id": "string",
        "change_type": "string",
        "substation_id": "bigint",
        "lat": "double",
        "lon": "double",
        "effective_on": "date",
        "received_at": "timestamp_ntz",
    },
    "meter_history": {
        "meter_id": "string",
        "supply_connected": "string",
        "solar_installed": "string",
        "valid_from": "date",
        "valid_to": "date",
    },
    "tariff_classes": {"tariff": "string", "customer_class": "string"},
    "lga_boundaries": {"feature_id": "bigint", "lga_name23": "string", "rings": RINGS},
    "postcode_boundaries": {
        "feature_id": "bigint",
        "poa_code21": "string",
        "rings": RINGS,
    },
    "boundary_files": {"file_path": "string", "content": "binary"},
}
# Arrival timestamp column for each of the large, append-only tables.
ARRIVAL_TIME_COLUMNS = {"billing_lines": "posted_at", "interval_reads": "received_at"}
# Default coordinate reference system (CRS) per column, used when the source has no CRS metadata.
COLUMN_CRS = {"lon": WGS84, "lat": WGS84, "rings": GDA2020}


def ddl(table: str) -> str:
    """Return the table's schema as a DDL string."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in COLUMNS[table].items()
    )


def schema_with_crs(table: str) -> StructType:
    """Return the table's schema with CRS metadata on its coordinate columns."""
    schema = StructType.fromDDL(ddl(table))
    for name in COLUMN_CRS.keys() & schema.names:
        schema[name].metadata = COLUMN_CRS[name].metadata
    return schema


def conform(
    df: DataFrame, table: str, column_mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Rename and cast columns to match the table's schema, dropping any extra columns.

    ``column_mapping`` maps source column names to schema column names. Missing columns are not
    added, so a job that needs one fails instead of reading nulls. Existing CRS metadata on
    coordinate columns is preserved.
    """
    renamed_df = df.withColumnsRenamed(dict(column_mapping or {}))
    source_metadata = {
        field.name.lower(): field.metadata for field in renamed_df.schema
    }

    def cast_column(name: str, data_type: str) -> Column:
        crs_metadata = {
            key: value
            for key, value in source_metadata[name].items()
            if key == METADATA_KEY
        }
        return (
            F.col(name)
            .cast(data_type)
            .alias(
                name,
                metadata=(
                    crs_metadata or COLUMN_CRS[name].metadata
                    if name in COLUMN_CRS
                    else None
                ),
            )
        )

    return renamed_df.select(
        *[
            cast_column(name, data_type)
            for name, data_type in COLUMNS[table].items()
            if name in source_metadata
        ]
    )
