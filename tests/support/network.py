"""Row factories with sensible defaults, so tests only specify the relevant fields."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wattshed.sources.schemas import COLUMNS, RINGS

OPEN_END_DATE = "9999-12-31"
ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "decimal(18,3)": pa.decimal128(18, 3),
    "timestamp_ntz": pa.timestamp("us"),
    "double": pa.float64(),
    "binary": pa.binary(),
    RINGS: pa.list_(pa.list_(pa.struct([("x", pa.float64()), ("y", pa.float64())]))),
}
STRING_PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "decimal(18,3)": Decimal,
}
_numbers = count(1)


def box(west, south, east, north):
    """Return a closed clockwise ring for the bounding box."""
    return [(west, south), (west, north), (east, north), (east, south), (west, south)]


def line(meter_id="A", end_date="2022-07-31", volume=10, **other):
    return {
        "line_id": next(_numbers),
        "meter_id": meter_id,
        "end_date": end_date,
        "volume": volume,
        "category_id": "100",
        "units": "KWH",
        "time_block": "PK",
        "tariff_block": "HOME_PK",
        "posted_at": "2023-07-01",
    } | other


def make_reading(meter_id="A", read_at="2022-07-15 12:00", export_wh=1000, **other):
    received_at = datetime.fromisoformat(str(read_at or "2022-07-15")) + timedelta(
        hours=12
    )
    return {
        "meter_id": meter_id,
        "read_at": read_at,
        "export_wh": export_wh,
        "received_at": received_at,
    } | other


def location(meter_id="A", lon=1.0, lat=1.0, **other):
    defaults = {
        "substation_id": 1,
        "effective_on": "2020-01-01",
        "expires_on": OPEN_END_DATE,
        "current_flag": "Y",
    }
    return {"meter_id": meter_id, "lon": lon, "lat": lat} | defaults | other


def update(meter_id="A", effective_on="2023-09-10", change_type="MOVE", **other):
    defaults = {
        "update_id": next(_numbers),
        "substation_id": 2,
        "lon": 5.0,
        "lat": 1.0,
        "received_at": "2023-10-01",
    }
    return (
        {"meter_id": meter_id, "effective_on": effective_on, "change_type": change_type}
        | defaults
        | other
    )


def status(meter_id="A", valid_from="2020-01-01", valid_to=OPEN_END_DATE, **other):
    defaults = {"supply_connected": "TRUE", "solar_installed": "Yes"}
    return (
        {"meter_id": meter_id, "valid_from": valid_from, "valid_to": valid_to}
        | defaults
        | other
    )


def make_tariff_classes(*entries):
    return [
        {"tariff": tariff, "customer_class": customer_class}
        for tariff, customer_class in entries
    ]


def features(*named_rings):
    """Build LGA or postcode boundary rows, with feature IDs starting at 1."""
    return [
        {
            "feature_id": feature_id,
            "lga_name23": name,
            "poa_code21": name,
            "rings": rings,
        }
        for feature_id, (name, rings) in enumerate(named_rings, start=1)
    ]


DEFAULT_TABLE_ROWS = {
    "tariff_classes": make_tariff_classes(
        ("HOME", "Residential"), ("SHOP", "Commercial"), ("MILL", "Industrial")
    ),
    "lga_boundaries": features(
        ("West", [box(0, 0, 4, 4)]), ("East", [box(4, 0, 8, 4)])
    ),
    "postcode_boundaries": features(
        ("0800", [box(0, 0, 8, 2)]), ("3000", [box(0, 2, 8, 4)])
    ),
}


def write_table(path, table, rows):
    """Write rows to a single Parquet file. Dates, timestamps and decimals may be given as strings."""
    columns = {}
    for name, data_type in COLUMNS[table].items():
        values = [row.get(name) for row in rows]
        if data_type in STRING_PARSERS:
            values = [
                None if value is None else STRING_PARSERS[data_type](str(value))
                for value in values
            ]
        columns[name] = pa.array(values, ARROW_TYPES[data_type])
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def write(source_dir, **tables):
    """Write all source tables to a directory and return its path."""
    for table in COLUMNS:
        write_table(
            f"{source_dir}/{table}.parquet",
            table,
            tables.get(table, DEFAULT_TABLE_ROWS.get(table, [])),
        )
    return str(source_dir)
