"""Polygon shapefile record parsing, and a Spark data source that reads a single shapefile in parallel.

    spark.dataSource.register(ShapefileSource)
    spark.read.format("shapefile").load("/downloads/councils.shp")

The .shx index stores each record's offset and length, so partitions of about ``split_bytes`` can be planned
without scanning the records. Each task then reads only its own byte ranges of the .shp and .dbf files. Offsets
follow the ESRI Shapefile Technical Description (1998) and the dBASE III format.
"""

from __future__ import annotations

import posixpath
import struct
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from wattshed.session import register_pickle_by_value
from wattshed.sources.code_pages import resolve_encoding
from wattshed.sources.schemas import RINGS

register_pickle_by_value(__name__)

SHAPE_HEADER_BYTES = 100
RECORD_HEADER_BYTES = 8
POLYGON_HEADER_BYTES = 44
INDEX_ENTRY_BYTES = 8
FIELD_BYTES = 32
SPLIT_BYTES = 8 << 20
INDEX_ENTRIES_AT_ONCE = 1 << 20


class ShapefileError(ValueError):
    """Raised when a requested shapefile is missing or invalid."""


@dataclass
class RecordRange(InputPartition):
    """An input partition covering the zero-based record range ``[start, stop)``."""

    start: int
    stop: int


class ShapefileSource(DataSource):
    """Reads (feature_id, attributes, rings) for each record of a .shp file at an Arrow-compatible path or URI.

    ``feature_id`` is one-based. ``attributes`` maps each field name to its value with trailing spaces trimmed, or to
    null if blank. The ``encoding`` option selects one of ``code_pages``, falling back to the .cpg file and then to
    UTF-8. ``rings`` is null for records with no geometry. File extensions are case-insensitive.
    """

    @classmethod
    def name(cls) -> str:
        return "shapefile"

    def schema(self) -> str:
        return f"feature_id bigint, attributes map<string, string>, rings {RINGS}"

    def reader(self, schema: object) -> ShapefileReader:
        return ShapefileReader(self.options)


class ShapefileReader(DataSourceReader):
    """Plans and reads the input partitions of a single shapefile."""

    def __init__(self, options: Mapping[str, str]) -> None:
        self._system, path = fs.FileSystem.from_uri(options["path"])
        self._split_bytes = int(options.get("split_bytes", SPLIT_BYTES))
        stem = posixpath.splitext(path)[0]
        file_infos = self._system.get_file_info(
            fs.FileSelector(posixpath.dirname(path))
        )
        siblings = sorted(
            (
                file.path
                for file in file_infos
                if posixpath.splitext(file.path)[0] == stem
            ),
            reverse=True,
        )
        self._paths = {
            sibling.removeprefix(f"{stem}.").lower(): sibling for sibling in siblings
        }
        if missing := [ext for ext in ("shp", "shx", "dbf") if ext not in self._paths]:
            raise ShapefileError(f"{stem}: its .{missing[0]} file is missing")
        self._encoding = resolve_encoding(
            options.get("encoding") or self._declared_encoding()
        )

    def partitions(self) -> list[RecordRange]:
        """Return record ranges smaller than ``split_bytes``, counting attributes but not each range's last record."""
        with self._open("shx") as shx_file, self._open("dbf") as dbf_file:
            record_count, _, row_bytes = _read_table_layout(dbf_file)
            starts, total_bytes, last_split_id = [0], 0, 0
            for chunk_start in range(0, record_count, INDEX_ENTRIES_AT_ONCE):
                _, lengths = _read_index_entries(
                    shx_file,
                    chunk_start,
                    min(chunk_start + INDEX_ENTRIES_AT_ONCE, record_count),
                )
                ends = total_bytes + np.cumsum(lengths + row_bytes)
                split_ids = np.append(total_bytes, ends[:-1]) // self._split_bytes
                starts += (
                    chunk_start
                    + np.flatnonzero(np.diff(split_ids, prepend=last_split_id))
                ).tolist()
                total_bytes, last_split_id = ends[-1], split_ids[-1]
        return [
            RecordRange(start, stop)
            for start, stop in pairwise([*starts, record_count])
        ]

    def read(self, partition: RecordRange) -> Iterator[pa.RecordBatch]:
        start, stop = partition.start, partition.stop
        if start == stop:
            return
        with self._open("shx") as shx_file, self._open("shp") as shp_file, self._open(
            "dbf"
        ) as dbf_file:
            rings = decode_rings(
                _read_shape_records(
                    shp_file, *_read_index_entries(shx_file, start, stop)
                )
            )
            attributes = _read_attributes(dbf_file, start, stop, self._encoding)
        yield pa.record_batch(
            {
                "feature_id": np.arange(start, stop) + 1,
                "attributes": attributes,
                "rings": rings,
            }
        )

    def _declared_encoding(self) -> str:
        if "cpg" not in self._paths:
            return ""
        with self._open("cpg") as cpg_file:
            return cpg_file.read().decode(errors="replace")

    def _open(self, kind: str) -> pa.NativeFile:
        return self._system.open_input_file(self._paths[kind])


def decode_rings(records: Sequence[bytes | None]) -> pa.Array:
    """Decode each record's polygon rings, returning null for records that have none."""
    shapes = [_parse_rings(record or b"") for record in records]
    rings = [ring for shape in shapes for ring in shape]
    points = pa.StructArray.from_arrays(
        list(np.concatenate([np.zeros((0, 2)), *rings]).T), ["x", "y"]
    )
    ring_offsets, shape_offsets = (
        np.cumsum([0, *map(len, parts)], dtype=np.int32) for parts in (rings, shapes)
    )
    is_empty = pa.array(np.diff(shape_offsets) == 0)
    return pa.ListArray.from_arrays(
        shape_offsets, pa.ListArray.from_arrays(ring_offsets, points), mask=is_empty
    )


def _parse_rings(record: bytes) -> list[np.ndarray]:
    """Parse a polygon record: shape type, bounding box, ring and point counts, ring start indices, then points."""
    shape_type, ring_count, point_count = struct.unpack_from(
        "<i32xii", record.ljust(POLYGON_HEADER_BYTES, b"\0")
    )
    if not shape_type or not ring_count:
        return []
    ring_starts = np.frombuffer(record, "<i4", ring_count, POLYGON_HEADER_BYTES)
    points = np.frombuffer(
        record, "<f8", 2 * point_count, POLYGON_HEADER_BYTES + ring_starts.nbytes
    )
    return np.split(points.reshape(-1, 2), ring_starts)[1:]


def _read_exactly(file: pa.NativeFile, offset: int, length: int) -> bytes:
    data = file.read_at(length, offset)
    if len(data) < length:
        raise ShapefileError(
            f"a file of the shapefile ends before byte {offset + length}"
        )
    return data


def _read_index_entries(shx_file: pa.NativeFile, start: int, stop: int) -> np.ndarray:
    """Return record offsets and lengths in bytes, including headers. The index stores them in 16-bit word units."""
    data = _read_exactly(
        shx_file,
        SHAPE_HEADER_BYTES + start * INDEX_ENTRY_BYTES,
        (stop - start) * INDEX_ENTRY_BYTES,
    )
    return (
        2 * np.frombuffer(data, ">u4").astype(np.int64).reshape(-1, 2)
        + [0, RECORD_HEADER_BYTES]
    ).T


def _read_shape_records(
    shp_file: pa.NativeFile, offsets: np.ndarray, lengths: np.ndarray
) -> list[bytes]:
    """Read records with one read per contiguous block. Only edited files have gaps or out-of-order records."""
    ends, records = offsets + lengths, []
    for first, stop in pairwise(
        [0, *(np.flatnonzero(offsets[1:] != ends[:-1]) + 1), len(offsets)]
    ):
        block = _read_exactly(shp_file, offsets[first], ends[stop - 1] - offsets[first])
        record_bounds = pairwise([0, *(ends[first:stop] - offsets[first]).tolist()])
        records += [
            block[start + RECORD_HEADER_BYTES : end] for start, end in record_bounds
        ]
    return records


def _read_table_layout(dbf_file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the row count, first row offset and row size in bytes from the .dbf header."""
    return struct.unpack("<4xIHH", _read_exactly(dbf_file, 0, 12))


def _read_attributes(
    dbf_file: pa.NativeFile, start: int, stop: int, encoding: str
) -> pa.Array:
    """Read a range of .dbf rows as maps of field name to value.

    Each row is a flag byte followed by fixed-width fields. The field descriptors follow the file header,
    which is the same size as one descriptor.
    """
    _, first_row_offset, row_bytes = _read_table_layout(dbf_file)
    descriptors = _read_exactly(
        dbf_file, FIELD_BYTES, ((first_row_offset - 1) // FIELD_BYTES - 1) * FIELD_BYTES
    )
    fields, offset = {}, 1
    for name, width in struct.iter_unpack("<11s5xB15x", descriptors):
        fields.setdefault(
            name.partition(b"\0")[0].decode(errors="replace"),
            slice(offset, offset + width),
        )
        offset += width
    data = _read_exactly(
        dbf_file, first_row_offset + start * row_bytes, (stop - start) * row_bytes
    )
    rows = (
        data[row_offset : row_offset + row_bytes]
        for row_offset in range(0, len(data), row_bytes)
    )
    values = [
        [(name, _decode_text(row[field], encoding)) for name, field in fields.items()]
        for row in rows
    ]
    return pa.array(values, pa.map_(pa.string(), pa.string()))


def _decode_text(field: bytes, encoding: str) -> str | None:
    return field.rstrip(b" ").decode(encoding, "replace") or None
