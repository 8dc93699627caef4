"""A minimal sequential reader and writer for polygon shapefiles."""

import struct

GEOGRAPHIC_WKT = 'GEOGCS["Test",DATUM["Test",SPHEROID["Test",6378137.0,298.25]],UNIT["Degree",0.0174532925]]'
PROJECTED_WKT = f'PROJCS["Test_Grid",{GEOGRAPHIC_WKT},UNIT["Meter",1.0]]'
NAME_WIDTH = 40


def shapefile(
    dataset, attribute, named_rings, projection=GEOGRAPHIC_WKT, encoding="utf-8"
):
    """Build a shapefile's component files as a mapping of path to bytes."""
    shp = shx = b""
    for record_number, (_, rings) in enumerate(named_rings, start=1):
        record = _encode_polygon(rings) if rings else struct.pack("<i", 0)
        shx += struct.pack(">2i", (100 + len(shp)) // 2, len(record) // 2)
        shp += struct.pack(">2i", record_number, len(record) // 2) + record
    fields = [("CODE", 5), (attribute, NAME_WIDTH), ("NOTE", 200)]
    dbf = struct.pack(
        "<4xIHH20x",
        len(named_rings),
        33 + 32 * len(fields),
        1 + sum(width for _, width in fields),
    )
    dbf += (
        b"".join(
            struct.pack("<11sc4xB15x", name.encode(), b"C", width)
            for name, width in fields
        )
        + b"\r"
    )
    names = [(name or "").encode(encoding).ljust(NAME_WIDTH) for name, _ in named_rings]
    dbf += b"".join(b" 12345" + name + b"x" * 200 for name in names)
    return {
        f"{dataset}.shp": _encode_header(shp) + shp,
        f"{dataset}.shx": _encode_header(shx) + shx,
        f"{dataset}.dbf": dbf + b"\x1a",
        f"{dataset}.prj": projection.encode(),
    }


def files_to_rows(files):
    return [{"file_path": path, "content": content} for path, content in files.items()]


def read_named_rings(shp, dbf, attribute):
    """Read (name, rings) for each record without using the .shx index."""
    record_count, dbf_offset, record_bytes = struct.unpack_from("<4xIHH", dbf)
    fields = [
        struct.unpack_from("<11s5xB", dbf, offset)
        for offset in range(32, dbf_offset - 1, 32)
    ]
    field_index = [name.rstrip(b"\0").decode() for name, _ in fields].index(attribute)
    dbf_offset += 1 + sum(width for _, width in fields[:field_index])
    records, offset = [], 100
    for record_index in range(record_count):
        name = (
            dbf[dbf_offset + record_index * record_bytes :][: fields[field_index][1]]
            .decode()
            .rstrip(" ")
        )
        length = 2 * struct.unpack_from(">i", shp, offset + 4)[0]
        records.append(
            (name or None, _decode_rings(shp[offset + 8 : offset + 8 + length]))
        )
        offset += 8 + length
    return records


def _encode_header(body):
    return struct.pack(">i20xi", 9994, (100 + len(body)) // 2) + struct.pack(
        "<2i64x", 1000, 5
    )


def _encode_polygon(rings):
    points = [point for ring in rings for point in ring]
    ring_offsets = [sum(map(len, rings[:i])) for i in range(len(rings))]
    header = struct.pack(
        f"<i32x2i{len(rings)}i", 5, len(rings), len(points), *ring_offsets
    )
    return header + b"".join(struct.pack("<2d", *point) for point in points)


def _decode_rings(record):
    if len(record) == 4:
        return None
    ring_count, point_count = struct.unpack_from("<2i", record, 36)
    ring_offsets = [*struct.unpack_from(f"<{ring_count}i", record, 44), point_count]
    points = list(struct.iter_unpack("<2d", record[44 + 4 * ring_count :]))
    return [points[start:end] for start, end in zip(ring_offsets, ring_offsets[1:])]
