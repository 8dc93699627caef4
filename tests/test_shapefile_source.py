"""Tests for partitioned reads of a single shapefile."""

import struct
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.support import plane
from tests.support.compare import assert_same_rows, rows
from tests.support.shapefiles import shapefile
from tests.test_shapefile import SHAPES
from wattshed.plans.loads.boundaries import boundary_shapefile_ingest
from wattshed.plans.reporting.steps import shapefile_vertices
from wattshed.sources import shape_records
from wattshed.sources.shape_records import (
    ShapefileError,
    ShapefileReader,
    ShapefileSource,
)

STAR_SHAPES = [
    *SHAPES,
    *(
        (f"star {n}", [plane.star(Random(n), n / 7, 1 / 3, 2, 5 + n % 40)])
        for n in range(300)
    ),
]


def written(directory, files):
    for name, content in files.items():
        (directory / name).write_bytes(content)
    return str(directory / next(iter(files)))


def read_shape_rings(reader):
    records = [
        row
        for partition in reader.partitions()
        for batch in reader.read(partition)
        for row in batch.to_pylist()
    ]
    return [
        row["rings"] and [[(p["x"], p["y"]) for p in ring] for ring in row["rings"]]
        for row in records
    ]


def test_partitioned_read_preserves_all_records(spark, tmp_path):
    files = {
        name.replace("dbf", "DBF"): content
        for name, content in shapefile("Ōru v1.0", "NAME", STAR_SHAPES).items()
    }
    spark.dataSource.register(ShapefileSource)
    records_df = (
        spark.read.format("shapefile")
        .option("split_bytes", 20_000)
        .load(written(tmp_path, files))
    )
    assert records_df.rdd.getNumPartitions() > 8
    actual = sorted(records_df.collect())
    assert [
        (row.feature_id, (row.attributes["NAME"], row.rings)) for row in actual
    ] == list(enumerate(STAR_SHAPES, start=1))
    assert actual[0].attributes == {"CODE": "12345", "NAME": "0800", "NOTE": "x" * 200}


def test_planning_reads_only_index_and_tasks_read_only_their_split(
    tmp_path, monkeypatch
):
    files = shapefile("stars", "NAME", STAR_SHAPES)
    read_sizes = []
    original_read = shape_records._read_exactly
    reader = ShapefileReader({"path": written(tmp_path, files), "split_bytes": "20000"})
    expected_partitions = reader.partitions()
    monkeypatch.setattr(shape_records, "INDEX_ENTRIES_AT_ONCE", 7)
    monkeypatch.setattr(
        shape_records,
        "_read_exactly",
        lambda *args: read_sizes.append(args[-1]) or original_read(*args),
    )
    assert reader.partitions() == expected_partitions and sum(read_sizes) < len(
        files["stars.shx"]
    )
    for partition in expected_partitions:
        read_sizes.clear()
        list(reader.read(partition))
        assert sum(read_sizes) < 22_000 < len(files["stars.shp"]) / 5


def test_relocated_record_is_read_from_index_offset(tmp_path):
    files = shapefile("edited", "NAME", STAR_SHAPES[:20])
    index = bytearray(files["edited.shx"])
    shp_bytes = files["edited.shp"]
    offset, length = (2 * words for words in struct.unpack_from(">2i", index, 108))
    struct.pack_into(">i", index, 108, len(shp_bytes) // 2)
    end = offset + 8 + length
    edited_shp = (
        shp_bytes[:offset]
        + bytes(end - offset)
        + shp_bytes[end:]
        + shp_bytes[offset:end]
    )
    reader = ShapefileReader(
        {
            "path": written(
                tmp_path, files | {"edited.shp": edited_shp, "edited.shx": index}
            )
        }
    )
    assert read_shape_rings(reader) == [rings for _, rings in STAR_SHAPES[:20]]


def test_empty_shapefile_has_no_records_and_invalid_shapefile_raises(tmp_path):
    assert (
        read_shape_rings(
            ShapefileReader({"path": written(tmp_path, shapefile("empty", "NAME", []))})
        )
        == []
    )
    # Both shapefiles are deliberately invalid: one is truncated and the other has no index.
    files = shapefile("cut", "NAME", STAR_SHAPES)
    with pytest.raises(ShapefileError, match="ends before byte"):
        read_shape_rings(
            ShapefileReader(
                {"path": written(tmp_path, files | {"cut.shp": files["cut.shp"][:-1]})}
            )
        )
    with pytest.raises(ShapefileError, match="shx file is missing"):
        ShapefileReader({"path": written(tmp_path, {"alone.shp": b""})})


def test_directory_and_table_sources_give_same_results(
    spark, sample_dir, source, tmp_path
):
    file_rows = pq.read_table(f"{sample_dir}/boundary_files.parquet").to_pylist()
    file_rows = [
        row | {"file_path": row["file_path"].replace("/", " ")} for row in file_rows
    ]
    written(tmp_path, {row["file_path"]: row["content"] for row in file_rows})
    source_dir = source(boundary_files=file_rows)
    for job, options in (
        (boundary_shapefile_ingest, {}),
        (shapefile_vertices, {"dataset": "lga LGA_2024"}),
    ):
        expected = rows(job(spark, source_dir, **options))
        assert expected
        assert_same_rows(
            rows(job(spark, source_dir, shapefile_dir=str(tmp_path), **options)),
            expected,
        )
