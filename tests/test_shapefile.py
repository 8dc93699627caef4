"""Tests for shapefile parsing, using round trips and a record-by-record reference reader."""

from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tests.support import awkward, plane
from tests.support.compare import assert_same_rows, rows, fetch_sql_rows
from tests.support.network import box
from tests.support.shapefiles import (
    PROJECTED_WKT,
    files_to_rows,
    read_named_rings,
    shapefile,
)
from wattshed.plans.geography.layers import boundary_edition_changes
from wattshed.plans.loads.boundaries import BoundaryStore, boundary_shapefile_ingest
from wattshed.plans.reporting.steps import shapefile_vertices
from wattshed.sources import Tables
from wattshed.sources.shapefile import ShapefileError, read_layer

SHAPES = [
    (
        "0800",
        [
            box(144.1, -38.3, 145.7, -37.9),
            box(144.2, -38.2, 144.3, -38.1)[::-1],
            box(1e-300, -0.0, 1 / 3, 2 / 3),
        ],
    ),
    (' Ōru, "Côte"', [box(0, 0, 1, 1)]),
    (None, [box(2, 2, 3, 3)]),
    ("Afloat", None),
]


def without_extension(files, extension):
    return {
        path: content for path, content in files.items() if not path.endswith(extension)
    }


@pytest.fixture
def downloads(source):
    """Create one valid dataset and several others that each have one deliberate defect."""

    def make_valid_files(dataset):
        return shapefile(dataset, "POA_CODE26", SHAPES)

    shp_bytes = make_valid_files("x")["x.shp"]
    files = {
        **{
            path[:-3] + path[-3:].upper(): content
            for path, content in make_valid_files("v1.0/good").items()
        },
        **shapefile("empty", "POA_CODE26", []),
        **shapefile("other_attribute", "WARD", SHAPES[1:2]),
        **shapefile("metres", "POA_CODE26", SHAPES, PROJECTED_WKT),
        **without_extension(make_valid_files("no_table"), "dbf"),
        **without_extension(make_valid_files("no_projection"), "prj"),
        **make_valid_files("cut_off") | {"cut_off.shp": shp_bytes[:-8]},
        **make_valid_files("no_header") | {"no_header.shp": b""},
        **make_valid_files("no_table_header") | {"no_table_header.dbf": b"\x03"},
        **make_valid_files("miscounted")
        | {"miscounted.dbf": shapefile("x", "POA_CODE26", SHAPES[:1])["x.dbf"]},
        **make_valid_files("points")
        | {"points.shp": shp_bytes[:32] + b"\x01" + shp_bytes[33:]},
        "README": b"not a shapefile",
    }
    return source(boundary_files=files_to_rows(files))


def expected_shape_summaries(dataset, named_rings):
    def summarise_rings(rings):
        return (
            (len(rings), sum(map(len, rings)), *plane.centroid(rings))
            if rings
            else (0, 0, None, None)
        )

    return [
        (dataset, feature_id, name, *summarise_rings(rings))
        for feature_id, (name, rings) in enumerate(named_rings, start=1)
    ]


@pytest.mark.parametrize("small_layer_bytes", [0, 1 << 20])
def test_names_and_coordinates_round_trip_exactly(
    spark, downloads, monkeypatch, small_layer_bytes
):
    monkeypatch.setattr(
        "wattshed.sources.shapefile.SMALL_LAYER_BYTES", small_layer_bytes
    )
    layer = read_layer(
        Tables(spark, downloads).boundary_files, "v1.0/good", "POA_CODE26", "postcode"
    )
    assert [
        (row.region_id, row.rings)
        for row in layer.features.orderBy("feature_id").collect()
    ] == SHAPES


def test_invalid_datasets_are_rejected_with_reason(spark, downloads, tmp_path):
    result_df = boundary_shapefile_ingest(spark, downloads, store_dir=str(tmp_path))
    unnamed_summaries = expected_shape_summaries(
        "other_attribute", [(None, SHAPES[1][1])]
    )
    assert_same_rows(
        rows(result_df),
        expected_shape_summaries("v1.0/good", SHAPES) + unnamed_summaries,
    )
    assert dict(rows(BoundaryStore(spark, str(tmp_path)).rejected.read())) == {
        "README": "its .shp file is missing",
        "no_table": "its .dbf file is missing",
        "no_projection": "its .prj file is missing",
        "metres": "its coordinates are projected, not degrees",
        "cut_off": "its .shp file is not as long as its header says",
        "no_header": "its .shp file is not as long as its header says",
        "no_table_header": "its .shx and .dbf files disagree on the record count",
        "miscounted": "its .shx and .dbf files disagree on the record count",
        "points": "its shapes are not polygons",
    }


def test_reload_overwrites_only_incoming_datasets(spark, source, tmp_path):
    def load(files):
        return rows(
            boundary_shapefile_ingest(
                spark,
                source(boundary_files=files_to_rows(files)),
                store_dir=str(tmp_path),
            )
        )

    load(
        shapefile("2021", "POA_CODE21", SHAPES)
        | shapefile("2026", "POA_CODE26", SHAPES)
    )
    stored_rows = load(shapefile("2026", "POA_CODE26", SHAPES[:1]))
    assert_same_rows(
        stored_rows,
        expected_shape_summaries("2021", SHAPES)
        + expected_shape_summaries("2026", SHAPES[:1]),
    )
    assert_same_rows(
        load(without_extension(shapefile("2026", "POA_CODE26", SHAPES), "dbf")),
        expected_shape_summaries("2021", SHAPES),
    )
    assert load(shapefile("2021", "POA_CODE21", [])) == []


@pytest.mark.parametrize(
    "dataset, message",
    [
        ("v1", "no such shapefile"),
        ("no_table", "dbf file is missing"),
        ("metres", "projected"),
        ("other_attribute", "it has CODE, WARD"),
    ],
)
def test_unreadable_layer_raises_descriptive_error(spark, downloads, dataset, message):
    with pytest.raises(ShapefileError, match=message):
        read_layer(
            Tables(spark, downloads).boundary_files, dataset, "POA_CODE26", "postcode"
        )


def test_sample_shapefiles_match_reference_reader(spark, sample_dir):
    files = dict(
        zip(*pq.read_table(f"{sample_dir}/boundary_files.parquet").to_pydict().values())
    )
    councils = read_named_rings(
        files["lga/LGA_2024.shp"], files["lga/LGA_2024.dbf"], "LGA_NAME24"
    )
    postcodes = read_named_rings(
        files["postcode/POA_2026.shp"], files["postcode/POA_2026.DBF"], "POA_CODE26"
    )
    expected = expected_shape_summaries(
        "lga/LGA_2024", councils
    ) + expected_shape_summaries("postcode/POA_2026", postcodes)
    assert_same_rows(rows(boundary_shapefile_ingest(spark, sample_dir)), expected)
    assert rows(shapefile_vertices(spark, sample_dir)) == [
        (feature_id, name, ring_no, point_no, *point)
        for feature_id, (name, rings) in enumerate(councils, start=1)
        for ring_no, ring in enumerate(rings or [])
        for point_no, point in enumerate(ring)
    ]


def test_edition_changes_match_point_in_polygon_reference(spark, awkward_dir):
    def get_min_region_name(layer, lon, lat):
        names = [
            name
            for name, rings in layer
            if name is not None and plane.contains(rings, lon, lat)
        ]
        return min(names, default=None)

    reassigned_meters = defaultdict(set)
    for meter, lat, lon in fetch_sql_rows(awkward_dir, "current_meter_locations"):
        old_council = get_min_region_name(awkward.COUNCILS, lon, lat)
        new_council = get_min_region_name(awkward.NEW_COUNCILS, lon, lat)
        if meter is not None and old_council != new_council:
            reassigned_meters[old_council, new_council].add(meter)
    kwh_by_meter = dict(fetch_sql_rows(awkward_dir, "meter_year_consumption"))
    expected = [
        (*pair, len(meters), sum(kwh_by_meter.get(meter) or 0 for meter in meters))
        for pair, meters in reassigned_meters.items()
    ]
    assert_same_rows(rows(boundary_edition_changes(spark, awkward_dir)), expected)
