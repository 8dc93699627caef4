"""Tests for coordinate reference systems (CRS): .prj parsing, column metadata and validation in spatial joins."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tests.support.network import box, line, location
from tests.support.shapefiles import files_to_rows, shapefile
from wattshed.functions.coordinates import (
    GDA2020,
    WGS84,
    CoordinateMismatchError,
    CoordinateSystem,
    parse_crs_wkt,
    get_crs,
    with_crs,
)
from wattshed.operators.containment import locate
from wattshed.operators.proximity import border_distances
from wattshed.plans.geography.layers import lga_postcode_area_overlay
from wattshed.plans.geography.service_areas import service_area_apportionment
from wattshed.plans.loads.boundaries import BoundaryStore, boundary_shapefile_ingest
from wattshed.plans.reporting import extracts, reports, steps
from wattshed.sources import Tables
from wattshed.sources.schemas import COLUMNS

GDA2020_WKT_PREFIX = """GEOGCS["GDA2020",DATUM["GDA2020",SPHEROID["GRS 1980",6378137,298.257222101,AUTHORITY["EPSG","7019"]]],
    PRIMEM["Greenwich",0.0],UNIT["Degree",0.0174532925199433,AUTHORITY["EPSG","9122"]]"""
NTF_PARIS_WKT = 'GEOGCS["NTF (Paris)",DATUM["NTF"],PRIMEM["Paris",2.33722917],UNIT["Grad",0.01570796326794897]]'
PROJECTED_CRS = CoordinateSystem("MGA zone 55", 7855, True, "Meter", 1.0)
WKT_CASES = {
    f'{GDA2020_WKT_PREFIX},AUTHORITY["EPSG",7844]]\r\n': CoordinateSystem(
        "GDA2020", 7844, False, "Degree", 0.0174532925199433
    ),
    f"{GDA2020_WKT_PREFIX}]": CoordinateSystem(
        "GDA2020", None, False, "Degree", 0.0174532925199433
    ),
    f'PROJCS["MGA zone 55",{GDA2020_WKT_PREFIX}],UNIT["Meter", 1.0],AUTHORITY["EPSG","7855"]]': PROJECTED_CRS,
    NTF_PARIS_WKT: CoordinateSystem(
        "NTF (Paris)", None, False, "Grad", 0.01570796326794897, 2.33722917
    ),
    "GEOGCS": CoordinateSystem("an unnamed system"),
}


@pytest.fixture
def downloaded(source):
    def write_source(projection):
        files = shapefile(
            "lga/LGA_2024", "LGA_NAME24", [("North", [box(0, 0, 8, 4)])], projection
        )
        return source(
            billing_lines=[line()],
            meter_locations=[location()],
            boundary_files=files_to_rows(files),
        )

    return write_source


def load_with_projected_crs(spark, source_dir, table, *columns):
    tables = {name: Tables(spark, source_dir).read(name) for name in COLUMNS}
    return tables | {table: with_crs(tables[table], PROJECTED_CRS, *columns)}


def test_parses_top_level_name_unit_and_epsg_code_from_wkt(spark):
    parsed = (
        spark.range(1).select(*[parse_crs_wkt(F.lit(wkt)) for wkt in WKT_CASES]).first()
    )
    assert [CoordinateSystem(*fields) for fields in parsed] == list(WKT_CASES.values())
    assert [WGS84.has_axes_of(crs) for crs in WKT_CASES.values()] == [
        True,
        True,
        False,
        False,
        True,
    ]
    assert PROJECTED_CRS.has_axes_of(PROJECTED_CRS) and not PROJECTED_CRS.has_axes_of(
        CoordinateSystem("MGA zone 56", 7856, True, "Meter", 1.0)
    )


def test_points_and_layers_have_crs_metadata(spark, source):
    source_dir = source()
    assert (
        steps.location_points(spark, source_dir).schema["x"].metadata["crs"]["epsg"]
        == 4326
    )
    assert get_crs(Tables(spark, source_dir).postcode.features, "rings") == GDA2020
    projected_tables = load_with_projected_crs(
        spark, source_dir, "meter_locations", "lon", "lat"
    )
    assert get_crs(steps.location_points(spark, projected_tables), "y") == PROJECTED_CRS


def test_stored_layer_preserves_crs(spark, downloaded, tmp_path):
    source_dir = downloaded(NTF_PARIS_WKT)
    boundary_shapefile_ingest(spark, source_dir, store_dir=str(tmp_path))
    layer_df = (
        BoundaryStore(spark, str(tmp_path))
        .layer("lga/LGA_2024", "lga", "LGA_NAME24")
        .features
    )
    points_df = Tables(spark, source_dir).meter_locations
    with pytest.raises(CoordinateMismatchError):
        border_distances(points_df, layer_df, 0.1)
    assert (
        locate(
            with_crs(points_df, WKT_CASES[NTF_PARIS_WKT], "lon", "lat"),
            layer_df,
            "inner",
        ).count()
        == 1
    )


@pytest.mark.parametrize(
    "table, columns",
    [("meter_locations", ["lon", "lat"]), ("lga_boundaries", ["rings"])],
)
def test_projected_crs_read_from_parquet_raises_mismatch_error(
    spark, source, tmp_path, table, columns
):
    original_dir = source(billing_lines=[line()], meter_locations=[location()])
    projected_dir = tmp_path / "100% é"
    load_with_projected_crs(spark, original_dir, table, *columns)[table].write.parquet(
        f"{projected_dir}/{table}.parquet"
    )
    for other_table in COLUMNS.keys() - {table}:
        (projected_dir / f"{other_table}.parquet").write_bytes(
            Path(f"{original_dir}/{other_table}.parquet").read_bytes()
        )
    assert {
        get_crs(Tables(spark, str(projected_dir)).read(table), column)
        for column in columns
    } == {PROJECTED_CRS}
    with pytest.raises(CoordinateMismatchError, match="by the meter"):
        reports.lga_consumption(spark, str(projected_dir))


def test_table_without_crs_metadata_or_files_defaults_to_declared_crs(spark, tmp_path):
    (tmp_path / "lga_boundaries.parquet").mkdir()
    spark.sql("SELECT 1D AS lon").write.parquet(
        str(tmp_path / "meter_locations.parquet")
    )
    tables = Tables(spark, str(tmp_path))
    assert (
        get_crs(tables.lga.features, "rings"),
        get_crs(tables.meter_locations, "lon"),
    ) == (GDA2020, WGS84)


@pytest.mark.parametrize(
    "job, table, columns",
    [
        (reports.lga_consumption, "meter_locations", ["lon", "lat"]),
        (reports.postcode_solar_export, "postcode_boundaries", ["rings"]),
        (extracts.meter_lga_dimension, "meter_locations", ["lat"]),
        (steps.locations_in_postcodes, "postcode_boundaries", ["rings"]),
        (lga_postcode_area_overlay, "lga_boundaries", ["rings"]),
        (service_area_apportionment, "lga_boundaries", ["rings"]),
    ],
)
def test_spatial_joins_reject_mismatched_crs(spark, source, job, table, columns):
    with pytest.raises(CoordinateMismatchError, match="by the meter"):
        job(spark, load_with_projected_crs(spark, source(), table, *columns))
