"""Tests for CRS metadata in multi-file tables, streams and the persisted location register."""

import shutil
from pathlib import Path

import pytest

from tests.support.compare import rows
from tests.support.network import location, update, write_table
from tests.test_coordinates import PROJECTED_CRS, load_with_projected_crs
from wattshed.functions.coordinates import (
    GDA2020,
    CoordinateMismatchError,
    get_crs,
    with_crs,
)
from wattshed.plans.loads.locations import meter_location_merge
from wattshed.sources import Tables, footers
from wattshed.storage import files
from wattshed.streaming.meter_regions import stream_meter_regions


@pytest.fixture
def deliver(spark, source, tmp_path_factory):
    """Return a function that writes rows to a single Parquet file with CRS metadata on the coordinate columns."""

    def write(path, table, records, crs):
        staging_dir = tmp_path_factory.mktemp("delivery") / "rows"
        points_df = spark.read.parquet(f"{source(**{table: records})}/{table}.parquet")
        with_crs(points_df, crs, "lon", "lat").coalesce(1).write.parquet(
            str(staging_dir)
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        return Path(shutil.copy(next(staging_dir.glob("*.parquet")), path))

    return write


@pytest.mark.parametrize(
    "reader", ["hadoop", "tasks", "tasks that cannot open the files"]
)
def test_detects_one_projected_file_among_geographic_files(
    spark, deliver, tmp_path, monkeypatch, reader
):
    monkeypatch.setattr(footers, "FEW_FILES", 100 if reader == "hadoop" else 2)
    if reader == "tasks":
        monkeypatch.setattr(
            footers,
            "_read_here",
            lambda spark, uris: pytest.fail("left unread") if uris else {},
        )
    elif reader != "hadoop":
        monkeypatch.setitem(files.ARROW_SCHEMES, "file", "unknown")
    tables = Tables(spark, f"{tmp_path}/100% é")
    table_dir = tmp_path / "100% é" / "meter_locations.parquet"
    for i in range(30):
        write_table(table_dir / f"m {i}.parquet", "meter_locations", [location()])
    deliver(table_dir / "a.parquet", "meter_locations", [location()], GDA2020)
    assert get_crs(tables.meter_locations, "lon") == GDA2020
    deliver(table_dir / "z.parquet", "meter_locations", [location()], PROJECTED_CRS)
    with pytest.raises(
        CoordinateMismatchError,
        match=r"GDA2020.*/a\.parquet, but in MGA zone 55.*/z\.parquet",
    ):
        tables.read("meter_locations")


def test_footers_are_skipped_only_for_files_the_scan_skips(
    spark, deliver, tmp_path, settings
):
    tables = Tables(spark, str(tmp_path))
    table_dir = tmp_path / "meter_locations.parquet"
    deliver(table_dir / "z.parquet", "meter_locations", [location()], PROJECTED_CRS)
    (table_dir / "a.parquet").touch()
    assert get_crs(tables.meter_locations, "lon") == PROJECTED_CRS
    # This file is deliberately corrupted for the test.
    (table_dir / "b.parquet").write_bytes(b"these bytes are no Parquet file")
    with pytest.raises(Exception, match="not a Parquet file"):
        tables.read("meter_locations")
    settings({"spark.sql.files.ignoreCorruptFiles": "true"})
    assert (get_crs(tables.meter_locations, "lon"), tables.meter_locations.count()) == (
        PROJECTED_CRS,
        1,
    )


def test_stream_fails_on_crs_mismatch_and_resumes_after_file_is_removed(
    spark, source, deliver, tmp_path
):
    source_dir = source()
    landing_dir = tmp_path / "landing"

    def run_stream():
        regions_df = stream_meter_regions(
            spark,
            source_dir,
            landing_dir=str(landing_dir),
            store_dir=f"{tmp_path}/store",
        )
        return rows(regions_df.select("meter_id", "lga_name"))

    projected_file = deliver(
        landing_dir / "monday" / "b.parquet",
        "location_updates",
        [update("B")],
        PROJECTED_CRS,
    )
    with pytest.raises(CoordinateMismatchError, match="cannot be joined"):
        run_stream()
    write_table(landing_dir / "a.parquet", "location_updates", [update("A")])
    with pytest.raises(CoordinateMismatchError, match="monday/b.parquet"):
        run_stream()
    projected_file.unlink()
    assert run_stream() == [("A", "East")]


def test_stream_joins_layers_with_same_projected_crs(spark, source, deliver, tmp_path):
    tables = Tables(spark, source())
    layers = {
        name: with_crs(tables.read(name), PROJECTED_CRS, "rings")
        for name in ("lga_boundaries", "postcode_boundaries")
    }
    deliver(tmp_path / "a.parquet", "location_updates", [update("A")], PROJECTED_CRS)
    regions_df = stream_meter_regions(spark, layers, landing_dir=str(tmp_path))
    assert rows(regions_df.select("lga_name", "postcode")) == [("East", "0800")]


def test_register_preserves_crs_and_rejects_mismatches(spark, source, tmp_path):
    source_dir = source(meter_locations=[location()], location_updates=[update()])
    store_dir = str(tmp_path)
    tables = load_with_projected_crs(spark, source_dir, "meter_locations", "lon", "lat")
    with pytest.raises(CoordinateMismatchError):
        meter_location_merge(spark, tables, store_dir=store_dir)
    tables["location_updates"] = with_crs(
        tables["location_updates"], PROJECTED_CRS, "lon", "lat"
    )
    merged_df = meter_location_merge(spark, tables, store_dir=store_dir)
    stored_df = spark.read.parquet(f"{store_dir}/register/data")
    assert (
        merged_df.count(),
        get_crs(merged_df, "lon"),
        get_crs(stored_df, "lat"),
    ) == (2, PROJECTED_CRS, PROJECTED_CRS)
    with pytest.raises(ValueError, match="is a store of .*MGA zone 55"):
        meter_location_merge(spark, source_dir, store_dir=store_dir)
