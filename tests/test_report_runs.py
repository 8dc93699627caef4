"""Tests for the output files written by report jobs."""

import csv
from datetime import date
from pathlib import Path

import pytest
from tests.support.network import box, features, line, location, make_reading, status
from wattshed.operators import cells
from wattshed.plans.privacy.pooling import pooled_report_release
from wattshed.plans.reporting.inventory import council_annual_inventory
from wattshed.sources.shapefile import ShapefileError


def read_report_lines(report_dir):
    return [
        text
        for part in sorted(Path(report_dir).glob("part-*.csv"))
        for text in part.read_text("utf-8").splitlines()
    ]


@pytest.fixture
def three_meters(source):
    return source(
        billing_lines=[
            line("A", "2022-08-31", "20517767.979"),
            line("B", volume=2),
            line("C", volume="0.001"),
        ],
        meter_locations=[location("A"), location("B", lon=5.0), location("C", lat=3.0)],
        meter_history=[status()],
        interval_reads=[make_reading(export_wh=1500)],
        lga_boundaries=features(
            ("Ōru", [box(0, 0, 4, 4)]), ('Hill, "Upper"', [box(4, 0, 8, 4)])
        ),
    )


def test_release_writes_four_pooled_reports_at_given_threshold(
    spark, three_meters, tmp_path
):
    pooled_report_release(spark, three_meters, threshold=2, output_dir=str(tmp_path))
    assert len(list((tmp_path / "pooled").iterdir())) == 4
    assert read_report_lines(
        tmp_path / "pooled/postcode_consumption_kwh_20220701_20230630.csv"
    ) == [
        "the_month,POA_CODE21,class,kwh,nmi_count,below_threshold",
        "2022-07-01,Other,Residential,2.001,2,false",
        "2022-08-01,Other,Residential,20517767.979,1,true",
    ]


def test_inventory_output_is_partitioned_by_council(spark, source, tmp_path):
    names = ["Côte", "CÔTE", "../Côte", ""]
    source_dir = source(
        billing_lines=[
            line(name, volume=1000 * (x + 1)) for x, name in enumerate(names)
        ],
        meter_locations=[location(name, lon=x + 0.5) for x, name in enumerate(names)],
        lga_boundaries=features(
            *[(name, [box(x, 0, x + 1, 4)]) for x, name in enumerate(names)]
        ),
    )
    council_annual_inventory(
        spark, source_dir, kg_co2e_per_kwh=0.5, output_dir=str(tmp_path)
    )
    partition_dirs = list(
        tmp_path.glob("council_inventory_20220701_20230630/council=*")
    )
    assert len({path.name.lower() for path in partition_dirs}) == len(names)
    actual = [
        [
            (row["region_id"], row["tonnes_co2e"])
            for row in csv.DictReader(read_report_lines(path))
        ]
        for path in partition_dirs
    ]
    assert sorted(actual) == sorted(
        [(name, str(0.5 * (x + 1)))] for x, name in enumerate(names)
    )
