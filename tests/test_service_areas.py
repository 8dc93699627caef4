"""Tests for Voronoi cells and service area apportionment against a brute-force clipping reference."""

from collections import defaultdict
from fractions import Fraction
from itertools import product
from random import Random

import pytest

from tests.support import awkward, plane
from tests.support.compare import assert_same_rows, rows, fetch_sql_rows
from tests.support.network import box, line, location
from wattshed.operators.edges import Bounds
from wattshed.operators.voronoi import voronoi_cells
from wattshed.plans.geography.service_areas import service_area_apportionment

BOUNDING_BOX = Bounds(0.0, 0.0, 10.0, 6.0)


def towns(rng):
    centres = [
        (rng.uniform(0, 10), rng.uniform(0, 6), 10 ** rng.uniform(-3, 0))
        for _ in range(5)
    ]
    return [
        (rng.gauss(x, stddev), rng.gauss(y, stddev)) for x, y, stddev in centres * 40
    ]


@pytest.mark.parametrize(
    "sites",
    [
        [*towns(Random(3)), (-37.0, 85.0), (179.0, -60.0)],
        [
            *product([n / 2 for n in range(-1, 22)], [n / 1 for n in range(-1, 8)]),
            (100.0, 3.0),
        ],
        [(n / 4, n / 8) for n in range(40)],
        [(50.0, 50.0)],
    ],
    ids=["towns", "lattice and a site far off", "one line", "alone"],
)
def test_voronoi_cells_match_brute_force_clipping(spark, sites):
    sites_df = spark.createDataFrame(sites, "lon double, lat double")
    actual = {
        (lon, lat): rings
        for lon, lat, rings in voronoi_cells(
            sites_df, BOUNDING_BOX, sites_per_square=8
        ).collect()
    }
    expected = {
        site: [plane.clip_to_voronoi_cell(box(*BOUNDING_BOX), site, sites)]
        for site in sites
    }
    cell_metrics = [
        [
            (*site, area, *plane.centroid(rings))
            for site, rings in cells.items()
            if (area := float(plane.area(rings)))
        ]
        for cells in (actual, expected)
    ]
    assert_same_rows(*cell_metrics)
    assert sum(area for _, _, area, *_ in cell_metrics[0]) == pytest.approx(60)


def test_site_outside_all_councils_is_apportioned_by_cell_overlap(spark, source):
    source_dir = source(
        meter_locations=[
            location("A", -1.0, 2.0),
            location("unbilled", -1.0, 2.0),
            location("A", 11.0, 2.0),
        ],
        billing_lines=[line("A", volume=100)],
    )
    assert_same_rows(
        rows(service_area_apportionment(spark, source_dir)),
        [
            (-1.0, 2.0, 1, "West", 16.0, 0.8, 1.6, 80.0),
            (-1.0, 2.0, 2, "East", 4.0, 0.2, 0.4, 20.0),
            (11.0, 2.0, 2, "East", 12.0, 1.0, 1.0, 100.0),
        ],
    )


def test_shares_match_exact_arithmetic_on_edge_case_data(spark, awkward_dir):
    meters_by_site = defaultdict(set)
    kwh_by_meter = dict(fetch_sql_rows(awkward_dir, "meter_year_consumption"))
    for meter, lat, lon in fetch_sql_rows(awkward_dir, "current_meter_locations"):
        if None not in (meter, lat, lon) and abs(lon) <= 180 and abs(lat) <= 90:
            meters_by_site[Fraction(lon), Fraction(lat)].add(meter)
    expected = []
    for site, meters in meters_by_site.items():
        cell, total_kwh = [
            plane.clip_to_voronoi_cell(box(0, 0, 10, 6), site, meters_by_site)
        ], sum(kwh_by_meter.get(meter) or 0 for meter in meters)
        overlaps = [
            (feature_id, name, plane.common_area(cell, rings))
            for feature_id, (name, rings) in enumerate(awkward.COUNCILS, 1)
        ]
        for feature_id, name, area in (
            overlap for overlap in overlaps if overlap[2] > 1e-9
        ):
            share = area / sum(overlap[2] for overlap in overlaps)
            expected.append(
                (
                    *map(float, site),
                    feature_id,
                    name,
                    area,
                    share,
                    share * len(meters),
                    share * float(total_kwh),
                )
            )
    assert_same_rows(rows(service_area_apportionment(spark, awkward_dir)), expected)
