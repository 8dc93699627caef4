"""Tests that compare the spatial operators with a brute-force reference using exact arithmetic."""

from itertools import combinations, product
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.support import awkward, plane
from tests.support.compare import assert_same_rows, rows, fetch_sql_rows
from tests.support.network import box, features, location
from wattshed.operators import overlay
from wattshed.operators.containment import RegionIndex
from wattshed.plans.geography import borders, layers
from wattshed.sources import Tables


def make_irregular_layer(seed):
    """Build overlapping star polygons with one hole each, an island in one hole, and two boxes that share an edge."""
    random = Random(seed)
    centres = [(random.randrange(2, 6), random.randrange(2, 6)) for _ in range(3)]
    stars = [
        (
            f"star {i}",
            [
                plane.star(random, *centre, 3, 14),
                plane.star(random, *centre, 1, 6)[::-1],
            ],
        )
        for i, centre in enumerate(centres)
    ]
    island = ("island", [plane.star(random, *centres[0], 0.25, 4), box(20, 0, 21, 1)])
    return [
        *stars,
        island,
        ("left", [box(0, 0, 2, 2)]),
        ("right", [box(2, 0, 4, 2)]),
        ("nowhere", None),
    ]


def turned(layer):
    """Reverse the order of each feature's rings and orient every ring anticlockwise."""
    return [
        (
            name,
            rings and [r[::-1] if plane.area([r]) > 0 else r for r in reversed(rings)],
        )
        for name, rings in layer
    ]


@pytest.mark.parametrize(
    "seed, arrange, edge_limit", [(1, list, 10**6), (2, turned, 10**6), (3, list, 0)]
)
def test_containment_matches_brute_force(spark, source, seed, arrange, edge_limit):
    layer = make_irregular_layer(seed)
    edges = [edge for _, rings in layer for edge in plane.edges(rings)]
    coords = [
        *product([step / 4 for step in range(-4, 36)], repeat=2),
        *[
            (float(x) + offset, float(y))
            for (x, y), _ in edges
            for offset in (-0.5, 0, 0.5)
        ],
        *[(float(a[0] + b[0]) / 2, float(a[1] + b[1]) / 2) for a, b in edges],
        *awkward.EDGE_CASE_LOCATIONS,
    ]
    points = [location(str(i), *coord) for i, coord in enumerate(coords)] * 2
    tables = Tables(
        spark, source(meter_locations=points, lga_boundaries=features(*arrange(layer)))
    )
    located_df = RegionIndex.build(tables.lga.features, edge_limit).locate(
        tables.meter_locations.repartition(3)
    )
    expected = [
        (point["meter_id"], name)
        for point in points
        for name in [
            name
            for name, rings in layer
            if plane.contains(rings, point["lon"], point["lat"])
        ]
        or [None]
    ]
    assert_same_rows(rows(located_df.select("meter_id", "region_id")), expected)


def test_hot_point_triggers_skew_join_when_layer_is_not_broadcast(
    spark, source, settings, capsys
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        }
    )
    skewed_coord_exprs = [
        f"if(id % 100 = 0, 3D, 1D) AS {axis}" for axis in ("lon", "lat")
    ]
    points_df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "id", *skewed_coord_exprs
    )
    located_df = RegionIndex.build(
        Tables(spark, source()).lga.features, edge_limit=0
    ).locate(points_df)
    assert [row.region_id for row in located_df.collect()] == ["West"] * 30_000
    located_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_index_has_few_edges_per_cell_for_dense_coastline(spark, source):
    segment_count = 2**18
    coast = [(i % 2 / 4, i / segment_count) for i in range(segment_count + 1)]
    meters = [
        location("in a bay", 0.125, 1 / segment_count),
        location("on a cape", 0.125, 2 / segment_count),
    ]
    layer = features(("Coast", [[*coast, (1, 1), (1, 0), coast[0]]]))
    tables = Tables(spark, source(meter_locations=meters, lga_boundaries=layer))
    index = RegionIndex.build(tables.lga.features).stored()
    assert rows(index.locate(tables.meter_locations, "inner").select("meter_id")) == [
        ("on a cape",)
    ]
    assert index.cells.selectExpr("max(size(edges))").first()[0] < 12


def test_rounding_never_places_point_inside_both_adjacent_regions(spark, source):
    a, b = (144.1, -38.7), (145.3, -37.1)
    triangles = features(
        ("north-west", [[a, (144.1, -37.1), b, a]]),
        ("south-east", [[a, b, (145.3, -38.7), a]]),
    )
    border_points = [
        location(str(n), 144.1 + 1.2 * n / 997, -38.7 + 1.6 * n / 997)
        for n in range(1, 997)
    ]
    tables = Tables(
        spark, source(meter_locations=border_points, lga_boundaries=triangles)
    )
    relations_df = RegionIndex.build(tables.lga.features).relate(tables.meter_locations)
    relation_counts_df = (
        relations_df.groupBy("meter_id", "relation")
        .count()
        .select("relation", "count")
        .distinct()
    )
    assert set(rows(relation_counts_df)) <= {("inside", 1), ("border", 2)}


@pytest.mark.parametrize("scale", [2**-20, 1, 2**20])
def test_index_size_is_bounded_at_any_coordinate_scale(spark, source, scale):
    shapes = [*make_irregular_layer(4), ("world", [box(-180, -90, 180, 90)])]
    scaled = [
        (name, rings and [[(x * scale, y * scale) for x, y in ring] for ring in rings])
        for name, rings in shapes
    ]
    index = RegionIndex.build(
        Tables(spark, source(lga_boundaries=features(*scaled))).lga.features
    )
    assert (
        index.cells.selectExpr("sum(size(edges))").first()[0]
        <= 5 * index.grid.edge_count
    )


def test_feature_with_distant_islands_adds_few_join_candidates(
    spark, source, sample_dir
):
    def count_candidates(layer):
        index = RegionIndex.build(layer)
        grid = overlay.overlay_grid(layer)
        cell_keys = {
            "band": index.grid.band(points_df.lat),
            "column": index.grid.column(points_df.lon),
        }
        slabs_per_cell_df = (
            grid.cells(overlay.slabs(layer, grid)).groupBy(*cell_keys).count()
        )
        slab_pair_count = slabs_per_cell_df.selectExpr("sum(count * count)").first()[0]
        return (
            points_df.withColumns(cell_keys).join(index.cells, list(cell_keys)).count(),
            slab_pair_count,
        )

    tables = Tables(spark, sample_dir)
    points_df = tables.meter_locations
    postcodes_df = tables.postcode.features
    islands = features(
        ("Islands", [box(96.8, -12.2, 96.9, -12.1), box(167.9, -29.1, 168, -29)])
    )
    islands_df = Tables(spark, source(postcode_boundaries=islands)).postcode.features
    assert count_candidates(postcodes_df.union(islands_df)) == pytest.approx(
        count_candidates(postcodes_df), rel=0.1
    )


@pytest.mark.parametrize(
    "councils, postcodes, arrange",
    [
        (make_irregular_layer(5), make_irregular_layer(6), list),
        (awkward.COUNCILS, awkward.POSTCODES, turned),
    ],
    ids=["ragged", "awkward"],
)
def test_overlay_and_topology_match_brute_force(
    spark, source, councils, postcodes, arrange
):
    source_dir = source(
        lga_boundaries=features(*arrange(councils)),
        postcode_boundaries=features(*arrange(postcodes)),
    )
    expected_intersections = [
        (i, j, council, postcode, area, area / float(plane.area(b)))
        for (i, (council, a)), (j, (postcode, b)) in product(
            enumerate(councils, 1), enumerate(postcodes, 1)
        )
        if (area := plane.common_area(a, b))
    ]
    assert_same_rows(
        rows(layers.lga_postcode_area_overlay(spark, source_dir)),
        expected_intersections,
    )
    pairs = [
        (name, i, j, plane.shared_length(a, b), plane.common_area(a, b))
        for name, layer in (("lga", councils), ("postcode", postcodes))
        for (i, (_, a)), (j, (_, b)) in combinations(enumerate(layer, 1), 2)
    ]
    assert_same_rows(
        rows(layers.boundary_topology_check(spark, source_dir)),
        [pair for pair in pairs if any(pair[3:])],
    )


def test_coastal_feature_area_and_self_overlap_match_exact_area(spark, sample_dir):
    shapes = pq.read_table(f"{sample_dir}/lga_boundaries.parquet").to_pylist()
    expected = [
        (
            shape["feature_id"],
            float(
                plane.area(
                    [[(p["x"], p["y"]) for p in ring] for ring in shape["rings"]]
                )
            ),
        )
        for shape in shapes
        if shape["rings"]
    ]
    councils_df = Tables(spark, sample_dir).lga.features
    grid = overlay.overlay_grid(councils_df)
    slabs_df = overlay.slabs(councils_df, grid)
    assert_same_rows(rows(overlay.feature_areas(slabs_df)), expected)
    self_overlap_df = overlay.common_areas(slabs_df, slabs_df, grid).filter(
        "feature_a = feature_b"
    )
    assert_same_rows(rows(self_overlap_df.select("feature_a", "area")), expected)


def test_finds_nearest_border_along_long_diagonal_edges(spark, source):
    random = Random(7)
    layer = make_irregular_layer(7)
    near_border_points = [
        location(
            str(random.random()),
            *[
                float(p + (q - p) * t) + random.uniform(-0.07, 0.07)
                for p, q in zip(a, b)
            ],
        )
        for _, rings in layer
        for a, b in plane.edges(rings)
        for t in (0, 0.3, 0.5, 0.8)
    ]
    source_dir = source(
        meter_locations=near_border_points, lga_boundaries=features(*layer)
    )
    for job in (borders.nearest_lga_fallback, borders.near_border_energy):
        assert_same_rows(
            rows(job(spark, source_dir)), fetch_sql_rows(source_dir, job.__name__)
        )
