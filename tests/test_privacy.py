"""Tests for neighbour pooling against an iterative reference, and cell suppression against differencing attacks."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise, product
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support.compare import fetch_sql_rows
from tests.support.graphs import groups_of
from tests.support.network import features, line, location
from wattshed.plans.privacy.pooling import neighbour_pooling
from wattshed.plans.privacy.suppression import (
    linked_report_suppression,
)
from wattshed.workspace import checkpoint


def reference_pooling(source_dir, threshold=10):
    postcodes_by_edge = defaultdict(set)
    layer = pq.read_table(f"{source_dir}/postcode_boundaries.parquet").to_pylist()
    shapes = [
        shape for shape in layer if shape["rings"] and shape["poa_code21"] is not None
    ]
    for shape in shapes:
        for ring in shape["rings"]:
            for a, b in pairwise((point["x"], point["y"]) for point in ring):
                if a != b:
                    postcodes_by_edge[frozenset([a, b])].add(shape["poa_code21"])
    adjacent_pairs = {
        pair
        for codes in postcodes_by_edge.values()
        for a, b in combinations(codes, 2)
        for pair in [(a, b), (b, a)]
    }
    exporters = {
        meter for _, meter, _ in fetch_sql_rows(source_dir, "meter_monthly_export")
    }
    postcode_meters = {
        (code, meter)
        for meter, _, code in fetch_sql_rows(source_dir, "meter_postcode_dimension")
        if meter in exporters
    }
    meter_counts = Counter(code for code, _ in postcode_meters)
    merges = [(shape["poa_code21"],) * 2 for shape in shapes]
    while True:
        pool_by_code = {
            code: (sum(meter_counts[c] for c in codes), min(codes))
            for codes in groups_of(merges)
            for code in codes
        }
        merge_candidates = defaultdict(list)
        for a, b in adjacent_pairs:
            if pool_by_code[a] != pool_by_code[b] and pool_by_code[a][0] < threshold:
                merge_candidates[pool_by_code[a][1]].append(pool_by_code[b])
        if not merge_candidates:
            return [
                (code, meter_counts[code], pool_id, size, size < threshold)
                for code, (size, pool_id) in pool_by_code.items()
            ]
        merges += [
            (pool_id, min(neighbours)[1])
            for pool_id, neighbours in merge_candidates.items()
        ]


def make_town_source(source, meter_counts, **layers):
    """Build a source with the given number of meters per (lon, lat, tariff), each billed in July."""
    meters = [
        (f"{key} {i}", *key)
        for key, count in meter_counts.items()
        for i in range(count)
    ]
    return source(
        billing_lines=[
            line(meter, tariff_block=tariff) for meter, _, _, tariff in meters
        ],
        meter_locations=[location(meter, lon, lat) for meter, lon, lat, _ in meters],
        **layers,
    )


def run_differencing_attack(source_dir, release):
    """Check each month's cells for disclosure as sums of individual meters, independent of the library's grouping."""
    entries_by_report = defaultdict(list)
    export_months = defaultdict(list)
    for month, meter, _ in fetch_sql_rows(source_dir, "meter_monthly_export"):
        export_months[meter].append(month)
    for layer in ("lga", "postcode"):
        for month, region, customer_class, meter, _ in fetch_sql_rows(
            source_dir, f"{layer}_entries"
        ):
            entries_by_report["consumption", month].append(
                (layer, region, customer_class, meter)
            )
        for meter, _, region in fetch_sql_rows(source_dir, f"meter_{layer}_dimension"):
            for month in export_months[meter] if region is not None else ():
                entries_by_report["solar", month].append((layer, region, None, meter))
    for report_key, entries in entries_by_report.items():
        cells = [
            cell for cell in release if (cell.measure, cell.the_month) == report_key
        ]
        row_index = {
            (cell.layer, cell.region_id, cell.customer_class): row
            for row, cell in enumerate(cells)
        }
        column_index = {
            variable: column
            for column, variable in enumerate({entry[2:] for entry in entries})
        }
        coefficients = np.zeros((len(cells), len(column_index)))
        for layer, region, customer_class, meter in entries:
            for key in set(product([layer], (region, None), (customer_class, None))):
                coefficients[row_index[key], column_index[customer_class, meter]] += 1
        check_report_disclosure(cells, coefficients)


def check_report_disclosure(cells, coefficients):
    """Assert that suppression is safe and necessary, assuming the attacker knows which cells have 1 to 9 meters."""
    counts = coefficients.sum(axis=1)
    is_published = np.array([cell.status == "published" for cell in cells])
    large_cells = [
        (cell, terms)
        for cell, terms in zip(cells, coefficients)
        if cell.region_id is not None and terms.sum() >= 10
    ]
    differences = [
        a - b
        for (cell_a, a), (cell_b, b) in product(large_cells, repeat=2)
        if cell_a.layer != cell_b.layer
        and cell_a.customer_class == cell_b.customer_class
        if a[b > 0].all() and 0 < np.count_nonzero(a) - np.count_nonzero(b) < 10
    ]
    sensitive_residuals = projection_residuals(
        np.vstack([coefficients[counts < 10], *differences]), coefficients[is_published]
    )
    assert (
        np.linalg.norm(sensitive_residuals, axis=1) > 1e-6
    ).all(), "a secret can be worked out"

    # The bounds disclose no count if a perturbation moves every cell at 1 or 9 inward without changing published cells.
    bound_residuals = projection_residuals(
        np.vstack([coefficients[counts == 1], -coefficients[counts == 9]]),
        coefficients[is_published],
    )
    projection = bound_residuals @ np.linalg.pinv(bound_residuals, 1e-10)
    inward_shift = np.ones(len(bound_residuals))
    for _ in range(1000):
        inward_shift = projection @ np.maximum(inward_shift, 1)
    assert (inward_shift > 1e-6).all(), "the bounds pin a count"

    secondary_residuals = projection_residuals(
        coefficients[~is_published & (counts >= 10)], coefficients[is_published]
    )
    norm_products = np.outer(
        np.linalg.norm(secondary_residuals, axis=1),
        np.linalg.norm(sensitive_residuals, axis=1),
    )
    discloses_value = np.isclose(
        abs(secondary_residuals @ sensitive_residuals.T), norm_products
    ).any(axis=1)
    discloses_count = (
        np.linalg.norm(
            projection_residuals(secondary_residuals, bound_residuals), axis=1
        )
        < 1e-6
    )
    assert (norm_products > 1e-9).all() and (
        discloses_value | discloses_count
    ).all(), "a figure is withheld for nothing"


def projection_residuals(vectors, known_vectors):
    """Return the residual of each vector after projecting it onto the row space of `known_vectors`."""
    return vectors - vectors @ np.linalg.pinv(known_vectors, 1e-10) @ known_vectors


def test_no_suppression_when_all_cells_meet_threshold(spark, source):
    source_dir = make_town_source(
        source, {(1.0, 1.0, "HOME"): 2, (5.0, 3.0, "SHOP"): 2}
    )
    release = linked_report_suppression(spark, source_dir, threshold=2).collect()
    assert {cell.status for cell in release} == {"published"}
