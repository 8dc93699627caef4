"""Tests that compare sketch estimates and samples with exact results."""

import math
from collections import defaultdict
from datetime import date
from random import Random

import numpy as np
import pytest

from tests.support.compare import rows, fetch_sql_rows
from tests.support.network import line, location, make_reading
from wattshed import Period
from wattshed.plans.analysis import estimates


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_quantiles_within_tolerance(spark, source_dir):
    regions_by_meter = defaultdict(list)
    exports_by_group = defaultdict(list)
    for meter, region in fetch_sql_rows(source_dir, "meter_councils"):
        regions_by_meter[meter].append(region)
    for meter, read_at, wh, _ in fetch_sql_rows(source_dir, "exporting_readings"):
        for region in regions_by_meter[meter] if read_at else []:
            exports_by_group[region, read_at.date().replace(day=1)].append(wh)
    result = rows(estimates.approx_export_quantiles(spark, source_dir))
    assert [row[:3] for row in result] == sorted(
        (*key, len(group)) for key, group in exports_by_group.items()
    )
    for region, month, count, *quantiles in result:
        group = np.array(exports_by_group[region, month])
        assert quantiles == sorted(quantiles)
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert estimate in group
            assert (group < estimate).sum() <= (q + 0.005) * count + 1
            assert (group <= estimate).sum() >= (q - 0.005) * count - 1


def test_export_quantile_rank_error_is_within_half_a_percent(spark, folder):
    assert_quantiles_within_tolerance(spark, folder)


def test_export_quantiles_stay_accurate_when_readings_exceed_sketch_capacity(
    spark, source
):
    random = Random(1)
    readings = [
        make_reading(
            random.choice("AAB"), export_wh=int(random.lognormvariate(9, 2)) + 1
        )
        for _ in range(100_000)
    ]
    assert_quantiles_within_tolerance(
        spark,
        source(interval_reads=readings, meter_locations=[location("A"), location("B")]),
    )


def test_approx_customer_counts_are_within_five_percent(spark, folder):
    exact = {
        row[:3]: row[-1]
        for row in fetch_sql_rows(folder, "consumption_rollup")
        if row[3] is None
    }
    estimated = {
        row[:3]: row[-1]
        for row in rows(estimates.approx_customer_numbers(spark, folder))
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)
    assert min(estimated.values()) >= 1


def test_estimates_customers_for_month_range_from_compact_stored_sketches(
    spark, source, tmp_path
):
    meters_by_bill_date = {
        "2022-07-31": range(30_000),
        "2022-08-31": range(20_000, 40_000),
        "2022-09-30": range(35_000, 45_000),
    }
    source_dir = source(
        billing_lines=[
            line(str(meter), day)
            for day, meters in meters_by_bill_date.items()
            for meter in meters
        ],
        meter_locations=[location(str(meter)) for meter in range(45_000)],
    )
    estimates.approx_customer_numbers(spark, source_dir, store_dir=str(tmp_path))
    sketches_df = estimates.meter_summaries(spark, str(tmp_path)).read()
    assert [len(row.meters) < 17_000 for row in sketches_df.collect()] == [True] * 3
    estimated_df = estimates.estimate_customers(
        sketches_df, Period.of_months(date(2022, 8, 1), 2)
    ).filter("grain = 'year'")
    assert [row.meter_estimate for row in estimated_df.collect()] == pytest.approx(
        [25_000, 25_000], rel=0.05
    )


def test_sample_has_exact_size_and_weight_per_stratum(spark, folder):
    strata = defaultdict(set)
    samples_by_stratum = defaultdict(list)
    for meter, customer_class, region in fetch_sql_rows(folder, "meter_lga_dimension"):
        if region is not None and customer_class is not None:
            strata[region, customer_class].add(meter)
    for row in estimates.audit_meter_sample(spark, folder).collect():
        samples_by_stratum[row.region_id, row.customer_class].append(row)
    assert samples_by_stratum.keys() == strata.keys()
    for stratum, members in strata.items():
        expected_size = min(len(members), max(3, math.ceil(len(members) / 20)))
        assert sorted(row.draw_no for row in samples_by_stratum[stratum]) == list(
            range(1, expected_size + 1)
        )
        assert (
            len({row.meter_id for row in samples_by_stratum[stratum]} & members)
            == expected_size
        )
        assert {
            (row.stratum_size, row.weight) for row in samples_by_stratum[stratum]
        } == {(len(members), len(members) / expected_size)}


def test_sample_depends_on_seed_not_row_or_id_order(spark, source):
    def sample_meter_ids(meters, seed):
        source_dir = source(
            billing_lines=[line(m) for m in meters],
            meter_locations=[location(m) for m in meters],
        )
        return [
            int(row[3])
            for row in rows(
                estimates.audit_meter_sample(spark, source_dir, one_in=4, seed=seed)
            )
        ]

    meters = [f"{number:010d}" for number in range(4000)]
    sampled_ids = sample_meter_ids(meters, seed=5)
    assert sampled_ids == sample_meter_ids(meters[::-1], seed=5)
    assert len(
        set(sampled_ids) & set(sample_meter_ids(meters, seed=6))
    ) == pytest.approx(250, abs=60)
    assert np.histogram(sampled_ids, 4, (0, 4000))[0].tolist() == pytest.approx(
        [250] * 4, abs=60
    )
