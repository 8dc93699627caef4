"""Tests for the ML jobs: accuracy on held-out data and absence of data leakage."""

from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support.compare import connect_duckdb, rows, fetch_sql_rows
from tests.support.network import line, location
from wattshed import Period, crosscheck
from wattshed.functions.tariffs import SECTORS
from wattshed.plans.models.classes import customer_class_prediction
from wattshed.plans.models.daily_export import daily_export_estimate
from wattshed.plans.models.forecast import lga_consumption_forecast
from wattshed.plans.models.segments import seasonal_usage_segments
from wattshed.sources import Tables
from wattshed.sources.schemas import COLUMNS

APRIL = date(2023, 4, 1)


def make_modified_source(spark, source_dir, table, transform):
    """Return the source DataFrames by table name, with `transform` applied to one table."""
    dataframes = {name: Tables(spark, source_dir).read(name) for name in COLUMNS}
    return dataframes | {table: transform(dataframes[table])}


def query(source_dir, sql, *table_names):
    with connect_duckdb(source_dir) as connection:
        for table_name in table_names:
            connection.execute(
                f"CREATE TABLE {table_name} AS {crosscheck.build_standalone_sql(table_name)}"
            )
        return connection.sql(sql).fetchall()


def reference_customer_classes(source_dir):
    sectors = defaultdict(set)
    for tariff, customer_class in query(
        source_dir, f"SELECT * FROM tariff_classes WHERE customer_class IN {SECTORS}"
    ):
        sectors[tariff].add(customer_class)
    tariffs = [
        (meter, tariff)
        for meter, tariff in fetch_sql_rows(source_dir, "meter_latest_tariff")
        if meter is not None
    ]
    return sorted(
        (meter, min(sectors[tariff]) if len(sectors[tariff]) == 1 else None)
        for meter, tariff in tariffs
    )


def test_class_prediction_meets_macro_recall_and_is_independent_of_partitioning(
    spark, sample_dir
):
    result = rows(customer_class_prediction(spark, sample_dir))
    assert [row[:2] for row in result] == reference_customer_classes(sample_dir)
    recalls = [
        np.mean(
            [predicted == sector for _, label, predicted in result if label == sector]
        )
        for sector in SECTORS
    ]
    assert np.mean(recalls) >= 0.75
    repartitioned_source = make_modified_source(
        spark, sample_dir, "billing_lines", lambda df: df.repartition(5)
    )
    assert rows(customer_class_prediction(spark, repartitioned_source)) == result


def test_class_prediction_assigns_sector_to_every_edge_case_meter(spark, awkward_dir):
    result = rows(customer_class_prediction(spark, awkward_dir))
    assert [row[:2] for row in result] == reference_customer_classes(awkward_dir)
    assert {predicted for _, _, predicted in result} <= set(SECTORS)


def test_class_prediction_has_no_label_leakage(spark, source):
    residential_lines = [
        line(f"home {i}", volume=200 + i, start_date="2022-07-01") for i in range(40)
    ]
    industrial_line = line(
        "mill", volume=900_000, start_date="2022-07-01", tariff_block="MILL"
    )
    result = rows(
        customer_class_prediction(
            spark, source(billing_lines=[*residential_lines, industrial_line])
        )
    )
    assert result[-1] == ("mill", "Industrial", "Residential")


def reference_monthly_profiles(source_dir):
    profiles = defaultdict(list)
    for _, meter, kwh in sorted(
        fetch_sql_rows(source_dir, "meter_monthly_consumption"), key=lambda row: row[0]
    ):
        if meter is not None and (kwh or 0) > 0:
            profiles[meter].append(kwh)
    return {meter: kwh for meter, kwh in sorted(profiles.items()) if len(kwh) == 12}


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_segments_have_low_inertia_and_are_independent_of_partitioning(
    request, spark, data
):
    source_dir = request.getfixturevalue(data)
    profiles = reference_monthly_profiles(source_dir)
    result = rows(seasonal_usage_segments(spark, source_dir))
    assert [row[:2] for row in result] == [
        (meter, sum(kwh)) for meter, kwh in profiles.items()
    ]
    features = np.array(
        [
            [float(month_kwh / sum(kwh)) for month_kwh in kwh]
            for kwh in profiles.values()
        ]
    )
    segments, distances = (
        np.array([row[column] for row in result]) for column in (2, 3)
    )
    segment_ids = range(min(4, len(features)))
    assert set(segments) == set(segment_ids)
    centroid_distances = np.stack(
        [
            np.linalg.norm(features - features[segments == n].mean(axis=0), axis=1)
            for n in segment_ids
        ],
        axis=1,
    )
    assert np.allclose(
        distances,
        centroid_distances[np.arange(len(features)), segments],
        rtol=0,
        atol=1e-12,
    )
    assert np.mean(centroid_distances.argmin(axis=1) == segments) >= 0.95
    assert (distances**2).sum() <= 0.7 * ((features - features.mean(axis=0)) ** 2).sum()
    repartitioned_source = make_modified_source(
        spark, source_dir, "billing_lines", lambda df: df.repartition(5)
    )
    assert [
        row[2] for row in rows(seasonal_usage_segments(spark, repartitioned_source))
    ] == list(segments)


def reference_council_consumption(source_dir):
    sql = """SELECT region_id, the_month, coalesce(sum(volume), 0)
        FROM consumption_lines JOIN meter_councils USING (meter_id) GROUP BY ALL"""
    return {
        (region, month): kwh
        for region, month, kwh in query(
            source_dir, sql, "consumption_lines", "meter_councils"
        )
    }


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_forecast_covers_every_council_and_ignores_holdout_bills(request, spark, data):
    source_dir = request.getfixturevalue(data)
    billed_kwh = reference_council_consumption(source_dir)
    result = rows(lga_consumption_forecast(spark, source_dir))
    regions = sorted(
        {
            region
            for region, month in billed_kwh
            if month and date(2021, 7, 1) <= month < APRIL
        }
    )
    keys = [(region, date(2023, month, 1)) for region in regions for month in (4, 5, 6)]
    assert [row[:3] for row in result] == [
        (*key, billed_kwh.get(key, 0)) for key in keys
    ]
    assert all(0 <= row[3] < float("inf") for row in result)
    training_source = make_modified_source(
        spark,
        source_dir,
        "billing_lines",
        lambda df: df.filter(F.col("end_date") < APRIL),
    )
    assert [
        row[3] for row in rows(lga_consumption_forecast(spark, training_source))
    ] == [row[3] for row in result]


def test_forecast_is_no_worse_than_seasonal_naive_baseline(spark, sample_dir):
    billed_kwh = reference_council_consumption(sample_dir)
    result = rows(lga_consumption_forecast(spark, sample_dir))
    error = sum(abs(float(actual) - forecast) for _, _, actual, forecast in result)
    prior_year_kwh = [
        billed_kwh.get((region, month.replace(year=2022)), 0)
        for region, month, _, _ in result
    ]
    assert error <= sum(
        abs(row[2] - baseline) for row, baseline in zip(result, prior_year_kwh)
    )


def test_forecast_tracks_growth_and_is_robust_to_outlier_bill(spark, source):
    months = Period.of_months(date(2021, 7, 1), 21).months()
    lines = [
        line("A", month, month.month * (100 if i < 12 else 120))
        for i, month in enumerate(months)
    ]
    source_dir = source(
        billing_lines=[*lines, line("A", "2023-02-15", 9_000_000)],
        meter_locations=[location()],
    )
    assert [
        row[3] for row in rows(lga_consumption_forecast(spark, source_dir))
    ] == pytest.approx([480, 600, 720])


def split_complete_days(source_dir):
    sql = """SELECT meter_id, read_date, sum(greatest(kwh, 0))
        FROM dated_reads JOIN solar_eligible_meter_months USING (the_month, meter_id)
        WHERE export_wh IS NOT NULL GROUP BY ALL HAVING count(DISTINCT slot) >= 44"""
    daily_totals = query(source_dir, sql, "dated_reads", "solar_eligible_meter_months")
    training_kwh = defaultdict(list)
    for meter, day, kwh in daily_totals:
        if day < APRIL:
            training_kwh[meter].append(float(kwh))
    return training_kwh, sorted(
        row for row in daily_totals if row[0] in training_kwh and row[1] >= APRIL
    )


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_daily_estimates_cover_complete_holdout_days_without_target_leakage(
    request, spark, data
):
    source_dir = request.getfixturevalue(data)
    result = rows(daily_export_estimate(spark, source_dir))
    assert [row[:3] for row in result] == split_complete_days(source_dir)[1]
    assert all(0 <= row[3] < float("inf") for row in result)
    meter = max(result, key=lambda row: row[2])[0]
    halved_export = F.expr(
        f"if(meter_id = '{meter}' AND to_date(read_at) >= '{APRIL}', export_wh div 2, export_wh)"
    )
    modified_source = make_modified_source(
        spark,
        source_dir,
        "interval_reads",
        lambda df: df.withColumn("export_wh", halved_export),
    )
    modified_result = rows(daily_export_estimate(spark, modified_source))
    assert [row[3] for row in modified_result if row[0] == meter] == [
        row[3] for row in result if row[0] == meter
    ]


def test_daily_estimates_halve_error_of_per_meter_mean_baseline(spark, sample_dir):
    training_kwh, _ = split_complete_days(sample_dir)
    result = rows(daily_export_estimate(spark, sample_dir))
    error = sum(abs(float(actual) - estimate) for _, _, actual, estimate in result)
    assert len(result) >= 200
    assert error <= 0.5 * sum(
        abs(float(actual) - np.mean(training_kwh[meter]))
        for meter, _, actual, _ in result
    )
