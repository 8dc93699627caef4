"""Tests for the reports' business rules, using small inputs with hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support.compare import rows, format_rows
from tests.support.network import (
    box,
    features,
    line,
    location,
    make_reading,
    status,
    make_tariff_classes,
)
from wattshed import Period
from wattshed.operators import cells
from wattshed.plans.reporting import extracts, reports, steps
from wattshed.sources import Tables


def test_billing_line_is_fully_attributed_to_end_month(spark, source):
    lines = [
        line(volume=10, start_date="2022-05-01"),
        line(volume=-3),
        line(end_date="2022-08-01", volume=5),
        line(volume=99, reversal_id=1),
        line(end_date="2022-06-30"),
        line(end_date="2023-07-01"),
    ]
    result_df = extracts.meter_monthly_consumption(spark, source(billing_lines=lines))
    assert format_rows(result_df) == ["2022-07-01 A 7.000", "2022-08-01 A 5.000"]


def test_non_consumption_line_can_set_tariff(spark, source):
    lines = [
        line(),
        line(end_date="2022-08-31", time_block=None),
        line(end_date="2022-09-30", time_block="PFI", tariff_block="SHOP_PFI"),
    ]
    result_df = reports.lga_consumption(
        spark, source(billing_lines=lines, meter_locations=[location()])
    )
    assert format_rows(result_df) == ["2022-07-01 West Commercial 10.000 1"]


def test_latest_line_sets_tariff_with_lowest_code_as_tiebreaker(spark, source):
    lines = [
        line("tied", tariff_block="T0_PK"),
        *[
            line("tied", "2023-06-30", tariff_block=block)
            for block in ("T2_PK", "t1", "T10-OP", "_X", None)
        ],
        line("uncoded", tariff_block="T1_PK"),
        line("uncoded", "2022-08-31", tariff_block=" T1_PK"),
        line(None, tariff_block="T5é"),
    ]
    result_df = extracts.meter_latest_tariff(spark, source(billing_lines=lines))
    assert [tuple(row) for row in result_df.collect()] == [
        (None, "T5"),
        ("tied", "T10"),
        ("uncoded", None),
    ]


def test_tariff_join_is_null_safe_but_location_join_is_not(spark, source):
    source_dir = source(
        billing_lines=[line(None, tariff_block="_X")],
        tariff_classes=make_tariff_classes((None, "Unmetered"), ("", "Blank")),
        meter_locations=[location(None)],
    )
    assert rows(extracts.meter_standing_data(spark, source_dir)) == [
        (None, "Unmetered", None, None)
    ]


def test_solar_report_requires_bill_but_not_customer_class(spark, source):
    meters = ["unclassed", "unbilled"]
    source_dir = source(
        billing_lines=[line("unclassed", tariff_block="NEW")],
        meter_locations=[location(meter) for meter in meters],
        meter_history=[status(meter) for meter in meters],
        interval_reads=[make_reading(meter, export_wh=1234) for meter in meters],
    )
    assert format_rows(reports.postcode_solar_export(spark, source_dir)) == [
        "2022-07-01 0800 1.234 1"
    ]
    assert rows(reports.postcode_consumption(spark, source_dir)) == []


def test_joins_fan_out_per_tariff_class_row_location_and_feature(spark, source):
    source_dir = source(
        billing_lines=[line()],
        tariff_classes=make_tariff_classes(*[("HOME", "Residential")] * 3),
        meter_locations=[location(), location(), location(lon=2.0)],
        lga_boundaries=features(
            ("West", [box(0, 0, 4, 4)]), ("West", [box(0, 0, 3, 3)])
        ),
    )
    assert format_rows(reports.lga_consumption(spark, source_dir)) == [
        "2022-07-01 West Residential 120.000 12"
    ]
    assert (
        rows(extracts.meter_lga_dimension(spark, source_dir))
        == [("A", "Residential", "West")] * 12
    )


def test_cell_with_only_null_volumes_reports_zero_and_counts_meter(spark, source):
    source_dir = source(billing_lines=[line(volume=None)], meter_locations=[location()])
    assert format_rows(reports.lga_consumption(spark, source_dir)) == [
        "2022-07-01 West Residential 0.000 1"
    ]


def test_current_location_requires_current_flag_and_open_ended_expiry(spark, source):
    versions = [
        location("A"),
        location("B", current_flag="y"),
        location("C", expires_on="2099-12-31"),
    ]
    assert rows(
        extracts.current_meter_locations(spark, source(meter_locations=versions))
    ) == [("A", 1.0, 1.0)]


def test_one_eligible_day_makes_entire_month_eligible(spark, source):
    source_dir = source(
        meter_history=[
            status("A", "2022-07-31", "2022-08-01"),
            status("B", solar_installed="No"),
            status("B", supply_connected="FALSE"),
        ],
        interval_reads=[
            make_reading(meter, day)
            for meter in "AB"
            for day in ("2022-07-02", "2022-08-20", "2022-09-02")
        ],
    )
    assert format_rows(extracts.meter_monthly_export(spark, source_dir)) == [
        "2022-07-01 A 1.000",
        "2022-08-01 A 1.000",
    ]


def test_monthly_export_excludes_only_last_minute_of_month(spark, source):
    wh_by_timestamp = {
        "2022-07-31 23:59:00": 1,
        "2022-07-31 23:59:00.000001": 20,
        "2022-07-30 23:59:30": 300,
    }
    source_dir = source(
        meter_history=[status()],
        interval_reads=[
            make_reading("A", read_at, wh) for read_at, wh in wh_by_timestamp.items()
        ],
    )
    assert format_rows(extracts.meter_monthly_export(spark, source_dir)) == [
        "2022-07-01 A 0.301"
    ]


def test_period_ending_mid_month_includes_full_month_consumption_but_not_later_tariffs(
    spark, source
):
    source_dir = source(
        billing_lines=[
            line("A", "2022-08-10"),
            line("A", "2022-08-31", tariff_block="SHOP"),
            line("B", "2022-08-11"),
        ],
        meter_locations=[location("A"), location("B")],
    )
    result_df = reports.year_to_date_consumption(
        spark, source_dir, period=Period(date(2022, 7, 1), date(2022, 8, 10))
    )
    assert format_rows(result_df) == ["2022-08-01 West Residential 20.000 1"]


def test_mid_month_start_is_allowed_for_standing_data_but_not_reports(spark, source):
    source_dir = source(billing_lines=[line()])
    period = Period(date(2022, 7, 15), date(2022, 8, 15))
    assert extracts.meter_standing_data(spark, source_dir, period=period).count() == 1
    for report in (reports.year_to_date_consumption, reports.lga_solar_export):
        with pytest.raises(ValueError, match="first day of a month"):
            report(spark, source_dir, period=period)


def test_pooling_preserves_totals_and_flags_pools_below_threshold(spark):
    counts = [(7, "Ten", 10), (7, "Nine", 9), (7, "Four", 4), (8, "Three", 3)]
    report_df = spark.createDataFrame(
        [(date(2022, m, 1), r, Decimal(n), n) for m, r, n in counts], cells.SOLAR_SCHEMA
    )
    assert format_rows(cells.pool_small_cells(report_df, "solar_kwh_export")) == [
        "2022-07-01 Other 13.000 13 False",
        "2022-07-01 Ten 10.000 10 False",
        "2022-08-01 Other 3.000 3 True",
    ]


@pytest.mark.parametrize(
    "job",
    [
        extracts.meter_monthly_consumption,
        extracts.meter_monthly_export,
        steps.sorted_lga_consumption,
    ],
)
def test_extracts_and_reports_are_sorted_by_key(spark, awkward_dir, job):
    result_df = job(spark, awkward_dir)
    assert [tuple(row) for row in result_df.collect()] == rows(result_df)


def test_accepts_dataframe_sources_with_only_required_columns(spark, source):
    tables = Tables(spark, source(billing_lines=[line()], meter_locations=[location()]))
    external_schema_exprs = [
        "meter_id",
        "lat AS LAT",
        "lon",
        "string(expires_on)",
        "current_flag",
    ]
    dataframes = {
        "billing_lines": tables.billing_lines.drop(
            "line_id", "start_date", "posted_at"
        ),
        "meter_locations": tables.meter_locations.selectExpr(*external_schema_exprs),
        "tariff_classes": tables.tariff_classes,
        "lga_boundaries": tables.read("lga_boundaries"),
    }
    assert format_rows(reports.lga_consumption(spark, dataframes)) == [
        "2022-07-01 West Residential 10.000 1"
    ]


def test_meter_outside_all_boundaries_keeps_class_with_null_council(spark, source):
    standing_data = {
        "meter_locations": [location(lon=50.0)],
        "meter_history": [status()],
    }
    source_dir = source(
        billing_lines=[line(), line("unlocated")],
        interval_reads=[make_reading()],
        **standing_data
    )
    assert format_rows(steps.enriched_export(spark, source_dir)) == [
        "A 2022-07-01 1.000 Residential None 1"
    ]
    assert format_rows(steps.enriched_consumption(spark, source_dir)) == [
        "A 2022-07-01 10.000 Residential None 1",
        "unlocated 2022-07-01 10.000 Residential None 1",
    ]
