"""Tests for table loads under reruns, out-of-order delivery and mid-run failures."""

import shutil
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, rows, fetch_sql_rows, format_rows
from tests.support.folders import diff_folders, list_data_files, max_rows_per_file
from tests.support.network import line, location, make_reading, status, update
from tests.support.stops import Stopped, inject_failure_once
from wattshed import REPORTING_YEAR, Period
from wattshed.plans.loads import (
    backfill,
    billing_lines,
    locations,
    readings,
    restatement,
)
from wattshed.sources import Tables
from wattshed.storage import stores


def test_rejects_non_store_directory_and_mismatched_store_config(
    spark, source, tmp_path
):
    (tmp_path / "register").mkdir()
    with pytest.raises(ValueError, match="neither empty nor a store"):
        locations.meter_location_merge(spark, source(), store_dir=str(tmp_path))
    readings.interval_reads_upsert(
        spark, source(), cutoffs=[], store_dir=str(tmp_path / "store")
    )
    with pytest.raises(ValueError, match="not of 'readings stretch=month'"):
        readings.interval_reads_upsert(
            spark, source(), stretch="month", store_dir=str(tmp_path / "store")
        )


def test_billing_load_partitions_by_month_quarantines_bad_rows_and_is_idempotent(
    spark, source, tmp_path
):
    july_line = line("0000000001")
    august_line = line("0000000001", "2022-08-31", 5)
    first_source_dir = source(
        billing_lines=[
            july_line,
            july_line,
            july_line,
            line("0000000001\n"),
            line("0000000001", None),
        ]
    )
    expected = [
        "accepted 2022-07-01 1 10.000",
        "bad_meter 2022-07-01 1 10.000",
        "no_end_date None 1 10.000",
        "repeat 2022-07-01 2 20.000",
    ]
    for _ in range(2):
        assert (
            format_rows(
                billing_lines.billing_lines_load(
                    spark, first_source_dir, store_dir=str(tmp_path)
                )
            )
            == expected
        )
    second_load_df = billing_lines.billing_lines_load(
        spark, source(billing_lines=[july_line, august_line]), store_dir=str(tmp_path)
    )
    assert format_rows(second_load_df) == sorted(
        [*expected, "accepted 2022-08-01 1 5.000"]
    )
    partitions = [file.parent.name for file in list_data_files(tmp_path / "accepted")]
    assert partitions == ["the_month=2022-07-01", "the_month=2022-08-01"]


def test_duplicate_line_count_is_max_across_loads(spark, source, tmp_path):
    july_line = line("0000000001")
    for copies, expected_count in ((2, 2), (5, 5), (3, 5)):
        summary_df = billing_lines.billing_lines_load(
            spark, source(billing_lines=[july_line] * copies), store_dir=str(tmp_path)
        )
        assert sum(row.line_count for row in summary_df.collect()) == expected_count


def test_large_month_partition_is_split_into_bounded_tasks(
    spark, source, tmp_path, monkeypatch
):
    monkeypatch.setattr("wattshed.operators.grouping.ROWS_PER_TASK", 100)
    july_lines = [line(f"{n:010d}") for n in range(2_000)]
    source_dir = source(
        billing_lines=july_lines + july_lines[:1] * 500 + july_lines[-3:]
    )
    summary_df = billing_lines.billing_lines_load(
        spark, source_dir, store_dir=str(tmp_path)
    )
    assert format_rows(summary_df) == [
        "accepted 2022-07-01 2000 20000.000",
        "repeat 2022-07-01 503 5030.000",
    ]
    assert max_rows_per_file(tmp_path / "accepted") < 200


def test_upsert_rewrites_only_day_and_bucket_partitions_with_corrections(
    spark, source, tmp_path
):
    def merge_and_diff_partitions(*batch):
        files_before = list_data_files(tmp_path / "readings/data")
        store.merge(Tables(spark, source(interval_reads=batch)).interval_reads)
        return diff_folders(files_before, list_data_files(tmp_path / "readings/data"))

    store = readings.ReadingStore(spark, str(tmp_path), buckets=4)
    week_reads = [
        make_reading(f"meter {meter}", f"2022-07-0{day} 12:00")
        for meter in range(30)
        for day in range(1, 8)
    ]
    assert [
        len(partitions) for partitions in merge_and_diff_partitions(*week_reads)
    ] == [28, 0]
    assert merge_and_diff_partitions(*week_reads) == (set(), set())
    written, rewritten = merge_and_diff_partitions(
        *week_reads[1:],
        week_reads[0] | {"export_wh": 2000},
        make_reading("meter 1", "2022-07-03 12:30"),
    )
    assert len(written) == 2 and [partition.parent.name for partition in rewritten] == [
        "stretch=2022-07-01"
    ]
    assert tuple(store.read().selectExpr("count(*)", "sum(export_wh)").first()) == (
        211,
        212_000,
    )


def test_upsert_appends_new_readings_and_checkpoints_only_corrections(
    spark, source, tmp_path, monkeypatch
):
    checkpoint_counts = []
    original_checkpoint = readings.checkpoint
    monkeypatch.setattr(
        readings,
        "checkpoint",
        lambda df: checkpoint_counts.append(df.count()) or original_checkpoint(df),
    )
    monkeypatch.setattr("wattshed.operators.grouping.ROWS_PER_TASK", 100)
    store = readings.ReadingStore(spark, str(tmp_path))
    reads = [make_reading(f"meter {n}") for n in range(2_000)]
    store.merge(Tables(spark, source(interval_reads=reads[:1_500])).interval_reads)
    assert max_rows_per_file(tmp_path / "readings/data") < 200
    store.merge(
        Tables(
            spark,
            source(interval_reads=[*reads[1_000:], reads[0] | {"export_wh": 1001}]),
        ).interval_reads
    )
    assert checkpoint_counts == [0, 1]
    assert tuple(store.read().selectExpr("count(*)", "sum(export_wh)").first()) == (
        2_000,
        2_000_001,
    )


def test_duplicate_readings_do_not_increase_bucket_count(
    spark, source, tmp_path, monkeypatch
):
    monkeypatch.setattr(stores, "ROWS_PER_BUCKET", 100)
    source_dir = source(
        interval_reads=[make_reading(f"meter {n}") for n in range(20)] * 50
    )
    assert (
        readings.interval_reads_upsert(
            spark, source_dir, cutoffs=[], store_dir=str(tmp_path)
        ).count()
        == 20
    )
    assert {
        file.parent.name for file in list_data_files(tmp_path / "readings/data")
    } == {"bucket=0"}


def test_upsert_is_idempotent_and_order_independent(spark, awkward_dir, tmp_path):
    reads_df = Tables(spark, awkward_dir).interval_reads
    store = readings.ReadingStore(spark, str(tmp_path), "day")
    for batch_id in (2, 0, 2, 1):
        store.merge(
            reads_df.filter(F.pmod(F.hash(*reads_df.columns), F.lit(3)) == batch_id)
        )
    assert_same_rows(
        rows(store.read()), fetch_sql_rows(awkward_dir, "interval_reads_upsert")
    )
    invalid_count = reads_df.filter("meter_id IS NULL OR read_at IS NULL").count()
    assert store.quarantine.read().agg(F.sum("copies")).first()[0] == invalid_count > 0


def test_location_merge_handles_replayed_and_out_of_order_updates(
    spark, source, tmp_path
):
    def merge_updates(*updates):
        source_dir = source(meter_locations=[location()], location_updates=updates)
        result_df = locations.meter_location_merge(
            spark, source_dir, store_dir=str(tmp_path)
        )
        return format_rows(
            result_df.select("effective_on", "expires_on", "current_flag", "lon")
        )

    october_update = update("A", "2023-10-01", lon=6.0)
    invalid_updates = [
        update("A", "2023-08-31"),
        update(None),
        update(change_type="move"),
    ]
    for _ in range(2):
        assert merge_updates(october_update, *invalid_updates) == [
            "2020-01-01 2023-09-30 N 1.0",
            "2023-10-01 9999-12-31 Y 6.0",
        ]
    assert merge_updates(
        update("A", "2023-09-10"), update("A", "2023-11-01", "RETIRE")
    ) == [
        "2020-01-01 2023-09-09 N 1.0",
        "2023-09-10 2023-09-30 N 5.0",
        "2023-10-01 2023-10-31 N 6.0",
    ]
    quarantine_df = locations.LocationStore(spark, str(tmp_path)).quarantine.read()
    assert format_rows(quarantine_df.select("reason")) == [
        "backdated",
        "no_meter",
        "unknown_change",
    ]


def test_late_bill_restates_full_year_and_updates_stored_report(
    spark, source, tmp_path, monkeypatch
):
    late_posting = {"posted_at": "2023-07-08 00:00:00"}
    source_dir = source(
        billing_lines=[
            line("A"),
            line("A", "2023-06-30", 7, tariff_block="SHOP", **late_posting),
            line("B", "2022-08-31"),
            line("B", "2022-08-31", 1, **late_posting),
            line("C", "2022-09-30"),
            line("C", "2022-10-31", tariff_block="UNLISTED", **late_posting),
        ],
        meter_locations=[location(meter) for meter in "ABC"],
    )
    for _ in range(2):
        assert format_rows(
            restatement.late_bill_restatement(
                spark, source_dir, store_dir=str(tmp_path)
            )
        ) == [
            "2022-07-01 West Commercial insert None 10.000 None 1",
            "2022-07-01 West Residential delete 10.000 None 1 None",
            "2022-08-01 West Residential update 10.000 11.000 1 1",
            "2022-09-01 West Residential delete 10.000 None 1 None",
            "2023-06-01 West Commercial insert None 7.000 None 1",
        ]
    inject_failure_once(monkeypatch, restatement, "restate")
    with pytest.raises(Stopped):
        restatement.late_bill_restatement(spark, source_dir, store_dir=str(tmp_path))
    stored_df = restatement.issued_report(spark, str(tmp_path), REPORTING_YEAR).read()
    assert_same_rows(rows(stored_df), fetch_sql_rows(source_dir, "lga_consumption"))


def test_resumed_backfill_skips_committed_months_and_overwrites_uncommitted_output(
    spark, source, tmp_path
):
    def make_export_source(wh_by_month):
        reads = [
            make_reading("A", f"2022-{month:02d}-15 12:00", wh)
            for month, wh in wh_by_month.items()
        ]
        standing_data = {
            "billing_lines": [line()],
            "meter_locations": [location()],
            "meter_history": [status()],
        }
        return source(interval_reads=reads, **standing_data)

    period = Period.of_months(date(2022, 7, 1), 4)
    tables = Tables(spark, make_export_source({7: 1, 8: 1, 9: 1}))
    interrupted_run = backfill.BackfillRun(
        tables, tables.postcode, period, str(tmp_path)
    )
    interrupted_run.write(period.months()[:3])
    interrupted_run.record(period.months()[:1])
    july_file = list_data_files(tmp_path)[0]

    corrected_dir = make_export_source({7: 2, 8: 2, 10: 2})
    resumed_df = backfill.fill_solar_report(
        spark, corrected_dir, months_per_step=2, period=period, store_dir=str(tmp_path)
    )
    assert format_rows(resumed_df) == [
        "2022-07-01 0800 0.001 1 1",
        "2022-08-01 0800 0.002 1 2",
        "2022-10-01 0800 0.002 1 2",
    ]
    files_after_resume = list_data_files(tmp_path)
    assert july_file in files_after_resume
    backfill.fill_solar_report(
        spark, corrected_dir, period=period, store_dir=str(tmp_path)
    )
    assert list_data_files(tmp_path) == files_after_resume
