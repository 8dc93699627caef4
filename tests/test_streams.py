"""Tests that streaming results match batch results regardless of arrival order or mid-batch failures."""

import os
import shutil
import time
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from tests.support.compare import rows, format_rows
from tests.support.folders import diff_folders, list_data_files, max_rows_per_file
from tests.support.network import line, location, make_reading, update, write_table
from tests.support.stops import inject_failure_once
from wattshed import REPORTING_YEAR
from wattshed.sources import Tables
from wattshed.streaming import alerts, export_runs, ingest, meter_regions, reports


@pytest.fixture
def folders(tmp_path):
    return {
        "landing_dir": str(tmp_path / "landing"),
        "store_dir": str(tmp_path / "store"),
    }


@pytest.fixture
def land(tmp_path):
    """Return a function that writes rows to a new Parquet file in the landing directory."""
    landing_dir = tmp_path / "landing"
    return lambda table, batch: write_table(
        landing_dir / f"{len(list(landing_dir.glob('*')))}.parquet", table, batch
    )


def test_tariff_change_reclassifies_prior_months_and_removes_empty_groups(
    spark, source, folders, land
):
    source_dir = source(meter_locations=[location()])

    def process_batch(*lines):
        land("billing_lines", lines)
        return format_rows(reports.stream_lga_consumption(spark, source_dir, **folders))

    assert process_batch(line(units="DAY")) == []
    assert process_batch(line()) == ["2022-07-01 West Residential 10.000 1"]
    assert process_batch(line("A", "2022-08-31", 5, tariff_block="SHOP")) == [
        "2022-07-01 West Commercial 10.000 1",
        "2022-08-01 West Commercial 5.000 1",
    ]
    assert process_batch(line("A", "2022-09-30", tariff_block="UNLISTED")) == []


def test_late_reading_merges_runs_across_month_boundary(spark, source, folders, land):
    def process_batch(*timestamps):
        land(
            "interval_reads", [make_reading("A", read_at, 1) for read_at in timestamps]
        )
        return format_rows(export_runs.stream_export_runs(spark, source(), **folders))

    assert (
        len(
            process_batch("2022-07-31 23:00", "2022-08-01 00:30", "2022-08-01 01:15:01")
        )
        == 3
    )
    assert process_batch("2022-07-31 23:45") == [
        "A 2022-07-31 23:00:00 2022-08-01 00:30:00 3 3",
        "A 2022-08-01 01:15:01 2022-08-01 01:15:01 1 1",
    ]


def test_out_of_order_update_does_not_reactivate_retired_meter(
    spark, source, folders, land
):
    def process_batch(*updates):
        land("location_updates", updates)
        return format_rows(
            meter_regions.stream_meter_regions(spark, source(), **folders).drop(
                "update_id"
            )
        )

    assert process_batch(update("A", "2023-09-01")) == ["A 2023-09-01 East 0800"]
    assert process_batch(update("A", "2023-10-01", "RETIRE")) == []
    assert process_batch(update("A", "2023-09-15")) == []


def test_ingest_deduplicates_including_all_null_rows_and_keeps_corrections(
    spark, source, folders, land
):
    for batch in (
        [{}],
        [{}, make_reading()],
        [make_reading(), make_reading(export_wh=1)],
    ):
        land("interval_reads", batch)
        summary_df = ingest.stream_reads_ingest(spark, source(), **folders)
    assert format_rows(summary_df) == ["invalid None 1 0", "on_time 2022-07-16 2 1001"]


def test_large_file_is_ingested_with_bounded_rows_per_task(
    spark, source, folders, land, monkeypatch
):
    monkeypatch.setattr("wattshed.operators.grouping.ROWS_PER_TASK", 100)
    readings = [make_reading(f"meter {n}", export_wh=1) for n in range(3_000)]
    for batch in (
        readings[:2_000] + readings[:1] * 500,
        readings[1_000:] + readings[:1] * 500,
    ):
        land("interval_reads", batch)
        summary_df = ingest.stream_reads_ingest(spark, source(), **folders)
    assert format_rows(summary_df) == ["on_time 2022-07-16 3000 3000"]
    assert max_rows_per_file(f"{folders['store_dir']}/on_time") < 200


def test_file_with_old_modification_time_is_ingested(spark, source, folders, land):
    land("interval_reads", [make_reading("A")])
    ingest.stream_reads_ingest(spark, source(), **folders)
    land("interval_reads", [make_reading("B")])
    one_year_ago = time.time() - 365 * 86_400
    os.utime(f"{folders['landing_dir']}/1.parquet", (one_year_ago, one_year_ago))
    assert format_rows(ingest.stream_reads_ingest(spark, source(), **folders)) == [
        "on_time 2022-07-16 2 2000"
    ]


def test_backlog_is_processed_in_micro_batches_without_copying(spark, tmp_path):
    for day in range(1, 7):
        file = tmp_path / f"interval_reads.parquet/the_month=2022-07-01/{day}.parquet"
        write_table(file, "interval_reads", [make_reading("A", f"2022-07-0{day}")])
    options = {
        "batch_bytes": 5 * file.stat().st_size // 2,
        "store_dir": str(tmp_path / "store"),
    }
    for _ in range(2):
        assert ingest.stream_reads_ingest(spark, str(tmp_path), **options).count() == 6
    assert not (tmp_path / "store/replay").exists()
    assert sorted(
        commit.name for commit in (tmp_path / "store/progress/commits").glob("[0-9]")
    ) == ["0", "1", "2"]


def test_stream_requires_file_source(spark, source):
    with pytest.raises(ValueError, match="landing_dir"):
        ingest.stream_reads_ingest(
            spark, {"interval_reads": Tables(spark, source()).interval_reads}
        )


def test_state_does_not_grow_across_batches_with_same_keys(spark, source, tmp_path):
    tables = Tables(
        spark,
        source(
            billing_lines=[line()],
            interval_reads=[make_reading()],
            meter_locations=[location()],
        ),
    )
    report = reports.LiveConsumptionReport(
        tables, tables.lga, REPORTING_YEAR, str(tmp_path / "report")
    )
    export_alerts = alerts.ExportAlerts(tables, str(tmp_path / "alerts"), limit_wh=0)
    state_sizes = set()
    for batch_id in range(5):
        report.apply(tables.billing_lines, batch_id)
        export_alerts.apply(tables.interval_reads, batch_id)
        state_files = [
            file
            for file in list_data_files(tmp_path)
            if "data" in file.relative_to(tmp_path).parts
        ]
        state_sizes.add(
            (
                len(state_files),
                sum(pq.read_metadata(file).num_rows for file in state_files),
            )
        )
    assert len(state_sizes) == 1
    assert format_rows(report.report.read()) == ["2022-07-01 West Residential 50.000 1"]
    assert format_rows(export_alerts.read()) == [
        f"1 2022-07-15 {start}:00 5000 5 1000" for start in ("11:30", "12:00")
    ]


def test_hourly_totals_are_written_without_extra_shuffle(
    spark, source, tmp_path, monkeypatch, capsys
):
    def capture_plan_and_write(writer, path):
        writer._df.explain()
        plans[path] = capsys.readouterr().out
        original_write(writer, path)

    plans = {}
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    readings = [
        make_reading("A", "2022-07-14 23:45", 3),
        make_reading("B", "2022-07-15 00:10", 4),
    ]
    tables = Tables(
        spark,
        source(interval_reads=readings, meter_locations=[location("A"), location("B")]),
    )
    export_alerts = alerts.ExportAlerts(tables, str(tmp_path), limit_wh=6)
    for batch_id in (0, 1, 1):
        export_alerts.apply(tables.interval_reads, batch_id)
    assert format_rows(export_alerts.read()) == [
        "1 2022-07-14 23:30:00 14 4 4",
        "1 2022-07-15 00:00:00 8 2 4",
    ]
    assert (
        "Scan" in plans[f"{tmp_path}/hours/data"]
        and "Exchange" not in plans[f"{tmp_path}/hours/data"]
    )
    assert "LeftSemi" not in plans[f"{tmp_path}/alerts/staged"]


def test_new_reading_rewrites_only_its_day_and_bucket_partition(
    spark, source, folders, land
):
    def process_batch_and_list_files(*readings):
        land("interval_reads", readings)
        export_runs.stream_export_runs(spark, source(), buckets=4, **folders)
        return list_data_files(f"{folders['store_dir']}/runs/data")

    files_before = process_batch_and_list_files(
        *[
            make_reading(f"meter {n}", f"2022-07-0{day} 12:00")
            for n in range(30)
            for day in range(1, 8)
        ]
    )
    written, rewritten = diff_folders(
        files_before,
        process_batch_and_list_files(make_reading("meter 1", "2022-07-03 12:30")),
    )
    assert len(files_before) == 28 and len(written) == 1 and rewritten == written


def test_bills_across_buckets_do_not_rewrite_ledger_until_journal_is_full(
    spark, source, folders, land, monkeypatch
):
    def process_batch(*lines):
        land("billing_lines", lines)
        return format_rows(
            reports.stream_lga_consumption(
                spark, source_dir, buckets=4, journal_batches=2, **folders
            )
        )

    meter_ids = "ABCDEFGH"
    ledger_dir = f"{folders['store_dir']}/ledger/data"
    source_dir = source(meter_locations=list(map(location, meter_ids)))
    process_batch(*map(line, meter_ids))
    assert process_batch(*map(line, meter_ids)) == [
        "2022-07-01 West Residential 160.000 8"
    ]
    compacted_files = list_data_files(ledger_dir)
    assert process_batch(*map(line, meter_ids)) == [
        "2022-07-01 West Residential 240.000 8"
    ]
    assert list_data_files(ledger_dir) == compacted_files != []
    inject_failure_once(monkeypatch, reports.LiveConsumptionReport, "apply")
    with pytest.raises(StreamingQueryException, match="Stopped"):
        process_batch(line("A"))
    assert process_batch(line("A", "2022-08-31", 1, tariff_block="SHOP")) == [
        "2022-07-01 West Commercial 40.000 1",
        "2022-07-01 West Residential 210.000 7",
        "2022-08-01 West Commercial 1.000 1",
    ]
