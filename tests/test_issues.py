"""Tests for atomic report publishing: readers always see one complete issue, even if a publish fails."""

import hashlib
from datetime import date, datetime
from decimal import Decimal
from itertools import count

import pytest
from tests.support.network import line, location, make_reading, status
from tests.support.stops import Stopped
from wattshed import REPORTING_YEAR, Period
from wattshed.operators import cells
from wattshed.plans.reporting.publishing import read_issue_rows, publish_report_issue
from wattshed.sources import Layer
from wattshed.storage import files
from wattshed.storage.issues import CorruptIssueError, IssueStore

LAYERS = [Layer("lga", "LGA_NAME23", None), Layer("postcode", "POA_CODE21", None)]


@pytest.fixture
def issues(spark, tmp_path):
    return IssueStore(spark, str(tmp_path))


def add_reports(issue):
    """Add two single-row reports whose kWh value is the issue number."""
    report_df = issue.spark.createDataFrame(
        [(date(2022, 7, 1), "0800", Decimal(issue.number), 1)], cells.SOLAR_SCHEMA
    )
    for layer in LAYERS:
        issue.add(report_df, layer, "solar", REPORTING_YEAR)


def publish_reports(issues):
    with issues.publishing() as issue:
        add_reports(issue)


def collect_kwh_values(spark, issue):
    return [int(row.kwh) for row in read_issue_rows(spark, issue).collect()]


def test_first_issue_is_not_visible_until_committed(spark, issues, tmp_path):
    with issues.publishing() as issue:
        add_reports(issue)
        # Simulate a partial manifest left by an interrupted write.
        files.write_text(
            spark, str(tmp_path / "_log/drafts/torn"), '{"issue_no": 1, "rep'
        )
        assert issues.current() is None and collect_kwh_values(spark, None) == []
    assert collect_kwh_values(spark, issues.current()) == [1, 1]


def test_reader_snapshot_is_isolated_from_later_publishes(spark, issues):
    publish_reports(issues)
    snapshot_df = read_issue_rows(spark, issues.current())
    publish_reports(issues)
    assert [row.issue_no for row in snapshot_df.collect()] == [
        1,
        1,
    ] and collect_kwh_values(spark, issues.current()) == [2, 2]


def test_ignores_unlisted_file_and_detects_truncated_file(spark, issues, tmp_path):
    publish_reports(issues)
    (part_file,) = tmp_path.glob(
        "issue_0001/lga_solar_kwh_20220701_20230630.csv/part-*"
    )
    part_file.with_name("part-99999-late.csv").write_text(part_file.read_text())
    assert collect_kwh_values(spark, issues.current()) == [1, 1]
    part_file.write_text(part_file.read_text()[:-3])
    with pytest.raises(CorruptIssueError):
        issues.current().reports()


def test_checksum_detects_same_size_edit_and_blocks_reinstate(spark, issues, tmp_path):
    publish_reports(issues)
    (part_file,) = tmp_path.glob(
        "issue_0001/lga_solar_kwh_20220701_20230630.csv/part-*"
    )
    manifest_entry = issues.current().manifest["reports"][part_file.parent.name]
    assert manifest_entry["sha256"] == {
        part_file.name: hashlib.sha256(part_file.read_bytes()).hexdigest()
    }
    publish_reports(issues)
    files.write_text(
        spark, str(part_file), part_file.read_text().replace("1.000", "9.000")
    )
    assert manifest_entry["files"] == {part_file.name: part_file.stat().st_size}
    with pytest.raises(CorruptIssueError, match="edited"):
        issues.reinstate(1)
    assert collect_kwh_values(spark, issues.current()) == [2, 2]


def test_issue_without_manifest_checksums_is_readable(spark, issues):
    with issues.publishing() as issue:
        add_reports(issue)
        for manifest_entry in issue.manifest["reports"].values():
            del manifest_entry["sha256"]
    assert collect_kwh_values(spark, issues.current()) == [1, 1]


def test_reinstate_accepts_published_issue_and_rejects_aborted_issue(spark, issues):
    publish_reports(issues)
    with pytest.raises(Stopped), issues.publishing():
        raise Stopped
    publish_reports(issues)
    issues.reinstate(1)
    with pytest.raises(ValueError, match="never published"):
        issues.reinstate(2)
    assert collect_kwh_values(spark, issues.current()) == [1, 1]
    publish_reports(issues)
    assert [issue.number for issue in issues.history()] == [1, 3, 1, 4]


def test_publish_applies_cutoff_to_tariffs_and_uses_standard_file_names(
    spark, source, tmp_path
):
    source_dir = source(
        billing_lines=[
            line(),
            line(end_date="2022-08-31", tariff_block="SHOP_PK", posted_at="2023-07-08"),
        ],
        interval_reads=[make_reading(), make_reading(received_at="2023-07-08")],
        meter_locations=[location()],
        meter_history=[status()],
    )
    publish_report_issue(
        spark, source_dir, cut_off=datetime(2023, 7, 8), output_dir=str(tmp_path)
    )
    written = {
        part.parent.name: part.read_text().splitlines()
        for part in tmp_path.glob("issue_0001/*/part-*")
    }
    assert {
        name.removesuffix("_kwh_20220701_20230630.csv"): lines
        for name, lines in written.items()
    } == {
        "lga_consumption": [
            "the_month,LGA_NAME23,class,kwh,nmi_count",
            "2022-07-01,West,Residential,10.000,1",
        ],
        "lga_solar": [
            "the_month,LGA_NAME23,solar_kwh_export,nmi_count",
            "2022-07-01,West,1.000,1",
        ],
        "postcode_consumption": [
            "the_month,POA_CODE21,class,kwh,nmi_count",
            "2022-07-01,0800,Residential,10.000,1",
        ],
        "postcode_solar": [
            "the_month,POA_CODE21,solar_kwh_export,nmi_count",
            "2022-07-01,0800,1.000,1",
        ],
    }
    with pytest.raises(ValueError, match="is a store of"):
        publish_report_issue(
            spark,
            source_dir,
            period=Period.of_months(date(2022, 7, 1), 2),
            output_dir=str(tmp_path),
        )
