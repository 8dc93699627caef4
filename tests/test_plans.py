"""Tests for the physical plan properties that let jobs scale to very large tables."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import shapefiles
from tests.support.compare import format_rows
from tests.support.network import (
    DEFAULT_TABLE_ROWS,
    line,
    location,
    make_reading,
    status,
    write_table,
)
from wattshed.cli import discover_jobs
from wattshed.sources.schemas import COLUMNS

REPORTS = [
    "lga_consumption",
    "postcode_consumption",
    "lga_solar_export",
    "postcode_solar_export",
]
LARGE_TABLE_JOBS = [
    *REPORTS,
    "approx_export_quantiles",
    "bill_outliers",
    "billing_coverage_gaps",
    "consumption_reconciliation",
    "energy_grid_map",
    "export_daily_profile",
    "export_reconciliation",
    "interval_gap_fill",
    "interval_read_completeness",
    "silent_solar_meters",
    "solar_before_after",
    "substation_monthly_energy",
    "substation_peak_export",
    "unregistered_solar_exporters",
]
LARGE_SCAN_PATTERN = re.compile(r"FileScan parquet \[.*(end_date|read_at)#")


@pytest.fixture
def plan_of(spark, sample_dir, settings, capsys):
    settings({"spark.sql.maxMetadataStringLength": 10_000})

    def explain(job_name):
        discover_jobs()[job_name](spark, sample_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", LARGE_TABLE_JOBS)
def test_large_tables_are_aggregated_before_shuffle_or_join(plan_of, name):
    plan = plan_of(name)
    assert not re.search("NestedLoop|Cartesian|Python|SinglePartition", plan)
    plan_nodes = [
        node
        for node in plan.splitlines()
        if not re.search(r"\+- (Project|Filter|Sort) ", node)
    ]
    scan_parents = [
        plan_nodes[i - 1]
        for i, node in enumerate(plan_nodes)
        if LARGE_SCAN_PATTERN.search(node)
    ]
    assert scan_parents and all("Aggregate(" in node for node in scan_parents)


def test_consumption_report_scans_once_with_predicate_pushdown_and_column_pruning(
    plan_of,
):
    (scan,) = filter(LARGE_SCAN_PATTERN.search, plan_of("lga_consumption").splitlines())
    pushed_filters = [
        "EqualTo(units,KWH)",
        "IsNull(reversal_id)",
        "LessThanOrEqual(end_date,2023-06-30)",
    ]
    assert all(predicate in scan for predicate in pushed_filters)
    assert not re.search("line_id|start_date|posted_at", scan)


def test_calendarised_report_scans_billing_lines_once(plan_of):
    (scan,) = filter(
        LARGE_SCAN_PATTERN.search, plan_of("calendarised_consumption").splitlines()
    )
    assert "GreaterThanOrEqual(end_date,2022-07-01)" in scan


def test_report_prunes_partitions_outside_period(spark, tmp_path):
    small_tables = {
        "meter_locations": [location()],
        "meter_history": [status()],
        **DEFAULT_TABLE_ROWS,
    }
    for table, rows in small_tables.items():
        write_table(tmp_path / f"{table}.parquet", table, rows)
    for table, row in {
        "billing_lines": line(),
        "interval_reads": make_reading(),
    }.items():
        write_table(
            tmp_path / f"{table}.parquet/the_month=2022-07-01/part.parquet",
            table,
            [row],
        )
        # Write a corrupt file outside the reporting period, so the job fails unless its partition is pruned.
        (tmp_path / f"{table}.parquet/the_month=2021-07-01").mkdir()
        (tmp_path / f"{table}.parquet/the_month=2021-07-01/part.parquet").write_text(
            "not Parquet"
        )
    assert format_rows(discover_jobs()["lga_solar_export"](spark, str(tmp_path))) == [
        "2022-07-01 West 1.000 1"
    ]


def test_report_is_unchanged_with_auto_broadcast_and_aqe_disabled(
    spark, awkward_dir, settings
):
    expected = sorted(discover_jobs()["lga_solar_export"](spark, awkward_dir).collect())
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    assert (
        sorted(discover_jobs()["lga_solar_export"](spark, awkward_dir).collect())
        == expected
    )


@pytest.mark.parametrize("name", ["top_consumers_by_lga", "dominated_report_cells"])
def test_top_n_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search("WindowGroupLimit .* Partial", plan_of(name))


def test_all_jobs_return_no_rows_for_empty_input(spark, source):
    empty_shapefile_rows = shapefiles.files_to_rows(
        shapefiles.shapefile("lga/LGA_2024", "LGA_NAME24", [])
    )
    source_dir = source(
        **dict.fromkeys(COLUMNS, []) | {"boundary_files": empty_shapefile_rows}
    )
    with ThreadPoolExecutor(4) as pool:
        results = dict(
            zip(
                discover_jobs(),
                pool.map(
                    lambda job: job(spark, source_dir).collect(),
                    discover_jobs().values(),
                ),
            )
        )
    assert {name: rows for name, rows in results.items() if rows} == {}
