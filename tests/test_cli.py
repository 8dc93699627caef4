from datetime import date

import pytest

from tests.support.compare import format_rows
from tests.support.network import line, location
from wattshed import Period, cli


def test_runs_job_for_given_period_and_saves_result(spark, source, tmp_path):
    source_dir = source(
        billing_lines=[line(), line(end_date="2024-02-29")],
        meter_locations=[location()],
    )
    cli.main(
        [
            "lga_consumption",
            source_dir,
            "--period",
            "2024-01-01:2024-03-31",
            "--save-to",
            str(tmp_path / "result"),
        ]
    )
    assert format_rows(spark.read.parquet(str(tmp_path / "result"))) == [
        "2024-02-01 West Residential 10.000 1"
    ]


def test_infers_option_types_from_defaults():
    argv = [
        "near_border_energy",
        "in",
        "--margins-millidegrees",
        "2",
        "8",
        "--period",
        "2021-01-01:2021-01-31",
    ]
    options = cli.build_parser().parse_args(argv)
    assert (options.margins_millidegrees, options.period) == (
        [2, 8],
        Period(date(2021, 1, 1), date(2021, 1, 31)),
    )


@pytest.mark.parametrize("job", cli.discover_jobs())
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job, "--help"])
    assert "--save-to" in capsys.readouterr().out
