"""Command-line interface: ``python -m wattshed <job> <source directory> [options]``.

Each job is exposed as a subcommand, with its keyword arguments as options.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from wattshed import plans, streaming
from wattshed.period import Period
from wattshed.session import build_session

# Supported names for a job's input parameter (the one after ``spark``), mapped to their help text.
INPUT_HELP = {
    "source": "folder that holds <table>.parquet for the tables that the job reads",
    "connections": "TOML file with a section for each table that lives in a database",
}


def discover_jobs(input_param: str = "source") -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: functions whose first parameters are ``spark`` and the given ``INPUT_HELP`` key."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                if list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    input_param,
                ]:
                    jobs[name] = function
    return dict(sorted(jobs.items()))


def parse_period(text: str) -> Period:
    """Parse a ``FROM:TO`` period such as ``2022-07-01:2023-06-30``."""
    from_date, _, to_date = text.partition(":")
    try:
        return Period(date.fromisoformat(from_date), date.fromisoformat(to_date))
    except ValueError as error:
        raise argparse.ArgumentTypeError(
            f"{text!r} is no period FROM:TO ({error})"
        ) from error


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="wattshed", description="Regional electricity reporting on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job, input_param in sorted(
        (name, job, param)
        for param in INPUT_HELP
        for name, job in discover_jobs(param).items()
    ):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "source", metavar=input_param, help=INPUT_HELP[input_param]
        )
        subparser.add_argument(
            "--save-to",
            help="new folder to write the result to as Parquet, instead of showing it",
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            flag = f"--{param.name.replace('_', '-')}"
            subparser.add_argument(
                flag, default=argparse.SUPPRESS, **_infer_argument_kwargs(param)
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and either show its first rows or write the full result to Parquet."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    source = options.pop("source")
    save_to = options.pop("save_to")
    try:
        result_df = job(build_session(), source, **options)
    except (ValueError, AnalysisException) as error:
        raise SystemExit(f"wattshed: {error}") from error
    if save_to:
        result_df.write.parquet(save_to)
    else:
        result_df.show(truncate=False)


def _infer_argument_kwargs(param: inspect.Parameter) -> dict[str, Any]:
    """Infer ``add_argument`` kwargs from a parameter's default, or from its annotation if the default is None."""
    default = param.default
    fallback_parser = datetime.fromisoformat if "datetime" in param.annotation else str
    values = default if isinstance(default, tuple) else (default,)
    parsers = {
        Period: parse_period,
        date: date.fromisoformat,
        datetime: datetime.fromisoformat,
        type(None): fallback_parser,
    }
    return {
        "type": parsers.get(type(values[0]), type(values[0])),
        "nargs": "+" if isinstance(default, tuple) else None,
        "help": None if default is None else f"default: {' '.join(map(str, values))}",
    }
