"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from types import NoneType

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from millrace.registry import Job, all_jobs
from millrace.session import build_session
from millrace.window import DEFAULT_WINDOW, ReportingWindow

# Values in a result's `status` column that cause exit code 1. Warnings do not fail the command.
FAILING_STATUSES = ("fail", "failed", "error")


def _parse_window(text: str) -> ReportingWindow:
    try:
        return ReportingWindow.parse(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(
            f"expected months like {DEFAULT_WINDOW}: {error}"
        ) from error


# Keyed by the type of an option's default value. Unlisted types are parsed by their own constructor.
_ARGPARSE_KWARGS_BY_TYPE = {
    ReportingWindow: {"type": _parse_window},
    date: {"type": date.fromisoformat},
    datetime: {"type": datetime.fromisoformat},
    bool: {"action": argparse.BooleanOptionalAction},
    NoneType: {"type": str},
}


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    """Return the job's parameters after the Spark session and the input directory."""
    return list(inspect.signature(job).parameters.values())[2:]


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build the argument parser for `jobs` (default: `all_jobs`), using their docstrings as help text."""
    parser = argparse.ArgumentParser(prog="millrace", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in (jobs or all_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder with the input tables")
        for option in _get_job_options(job):
            argparse_kwargs = _ARGPARSE_KWARGS_BY_TYPE.get(
                type(option.default), {"type": type(option.default)}
            )
            flag = f"--{option.name.replace('_', '-')}"
            subparser.add_argument(
                flag,
                **argparse_kwargs,
                default=option.default,
                help="default: %(default)s",
            )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to this new Parquet folder",
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=60,
            help="rows to print without --save",
        )
        subparser.add_argument(
            "--master", help="a Spark master URL, unless spark-submit sets it"
        )
    return parser


def _has_failed(result: DataFrame) -> bool:
    return (
        "status" in result.columns
        and not result.filter(col("status").isin(*FAILING_STATUSES)).isEmpty()
    )


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> int:
    """Run one job and return the exit code, which tells a scheduler whether a test, gate or freshness check failed."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("millrace").setLevel(logging.INFO)
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(args.job)
    }
    result = args.job(build_session(args.master), args.data_dir, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=False)
    return int(_has_failed(result))
