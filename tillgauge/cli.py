"""Command-line interface: ``python -m tillgauge JOB INPUT [OUTPUT]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tillgauge.plans import (
    analysis,
    categories,
    classifiers,
    cleaning,
    distributions,
    loading,
    model_logs,
    pharmacy,
    preparation,
    profiles,
    regression,
    scoring,
    segments,
)
from tillgauge.reports import new_report
from tillgauge.session import create_session
from tillgauge.streaming import exports, feed, score_log

Job = Callable[..., DataFrame]

CLI_DESCRIPTION = "Profile, clean, chart and model purchase records."

JOB_MODULES = (
    analysis,
    loading,
    profiles,
    cleaning,
    distributions,
    segments,
    categories,
    preparation,
    classifiers,
    scoring,
    regression,
    model_logs,
    pharmacy,
    exports,
    feed,
    score_log,
)

# Allowed names for a job's second parameter: "tables" for a directory of Parquet tables, "exports" for CSV files.
INPUT_KINDS = ("tables", "exports")


def _get_parameter_names(job: Job) -> list[str]:
    return list(inspect.signature(job).parameters)


def find_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Job]:
    """Find the public functions in ``modules`` that take a SparkSession and an input path and return a DataFrame."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        and any(
            _get_parameter_names(job)[:2] == ["spark", kind] for kind in INPUT_KINDS
        )
        and inspect.signature(job).return_annotation is DataFrame
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES, description: str = CLI_DESCRIPTION
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing the options that job accepts."""
    parser = argparse.ArgumentParser("tillgauge", description=description)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in find_jobs(modules).items():
        docstring = inspect.getdoc(job)
        parameters = _get_parameter_names(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
        )
        subparser.set_defaults(job=job)
        is_csv = parameters[1] == "exports"
        subparser.add_argument(
            "input", help="CSV exports" if is_csv else "folder of Parquet tables"
        )
        subparser.add_argument(
            "output", nargs="?", help="folder for the result and the job's report"
        )
        subparser.add_argument(
            "--master", help="Spark master; by default that of spark-submit"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="rows of the result to print",
        )
        if "interval" in parameters:
            subparser.add_argument(
                "--interval",
                help="keep running, with a micro-batch at this interval: '1 minute'",
            )
        if "by_header" in parameters:
            subparser.add_argument(
                "--by-header",
                action="store_true",
                help="find the columns by name, not by position",
            )
    return parser


def run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the selected job. If output is requested and the job writes no report, save its DataFrame as ``result``."""
    options = {name: getattr(args, name) for name in _get_parameter_names(args.job)[2:]}
    result_df = args.job(spark, args.input, **options)
    if args.output and "output" not in options:
        with new_report(spark, args.output) as report:
            result_df = report.write("result", result_df)
    return result_df


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Run one job, logging its metrics and printing the first rows of its result."""
    args = (parser or build_parser()).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillgauge").setLevel(logging.INFO)
    run_job(create_session(args.master), args).show(args.show, truncate=40)
