"""The command line. Master, memory and ``spark.checkpoint.dir`` come from ``spark-submit`` or Spark's defaults."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from beatbook.catalog import JOBS, Job, writes_output
from beatbook.reports.runner import REPORTS, run_reports
from beatbook.sources.outputs import publish_table
from beatbook.sources.tables import BIG_EXPORT, EXPORT
from beatbook.sources.workspace import cleaning_up


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Parse the arguments and run the selected command, using `jobs` as the job registry."""
    options = _build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("beatbook").setLevel(logging.INFO)
    options.command(options)


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="beatbook", description="Run the library's Spark jobs over a data folder."
    )
    parser.set_defaults(jobs=jobs)
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="name every job").set_defaults(
        command=_list_jobs
    )

    run_parser = subparsers.add_parser("run", help="run one job over a data folder")
    run_parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the names that 'list' prints"
    )
    run_parser.add_argument(
        "--data", required=True, help="the folder that holds the tables"
    )
    run_parser.add_argument("--output", help="the folder to publish the result in")
    run_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many rows to print (default: 20)",
    )
    run_parser.set_defaults(command=_run_job)
    if not REPORTS.keys() <= jobs.keys():
        return parser

    reports_parser = subparsers.add_parser(
        "reports", help="write the standing reports from CSV exports"
    )
    reports_parser.add_argument(
        "--export", required=True, help="a CSV file, or a folder or pattern of them"
    )
    reports_parser.add_argument(
        "--big-export",
        help="the export whose weapon descriptions are ranked (default: the same)",
    )
    reports_parser.add_argument(
        "--output",
        required=True,
        help="the folder for the reports; use it again to resume",
    )
    reports_parser.add_argument(
        "--only",
        nargs="+",
        choices=REPORTS,
        default=list(REPORTS),
        help="the reports to write",
    )
    reports_parser.set_defaults(command=_run_reports)
    return parser


def _list_jobs(options: argparse.Namespace) -> None:
    width = max(map(len, options.jobs))
    for name, job in options.jobs.items():
        print(f"{name:{width}}  {inspect.getdoc(job)}")


def _run_job(options: argparse.Namespace) -> None:
    spark = _get_spark_session()
    job = options.jobs[options.job]
    with cleaning_up(spark):
        if writes_output(job):
            result = job(spark, options.data, options.output)
        elif options.output:
            result = publish_table(job(spark, options.data), options.output)
        else:
            result = job(spark, options.data)
        if options.show:
            result.show(options.show, truncate=False)


def _run_reports(options: argparse.Namespace) -> None:
    inputs = {EXPORT: options.export, BIG_EXPORT: options.big_export or options.export}
    spark = _get_spark_session()
    with cleaning_up(spark):
        run_reports(spark, inputs, options.output, options.only).show(truncate=False)


def _get_spark_session() -> SparkSession:
    builder = SparkSession.builder.appName("beatbook").config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", True
    )
    return SparkSession.getActiveSession() or builder.getOrCreate()
