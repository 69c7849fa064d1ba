"""Batch report runner. An interrupted run can be resumed by running it again."""

from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from beatbook.reports.rankings import MO_CODES, SAFEST_AREAS, WEAPON_RANKINGS
from beatbook.reports.report import LINE_COUNTS_FILE, Report, parse_exports
from beatbook.reports.seasonal import SEASONAL_TRENDS
from beatbook.reports.victims import VICTIM_SUMMARY
from beatbook.sources import files
from beatbook.sources.outputs import VersionedOutput, build_version_label, read_metrics
from beatbook.sources.tables import literal_table
from beatbook.sources.workspace import scratch_folder

REPORTS = {
    report.name: report
    for report in (
        SEASONAL_TRENDS,
        VICTIM_SUMMARY,
        SAFEST_AREAS,
        WEAPON_RANKINGS,
        MO_CODES,
    )
}

_MANIFEST_SCHEMA = """report string, source string,
    n_lines bigint, n_headers bigint, n_records bigint, n_set_aside bigint, output_path string"""


def run_reports(
    spark: SparkSession,
    input_paths: Mapping[str, str],
    output: str,
    names: Iterable[str] = tuple(REPORTS),
) -> DataFrame:
    """Publish each named report to ``<output>/<name>``, then publish and return the manifest.

    `input_paths` maps each required export to its path. Reports already published for the same input
    files are skipped; the others share one scan of each export. The manifest, in ``<output>/manifest``,
    has one row per report and export, with counts that reconcile all input lines.
    """
    reports = [REPORTS[name] for name in dict.fromkeys(names)]
    sources = {source for report in reports for source in report.columns}
    fingerprints = {
        source: files.fingerprint_path(spark, input_paths[source]) for source in sources
    }
    runs = [
        _ReportRun(
            report, VersionedOutput(spark, f"{output}/{report.name}"), fingerprints
        )
        for report in reports
    ]
    if pending_runs := [run for run in runs if not run.output.is_current(run.label)]:
        _execute_runs(spark, input_paths, pending_runs)

    manifest = literal_table(
        spark, [row for run in runs for row in run.manifest_rows()], _MANIFEST_SCHEMA
    )
    with VersionedOutput(spark, f"{output}/manifest").publish() as folder:
        manifest.coalesce(1).write.json(folder)
    return manifest


class _ReportRun:
    """A single report within a run. Its output versions are labelled with a digest of their input files."""

    def __init__(
        self, report: Report, output: VersionedOutput, fingerprints: Mapping[str, str]
    ):
        self.report = report
        self.output = output
        self.label = build_version_label(
            fingerprints[source] for source in report.columns
        )

    def manifest_rows(self) -> list[dict]:
        folder = self.output.current().path
        line_counts = read_metrics(self.output.spark, f"{folder}/{LINE_COUNTS_FILE}")
        return [
            {
                "report": self.report.name,
                "source": source,
                **counts,
                "output_path": folder,
            }
            for source, counts in line_counts.items()
        ]


def _execute_runs(
    spark: SparkSession, input_paths: Mapping[str, str], runs: Sequence[_ReportRun]
) -> None:
    # Run concurrently so that one report's small final stages overlap with another's aggregation.
    with scratch_folder(spark, "records") as scratch, ThreadPoolExecutor(
        len(runs)
    ) as pool:
        exports = parse_exports(
            spark, input_paths, [run.report for run in runs], scratch
        )
        futures = [
            pool.submit(
                inheritable_thread_target(spark)(run.report.publish),
                exports,
                run.output,
                run.label,
            )
            for run in runs
        ]
        for future in futures:
            future.result()
