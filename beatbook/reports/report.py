"""Shared report logic: single-pass export parsing, line count reconciliation and publishing."""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from beatbook.sources.csv_export import (
    parse_lines,
    failed_lines,
    position_columns,
    read_lines,
)
from beatbook.sources.outputs import VersionedOutput, write_metrics, write_table
from beatbook.sources.workspace import with_observation, scratch_folder

LINE_COUNTS_FILE = "line_counts.json"
PREVIEW_ROWS = 20


@dataclass(frozen=True)
class ParsedExport:
    """An export's raw `lines`, parsed `records` (string columns), quarantined lines (`set_aside`) and line counts."""

    lines: DataFrame
    records: DataFrame
    set_aside: DataFrame
    line_counts: dict[str, int]


@dataclass(frozen=True)
class Report:
    """A report definition: the `columns` required from each export and a function to `write` it to a folder."""

    name: str
    columns: Mapping[str, Sequence[str]]
    write: Callable[[Mapping[str, ParsedExport], str], DataFrame]

    def run(
        self, spark: SparkSession, input_paths: Mapping[str, str], output: str
    ) -> DataFrame:
        """Parse the required exports from `input_paths`, publish this report and return its result."""
        with scratch_folder(spark, "records") as scratch:
            return self.publish(
                parse_exports(spark, input_paths, [self], scratch),
                VersionedOutput(spark, output),
            )

    def publish(
        self,
        exports: Mapping[str, ParsedExport],
        output: VersionedOutput,
        label: str = "complete",
    ) -> DataFrame:
        """Write the report, its quarantined lines and its line counts as one version of `output`."""
        with output.publish(label) as folder:
            result = self.write(exports, folder)
            for source in self.columns:
                exports[source].set_aside.write.parquet(
                    f"{folder}/set_aside/source={source}"
                )
            line_counts = {
                source: exports[source].line_counts for source in self.columns
            }
            write_metrics(output.spark, f"{folder}/{LINE_COUNTS_FILE}", line_counts)
        return result


def parse_exports(
    spark: SparkSession,
    input_paths: Mapping[str, str],
    reports: Sequence[Report],
    folder: str,
) -> dict[str, ParsedExport]:
    """Parse each input path once, staging only the required columns and the malformed lines in `folder`."""
    columns_by_path: dict[str, set[str]] = defaultdict(set)
    for report in reports:
        for source, columns in report.columns.items():
            columns_by_path[input_paths[source]].update(columns)
    parsed = {
        path: _parse_export(
            read_lines(spark, path), sorted(columns), f"{folder}/{index}"
        )
        for index, (path, columns) in enumerate(columns_by_path.items())
    }
    return {
        source: parsed[path] for source, path in input_paths.items() if path in parsed
    }


def _parse_export(lines: DataFrame, columns: Sequence[str], path: str) -> ParsedExport:
    parsed, observation = with_observation(
        parse_lines(lines, columns).selectExpr(
            *position_columns(lines),
            "kind",
            "IF(kind IN ('record', 'header'), NULL, kind) AS reason",
            "IF(reason IS NULL, NULL, raw_line) AS raw_line",
            *columns,
        ),
        n_lines="count(*)",
        n_headers="count_if(kind = 'header')",
        n_records="count_if(kind = 'record')",
        n_set_aside="count(reason)",
    )
    stored = write_table(parsed, path)
    records = stored.where("kind = 'record'").selectExpr(*columns)
    return ParsedExport(lines, records, failed_lines(stored), observation.get)
