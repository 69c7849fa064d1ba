"""Versioned output folders with atomic commits, so readers never see a partial result.

Each run writes to a new version folder and then creates an empty commit marker next to it::

    version=000003/   _000003.complete    the current version
    version=000004/                       in progress or interrupted, so readers skip it
    _replaced/000002/                     archived from an earlier run; hidden from Spark until deleted manually

Creating the marker is the only commit step, so it is also atomic on object stores. Older versions are
then retired, and the output can be read as a plain folder. Concurrent writers are not supported.
"""

import hashlib
import json
import logging
import re
from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from beatbook.sources import files

_log = logging.getLogger(__name__)

_VERSION_FOLDER_PATTERN = re.compile(r"version=(\d{6,})")
_COMMIT_MARKER_PATTERN = re.compile(r"_(\d{6,})\.(complete\w*)")

# RFC 4180 without trimming values. The writer also quotes a first field that starts with its comment
# character; setting that character to the quote avoids quoting a leading ``#``.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "comment": '"',
    "emptyValue": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class Version(NamedTuple):
    """A committed version and the label set by its writer. Labels must start with ``complete``."""

    path: str
    label: str


class VersionedOutput:
    """Manage the versions of one output folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._own_numbers: set[str] = set()

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        markers = sorted(
            self._entries(_COMMIT_MARKER_PATTERN), key=lambda marker: int(marker[1])
        )
        return [
            Version(f"{self.root}/version={marker[1]}", marker[2]) for marker in markers
        ]

    def current(self) -> Version | None:
        """Return the latest committed version, if any."""
        versions = self.versions()
        return versions[-1] if versions else None

    def is_current(self, label: str) -> bool:
        """Return whether the latest committed version has the given label."""
        current = self.current()
        return current is not None and current.label == label

    @contextmanager
    def publish(self, label: str = "complete", replacing: bool = True) -> Iterator[str]:
        """Yield a new version folder to write to, and commit it if the block exits without an error."""
        version_number = f"{max((int(entry[1]) for entry in self._entries(_VERSION_FOLDER_PATTERN, _COMMIT_MARKER_PATTERN)), default=0) + 1:06d}"
        folder = f"{self.root}/version={version_number}"
        self._own_numbers.add(version_number)
        try:
            yield folder
        except Exception:
            # Leave an empty folder to reserve the number, so a task still running cannot write into a later version.
            file_system, hadoop_path = files.resolve_hadoop_path(self.spark, folder)
            file_system.delete(hadoop_path, True)
            file_system.mkdirs(hadoop_path)
            raise
        files.write_file(self.spark, f"{self.root}/_{version_number}.{label}")
        _log.info("Published %s", folder)
        if replacing and int(version_number) > 1:
            self.retire()

    def retire(self, keep: Collection[str] = ()) -> None:
        """Delete or archive versions older than the current one, except for the folders named in `keep`.

        Versions published by this instance are deleted, which limits storage for long-running streams.
        Versions from earlier runs are moved to ``_replaced``. Nothing else in the folder is modified.
        """
        entries = self._entries(_VERSION_FOLDER_PATTERN, _COMMIT_MARKER_PATTERN)
        committed_numbers = {
            entry[1] for entry in entries if entry.re is _COMMIT_MARKER_PATTERN
        }
        # An interrupted run leaves no marker, so its folder can only be identified by the zero-padded number.
        managed_entries = [
            entry
            for entry in entries
            if entry[1] in committed_numbers or entry[1].startswith("0")
        ]
        current_number = max(map(int, committed_numbers), default=0)
        outdated = [
            entry
            for entry in managed_entries
            if int(entry[1]) < current_number and f"version={entry[1]}" not in keep
        ]
        for entry in outdated:
            path = f"{self.root}/{entry[0]}"
            if entry[1] in self._own_numbers:
                file_system, hadoop_path = files.resolve_hadoop_path(self.spark, path)
                file_system.delete(hadoop_path, True)
            else:
                files.move_into(
                    self.spark,
                    path,
                    f"{self.root}/_replaced",
                    entry[0].removeprefix("version="),
                )
        self._own_numbers.difference_update(entry[1] for entry in outdated)

    def _entries(self, *patterns: re.Pattern) -> list[re.Match]:
        names = files.list_names(self.spark, self.root, "{version=,_}[0-9]*")
        return [
            match
            for pattern in patterns
            for match in map(pattern.fullmatch, names)
            if match
        ]


def build_version_label(fingerprints: Iterable[str]) -> str:
    """Build a version label from input fingerprints, so a rerun can check whether the version is up to date."""
    return (
        f"complete_{hashlib.sha256(' '.join(fingerprints).encode()).hexdigest()[:16]}"
    )


def current_path(spark: SparkSession, path: str) -> str:
    """Resolve a versioned output to the path of its current version; return any other path unchanged."""
    current = VersionedOutput(spark, path).current()
    return current.path if current else path


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), **options
) -> DataFrame:
    """Write `df` to a new Parquet folder and read it back, so that downstream steps do not recompute it."""
    df.write.options(**options).parquet(path, partitionBy=list(partition_by) or None)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored.selectExpr(*df.columns) if partition_by else stored


def publish_table(
    df: DataFrame, output: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Publish `df` as the current version of an output and return the stored table."""
    with VersionedOutput(df.sparkSession, output).publish() as folder:
        return write_table(df, folder, partition_by)


def write_text(lines: DataFrame, path: str, order: Sequence[str]) -> None:
    """Write the ``line`` column of a small report to a single text file, sorted by `order`."""
    lines.coalesce(1).sortWithinPartitions(*order).select("line").write.text(path)


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write UTF-8 CSV files with a header row."""
    df.write.partitionBy(*partition_by).options(**CSV_OPTIONS).csv(path)


def write_metrics(spark: SparkSession, path: str, metrics: dict) -> None:
    """Write a small dictionary of metrics as JSON."""
    files.write_file(spark, path, json.dumps(metrics) + "\n")


def read_metrics(spark: SparkSession, path: str) -> dict:
    """Read the metrics written by `write_metrics`."""
    return json.loads(files.read_file(spark, path))
