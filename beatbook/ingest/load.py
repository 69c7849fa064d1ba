"""Load CSV exports into a typed table and quarantine invalid lines."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from beatbook.functions.csv_fields import to_decimal, to_integer
from beatbook.functions.dates import parse_day
from beatbook.operators.counting import count_by_keys
from beatbook.operators.once import with_expensive_columns, block_filter_pushdown
from beatbook.operators.skew import Lookup
from beatbook.schema import (
    COLUMNS,
    DATE_COLUMNS,
    DECIMAL_COLUMNS,
    INTEGER_COLUMNS,
    LOADED_INCIDENTS,
)
from beatbook.sources import files
from beatbook.sources.csv_export import (
    parse_lines,
    failed_lines,
    position_columns,
    read_csv_lines,
    with_line_numbers,
)
from beatbook.sources.outputs import VersionedOutput, current_path, write_table
from beatbook.sources.tables import literal_table
from beatbook.sources.workspace import scratch_folder

REQUIRED_COLUMNS = ("dr_no", "date_rptd", "date_occ", "crm_cd_desc", "vict_age")

_COLUMN_PARSERS = (
    dict.fromkeys(DATE_COLUMNS, parse_day)
    | dict.fromkeys(INTEGER_COLUMNS, to_integer)
    | dict.fromkeys(DECIMAL_COLUMNS, to_decimal)
)
_REJECTED_SCHEMA = "file_name string, line_no bigint, reason string, raw_line string"
_TOTALS_SCHEMA = (
    "file_name string, n_headers bigint, n_accepted bigint, n_rejected bigint"
)


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Return each line's position, ``kind``, first rejection ``reason`` (if any) and 28 typed columns.

    The reasons are ``blank``, ``quoting``, ``field_count``, ``missing`` (a required field is empty),
    ``number`` and ``date``. Headers have a null reason. ``raw_line`` is retained only for rejected lines.
    """
    # Splitting and casting in one step would generate a method too large for the JVM to compile.
    split_df = block_filter_pushdown(parse_lines(lines_df, COLUMNS).drop("fields"))
    typed_df = split_df.withColumns(
        {f"_{name}": parser(name) for name, parser in _COLUMN_PARSERS.items()}
    )
    any_missing = " OR ".join(f"{name} IS NULL" for name in REQUIRED_COLUMNS)
    reason = f"""CASE WHEN kind <> 'record' THEN nullif(kind, 'header')
                      WHEN {any_missing} THEN 'missing'
                      WHEN {_any_parse_failure(INTEGER_COLUMNS + DECIMAL_COLUMNS)} THEN 'number'
                      WHEN {_any_parse_failure(DATE_COLUMNS)} THEN 'date' END"""
    value_exprs = (
        f"_{name} AS {name}" if name in _COLUMN_PARSERS else name for name in COLUMNS
    )
    return with_expensive_columns(typed_df, reason=expr(reason)).selectExpr(
        *position_columns(lines_df),
        "kind",
        "reason",
        "IF(reason IS NULL, NULL, raw_line) AS raw_line",
        *value_exprs,
    )


def _any_parse_failure(columns: Sequence[str]) -> str:
    return " OR ".join(f"({name} IS NOT NULL AND _{name} IS NULL)" for name in columns)


def quarantine(lines_df: DataFrame, output: str) -> DataFrame:
    """Publish the invalid ``lines`` with their rejection reasons, plus ``counts`` per file and reason."""
    spark = lines_df.sparkSession
    with scratch_folder(spark, "checked") as scratch_dir, VersionedOutput(
        spark, output
    ).publish() as version_dir:
        validated_df = write_table(
            validate_lines(lines_df).drop(*COLUMNS), f"{scratch_dir}/lines"
        )
        quarantined_df = write_table(failed_lines(validated_df), f"{version_dir}/lines")
        count_by_keys(quarantined_df, "file_name", "reason").write.parquet(
            f"{version_dir}/counts"
        )
    return quarantined_df


def store_records(df: DataFrame, out_dir: str) -> DataFrame:
    """Write parsed lines (``kind`` plus the 28 columns) in one pass and return the stored records with their positions.

    Records go to ``lines/kind=record``, rejected lines to ``set_aside``, and counts per file and kind to ``counts``.
    """
    reason = "IF(kind IN ('record', 'header'), NULL, kind) AS reason"
    columns = (
        *position_columns(df),
        "kind",
        reason,
        "IF(reason IS NULL, NULL, raw_line) AS raw_line",
        *COLUMNS,
    )
    stored_df = with_line_numbers(
        write_table(df.selectExpr(*columns), f"{out_dir}/lines", partition_by=["kind"])
    )
    failed_lines(stored_df).write.parquet(f"{out_dir}/set_aside")
    count_by_keys(stored_df, "file_name", "kind").write.parquet(f"{out_dir}/counts")
    return stored_df.where("kind = 'record'").select("file_name", "line_no", *COLUMNS)


class LoadedTable:
    """An incrementally loaded table stored under one root directory.

    Each load makes one pass over its input and publishes one output version, containing the ``accepted`` rows
    partitioned by year of occurrence, the ``quarantine`` and per-file ``totals``. Files are tracked by name
    and loaded only once, so loads are idempotent and can safely be rerun on a directory as new files arrive.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.output = VersionedOutput(spark, root)

    def load(self, lines_df: DataFrame) -> None:
        """Append the lines from files that have not been loaded yet."""
        if self.output.current() is not None:
            lines_df = Lookup(self.totals().select("file_name"), ["file_name"]).join(
                lines_df, "left_anti"
            )
        classified_df = validate_lines(lines_df).selectExpr(
            "CASE WHEN kind = 'header' THEN 'header' WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS part",
            "IF(reason IS NULL, year(date_occ), NULL) AS year",
            "* EXCEPT (kind)",
        )
        with self.output.publish(replacing=False) as version_dir:
            stored_df = write_table(
                classified_df, version_dir, partition_by=["part", "year"]
            )
            failed_lines(stored_df).write.parquet(f"{version_dir}/part=quarantine")
            stored_df.groupBy("file_name").agg(
                expr("count_if(part = 'header') AS n_headers"),
                expr("count_if(part = 'accepted') AS n_accepted"),
                expr("count_if(part = 'rejected') AS n_rejected"),
            ).write.parquet(f"{version_dir}/part=totals")

    def load_files(self, path: str) -> None:
        """Load the new CSV files under `path` without opening those already loaded."""
        files_df = self.spark.read.format("binaryFile").load(
            current_path(self.spark, path)
        )
        files_df = files_df.selectExpr("path", "_metadata.file_path AS file_name")
        new_files_df = files_df.join(self.totals(), "file_name", "left_anti")
        # Escape special characters, because Spark treats every path as a glob pattern.
        if paths := [
            re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", row.path)
            for row in new_files_df.collect()
        ]:
            self.load(read_csv_lines(self.spark, paths))

    def accepted(self) -> DataFrame:
        """Return the loaded incidents with their ``year``. Filtering on it enables partition pruning."""
        return self._read(
            "accepted", StructType(list(LOADED_INCIDENTS)).add("year", "integer")
        )

    def rejected(self) -> DataFrame:
        """Return the quarantined lines."""
        return self._read("quarantine", _REJECTED_SCHEMA)

    def totals(self) -> DataFrame:
        """Return each file's header, accepted and rejected line counts, which sum to its total line count."""
        return self._read("totals", _TOTALS_SCHEMA)

    def _read(self, partition: str, schema: StructType | str) -> DataFrame:
        partition_paths = (
            f"{version.path}/part={partition}" for version in self.output.versions()
        )
        existing_paths = [
            path for path in partition_paths if files.exists(self.spark, path)
        ]
        empty_df = literal_table(self.spark, [], schema)
        if not existing_paths:
            return empty_df
        stored_df = (
            self.spark.read.schema(schema)
            .option("basePath", self.output.root)
            .parquet(*existing_paths)
        )
        return stored_df.selectExpr(*empty_df.columns)
