"""Read CSV exports as raw lines and parse them into records.

An export is either CSV files with headers or a Parquet table of their lines (``file_name``, ``line_no``,
``raw_line``). A record is a non-header line with exactly 28 well-formed fields. Records never span
multiple lines, so files can be split across tasks.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from beatbook.functions.csv_fields import (
    field_value,
    split_fields,
    to_decimal,
    to_integer,
)
from beatbook.operators.once import with_expensive_columns
from beatbook.operators.skew import Lookup
from beatbook.schema import COLUMNS, DECIMAL_COLUMNS, HEADERS, INTEGER_COLUMNS, LINES
from beatbook.sources.outputs import current_path

_LINE_KIND_SQL = f"""CASE WHEN startswith(raw_line, '{HEADERS[0]},') THEN 'header'
                 WHEN raw_line = '' THEN 'blank'
                 WHEN fields IS NULL THEN 'quoting'
                 WHEN size(fields) <> {len(COLUMNS)} THEN 'field_count'
                 ELSE 'record' END"""


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw lines of an export, from Parquet if the path ends in ``.parquet`` and from CSV otherwise.

    If the path is a versioned output, its current version is read.

    A task cannot know how many lines precede its split of a CSV file, so CSV lines have ``split`` and
    ``serial`` columns instead of ``line_no``. Use `with_line_numbers` to derive it later.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(LINES).parquet(current_path(spark, path))
    return read_csv_lines(spark, [current_path(spark, path)])


def read_csv_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read the raw lines of the given CSV files or folders; see `read_lines`."""
    return spark.read.text(paths).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS serial",
        "value AS raw_line",
    )


def position_columns(lines: DataFrame) -> list[str]:
    """Return the names of the columns that identify a line's source file and position."""
    return (
        ["file_name", "line_no"]
        if "line_no" in lines.columns
        else ["file_name", "split", "serial"]
    )


def with_line_numbers(stored_lines: DataFrame) -> DataFrame:
    """Add ``line_no`` to a table that has the `position_columns` of every line in its source files.

    The input must be materialized, because two scans of the same files may split them differently.
    """
    if "line_no" in stored_lines.columns:
        return stored_lines
    cumulative_count = F.sum("n").over(Window.partitionBy("file_name").orderBy("split"))
    offsets = (
        stored_lines.groupBy("file_name", "split")
        .agg(expr("count(*) AS n"), expr("max(serial) AS last_serial"))
        .select(
            "file_name", "split", (cumulative_count - col("last_serial")).alias("shift")
        )
    )
    return (
        Lookup(offsets, ["file_name", "split"])
        .join(stored_lines, "inner")
        .withColumn("line_no", expr("serial + shift"))
    )


def failed_lines(stored_lines: DataFrame) -> DataFrame:
    """Return the rejected lines of a materialized table, with the location and ``reason`` needed to fix them."""
    return (
        with_line_numbers(stored_lines)
        .where("reason IS NOT NULL")
        .select("file_name", "line_no", "reason", "raw_line")
    )


def parse_lines(lines: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Add each line's parsed ``fields``, its ``kind`` and the requested columns as strings.

    The kind is ``record``, ``header`` or an error type: ``blank``, ``quoting`` or ``field_count``.
    """
    field_columns = {
        name: field_value("fields", COLUMNS.index(name)) for name in columns
    }
    return with_expensive_columns(lines, fields=split_fields("raw_line")).withColumns(
        {"kind": expr(_LINE_KIND_SQL), **field_columns}
    )


def parse_text_records(lines: DataFrame, columns: Sequence[str] = COLUMNS) -> DataFrame:
    """Parse the lines and return the well-formed records, with every column as a string."""
    return parse_lines(lines, columns).where("kind = 'record'").selectExpr(*columns)


def cast_numeric_columns(
    records: DataFrame, integer_parser: Callable[[str], Column] = to_integer
) -> DataFrame:
    """Cast the numeric columns returned by `parse_text_records`; unparseable values become null."""
    parsers = dict.fromkeys(INTEGER_COLUMNS, integer_parser) | dict.fromkeys(
        DECIMAL_COLUMNS, to_decimal
    )
    return records.withColumns(
        {
            name: parse(name)
            for name, parse in parsers.items()
            if name in records.columns
        }
    )


def read_csv_incidents(spark: SparkSession, path: str) -> DataFrame:
    """Read the well-formed records of CSV files as an incident table."""
    return cast_numeric_columns(parse_text_records(read_lines(spark, path)))
