"""Load CSV files by header name, so that reordered, missing or extra columns are handled correctly."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from beatbook.functions.csv_fields import field_value, split_fields
from beatbook.ingest.load import store_records
from beatbook.operators.once import with_expensive_columns
from beatbook.operators.skew import Lookup
from beatbook.schema import COLUMNS
from beatbook.sources.csv_export import position_columns
from beatbook.sources.outputs import VersionedOutput

_KNOWN_COLUMNS_SQL = f"array{COLUMNS}"
_NORMALIZED_HEADERS_SQL = (
    "transform(fields, field -> translate(lower(field), ' -', '__'))"
)


def load_by_header(lines: DataFrame, output: str) -> DataFrame:
    """Parse each file by its own header and return the records with their source position and 28 string columns.

    Missing columns are null and unknown columns are ignored. Publishes the output of `store_records`,
    plus `file_layouts` as ``layouts``. Lines from rejected files are quarantined.
    """
    layouts = Lookup(file_layouts(lines), ["file_name"])
    # CSV files have their byte order mark stripped on read, so their headers are detected by column names alone.
    is_first_line = "line_no = header_line" if "line_no" in lines.columns else "false"
    kind_sql = f"""CASE WHEN rejection IS NOT NULL THEN 'rejected_file'
                    WHEN {is_first_line} THEN 'header'
                    WHEN fields IS NULL THEN 'quoting'
                    WHEN size(fields) <> size(names) THEN IF(raw_line = '', 'blank', 'field_count')
                    WHEN length(fields[positions[0]]) = {len(COLUMNS[0])} AND {_NORMALIZED_HEADERS_SQL} = names THEN 'header'
                    ELSE 'record' END"""
    column_exprs = {
        name: field_value("fields", f"positions[{index}]")
        for index, name in enumerate(COLUMNS)
    }
    classified_lines = with_expensive_columns(
        with_expensive_columns(
            layouts.join(lines, "inner"), fields=split_fields("raw_line")
        ),
        kind=expr(kind_sql),
    )
    with VersionedOutput(lines.sparkSession, output).publish() as version_dir:
        layouts.table.select(
            "file_name", "rejection", "missing", "unknown", "moved"
        ).write.parquet(f"{version_dir}/layouts")
        return store_records(classified_lines.withColumns(column_exprs), version_dir)


def file_layouts(lines: DataFrame) -> DataFrame:
    """Parse each file's header and return its ``missing``, ``unknown`` and ``moved`` columns and any ``rejection``.

    Names are compared in lower case, with spaces and hyphens replaced by underscores. A header is rejected
    if it is malformed, lacks the report number or repeats a known column.
    """
    order_columns = position_columns(lines)[1:]
    headers = (
        lines.groupBy("file_name")
        .agg(expr(f"min(struct({', '.join(order_columns)}, raw_line)) AS first"))
        .selectExpr(
            "file_name",
            f"first.{order_columns[-1]} AS header_line",
            "first.raw_line AS text",
        )
        .withColumn("text", expr("trim(LEADING '\ufeff' FROM text)"))
    )
    parsed_headers = with_expensive_columns(
        headers, fields=split_fields("text")
    ).withColumn("names", expr(_NORMALIZED_HEADERS_SQL))
    known_names_sql = (
        f"filter(names, name -> array_contains({_KNOWN_COLUMNS_SQL}, name))"
    )
    rejection_sql = f"""CASE WHEN names IS NULL THEN 'malformed_header'
                         WHEN NOT array_contains(names, 'dr_no') THEN 'no_report_number'
                         WHEN size({known_names_sql}) > size(array_distinct({known_names_sql})) THEN 'repeated_column' END"""
    positions_sql = (
        f"transform({_KNOWN_COLUMNS_SQL}, name -> int(array_position(names, name)) - 1)"
    )
    return parsed_headers.withColumn("positions", expr(positions_sql)).selectExpr(
        "file_name",
        "header_line",
        "names",
        "positions",
        f"{rejection_sql} AS rejection",
        f"array_except({_KNOWN_COLUMNS_SQL}, names) AS missing",
        f"array_except(names, {_KNOWN_COLUMNS_SQL}) AS unknown",
        f"filter({_KNOWN_COLUMNS_SQL}, (name, usual) -> positions[usual] NOT IN (usual, -1)) AS moved",
    )
