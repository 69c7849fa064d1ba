"""Write the incident table as a CSV export that the report jobs can read."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct, to_csv

from beatbook.schema import COLUMNS, DECIMAL_COLUMNS, HEADERS, TEXT_COLUMNS
from beatbook.sources.outputs import CSV_OPTIONS, VersionedOutput, write_csv


def export_csv(incidents: DataFrame, output: str) -> str:
    """Publish one CSV file with a header per task, replacing any previous export, and return the directory."""
    with VersionedOutput(incidents.sparkSession, output).publish() as version_dir:
        write_csv(_format_fields(incidents), version_dir)
    return version_dir


def csv_lines(incidents: DataFrame) -> DataFrame:
    """Return each report's number and the CSV ``line`` that `export_csv` writes for it."""
    line = to_csv(struct("*"), CSV_OPTIONS)
    return _format_fields(incidents).select(
        col(HEADERS[0]).alias("dr_no"), line.alias("line")
    )


def reconcile(incidents: DataFrame, reloaded: DataFrame) -> DataFrame:
    """Reconcile an export with its source: count ``intact`` rows overall, and ``lost`` and ``unexpected`` per report.

    Empty strings are treated as null because CSV cannot distinguish the two. Rows with a line break in
    a field or a rounded coordinate count as lost.
    """
    expected = incidents.replace("", None, list(TEXT_COLUMNS)).withColumn(
        "stored", lit(True)
    )
    row_counts = (
        expected.unionByName(reloaded.withColumn("stored", lit(False)))
        .groupBy(*COLUMNS)
        .agg(expr("count_if(stored) AS stored"), expr("count_if(NOT stored) AS found"))
    )
    outcomes_sql = "stack(3, 'intact', least(stored, found), 'lost', stored - found, 'unexpected', found - stored)"
    return (
        row_counts.selectExpr("dr_no", f"{outcomes_sql} AS (outcome, n)")
        .where("n > 0")
        .groupBy("outcome", expr("IF(outcome = 'intact', NULL, dr_no) AS dr_no"))
        .agg(expr("sum(n) AS n"))
    )


def _format_fields(incidents: DataFrame) -> DataFrame:
    return incidents.selectExpr(
        *(
            f"{_format_column(name)} AS `{header}`"
            for name, header in zip(COLUMNS, HEADERS)
        )
    )


def _format_column(column: str) -> str:
    """Return SQL to format a column: times padded to four digits, coordinates to four decimals (null if not finite)."""
    if column == "time_occ":
        return "IF(time_occ BETWEEN 0 AND 999, lpad(string(time_occ), 4, '0'), string(time_occ))"
    if column in DECIMAL_COLUMNS:
        # A decimal cast is many times faster than format_string, but has limited precision.
        return f"""CASE WHEN abs({column}) < 1e13 THEN string(CAST({column} AS DECIMAL(18, 4)))
                        WHEN abs({column}) < double('inf') THEN format_string('%.4f', {column}) END"""
    return f"string({column})"
