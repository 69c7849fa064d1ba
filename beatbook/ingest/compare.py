"""Diff two CSV exports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from beatbook.operators.skew import Lookup, explode_after_shuffle
from beatbook.schema import COLUMNS
from beatbook.sources.csv_export import parse_lines
from beatbook.sources.workspace import checkpoint

# Bit flags for the exports that contain a record or value.
_OLD, _NEW, _BOTH = 1, 2, 3

# Quotes inside fields are still escaped, so distinct records never concatenate to the same string.
_DIGEST = """unhex(sha2(concat_ws('","', fields), 256))"""


def compare_exports(old_lines: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Return the report numbers that were ``added``, ``removed`` or ``changed``, with any ``changed_columns``.

    A report number may have several records, so a column has changed if its set of values differs. Line
    order, duplicates and optional quotes are ignored. Records are first compared by SHA-256 hash to avoid
    shuffling their text, and only the reports that differ are then compared column by column.
    """
    records = checkpoint(
        _hashed_records(old_lines, _OLD).union(_hashed_records(new_lines, _NEW))
    )
    versions = records.groupBy("dr_no", "digest").agg(expr("bit_or(seen) AS seen"))
    differing_reports = checkpoint(
        versions.groupBy("dr_no")
        .agg(expr("bit_or(seen) AS anywhere"), expr("bit_and(seen) AS everywhere"))
        .where(f"everywhere <> {_BOTH}")
    )
    added_or_removed = differing_reports.where(f"anywhere <> {_BOTH}").selectExpr(
        "dr_no",
        f"IF(anywhere = {_NEW}, 'added', 'removed') AS change",
        "string(NULL) AS changed_columns",
    )
    changed_keys = Lookup(
        differing_reports.where(f"anywhere = {_BOTH}").select("dr_no"), ["dr_no"]
    )
    changed_records = checkpoint(changed_keys.join(records.drop("digest"), "left_semi"))
    return added_or_removed.union(_changed_columns(changed_records))


def _hashed_records(lines: DataFrame, source_flag: int) -> DataFrame:
    records = parse_lines(lines, ["dr_no"]).where(
        "kind = 'record' AND dr_no IS NOT NULL"
    )
    return records.selectExpr(
        "dr_no", "raw_line", f"{_DIGEST} AS digest", f"{source_flag} AS seen"
    )


def _changed_columns(records: DataFrame) -> DataFrame:
    names_sql = ", ".join(
        f"IF(getbit(changed, {position}) = 1, '{name}', NULL)"
        for position, name in enumerate(COLUMNS)
    )
    # Checkpoint between the two aggregations so that no task holds both hash tables.
    unmatched = checkpoint(explode_after_shuffle(records, ["dr_no"], _unmatched_values))
    return (
        unmatched.groupBy("dr_no")
        .agg(expr("bit_or(shiftleft(1, position)) AS changed"))
        .selectExpr(
            "dr_no",
            "'changed' AS change",
            f"concat_ws(',', {names_sql}) AS changed_columns",
        )
    )


def _unmatched_values(records: DataFrame) -> DataFrame:
    """Return the report number and column ``position`` of each value that appears in only one export."""
    return (
        parse_lines(records)
        .selectExpr("dr_no", "seen", "posexplode(fields) AS (position, value)")
        .groupBy("dr_no", "position", "value")
        .agg(expr("bit_or(seen) AS seen"))
        .where(f"seen <> {_BOTH}")
        .select("dr_no", "position")
    )
