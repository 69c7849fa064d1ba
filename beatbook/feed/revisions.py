"""Field-level audit trail of updates, for tracing reclassified offences and corrections."""

from pyspark.sql import DataFrame

from beatbook.feed.versions import IS_WITHDRAWAL
from beatbook.operators.ordered import OrderedWindow, Previous
from beatbook.operators.skew import Lookup
from beatbook.quality.duplicates import latest_versions
from beatbook.schema import COLUMNS, TEXT_COLUMNS
from beatbook.sources.workspace import checkpoint

_FIELDS = COLUMNS[1:]


def audit_trail(incidents: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per update and column changed since the report's previous version, with old and new values.

    A report's first update is compared with its most recently reported row in `incidents`, and produces
    no rows if there is none. Withdrawals are skipped and redeliveries count once.
    """
    payload_sql = f"struct({', '.join(_FIELDS)}) AS new"
    revisions = updates.where(f"NOT {IS_WITHDRAWAL}").selectExpr(
        "update_id", "dr_no", "changed_at", payload_sql
    )
    matched_incidents = Lookup(revisions.select("dr_no").distinct(), ["dr_no"]).join(
        incidents, "left_semi"
    )
    # Baseline rows get a null changed_at in the union, so they sort first.
    baseline = checkpoint(
        latest_versions(matched_incidents).selectExpr("dr_no", payload_sql)
    )
    versions = revisions.unionByName(baseline, allowMissingColumns=True)
    versions = OrderedWindow.per_key(versions, ["dr_no"], ["changed_at", "update_id"])
    stack_aliases = "column_name, differs, old_text, new_text, old_number, new_number"
    return (
        versions.add(old=Previous("new"))
        .rows()
        .where("old IS NOT NULL")
        .selectExpr(
            "*",
            f"stack({len(_FIELDS)}, {', '.join(map(_comparison_expr, _FIELDS))}) AS ({stack_aliases})",
        )
        .where("differs")
        .drop("old", "new", "differs")
    )


def _comparison_expr(column: str) -> str:
    old, new = f"old.{column}", f"new.{column}"
    values_sql = (
        f"{old}, {new}, NULL, NULL"
        if column in TEXT_COLUMNS
        else f"NULL, NULL, double({old}), double({new})"
    )
    return f"'{column}', {old} IS DISTINCT FROM {new}, {values_sql}"
