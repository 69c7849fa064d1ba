"""Last-write-wins resolution of report updates, ordered by ``changed_at`` with ``update_id`` as the tiebreaker."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

IS_WITHDRAWAL = "change_type <=> 'WITHDRAWN'"


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each report number from a batch or streaming DataFrame.

    Partial aggregation runs before the shuffle, so frequently updated reports do not cause skew.
    """
    payload_sql = ", ".join(name for name in updates.columns if name != "dr_no")
    latest = updates.groupBy("dr_no").agg(
        expr(f"max_by(struct({payload_sql}), (changed_at, update_id)) AS winner")
    )
    return latest.select("dr_no", "winner.*")


def filter_newer_updates(updates: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each report's latest update if newer than its stored rows. Rows with no ``update_id`` count as older.

    An update appears once per row it supersedes, with that row in ``replaced`` (null if none is stored).
    """
    stored = stored.selectExpr("dr_no", "struct(*) AS replaced").hint("merge")
    is_newer = """replaced.update_id IS NULL OR changed_at > replaced.changed_at
                  OR (changed_at = replaced.changed_at AND update_id > replaced.update_id)"""
    return latest_updates(updates).join(stored, "dr_no", "left").where(is_newer)
