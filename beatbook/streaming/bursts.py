"""Sessionize filings by address to detect bursts of activity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from beatbook.operators.once import filter_with_address
from beatbook.streaming.filings import FilingsTable

SESSION_GAP_HOURS = 48
MIN_FILINGS = 3


class AddressBursts(FilingsTable):
    """Sessions of filings per address, where consecutive filings are less than `SESSION_GAP_HOURS` apart.

    A late filing may merge two sessions of any age, which a session window's watermark would prevent.
    All sessions are therefore stored, however short, and each batch is merged into the stored sessions
    for its addresses.
    """

    layout = "address string, first_at timestamp_ntz, last_at timestamp_ntz, n bigint"
    keys = ("address",)

    def read(self) -> DataFrame:
        """Return the sessions with at least `MIN_FILINGS` filings, including those that are still open."""
        return self.table.read().where(f"n >= {MIN_FILINGS}")

    def _relevant(self, filings: DataFrame) -> DataFrame:
        return filter_with_address(filings).select("update_id", "changed_at", "address")

    def _summary(self, filings: DataFrame) -> DataFrame:
        """Pre-aggregate filings into tumbling windows of `SESSION_GAP_HOURS`, so even hot addresses have few rows.

        This is safe because an address's filings within one window always belong to the same session.
        """
        single_filing_sessions = filings.selectExpr(
            "*", "changed_at AS first_at", "changed_at AS last_at", "1 AS n"
        )
        return _merge_sessions(
            single_filing_sessions, F.window("changed_at", f"{SESSION_GAP_HOURS} hours")
        )

    def _combined(self, summaries: DataFrame) -> DataFrame:
        window = Window.partitionBy("address").orderBy("first_at", "last_at")
        previous_end = F.max("last_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        session_id = expr(
            f"count_if(first_at >= busy_until + INTERVAL {SESSION_GAP_HOURS} HOURS)"
        ).over(window)
        return _merge_sessions(
            summaries.withColumn("busy_until", previous_end).withColumn(
                "burst", session_id
            ),
            col("burst"),
        )


def _merge_sessions(sessions: DataFrame, group_key: Column) -> DataFrame:
    return (
        sessions.groupBy("address", group_key)
        .agg(
            expr("min(first_at) AS first_at"),
            expr("max(last_at) AS last_at"),
            expr("sum(n) AS n"),
        )
        .select("address", "first_at", "last_at", "n")
    )
