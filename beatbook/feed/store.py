"""The target incident table that the change feed is merged into."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.feed.versions import IS_WITHDRAWAL, filter_newer_updates
from beatbook.schema import COLUMNS, UPDATES
from beatbook.sources.keyed_table import KeyedTable


class IncidentStore:
    """Incident table that supports upserts and deletes without rewriting unaffected reports.

    Each row records the update that wrote it, and withdrawals are kept as tombstones. Stale updates
    are therefore ignored, so batches are idempotent and can be applied in any order.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.table = KeyedTable(spark, root, UPDATES, ["dr_no"])

    def start_from(self, incidents: DataFrame) -> None:
        """Initialise the store with a snapshot that any update overrides. No-op if the store already exists."""
        if not self.table.exists():
            null_metadata = (
                f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
                for field in UPDATES[:3]
            )
            self.table.replace(incidents.selectExpr(*null_metadata, "*"))

    def apply(self, updates: DataFrame) -> None:
        """Atomically upsert a batch, replacing all rows of each report with its latest update if that is newer."""
        stored = self.table.read(
            matching=updates.select("dr_no"), where="update_id IS NOT NULL"
        )
        self.table.upsert(filter_newer_updates(updates, stored))

    def reports(self, *extra_columns: str) -> DataFrame:
        """Return the current reports, plus any `extra_columns` such as ``update_id`` and ``changed_at``."""
        return (
            self.table.read()
            .where(f"NOT {IS_WITHDRAWAL}")
            .selectExpr(*extra_columns, *COLUMNS)
        )
