"""Track whether newly filed cases are cleared within a week."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import DataStreamWriter

from beatbook.functions.cases import is_cleared
from beatbook.operators.ordered import Next, OrderedWindow
from beatbook.sources.keyed_table import KeyedTable
from beatbook.sources.workspace import checkpoint_and_measure
from beatbook.streaming.live import LiveTable

DEADLINE = "INTERVAL 168 HOURS"

_EVENT_COLUMNS = ("update_id", "dr_no", "area", "changed_at", "is_clearance")
_TABLE_SCHEMA = """update_id bigint, dr_no string, area string, changed_at timestamp_ntz, is_clearance boolean,
    cleared_at timestamp_ntz"""


class QuickClearances(LiveTable):
    """Match each filing of an open case to its report's first clearance between the filing time and the deadline.

    Events can arrive out of order and arbitrarily late, so both filings and clearances are stored. Each
    batch is unioned and sorted with the stored events for its reports, looking back `DEADLINE` from its
    earliest event. This avoids a join, which would pair every filing of a report with every clearance.
    Redelivered and replayed events are deduplicated against their stored copies.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.table = KeyedTable(
            spark, f"{root}/table", _TABLE_SCHEMA, ["dr_no", "update_id"]
        )

    def read(self) -> DataFrame:
        """Return the filings; ``cleared_at`` is null if no clearance within the deadline has been received yet."""
        filings = self.table.read().where("NOT is_clearance")
        return filings.selectExpr(
            "update_id", "dr_no", "area", "changed_at AS filed_at", "cleared_at"
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        event_filter = "is_clearance OR (change_type = 'NEW' AND status = 'OP')"
        events = (
            stream.withColumn("is_clearance", is_cleared())
            .where(event_filter)
            .select(*_EVENT_COLUMNS)
        )
        return self._each_batch(events, self._apply)

    def _apply(self, events: DataFrame, batch_id: int) -> None:
        events, min_changed_at = checkpoint_and_measure(
            events, "string(min(changed_at))"
        )
        within_lookback = col("changed_at") >= lit(min_changed_at).cast(
            "timestamp_ntz"
        ) - expr(DEADLINE)
        events = events.union(
            self.table.read(
                matching=events.select("dr_no"), where=within_lookback
            ).select(*_EVENT_COLUMNS)
        )
        # Clearances sort after filings, so a filing can match a clearance with the same timestamp.
        window = OrderedWindow.per_key(
            events, ["dr_no"], ["changed_at", "is_clearance", "update_id"]
        )
        with_next_clearance = window.add(
            next_at=Next("IF(is_clearance, changed_at, NULL)")
        ).rows()
        cleared_at = expr(f"IF(next_at <= changed_at + {DEADLINE}, next_at, NULL)")
        self.table.upsert(
            with_next_clearance.withColumn("cleared_at", cleared_at), batch_id
        )
