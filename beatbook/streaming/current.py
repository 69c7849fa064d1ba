"""Streaming tables for the latest version of each report and the resulting crime type ranking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from beatbook.feed.counts import RestatedCounts
from beatbook.feed.store import IncidentStore
from beatbook.feed.versions import latest_updates
from beatbook.operators.counting import top_k
from beatbook.sources.outputs import VersionedOutput
from beatbook.streaming.live import LiveTable


class CurrentReports(LiveTable):
    """The latest update for each report, excluding reports whose latest update is a withdrawal.

    The latest updates are held in streaming state, so a batch upserts the affected reports without
    looking them up in the table.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.store = IncidentStore(spark, f"{root}/table")

    def read(self) -> DataFrame:
        """Return the current reports, each with the ID and timestamp of its latest update."""
        return self.store.reports("update_id", "changed_at")

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return self._each_batch(
            latest_updates(stream), self.store.table.upsert
        ).outputMode("update")


class TopCrimeTypes(LiveTable):
    """The top k crime types in the stored incidents, updated as the feed adds, reclassifies and withdraws reports."""

    def __init__(self, incidents: DataFrame, root: str, k: int = 10):
        super().__init__(incidents.sparkSession, root)
        self.k = k
        self.counts = RestatedCounts(
            incidents, f"{root}/counts", crime_type=col("crm_cd_desc")
        )
        self.rankings = VersionedOutput(self.spark, f"{root}/ranking")

    def read(self) -> DataFrame:
        """Return the latest published ranking, or rank the stored incidents if none has been published yet."""
        if published := self.rankings.current():
            # Collect the k rows eagerly, because the next batch removes the underlying files.
            ranking = self.spark.read.schema(
                "rank int, crime_type string, n bigint"
            ).parquet(published.path)
            return self.spark.createDataFrame(ranking.toArrow())
        return self._ranking()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        changes = stream.select(
            "dr_no", "update_id", "changed_at", "change_type", "crm_cd_desc"
        )
        return self._each_batch(changes, self._apply)

    def _apply(self, updates: DataFrame, batch_id: int) -> None:
        self.counts.apply(updates)
        with self.rankings.publish() as folder:
            self._ranking().write.parquet(folder)

    def _ranking(self) -> DataFrame:
        return top_k(
            self.counts.counts()
            .selectExpr("crime_type", "n_after AS n")
            .where("n > 0"),
            "crime_type",
            self.k,
        )
