"""Streaming aggregates of filings (updates of type ``NEW``), each counted exactly once even if redelivered."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from beatbook.sources.keyed_table import KeyedTable
from beatbook.sources.workspace import checkpoint
from beatbook.streaming.live import LiveTable


class FilingsTable(LiveTable, ABC):
    """Base class that deduplicates filings, aggregates each batch and merges the result into the stored rows.

    The streaming state holds only the ``update_id`` of every filing and never expires, so deduplication
    is exact however late a duplicate arrives.
    """

    layout: ClassVar[str]
    keys: ClassVar[Sequence[str]]

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.table = KeyedTable(spark, f"{root}/table", self.layout, self.keys)

    def read(self) -> DataFrame:
        """Return the stored aggregates, including those for windows that are still open."""
        return self.table.read()

    @abstractmethod
    def _relevant(self, filings: DataFrame) -> DataFrame:
        """Select the filings and columns that this table needs, including ``update_id``."""

    @abstractmethod
    def _summary(self, filings: DataFrame) -> DataFrame:
        """Aggregate one batch of filings into rows with the table's schema."""

    def _combined(self, summaries: DataFrame) -> DataFrame:
        """Merge partial aggregates from multiple batches. By default, sum the counts for each key."""
        totals = (
            expr(f"sum({name}) AS {name}")
            for name in summaries.columns
            if name not in self.keys
        )
        return summaries.groupBy(*self.keys).agg(*totals)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        filings = _deduplicate_before_shuffle(
            self._relevant(stream.where("change_type = 'NEW'"))
        )
        return self._each_batch(filings.dropDuplicates(["update_id"]), self._apply)

    def _apply(self, filings: DataFrame, batch_id: int) -> None:
        # A replayed batch must not be double-counted, but must still be consumed for the stream to commit its state.
        summary = checkpoint(self._summary(filings))
        if not self.table.has_batch(batch_id):
            stored = self.table.read(matching=summary.select(*self.keys))
            self.table.upsert(self._combined(summary.unionByName(stored)), batch_id)


def _deduplicate_before_shuffle(filings: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch to reduce the shuffle, since streaming ``dropDuplicates`` has no map-side step."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch["update_id"].to_numpy(), return_index=True)[1]
            )

    return filings.mapInArrow(deduplicate_batches, filings.schema)
