"""Shared streaming sources, configuration and query startup for the live tables."""

import re
import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from beatbook.schema import LINES, TABLES
from beatbook.settings import temporary_settings
from beatbook.sources import files
from beatbook.sources.tables import table_or_csv_path
from beatbook.sources.workspace import cleaning_up

_BATCH_BYTES_PER_CORE = 256 * 1024 * 1024
# By default, Spark skips new files whose modification time is more than a week older than the latest file's.
_MAX_FILE_AGE = "36500d"

# Use the RocksDB state store so that state size is limited by disk rather than by the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
}
_STATE_PARTITIONS = "spark.sql.shuffle.partitions"

_WHOLE_FILE_CONF = dict.fromkeys(
    ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"], 1 << 40
)

# A query copies the session config at startup. We override it temporarily, so queries must start one at a time.
_QUERY_START_LOCK = threading.Lock()


def read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a file stream. An export may also be a directory of CSV files, ``<name>.csv``."""
    path = table_or_csv_path(spark, data_dir, name)
    if path.endswith(".csv") and TABLES[name] == LINES:
        return read_csv_stream(spark, path)
    return (
        _file_stream_reader(spark, path).schema(TABLES[name]).format("parquet").load()
    )


def read_csv_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream a directory of CSV files as numbered lines. Each file must appear atomically and is read by one task."""

    # Nested so that it is pickled by value and executors need not have this package installed.
    def add_line_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        line_counts: dict[str, int] = {}
        for batch in batches:
            if pc.max(batch["split"]).as_py():
                raise ValueError(
                    "Lines can be numbered only if each file is read by one task."
                )
            for file_name in pc.unique(batch["file_name"]).to_pylist():
                lines = batch.filter(pc.equal(batch["file_name"], file_name))
                line_numbers = line_counts.get(file_name, 0) + 1 + np.arange(len(lines))
                line_counts[file_name] = line_numbers[-1]
                yield pa.record_batch(
                    {
                        "file_name": lines["file_name"],
                        "line_no": line_numbers,
                        "raw_line": lines["value"],
                    }
                )

    # A source splits files using the config of the session that created it, so use a dedicated session.
    session = spark.newSession()
    for key, value in (spark.conf.getAll | _WHOLE_FILE_CONF).items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    text_df = _file_stream_reader(session, path).format("text").load()
    lines_df = text_df.selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split",
        "value",
    )
    return lines_df.mapInArrow(add_line_numbers, LINES)


def _file_stream_reader(spark: SparkSession, path: str) -> DataStreamReader:
    """Return a file stream reader whose micro-batch size limit scales with the cluster's parallelism."""
    if not files.exists(spark, path):
        raise FileNotFoundError(path)
    # The file source accepts a directory or a glob, but not a single file. An exact-match glob handles either path.
    glob_pattern = re.sub(r"(.)$", r"[\1]", path.rstrip("/"))
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return spark.readStream.options(
        path=glob_pattern, maxBytesPerTrigger=batch_bytes, maxFileAge=_MAX_FILE_AGE
    )


class LiveTable(ABC):
    """A materialised result that a streaming query keeps up to date."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the streaming query and configure its sink."""

    def _each_batch(
        self, stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> DataStreamWriter:
        """Return a foreachBatch writer that calls `process_batch` and cleans up its intermediate results."""
        return stream.writeStream.foreachBatch(cleaning_up(self.spark)(process_batch))

    def start(
        self, stream: DataFrame, state_partitions: int | None = None, **trigger
    ) -> StreamingQuery:
        """Start the query, resuming from any existing checkpoint. `trigger` is passed to `DataStreamWriter.trigger`.

        `state_partitions` cannot be changed after the first start, so choose it for the eventual state
        size. It defaults to the session's shuffle partitions or, if those are unset in local mode, to the
        number of cores.
        """
        writer = self._writer(stream).option(
            "checkpointLocation", f"{self.root}/checkpoint"
        )
        sc = self.spark.sparkContext
        local_defaults = (
            {_STATE_PARTITIONS: sc.defaultParallelism}
            if sc.master.startswith("local[")
            else {}
        )
        overrides = {_STATE_PARTITIONS: state_partitions} if state_partitions else {}
        with _QUERY_START_LOCK, temporary_settings(
            stream.sparkSession, _STATE_DEFAULTS | local_defaults, overrides
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(
        self, stream: DataFrame, state_partitions: int | None = None
    ) -> DataFrame:
        """Process all available input, stop the query and return the result."""
        query = self.start(stream, state_partitions, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()
