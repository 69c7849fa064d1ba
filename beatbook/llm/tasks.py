"""Helpers for running NumPy and Arrow code in Spark tasks on size-limited batch slices."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from beatbook.sources import files
from beatbook.sources.workspace import new_folder

# A task's working memory is a small multiple of this size or of its largest row, whichever is greater.
SLICE_BYTES = 4 * 1024 * 1024

# Spark's default batches are ten times larger, and both the JVM and the Python worker hold them off-heap.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": SLICE_BYTES * 15 // 8}

_shipped_contexts = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute the library to the executors so that it only needs to be installed on the driver."""
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    path = f"{new_folder(spark, 'library')}.zip"
    files.write_file(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _shipped_contexts.add(spark.sparkContext)


def iter_slices[Rows: (pa.RecordBatch, pa.Array)](
    batch: Rows, max_bytes: int = SLICE_BYTES
) -> Iterator[Rows]:
    """Yield consecutive non-empty slices of at most `max_bytes`. A single-row slice may exceed the limit."""
    if len(batch) > 1 and batch.nbytes > max_bytes:
        yield from iter_slices(batch[: len(batch) // 2], max_bytes)
        yield from iter_slices(batch[len(batch) // 2 :], max_bytes)
    elif len(batch):
        yield batch


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's iterator of slices. It must yield lists of columns in `schema` order."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(
            chunk
            for batch in batches
            for chunk in _iter_slices_and_release_memory(batch)
        ):
            yield pa.record_batch(
                list(map(_as_array, columns, arrow_schema.types)), schema=arrow_schema
            )

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Apply `func` to each slice via `map_partitions`. It must return one list of columns per slice."""
    return map_partitions(df, lambda slices: map(func, slices), schema)


def map_column(
    spark: SparkSession, column: Column, func: Callable[[pa.Array], Sequence], kind: str
) -> Column:
    """Apply `func` to slices of `column`, returning a column of type `kind`. Other columns stay in the JVM."""
    ship_library(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(kind))

    def run(values: pa.Array) -> pa.Array:
        results = [
            _as_array(func(chunk), arrow_type)
            for chunk in _iter_slices_and_release_memory(values)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    # Catalyst would inline a deterministic UDF into filters on its result and evaluate it twice.
    return arrow_udf(run, kind).asNondeterministic()(column)


def _iter_slices_and_release_memory[Rows: (pa.RecordBatch, pa.Array)](
    batch: Rows,
) -> Iterator[Rows]:
    """Yield from `iter_slices`, then release unused memory to the OS so that idle workers do not retain it."""
    yield from iter_slices(batch)
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _as_array(values: Sequence, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)
