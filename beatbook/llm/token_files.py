"""Read and write a corpus as a compressed stream of token ids, sorted by ascending ``doc_id``.

A token folder contains three Parquet tables, so it works on any storage Spark can write to::

    frequencies/   token, frequency: the frequency table shared by all blocks
    blocks/        whole documents in rANS blocks of about a million tokens, with their ids and lengths
    shards/        the stream offset of each block file; written last to mark the folder as complete

Blocks are independent, so any task can decode any of them.
"""

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id, spark_partition_id

from beatbook.llm import ragged, rans
from beatbook.llm.columns import text_of
from beatbook.llm.subwords import TextEncoder, count_ids
from beatbook.llm.tables import store
from beatbook.llm.tasks import SMALL_BATCHES, map_partitions, map_slices
from beatbook.operators.ordered import OrderedWindow, SumBefore
from beatbook.operators.skew import Lookup
from beatbook.settings import temporary_settings
from beatbook.sources.workspace import scratch_folder

BLOCK_TOKENS = 1 << 20
SHARD_TOKENS = 1 << 24

_BLOCK_SCHEMA = (
    "offset long, n_tokens long, doc_ids array<long>, lengths array<long>,"
    " checkpoints array<struct<position: long, states: binary, crc32: long>>, payload binary"
)
# By default Parquet only checks buffer sizes every 100 rows, which is too infrequent for rows this large.
_BLOCK_WRITE_OPTIONS = {
    "parquet.block.size": 8 * 1024 * 1024,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
    "compression": "none",
}


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    block_tokens: int = BLOCK_TOKENS,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize each ``text``, append `end_id`, and write the token stream to a new folder.

    Null or empty text encodes to just `end_id`. A document that exceeds the block size gets an oversized
    block. Null ids sort first; rows with duplicate ids are all written, ordered by token checksum. Other
    columns are ignored, and empty input produces a valid folder with no blocks.
    """
    spark = docs.sparkSession
    encoder = spark.sparkContext.broadcast(TextEncoder(tokenizer_file, end_id))
    dtype = encoder.value.dtype

    def tokenize(batch: pa.RecordBatch) -> list:
        ids, offsets = encoder.value.encode(batch["text"])
        return [
            batch["doc_id"],
            list(map(zlib.crc32, np.split(ids, offsets[1:-1]))),
            ragged.to_binary(ids, offsets),
        ]

    with scratch_folder(spark, "tokens") as scratch, temporary_settings(
        spark, SMALL_BATCHES
    ):
        tokenized = map_slices(
            docs.select("doc_id", text_of().alias("text")),
            tokenize,
            "doc_id long, tie long, ids binary",
        )
        # A unique id lets range partitioning split duplicate rows across shards.
        tokenized = store(
            tokenized.withColumn("copy", monotonically_increasing_id()),
            f"{scratch}/ids",
        )
        counts = count_ids(tokenized, encoder.value.vocabulary_size)
        frequencies = rans.scale_counts(counts)
        frequency_table = pa.table(
            {"token": np.arange(len(frequencies)), "frequency": frequencies}
        )
        spark.createDataFrame(frequency_table).coalesce(1).write.parquet(
            f"{folder}/frequencies"
        )

        coder = spark.sparkContext.broadcast(rans.Coder(frequencies))
        min_shards = min(
            spark.sparkContext.defaultParallelism,
            math.ceil(counts.sum() / block_tokens),
        )
        n_shards = max(1, min_shards, math.ceil(counts.sum() / shard_tokens))
        sorted_docs = tokenized.repartitionByRange(
            n_shards, "doc_id", "tie", "copy"
        ).sortWithinPartitions("doc_id", "tie")
        blocks = map_partitions(
            sorted_docs,
            lambda batches: _encode(batches, coder.value, dtype, block_tokens),
            _BLOCK_SCHEMA,
        )
        blocks.withColumn("shard", spark_partition_id()).write.options(
            **_BLOCK_WRITE_OPTIONS
        ).parquet(f"{folder}/blocks")

    shard_sizes = (
        _read_blocks(spark, folder)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    OrderedWindow.globally(shard_sizes, ["shard"]).add(
        start=SumBefore("n_tokens")
    ).rows().write.parquet(f"{folder}/shards")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Decode each document into ``doc_id``, stream offset ``start`` and token ``ids``. Raises on corrupt data."""
    return _decode_documents(
        spark,
        folder,
        "ids array<int>",
        lambda ids, offsets: [ragged.to_lists(ids, offsets)],
    )


def verify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Like `read_documents`, but return the count (``n_tokens``) and checksum (``ids_crc32``) instead of the ids."""

    def summarise(ids: np.ndarray, offsets: np.ndarray) -> list:
        return [
            np.diff(offsets),
            list(map(rans.checksum, np.split(ids, offsets[1:-1]))),
        ]

    return _decode_documents(spark, folder, "n_tokens long, ids_crc32 long", summarise)


def read_range(spark: SparkSession, folder: str, start: int, end: int) -> DataFrame:
    """Decode tokens in [`start`, `end`) from the nearest checkpoint, returning ``start`` and ``ids`` per block."""
    coder = _load_coder(spark, folder)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for row, block in _unpack_blocks(batches):
            n_skipped = max(start - row["start"], 0)
            ids = coder.value.decode(block, n_skipped, end - row["start"])
            yield [[row["start"] + n_skipped], ragged.to_lists(ids, [0, len(ids)])]

    overlapping_blocks = _read_blocks_with_offsets(spark, folder).where(
        f"greatest(start, {start}) < least(start + n_tokens, {end})"
    )
    return map_partitions(overlapping_blocks, decode, "start long, ids array<int>")


def _encode(
    batches: Iterator[pa.RecordBatch],
    coder: rans.Coder,
    dtype: np.dtype,
    block_tokens: int,
) -> Iterator[list]:
    offset = 0
    for documents in _pack_blocks(batches, block_tokens * dtype.itemsize):
        doc_ids, encoded = zip(*documents)
        block = coder.encode(np.frombuffer(b"".join(encoded), dtype))
        lengths = [len(ids) // dtype.itemsize for ids in encoded]
        yield [
            [value]
            for value in (
                offset,
                block.n_symbols,
                doc_ids,
                lengths,
                block.checkpoints,
                block.payload,
            )
        ]
        offset += block.n_symbols


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[list[tuple[int | None, bytes]]]:
    documents, n_bytes = [], 0
    for batch in batches:
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), batch["ids"].to_pylist()):
            if documents and n_bytes + len(ids) > max_bytes:
                yield documents
                documents, n_bytes = [], 0
            documents.append((doc_id, ids))
            n_bytes += len(ids)
    if documents:
        yield documents


def _load_coder(spark: SparkSession, folder: str) -> Broadcast:
    frequency_table = (
        spark.read.schema("token long, frequency long")
        .parquet(f"{folder}/frequencies")
        .toArrow()
    )
    return spark.sparkContext.broadcast(
        rans.Coder(frequency_table.sort_by("token")["frequency"].to_numpy())
    )


def _read_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{_BLOCK_SCHEMA}, shard int").parquet(f"{folder}/blocks")


def _read_blocks_with_offsets(spark: SparkSession, folder: str) -> DataFrame:
    shards = Lookup(
        spark.read.schema("shard int, start long").parquet(f"{folder}/shards"),
        ["shard"],
    )
    return shards.join(_read_blocks(spark, folder), "inner").withColumn(
        "start", expr("start + offset")
    )


def _unpack_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, rans.Block]]:
    for batch in batches:
        for row in batch.to_pylist():
            checkpoints = [
                rans.Checkpoint(**checkpoint) for checkpoint in row["checkpoints"]
            ]
            yield row, rans.Block(row["n_tokens"], checkpoints, row["payload"])


def _decode_documents(
    spark: SparkSession, folder: str, schema: str, build_columns
) -> DataFrame:
    coder = _load_coder(spark, folder)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for row, block in _unpack_blocks(batches):
            offsets = ragged.offsets_of(row["lengths"])
            yield [
                row["doc_ids"],
                row["start"] + offsets[:-1],
                *build_columns(coder.value.decode(block), offsets),
            ]

    return map_partitions(
        _read_blocks_with_offsets(spark, folder),
        decode,
        f"doc_id long, start long, {schema}",
    )
