"""Helpers for reading corpus tables, locating tokenizer files, sampling and materializing intermediate results."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64

from beatbook.sources.tables import table_path
from beatbook.sources.workspace import intermediate_folder


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a Parquet table in `data_dir`."""
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer file's path in `tokenizer_dir` (default: ``TOKENIZER_DIR``). Only the driver reads it."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(tokenizer_dir, name)


def store(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet in shared storage and read it back.

    Unlike a checkpoint, the result is compressed and supports column pruning.
    """
    path = path or intermediate_folder(df.sparkSession, "corpus")
    df.write.option("parquet.block.size", 16 * 1024 * 1024).parquet(
        path, compression="zstd"
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hash_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic, hash-based sample of at most `max_rows` distinct rows."""
    sample_key = pmod(xxhash64(*df.columns), max(df.count(), 1))
    # Without the filter, every partition would send `max_rows` rows to the task that applies the global limit.
    return (
        df.where(sample_key < 2 * max_rows)
        .distinct()
        .orderBy(sample_key, *df.columns)
        .limit(max_rows)
    )
