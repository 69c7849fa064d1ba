"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Whatever is kept there outlives the executor that computed it.
"""

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from beatbook.sources import files

# Intermediate folders created by this thread inside its innermost `cleaning_up` block.
_intermediate_folders: ContextVar[list[str] | None] = ContextVar("made", default=None)


@functools.cache
def _local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return a temporary folder that lasts for the lifetime of the process."""
    return tempfile.TemporaryDirectory(prefix="beatbook-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return _local_temp_folder().name


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/beatbook/{purpose}-{uuid.uuid4().hex}"


def intermediate_folder(spark: SparkSession, purpose: str) -> str:
    """Return a `new_folder` path for intermediate data, registered with the enclosing `cleaning_up` block, if any."""
    folder = new_folder(spark, purpose)
    if (tracked_folders := _intermediate_folders.get()) is not None:
        tracked_folders.append(folder)
    return folder


@contextmanager
def cleaning_up(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the checkpoints and intermediate tables that the library created inside the block.

    A job's DataFrame may still depend on them, so write or collect it inside the block. Outputs are
    preserved, as is anything created before the block or by another thread.
    """
    tracked_folders: list[str] = []
    token = _intermediate_folders.set(tracked_folders)
    try:
        yield
    finally:
        _intermediate_folders.reset(token)
        for folder in tracked_folders:
            file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
            file_system.delete(hadoop_path, True)


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a unique temporary folder in the shared folder and delete it on exit."""
    folder = new_folder(spark, purpose)
    file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        file_system.delete(hadoop_path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame and truncate its lineage."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    checkpointed = rows.checkpoint()
    if (tracked_folders := _intermediate_folders.get()) is not None:
        tracked_folders.append(
            checkpointed._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
        )
    return checkpointed


def with_observation(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, Observation]:
    """Return the DataFrame and an `Observation` that collects the aggregates during its first action."""
    observation = Observation()
    return (
        rows.observe(
            observation, *(expr(f"{sql} AS {name}") for name, sql in aggregates.items())
        ),
        observation,
    )


def checkpoint_and_measure(rows: DataFrame, aggregate: str) -> tuple[DataFrame, Any]:
    """Checkpoint the rows and evaluate one aggregate over them in the same pass."""
    rows, observation = with_observation(rows, value=aggregate)
    return checkpoint(rows), observation.get["value"]
