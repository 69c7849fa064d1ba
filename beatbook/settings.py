"""Size thresholds that select a job's execution strategy. They are read from the Spark session and never affect results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer setting in the Spark configuration."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Skew threshold: a key with fewer rows than this is always processed by a single task.
HEAVY_KEY_ROWS = Setting("spark.beatbook.heavyKeyRows", 50_000)

# Maximum measured size at which a computed table is broadcast.
BROADCAST_BYTES = Setting("spark.beatbook.broadcastBytes", 64 * 1024 * 1024)

# Number of graph edges that one task holds in memory.
EDGES_PER_TASK = Setting("spark.beatbook.edgesPerTask", 500_000)

# Neighbour search cells with more entries than this are subdivided instead of searched directly.
DENSE_CELL_ROWS = Setting("spark.beatbook.crowdedCellRows", 1024)

# Maximum rows per file in a keyed table. A file is the smallest unit that a lookup reads or a merge rewrites.
ROWS_PER_FILE = Setting("spark.beatbook.rowsPerFile", 1_000_000)


@contextmanager
def temporary_settings(
    spark: SparkSession, defaults: Mapping, required: Mapping | None = None
) -> Iterator[None]:
    """Apply the `required` settings and any `defaults` not set in the session, restoring the previous values on exit."""
    overrides = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    } | (required or {})
    previous_values = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
