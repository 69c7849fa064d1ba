"""Skew-aware joins and detection of heavy keys, which have too many rows for one task."""

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, pmod

from beatbook.settings import BROADCAST_BYTES, HEAVY_KEY_ROWS
from beatbook.sources.workspace import (
    checkpoint,
    checkpoint_and_measure,
    with_observation,
)

_log = logging.getLogger(__name__)

# Expected sample count for the smallest heavy key, which gives a sampling error of about 5%.
_SAMPLES_PER_HEAVY_KEY = 500
_BYTES_PER_FIELD = 16
_LOOKUP_BYTES_PER_TASK = 32 * 1024 * 1024
# Leaves headroom for columns added after the shuffle, and for uneven partition sizes caused by coarse keys.
_COARSE_BYTES_PER_TASK = _LOOKUP_BYTES_PER_TASK // 3
_TRIVIAL_BYTES = 1024 * 1024
# A task running both the partial and final aggregation holds its groups twice, so it gets less than half a partition.
_TASKS_PER_PARTITION = 3

Transform = Callable[[DataFrame], DataFrame]


def ensure_parallelism(df: DataFrame, per_core: int = 1) -> DataFrame:
    """Repartition stored data across all cores before an expensive step, unless it has `per_core` partitions per core."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < per_core * cores else df


@dataclass(frozen=True)
class HeavyKeys:
    """Skewed key values, which may include null. At most two per shuffle partition, so they are safe to broadcast."""

    columns: Sequence[str]
    values: DataFrame

    def only(self, df: DataFrame) -> DataFrame:
        """Return the rows that have a heavy key."""
        return self._filter(df, "left_semi")

    def without(self, df: DataFrame) -> DataFrame:
        """Return the rows that do not have a heavy key."""
        return self._filter(df, "left_anti")

    def _filter(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(
            broadcast(self.values),
            expr(f"struct({', '.join(self.columns)}) = _heavy"),
            how,
        )


def find_heavy_keys(
    df: DataFrame, keys: Sequence[str], prepare: Transform | None = None
) -> HeavyKeys | None:
    """Return the keys that would fill half a shuffle partition and have at least `HEAVY_KEY_ROWS` rows, or None.

    Counts are estimated from a sample. The estimate only determines a row's execution path, so it cannot
    affect results. If a row-wise transform `prepare` derives the keys, it is applied to the sample only.
    """
    min_rows = HEAVY_KEY_ROWS.of(df.sparkSession)
    min_samples = min(min_rows, _SAMPLES_PER_HEAVY_KEY)
    sample = df.sample(min_samples / min_rows, seed=0)
    key_counts = (
        (prepare(sample) if prepare else sample)
        .groupBy(*keys)
        .agg(expr("count(*) AS _n"))
    )
    key_counts, observation = with_observation(
        key_counts, total="coalesce(sum(_n), 0)", largest="coalesce(max(_n), 0)"
    )
    candidates = checkpoint(key_counts.where(f"_n >= {min_samples}"))

    total = observation.get["total"]
    largest = observation.get["largest"]
    threshold = max(min_samples, total / (2 * _shuffle_partitions(df)))
    if largest < threshold:
        return None
    _log.info(
        "Splitting heavy values of %s; the largest has %.0f%% of the rows",
        keys,
        100 * largest / total,
    )
    return HeavyKeys(
        keys,
        candidates.where(f"_n >= {threshold}").selectExpr(
            f"struct({', '.join(keys)}) AS _heavy"
        ),
    )


def explode_after_shuffle(
    df: DataFrame, keys: Sequence[str], transform: Transform
) -> DataFrame:
    """Apply a `transform` that explodes rows and aggregates the result within each value of `keys`.

    Rows are repartitioned first, so the exploded rows need no shuffle. Rows with heavy keys are instead
    exploded in place, which lets every task partially aggregate its share. `df` is read several times.
    """
    num_tasks = _TASKS_PER_PARTITION * _shuffle_partitions(df)
    heavy_keys = find_heavy_keys(df, keys)
    if heavy_keys is None:
        return transform(df.repartition(num_tasks, *keys))
    return transform(heavy_keys.without(df).repartition(num_tasks, *keys)).unionByName(
        transform(heavy_keys.only(df))
    )


class Lookup:
    """A lookup table with one or a few rows per key, checkpointed with a size estimate for joining to skewed data.

    Tables up to `BROADCAST_BYTES` are broadcast. For larger tables, only the entries for heavy keys are
    broadcast, so the skewed rows are not shuffled. All other rows use a shuffle hash join, with enough
    partitions that each task can hash its share of the table and avoid a sort.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        self.table, self.size = checkpoint_and_measure(
            table, estimated_bytes_sql(table)
        )

    def is_empty(self) -> bool:
        """Return whether the table has no rows."""
        return self.size == 0

    def is_small(self) -> bool:
        """Return whether the table is small enough to broadcast, avoiding a shuffle."""
        return self.size <= BROADCAST_BYTES.of(self.table.sparkSession)

    def join(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Perform a skew-aware ``df.join(table, keys, how)``. Supports inner, left, semi and anti joins."""
        if self.is_small():
            return df.join(broadcast(self.table), self.keys, how)
        num_tasks = max(
            _shuffle_partitions(df), math.ceil(self.size / _LOOKUP_BYTES_PER_TASK)
        )
        _log.info(
            "Shuffling a lookup on %s of %d bytes over %d tasks",
            self.keys,
            self.size,
            num_tasks,
        )
        shuffled = self.table.repartition(num_tasks, *self.keys).hint("shuffle_hash")
        heavy_keys = find_heavy_keys(df, self.keys)
        if heavy_keys is None:
            return df.join(shuffled, self.keys, how)
        heavy_joined = heavy_keys.only(df).join(
            broadcast(heavy_keys.only(self.table)), self.keys, how
        )
        return (
            heavy_keys.without(df)
            .join(shuffled, self.keys, how)
            .unionByName(heavy_joined)
        )

    def join_finer(
        self,
        df: DataFrame,
        keys: Sequence[str],
        refine_df: Transform,
        refine_table: Transform,
    ) -> DataFrame:
        """Compute ``refine_df(df).join(refine_table(table), keys)``, where each value of `keys` maps to one lookup key.

        Both transforms must be row-wise and pass through unknown columns. They run after the shuffle,
        so the rows and columns that they add are not shuffled. Only rows with heavy keys are refined
        first, which distributes them across tasks by the finer join keys. A table that is still small
        after refinement is broadcast.
        """
        if (
            self.is_small()
            and (refined := Lookup(refine_table(self.table), keys)).is_small()
        ):
            return refined.join(refine_df(df), "inner")
        num_tasks = max(
            _shuffle_partitions(df), math.ceil(self.size / _COARSE_BYTES_PER_TASK)
        )

        def partition_by_lookup_key(side: DataFrame) -> DataFrame:
            # Sides partitioned by ID join without another shuffle; hash partitioning on a subset of the join keys would not.
            return side.withColumn(
                "_task", pmod(F.hash(*self.keys), num_tasks)
            ).repartitionById(num_tasks, "_task")

        def join_copartitioned(df: DataFrame, table: DataFrame) -> DataFrame:
            build_side = refine_table(partition_by_lookup_key(table)).hint(
                "shuffle_hash"
            )
            return (
                refine_df(partition_by_lookup_key(df))
                .join(build_side, ["_task", *keys])
                .drop("_task")
            )

        heavy_keys = find_heavy_keys(df, self.keys)
        if heavy_keys is None:
            return join_copartitioned(df, self.table)
        heavy_joined = Lookup(refine_table(heavy_keys.only(self.table)), keys).join(
            refine_df(heavy_keys.only(df)), "inner"
        )
        return join_copartitioned(
            heavy_keys.without(df), heavy_keys.without(self.table)
        ).unionByName(heavy_joined)


class GrowingLookup(Lookup):
    """A `Lookup` whose size scales with the data it is joined to, such as a table of pairs or graph nodes.

    A broadcast would save little and send the whole table through the driver for every join. The table
    is therefore shuffled, unless it is so small that task launch overhead would dominate.
    """

    def is_small(self) -> bool:
        return self.size <= _TRIVIAL_BYTES and super().is_small()


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes_sql(table: DataFrame) -> str:
    """Return SQL estimating the hash table size: fixed bytes per field plus the string length of variable-width fields."""
    variable_cols = [
        name
        for name, dtype in table.dtypes
        if dtype.startswith(("string", "binary", "array", "map", "struct"))
    ]
    lengths = (f"coalesce(octet_length(string({name})), 0)" for name in variable_cols)
    return f"coalesce(sum({' + '.join([str(_BYTES_PER_FIELD * len(table.columns)), *lengths])}), 0)"
