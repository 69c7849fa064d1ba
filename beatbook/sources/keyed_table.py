"""A merge-on-read Parquet table that supports upserts without a full rewrite."""

import functools
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit, xxhash64
from pyspark.sql.types import StructType

from beatbook.operators.ordered import Next, OrderedWindow
from beatbook.operators.skew import Lookup, estimated_bytes_sql
from beatbook.settings import BROADCAST_BYTES, ROWS_PER_FILE
from beatbook.sources.outputs import (
    VersionedOutput,
    read_metrics,
    write_metrics,
    write_table,
)
from beatbook.sources.tables import literal_table
from beatbook.sources.workspace import checkpoint, with_observation

PARTS_PER_TIER = 4


class _DeltaPart(NamedTuple):
    version: str
    tier: int
    key_bytes: int


class _TableManifest(NamedTuple):
    """The table's base and delta metadata. Each version stores a full manifest, so only the latest is read."""

    batch_id: int = -1
    changes: Sequence[_DeltaPart] = ()
    index_version: str | None = None
    base_versions: Sequence[str] = ()
    n_base_files: int = 0

    def versions(self) -> set[str | None]:
        return {
            self.index_version,
            *self.base_versions,
            *(part.version for part in self.changes),
        }


class KeyedTable:
    """A table of base files, range-partitioned by key, plus a few delta parts that hold recent changes.

    Each upsert writes a delta part whose rows replace all older rows with the same keys. Every
    `PARTS_PER_TIER` parts in a tier are compacted into one part in the next tier. Once the changed keys
    are too large to broadcast, the deltas are merged into only the base files whose ranges contain them.
    Reads therefore never shuffle the base, and a batch lookup opens only the files that may hold its
    keys, based on each file's range of the first key column.

    A key may have multiple rows but must not contain nulls. A result of `read` stays valid through the
    next write.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        keys: Sequence[str],
    ):
        self.spark = spark
        self.output = VersionedOutput(spark, root)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.output.current() is not None

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the given micro-batch, or a later one, has been upserted."""
        return self._contents().batch_id >= batch_id

    def read(
        self, matching: DataFrame | None = None, where: Column | str = "true"
    ) -> DataFrame:
        """Return the current rows, optionally filtered by the leading key columns in `matching` and by `where`.

        Both filters are pushed down to each part before the merge, so they must not reject a row
        while accepting an older row that it replaced.
        """
        manifest = self._contents()
        if not manifest.n_base_files and not manifest.changes:
            return self._scan([])
        key_lookup = (
            None if matching is None else Lookup(matching.distinct(), matching.columns)
        )
        base = self._scan(self._base_files(manifest, key_lookup and key_lookup.table))
        parts = [
            part.where(where) for part in (base, *map(self._rows, manifest.changes))
        ]
        return self._merge(
            (
                [key_lookup.join(part, "left_semi") for part in parts]
                if key_lookup
                else parts
            ),
            small=True,
        )

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Insert or replace the rows for every key in `df`. This operation is idempotent."""
        with self.upserting(df, batch_id):
            pass

    @contextmanager
    def upserting(self, df: DataFrame, batch_id: int | None = None) -> Iterator[str]:
        """Upsert `df`, yielding the version folder so that other results can be committed atomically with it."""
        old_manifest, parts_to_compact, tier = self._contents(), [], 0
        while (
            len(
                tier_parts := [
                    part for part in old_manifest.changes if part.tier == tier
                ]
            )
            == PARTS_PER_TIER - 1
        ):
            parts_to_compact, tier = tier_parts + parts_to_compact, tier + 1
        df = df.selectExpr(*self.schema.names)
        if parts_to_compact:
            df = self._merge([*map(self._rows, parts_to_compact), checkpoint(df)])

        with self.output.publish(replacing=False) as folder:
            df, observation = with_observation(
                df, key_bytes=estimated_bytes_sql(df.select(*self.keys))
            )
            df.write.parquet(f"{folder}/changes")
            deltas = [
                part for part in old_manifest.changes if part not in parts_to_compact
            ]
            deltas.append(
                _DeltaPart(_basename(folder), tier, observation.get["key_bytes"])
            )
            new_manifest = old_manifest._replace(
                changes=deltas,
                batch_id=old_manifest.batch_id if batch_id is None else batch_id,
            )
            if sum(part.key_bytes for part in deltas) > BROADCAST_BYTES.of(self.spark):
                new_manifest = self._merge_into_base(new_manifest, folder)
            write_metrics(self.spark, f"{folder}/contents.json", new_manifest._asdict())
            yield folder
        self.output.retire(keep=old_manifest.versions() | new_manifest.versions())

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`."""
        with self.replacing(df):
            pass

    @contextmanager
    def replacing(self, df: DataFrame) -> Iterator[str]:
        """Overwrite the table with `df`, yielding the version folder as `upserting` does."""
        old_manifest = self._contents()
        with self.output.publish(replacing=False) as folder:
            new_manifest = self._write_base(
                df, folder, self._index(_TableManifest())
            )._replace(batch_id=old_manifest.batch_id)
            write_metrics(self.spark, f"{folder}/contents.json", new_manifest._asdict())
            yield folder
        self.output.retire(keep=old_manifest.versions() | new_manifest.versions())

    def compact(self) -> None:
        """Rewrite the whole table so that versions containing both obsolete and live files can be retired."""
        self.replace(self.read())

    def _contents(self) -> _TableManifest:
        if not (current := self.output.current()):
            return _TableManifest()
        manifest = _TableManifest(
            **read_metrics(self.spark, f"{current.path}/contents.json")
        )
        return manifest._replace(
            changes=[_DeltaPart(*part) for part in manifest.changes]
        )

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return literal_table(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.output.root}/{path}" for path in paths)
        )

    def _rows(self, part: _DeltaPart) -> DataFrame:
        return self._scan([f"{part.version}/changes"])

    def _index(self, manifest: _TableManifest) -> DataFrame:
        """Return each base file's ``path`` and the min and max of its first key column."""
        key_type = self.schema[self.keys[0]].dataType.simpleString()
        index_schema = f"path string, low {key_type}, high {key_type}"
        if not manifest.n_base_files:
            return literal_table(self.spark, [], index_schema)
        return self.spark.read.schema(index_schema).parquet(
            f"{self.output.root}/{manifest.index_version}/index"
        )

    def _base_files(
        self, manifest: _TableManifest, keys: DataFrame | None
    ) -> list[str]:
        """Return the base files that may contain any of the keys, or all base files if `keys` is None."""
        if not manifest.n_base_files:
            return []
        index = self._index(manifest)
        if keys is not None and manifest.n_base_files > 1:
            probe_keys = keys.selectExpr(
                f"{self.keys[0]} AS low", "true AS is_key"
            ).distinct()
            ranges_and_keys = index.withColumn("is_key", lit(False)).unionByName(
                probe_keys, allowMissingColumns=True
            )
            window = OrderedWindow.globally(
                ranges_and_keys, ["low", "is_key", "path"]
            ).add(next_key=Next("IF(is_key, low, NULL)"))
            index = window.rows().where("next_key <= high")
        return [row.path for row in index.select("path").collect()]

    def _merge_into_base(self, manifest: _TableManifest, folder: str) -> _TableManifest:
        deltas = list(map(self._rows, manifest.changes))
        affected_paths = self._base_files(
            manifest, functools.reduce(DataFrame.union, deltas)
        )
        rewritten_files = literal_table(
            self.spark, [{"path": path} for path in affected_paths], "path string"
        )
        retained_index = self._index(manifest).join(
            rewritten_files, "path", "left_anti"
        )
        merged = self._merge(
            [self._scan(affected_paths), *deltas] if affected_paths else deltas
        )
        return self._write_base(merged, folder, retained_index)._replace(
            batch_id=manifest.batch_id
        )

    def _write_base(
        self, df: DataFrame, folder: str, retained_index: DataFrame
    ) -> _TableManifest:
        # Including the row hash lets a skewed key be split across range partitions.
        clustered = df.selectExpr(*self.schema.names).repartitionByRange(
            *self.keys, xxhash64(*self.schema.names)
        )
        clustered = clustered.sortWithinPartitions(*self.keys)
        stored = write_table(
            clustered, f"{folder}/base", maxRecordsPerFile=ROWS_PER_FILE.of(self.spark)
        )
        index, observation = with_observation(
            stored.groupBy(
                expr(f"'{_basename(folder)}/base/' || _metadata.file_name AS path")
            )
            .agg(F.min(self.keys[0]).alias("low"), F.max(self.keys[0]).alias("high"))
            .union(retained_index),
            n_files="count(*)",
            versions="concat_ws(' ', collect_set(substring_index(path, '/', 1)))",
        )
        index.write.parquet(f"{folder}/index")
        return _TableManifest(
            -1,
            (),
            _basename(folder),
            observation.get["versions"].split(),
            observation.get["n_files"],
        )

    def _merge(self, parts: list[DataFrame], small: bool = False) -> DataFrame:
        """Return each key's rows from the latest part that contains the key.

        Set `small` only if the keys of all parts after the first are known to fit in a broadcast.
        """
        if len(parts) == 1:
            return parts[0]
        numbered = functools.reduce(
            DataFrame.unionByName,
            (
                part.withColumn("_part", lit(number))
                for number, part in enumerate(parts)
            ),
        )
        latest_part_by_key = (
            numbered.where("_part > 0")
            .groupBy(*self.keys)
            .agg(expr("max(_part) AS _last"))
        )
        if small:
            joined = numbered.join(broadcast(latest_part_by_key), self.keys, "left")
        else:
            joined = Lookup(latest_part_by_key, self.keys).join(numbered)
        return joined.where("_part = coalesce(_last, 0)").selectExpr(*self.schema.names)


def _basename(folder: str) -> str:
    return folder.rpartition("/")[2]
