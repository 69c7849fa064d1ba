"""Exact set membership over a known universe of keys, using a Bloom filter cascade (Larisch et al., 2017).

The first filter contains the member keys. The second contains the first filter's false positives from the
universe, the third contains the members that pass the second, and so on until no false positives remain.
A key is a member if it passes an odd number of consecutive filters, starting with the first. The cascade's
size is linear in the number of members and only logarithmic in the size of the universe.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct, transform, xxhash64

from beatbook.llm import ragged
from beatbook.llm.tasks import map_column, map_slices
from beatbook.operators.skew import Lookup
from beatbook.sources.workspace import checkpoint_and_measure

_LATER_LEVEL_HASHES = 3
_MAX_LEVELS = 64


def digest(key: Column) -> Column:
    """Hash a key to the 128-bit digest used by the filters, so that no text has to leave the JVM."""
    return struct(
        xxhash64(lit(1), key).alias("high"), xxhash64(lit(2), key).alias("low")
    )


def expected_bytes(n_members: int, n_universe: int) -> float:
    """Estimate the size of a cascade in bytes, with headroom for its later levels."""
    return (
        n_members
        * (_first_level_hash_count(n_members, n_universe) + 2 * _LATER_LEVEL_HASHES)
        / math.log(2)
        / 8
    )


@dataclass(frozen=True)
class _BloomFilter:
    level: int
    n_hashes: int
    n_bits: int
    bits: np.ndarray | None = None

    def positions(self, digests: pa.StructArray, hash_idx: int) -> np.ndarray:
        """Return each key's bit position for hash function `hash_idx`, using the SplitMix64 finalizer."""
        high, low = (half.to_numpy().view(np.uint64) for half in digests.flatten())
        hashes = high + np.uint64(self.level * 64 + hash_idx + 1) * (low | np.uint64(1))
        hashes = (hashes ^ hashes >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
        hashes = (hashes ^ hashes >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
        return ((hashes ^ hashes >> np.uint64(31)) % np.uint64(self.n_bits)).view(
            np.int64
        )

    def passing(self, digests: pa.StructArray) -> np.ndarray:
        """Return the indices of the keys whose bits are all set."""
        indices = np.arange(len(digests))
        for hash_idx in range(self.n_hashes):
            positions = self.positions(digests.take(indices), hash_idx)
            indices = indices[self.bits[positions >> 6] >> (positions & 63) & 1 == 1]
        return indices


@dataclass(frozen=True)
class Cascade:
    """A Bloom filter cascade. Lookups are exact for members and for keys in the universe it was built over."""

    filters: tuple[_BloomFilter, ...]

    @classmethod
    def build(
        cls, members_df: DataFrame, universe_df: DataFrame, n_universe: int
    ) -> "Cascade":
        """Build from two ``key`` DataFrames, scanning the universe once. `n_universe` roughly bounds its row count."""
        keys_df, n_keys = checkpoint_and_measure(
            members_df.select("key").distinct(), "count(*)"
        )
        if not n_keys:
            return cls(())
        filters = [
            _build_filter(
                keys_df, n_keys, 0, _first_level_hash_count(n_keys, n_universe)
            )
        ]
        false_positives_df = Lookup(keys_df, ["key"]).join(
            _apply_filter(universe_df.select("key"), filters[0]).distinct(), "left_anti"
        )
        while len(filters) < _MAX_LEVELS:
            false_positives_df, n_false_positives = checkpoint_and_measure(
                false_positives_df, "count(*)"
            )
            if not n_false_positives:
                return cls(tuple(filters))
            filters.append(
                _build_filter(
                    false_positives_df,
                    n_false_positives,
                    len(filters),
                    _LATER_LEVEL_HASHES,
                )
            )
            keys_df, false_positives_df = false_positives_df, _apply_filter(
                keys_df, filters[-1]
            )
        raise RuntimeError(
            "A listed and an unlisted key have the same 128-bit digest, so no filter tells them apart."
        )

    def contains(self, digests: pa.StructArray) -> np.ndarray:
        """Return a boolean membership mask for the given key digests."""
        is_member = np.zeros(len(digests), bool)
        indices = np.arange(len(digests))
        for bloom in self.filters:
            indices = indices[bloom.passing(digests.take(indices))]
            is_member[indices] = bloom.level % 2 == 0
        return is_member

    def flags(self, spark: SparkSession, keys: Column) -> Column:
        """Map an array column of keys to an array column of membership flags."""
        broadcast_cascade = spark.sparkContext.broadcast(self)

        def check_membership(digests: pa.ListArray) -> pa.ListArray:
            offsets = ragged.offsets_of(digests.value_lengths().to_numpy())
            return ragged.to_lists(
                broadcast_cascade.value.contains(digests.flatten()), offsets
            )

        return map_column(
            spark, transform(keys, digest), check_membership, "array<boolean>"
        )


def _first_level_hash_count(n_members: int, n_universe: int) -> int:
    """Return a hash count high enough that the expected false positives are fewer than the members."""
    return math.ceil(math.log2(max(n_universe / max(n_members, 1), 1))) + 1


def _build_filter(
    keys_df: DataFrame, n_keys: int, level: int, n_hashes: int
) -> _BloomFilter:
    """Build a filter sized for a 50% fill ratio. Executors set the bits; only the aggregated words are collected."""
    n_words = math.ceil(n_keys * n_hashes / math.log(2) / 64)
    empty_filter = _BloomFilter(level, n_hashes, 64 * n_words)

    def compute_positions(batch: pa.RecordBatch) -> list[np.ndarray]:
        return [
            np.concatenate(
                [
                    empty_filter.positions(batch["digest"], hash_idx)
                    for hash_idx in range(n_hashes)
                ]
            )
        ]

    words = (
        map_slices(
            keys_df.select(digest(col("key")).alias("digest")),
            compute_positions,
            "position long",
        )
        .groupBy(expr("position div 64 AS word"))
        .agg(expr("bit_or(shiftleft(1L, int(position % 64))) AS bits"))
        .toArrow()
    )
    bits = np.zeros(n_words, np.int64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    return _BloomFilter(level, n_hashes, empty_filter.n_bits, bits)


def _apply_filter(keys_df: DataFrame, bloom: _BloomFilter) -> DataFrame:
    broadcast_filter = keys_df.sparkSession.sparkContext.broadcast(bloom)

    def might_contain(digests: pa.StructArray) -> np.ndarray:
        return (
            np.bincount(broadcast_filter.value.passing(digests), minlength=len(digests))
            > 0
        )

    return keys_df.where(
        map_column(keys_df.sparkSession, digest(col("key")), might_contain, "boolean")
    )
