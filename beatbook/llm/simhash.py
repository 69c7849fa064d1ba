"""Near-duplicate detection using SimHash (Charikar, 2002) and exact search over sharded BK-trees.

A single tree of all fingerprints would be too large to broadcast, and each search would visit a fixed fraction
of it. Instead, the 64 bits are split into blocks, and fingerprints that match on a combination of blocks share a
bucket (Manku, Jain and Das Sarma, 2007). Any pair within the Hamming radius matches on at least one combination.

Identical fingerprints are deduplicated first. Each bucket is split into shards (usually just one), and each
shard's tree is queried with its own members. This pass alone connects most of a large near-duplicate cluster.
In oversized buckets, members still outside the largest connected component are indexed in new trees, which are
broadcast to the bucket's shards.
"""

import itertools
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from beatbook.llm import bk_trees, ragged
from beatbook.llm.columns import text_of
from beatbook.llm.tables import store
from beatbook.llm.tasks import SMALL_BATCHES, map_column, map_slices
from beatbook.operators.components import connected_components
from beatbook.operators.skew import Lookup
from beatbook.settings import temporary_settings
from beatbook.sources.workspace import checkpoint, checkpoint_and_measure

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SHARD_SIZE = 1024

_SEED = 42
_RANDOM_BUCKET_SIZE = 64
_HASHES_PER_BATCH = 1 << 15
_COLLECT_FINGERPRINTS_SQL = "sort_array(collect_list(fingerprint)) AS prints"


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest ID in its component).

    Fingerprints are linked if they differ in at most `max_distance` bits, and links are transitive.
    Null texts and texts with no words have fingerprint 0 and are linked like any other. Duplicate rows
    are preserved. ``component_id`` is null only if every ID in the component is null. Other columns are
    ignored, and empty input returns no rows. `shard_size` (fingerprints per tree) does not affect the result.
    """
    fingerprints = _materialize_fingerprints(docs, shingle_words)
    components = Lookup(
        _duplicate_components(fingerprints, max_distance, shard_size), ["fingerprint"]
    )
    return components.join(fingerprints).selectExpr(
        "doc_id", "fingerprint", "coalesce(component_id, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Keep exactly one row, the one with the smallest ID, from each group in `near_duplicate_groups`.

    All columns are preserved. Ties on ID, including null IDs, are broken by text hash and then by row hash.
    """
    doc_key = struct("doc_id", xxhash64(text_of()).alias("text_hash")).alias("identity")
    fingerprints = _materialize_fingerprints(docs, shingle_words, doc_key)
    duplicates = Lookup(
        _duplicate_components(fingerprints, max_distance, shard_size), ["fingerprint"]
    ).join(fingerprints, "inner")
    members = checkpoint(
        duplicates.groupBy("component", "component_id", "identity").count()
    )
    canonical = members.where("identity.doc_id <=> component_id").groupBy("component")
    canonical = canonical.agg(
        expr("min(identity) AS identity"), expr("min_by(count, identity) AS count")
    )

    keyed_docs = docs.select(struct("*").alias("row"), doc_key)
    keys_to_drop = members.select("identity").join(
        canonical.where("count = 1"), "identity", "left_anti"
    )
    deduped = (
        Lookup(keys_to_drop, ["identity"]).join(keyed_docs, "left_anti").select("row")
    )
    tied_keys = Lookup(canonical.where("count > 1").select("identity"), ["identity"])
    if not tied_keys.is_empty():
        tied_groups = tied_keys.join(keyed_docs, "left_semi").groupBy("identity")
        deduped = deduped.union(
            tied_groups.agg(expr("min_by(row, xxhash64(to_json(row))) AS row")).select(
                "row"
            )
        )
    return deduped.select("row.*")


def compute_fingerprints(
    texts: pa.StringArray, shingle_words: int = SHINGLE_WORDS
) -> np.ndarray:
    """Compute each text's SimHash: the bits set in more than half of its word shingles' XXH64 hashes.

    A text with fewer than `shingle_words` words is treated as a single shingle.
    """
    words, word_offsets = ragged.split_lowercase_words(texts)
    n_words = np.diff(word_offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    shingle_starts = ragged.concat_ranges(word_offsets[:-1], n_shingles)
    shingle_ends = shingle_starts + np.repeat(
        np.minimum(n_words, shingle_words), n_shingles
    )

    (joined,) = pc.binary_join(
        ragged.to_lists(words, [0, len(words)]), pa.scalar(" ", words.type)
    )
    joined_bytes = joined.as_buffer().to_pybytes()
    word_starts = ragged.offsets_of(pc.binary_length(words).to_numpy() + 1)
    doc_indices = np.repeat(np.arange(len(texts)), n_shingles)
    bit_counts = np.zeros((len(texts), 64), np.int64)
    for offset in range(0, len(doc_indices), _HASHES_PER_BATCH):
        batch = slice(offset, offset + _HASHES_PER_BATCH)
        spans = zip(
            word_starts[shingle_starts[batch]].tolist(),
            (word_starts[shingle_ends[batch]] - 1).tolist(),
        )
        hashes = np.array(
            [xxh64_intdigest(joined_bytes[start:end], _SEED) for start, end in spans],
            "<u8",
        )
        _accumulate_bit_counts(bit_counts, doc_indices[batch], hashes)
    return (
        np.packbits(2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def _accumulate_bit_counts(
    bit_counts: np.ndarray, doc_indices: np.ndarray, hashes: np.ndarray
) -> None:
    """Add the set bits of each hash to its document's row of `bit_counts`, in place.

    Each 64-bit word packs eight one-byte counters, so runs are capped at 255 hashes to avoid overflow.
    """
    bits = (
        np.unpackbits(hashes.view(np.uint8), bitorder="little")
        .view(np.uint64)
        .reshape(-1, 8)
    )
    run_starts = np.union1d(
        np.flatnonzero(np.diff(doc_indices)) + 1, np.arange(0, len(doc_indices), 255)
    )
    np.add.at(
        bit_counts,
        doc_indices[run_starts],
        np.add.reduceat(bits, run_starts).view(np.uint8),
    )


def _materialize_fingerprints(
    docs: DataFrame, shingle_words: int, *extra_columns: Column
) -> DataFrame:
    fingerprint = map_column(
        docs.sparkSession,
        text_of(),
        lambda texts: compute_fingerprints(texts, shingle_words),
        "long",
    )
    with temporary_settings(docs.sparkSession, SMALL_BATCHES):
        return store(
            docs.select("doc_id", *extra_columns, fingerprint.alias("fingerprint"))
        )


def link_fingerprints(
    fingerprints: DataFrame, n_fingerprints: int, max_distance: int, shard_size: int
) -> DataFrame:
    """Return edges ``(a, b)`` between the distinct ``fingerprint`` values in `fingerprints`.

    The edges produce the same connected components as linking every pair within `max_distance`.
    """
    masks = bucket_masks(n_fingerprints, max_distance)
    bucket_keys = (
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks
    )
    bucketed = fingerprints.select(
        "fingerprint", explode(array(*bucket_keys)).alias("bucket")
    )
    shard_counts = bucketed.groupBy("bucket").agg(
        expr(f"ceil(count(*) / {shard_size}) AS n_shards")
    )
    oversized = Lookup(shard_counts.where("n_shards > 1"), ["bucket"])
    shards = (
        oversized.join(bucketed)
        .groupBy("bucket", _shard_id("n_shards").alias("shard"))
        .agg(expr(_COLLECT_FINGERPRINTS_SQL))
    )
    edges = _search_bk_trees(
        _build_bk_trees(shards.where("size(prints) > 1")).withColumn(
            "probes", col("prints")
        ),
        max_distance,
    )
    if oversized.is_empty():
        return edges

    components = checkpoint(
        connected_components(edges).withColumnRenamed("node", "fingerprint")
    )
    members = oversized.join(bucketed, "left_semi").join(
        components, "fingerprint", "left"
    )
    queries = cross_shard_probes(
        members.withColumn("component", coalesce("component", "fingerprint")),
        shard_size,
    )
    return _search_bk_trees(queries, max_distance).union(
        components.select("fingerprint", "component")
    )


def cross_shard_probes(members: DataFrame, shard_size: int) -> DataFrame:
    """Pair BK-trees with the shards of ``probes`` needed to find remaining edges between a bucket's components.

    `members` has the columns ``bucket``, ``fingerprint`` and ``component`` (the current assignment). Edges
    within a bucket's largest component are redundant, so its shards are used only as probes. The remaining
    shards are numbered first, and each shard probes the trees up to and including its own shard ID.
    """
    members = checkpoint(members)
    by_bucket = members.groupBy("bucket", "component").count().groupBy("bucket")
    multi_component_buckets = by_bucket.agg(
        expr("max(struct(count, component)).component AS largest"),
        expr(f"ceil(max(count) / {shard_size}) AS n_probing"),
        expr(f"ceil((sum(count) - max(count)) / {shard_size}) AS n_trees"),
    ).where("n_trees > 0")
    shard = when(
        expr("component = largest"), col("n_trees") + _shard_id("n_probing")
    ).otherwise(_shard_id("n_trees"))
    sharded_members = (
        Lookup(multi_component_buckets, ["bucket"])
        .join(members, "inner")
        .withColumn("shard", shard)
    )
    # Shards are small but compute-heavy, so set the partition count explicitly to stop AQE from coalescing by size.
    n_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_shard = sharded_members.repartition(n_partitions, "bucket", "shard").groupBy(
        "bucket", "shard", "n_trees"
    )
    shards = checkpoint(by_shard.agg(expr(_COLLECT_FINGERPRINTS_SQL)))

    trees = Lookup(
        _build_bk_trees(shards.where("shard < n_trees")), ["bucket", "shard"]
    )
    target_shards_sql = "explode(sequence(0, least(shard, n_trees - 1))) AS shard"
    return trees.join(
        shards.selectExpr("bucket", target_shards_sql, "prints AS probes"), "inner"
    )


def bucket_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within `max_distance` match under at least one.

    The masks cover more bits as the number of fingerprints grows.
    """
    if not 0 <= max_distance < 32:
        raise ValueError(
            "Unrelated texts differ in about 32 bits, so the distance must lie from 0 to 31."
        )
    target_bits = min(32, math.log2(max(n_fingerprints, 1) / _RANDOM_BUCKET_SIZE))
    n_blocks = next(
        n
        for n in range(max_distance + 1, 65)
        if 64 * (n - max_distance) / n >= target_bits
    )
    blocks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    masks = [
        sum(combination)
        for combination in itertools.combinations(blocks, n_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _duplicate_components(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return fingerprints in multi-row components, with their ``component`` and its smallest ID, ``component_id``."""
    distinct = fingerprints.groupBy("fingerprint").agg(
        expr("min(doc_id) AS first_id"), expr("count(*) AS n_rows")
    )
    distinct, n_fingerprints = checkpoint_and_measure(distinct, "count(*)")
    components = connected_components(
        link_fingerprints(distinct, n_fingerprints, max_distance, shard_size)
    )
    members = checkpoint(
        distinct.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .where("n_rows > 1 OR component IS NOT NULL")
        .selectExpr(
            "fingerprint", "first_id", "coalesce(component, fingerprint) AS component"
        )
    )
    component_ids = members.groupBy("component").agg(
        expr("min(first_id) AS component_id")
    )
    return (
        Lookup(component_ids, ["component"])
        .join(members, "inner")
        .select("fingerprint", "component", "component_id")
    )


def _shard_id(n_shards_column: str) -> Column:
    """Assign a fingerprint to a shard. The hash is salted by bucket so that one bucket's shards bridge another's."""
    return pmod(xxhash64("bucket", "fingerprint"), n_shards_column)


def _build_bk_trees(shards: DataFrame) -> DataFrame:
    def build(batch: pa.RecordBatch) -> list[pa.Array]:
        fingerprints, offsets = ragged.from_lists(batch["prints"])
        return [
            *batch.columns,
            ragged.to_lists(bk_trees.build(fingerprints, offsets), offsets),
        ]

    schema = "bucket long, shard long, prints array<long>, parents array<int>"
    return map_slices(shards.select("bucket", "shard", "prints"), build, schema)


def _search_bk_trees(queries: DataFrame, max_distance: int) -> DataFrame:
    def search(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        fingerprints, offsets = ragged.from_lists(batch["prints"])
        probes, probe_offsets = ragged.from_lists(batch["probes"])
        forest = bk_trees.BKForest(
            fingerprints, batch["parents"].flatten().to_numpy(), offsets
        )
        return forest.link(probes, ragged.row_numbers(probe_offsets), max_distance)

    return map_slices(
        queries.select("prints", "parents", "probes"), search, "a long, b long"
    )
