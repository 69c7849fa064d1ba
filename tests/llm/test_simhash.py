"""Tests that compare SimHash near-duplicate groups with a brute-force pairwise reference."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from beatbook.llm import bk_trees, jobs, ragged, simhash
from tests.helpers import collect_tuples
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents_df,
    make_edge_case_rows,
    read_sample_rows,
    table,
    split_words,
)

LONG_TEXT = " ".join(f"word{index}" for index in range(3000))


def reference_fingerprint(text: str | None, shingle_size: int = 4) -> int:
    words = split_words(ascii_lower(text))
    shingles = [
        words[start : start + shingle_size]
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def group_by_hamming_distance(fingerprints, radius: int = 4) -> dict:
    pairs = itertools.combinations(set(fingerprints), 2)
    return reference_connected_components(
        fingerprints,
        ((a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= radius),
    )


def expected_rows(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = group_by_hamming_distance([fingerprint for _, fingerprint in fingerprints])
    rows_by_id_desc = sorted(
        (row for row in fingerprints if row[0] is not None), reverse=True
    )
    min_id_by_group = {
        groups[fingerprint]: doc_id for doc_id, fingerprint in rows_by_id_desc
    }
    return [
        (doc_id, fingerprint, min_id_by_group.get(groups[fingerprint]))
        for doc_id, fingerprint in fingerprints
    ]


def make_clustered_fingerprints(seed: int, cluster_sizes: list[int]) -> list[int]:
    rng, fingerprints = random.Random(seed), set()
    for size in cluster_sizes:
        centre = rng.getrandbits(64)
        for _ in range(size):
            fingerprints.add(
                centre
                ^ sum(
                    1 << bit for bit in rng.sample(range(0, 64, 3), rng.randint(0, 8))
                )
            )
    return np.array(sorted(fingerprints), np.uint64).view(np.int64).tolist()


@pytest.mark.parametrize("size", [1, 4])
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(size):
    texts = [
        text or "" for text in [*EDGE_CASE_TEXTS, "a b c d", "a B c d e", LONG_TEXT]
    ]
    actual = simhash.compute_fingerprints(pa.array(["skipped", *texts])[1:], size).view(
        np.uint64
    )
    assert actual.tolist() == [reference_fingerprint(text, size) for text in texts]


def test_bk_tree_keys_descendants_by_hamming_distance():
    fingerprints = make_clustered_fingerprints(0, [200, 1, 50])
    parents = bk_trees.build(np.array(fingerprints), np.array([0, len(fingerprints)]))

    def hamming_distance(a: int, b: int) -> int:
        return ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count()

    assert len(
        {
            (parents[node], hamming_distance(node, parents[node]))
            for node in range(len(fingerprints))
        }
    ) == len(fingerprints)
    for node in range(len(fingerprints)):
        child = node
        while child:
            assert hamming_distance(node, parents[child]) == hamming_distance(
                child, parents[child]
            )
            child = parents[child]


@pytest.mark.parametrize("radius", [0, 1, 4, 9])
def test_bk_forest_matches_brute_force_components_with_fewer_edges_than_nodes(radius):
    fingerprints = make_clustered_fingerprints(radius, [700, 40, *[2] * 50])
    values = np.array(fingerprints)
    offsets = np.array([0, len(fingerprints)])
    forest = bk_trees.BKForest(values, bk_trees.build(values, offsets), offsets)
    src, dst = forest.link(values, ragged.row_numbers(offsets), radius)
    assert len(src) < len(fingerprints)
    assert reference_connected_components(
        fingerprints, zip(src.tolist(), dst.tolist())
    ) == group_by_hamming_distance(fingerprints, radius)


@pytest.mark.parametrize("n_prints", [0, 10**7, 10**9, 10**12])
def test_fingerprints_differing_in_four_bits_share_a_bucket(n_prints):
    rng = random.Random(1)
    masks = simhash.bucket_masks(n_prints, 4)
    for _ in range(2000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(differing_bits & mask == 0 for mask in masks)


@pytest.mark.parametrize("broadcast", [True, False])
def test_sharding_skewed_buckets_preserves_connected_components(
    spark, request, broadcast
):
    if not broadcast:
        request.getfixturevalue("as_if_large")
    fingerprints = make_clustered_fingerprints(2, [150, *[8] * 30])
    fingerprints_df = table(spark, zip(fingerprints), "fingerprint long")
    edges = collect_tuples(
        simhash.link_fingerprints(
            fingerprints_df, len(fingerprints), max_distance=4, shard_size=3
        )
    )
    assert reference_connected_components(
        fingerprints, edges
    ) == group_by_hamming_distance(fingerprints)


@pytest.mark.parametrize(("n_outside", "n_visits"), [(0, 0), (10, 301), (20, 603)])
def test_cross_shard_probes_skip_pairs_within_large_component(
    spark, n_outside, n_visits
):
    members_df = spark.range(-n_outside, 3000).selectExpr(
        "7L AS bucket", "id AS fingerprint", "least(id, 0) AS component"
    )
    probe_rows = simhash.cross_shard_probes(members_df, shard_size=10).collect()
    assert len(probe_rows) == n_visits
    candidate_pairs = {
        (min(a, b), max(a, b))
        for row in probe_rows
        for a in row.prints
        for b in row.probes
    }
    assert candidate_pairs == {
        (a, b) for a in range(-n_outside, 0) for b in range(a, 3000)
    }


def test_assigns_groups_to_edge_case_rows(spark):
    rows = make_edge_case_rows(
        LONG_TEXT, LONG_TEXT.upper().replace(" ", "\n "), f"{LONG_TEXT} and more"
    )
    actual = collect_tuples(
        simhash.near_duplicate_groups(make_documents_df(spark, rows))
    )
    assert Counter(
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in actual
    ) == Counter(expected_rows(rows))
    assert {group_id for doc_id, _, group_id in actual if doc_id in (1, 2)} == {0}


def test_deduplication_keeps_one_complete_row_per_group(spark):
    rows = [
        (5, LONG_TEXT),
        (5, LONG_TEXT),
        (7, f"{LONG_TEXT} and more"),
        (7, "own text"),
        (None, LONG_TEXT),
        (None, ""),
        (None, None),
    ]
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(
        (row.doc_id, row.text or "") for row in deduplicated_df.collect()
    ) == Counter([rows[0], rows[3], rows[5]])


def test_sample_corpus_groups_match_brute_force_reference(spark, data_dir):
    expected = expected_rows(read_sample_rows(data_dir, "documents", "doc_id", "text"))
    actual = sorted(collect_tuples(jobs.near_duplicates(spark, data_dir)))
    assert actual == sorted(
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in expected
    )
