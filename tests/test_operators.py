"""Test the generic operators against brute-force references on the small- and large-data code paths."""

import itertools
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, spark_partition_id

from beatbook.methods.linking import link_crime_series
from beatbook.operators import similar_sets
from beatbook.operators.components import connected_components
from beatbook.operators.neighbours import count_later_neighbours
from beatbook.operators.ordered import (
    MaxBefore,
    MinBefore,
    Next,
    OrderedWindow,
    Previous,
    SumBefore,
    Total,
    rank_all,
)
from beatbook.operators.similar_sets import spanning_links
from beatbook.operators.skew import Lookup, find_heavy_keys, estimated_bytes_sql
from beatbook.settings import EDGES_PER_TASK
from beatbook.sources.tables import literal_table
from beatbook.sources.workspace import checkpoint
from tests.helpers import configured, collect_tuples


@pytest.fixture(params=["small", "large"])
def any_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


def table(spark, rows, schema: str):
    column_names = [column.split()[0] for column in schema.split(", ")]
    return checkpoint(
        literal_table(spark, [dict(zip(column_names, row)) for row in rows], schema)
    )


def reference_connected_components(edges) -> dict:
    """Map each node to the smallest node in its connected component by merging sets."""
    components = {}
    for a, b in edges:
        if b not in components.get(a, ()):
            merged = components.get(a, {a}) | components.get(b, {b})
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def test_window_measures_match_brute_force(spark, any_size):
    rng = random.Random(1)
    keys = ["hot"] * 150 + [None] * 100 + [f"key {n}" for n in range(20)] * 3
    rows = [
        (key, rng.randrange(40), serial, rng.choice([None] * 9 + [serial % 17]))
        for serial, key in enumerate(keys)
    ]
    duplicated_df = table(spark, rows * 2, "key string, day int, serial int, v int")
    window = OrderedWindow.per_key(duplicated_df, ["key"], ["day", "serial"])
    measures = [
        SumBefore("v"),
        Total("1"),
        MaxBefore("v"),
        MinBefore("v"),
        Previous("v"),
        Next("v"),
    ]
    result = (
        window.add(**{f"m{n}": measure for n, measure in enumerate(measures)})
        .add_recent_count("recent", 5)
        .rows()
    )

    expected = []
    for key in set(keys):
        partition = sorted(
            (row for row in rows if row[0] == key), key=lambda row: row[1:3]
        )
        for index, row in enumerate(partition):
            preceding = [v for *_, v in partition[:index] if v is not None]
            following = [v for *_, v in partition[index + 1 :] if v is not None]
            extremes = (max(preceding, default=None), min(preceding, default=None))
            lag_and_lead = (
                preceding[-1] if preceding else None,
                following[0] if following else None,
            )
            recent_count = sum(1 <= row[1] - other[1] <= 5 for other in partition)
            expected.append(
                (
                    *row,
                    sum(preceding),
                    len(partition),
                    *extremes,
                    *lag_and_lead,
                    recent_count,
                )
            )
    assert Counter(collect_tuples(result)) == Counter(expected)


def test_skewed_key_is_split_across_partitions(spark, as_if_large):
    df = spark.range(3000).selectExpr("IF(id % 3 = 0, -1, id) AS key", "id")
    assert [row[0].key for row in find_heavy_keys(df, ["key"]).values.collect()] == [-1]

    numbered_df = (
        OrderedWindow.per_key(df, ["key"], ["id"]).add(place=SumBefore("1")).rows()
    )
    joined_df = Lookup(df.select("key").distinct(), ["key"]).join(df, "inner")
    for result in (numbered_df, joined_df):
        partition_counts = (
            checkpoint(result).where("key = -1").groupBy(spark_partition_id()).count()
        )
        assert max(row["count"] for row in partition_counts.collect()) < 600


def test_ranking_spans_partitions_and_breaks_ties_by_key(spark, as_if_large):
    counts = [(f"key {n:03d}", n % 7) for n in range(200)]
    sorted_counts = sorted(counts, key=lambda row: (-row[1], row[0]))
    running_totals = itertools.accumulate(n for _, n in sorted_counts)
    expected = [
        (rank, *row, total)
        for rank, (row, total) in enumerate(zip(sorted_counts, running_totals), 1)
    ]
    assert (
        sorted(
            collect_tuples(
                rank_all(table(spark, counts, "key string, n bigint"), "key")
            )
        )
        == expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(spark, any_size, how):
    # Three skewed join keys: one matched, one unmatched, and null.
    df = spark.range(600).selectExpr("array(1, -1, NULL, id)[int(id % 4)] AS key", "id")
    lookup_df = spark.range(300).selectExpr("id AS key", "string(id) AS label")
    assert Counter(collect_tuples(Lookup(lookup_df, ["key"]).join(df, how))) == Counter(
        collect_tuples(df.join(lookup_df, "key", how))
    )


def test_connected_components_on_chain_star_and_random_graphs(spark, any_size):
    rng = random.Random(2)
    chain_edges = list(itertools.pairwise(rng.sample(range(150), 150)))
    star_edges = [(1000, 1000 + n) for n in range(150)]
    random_edges = [
        (2000 + rng.randrange(100), 2000 + rng.randrange(100)) for _ in range(60)
    ]
    edges = chain_edges + star_edges + random_edges
    result = connected_components(table(spark, edges, "a int, b int"))
    assert sorted(collect_tuples(result)) == sorted(
        reference_connected_components(edges).items()
    )


def meets_jaccard_threshold(a, b) -> bool:
    return 4 * len(set(a) & set(b)) >= 3 * len(set(a) | set(b))


@pytest.mark.parametrize("max_gap", [0, 14])
def test_spanning_links_give_same_components_as_all_similar_pairs(
    spark, any_size, max_gap
):
    rng = random.Random(3)
    vocabulary = [f"{code:03d}" for code in range(300)]
    sets = []
    for size in [*range(4, 20), 26, 34, 35, 52, 70, 120] * 3:
        base_codes = rng.sample(vocabulary, size)
        for _ in range(7):
            # Change enough codes to produce pairs on both sides of the Jaccard threshold.
            retained_codes = rng.sample(base_codes, size - rng.randint(0, size // 5))
            codes = sorted(
                {
                    *retained_codes,
                    *rng.sample(vocabulary, rng.randint(0, size // 6 + 1)),
                }
            )
            sets.append(
                (
                    len(sets),
                    rng.choice("aaab"),
                    rng.choice([-1, 0, 0, 13, 14, 28]) if max_gap else 0,
                    codes,
                )
            )
    pairs = {
        (a, b)
        for (a, block_a, day_a, codes_a), (
            b,
            block_b,
            day_b,
            codes_b,
        ) in itertools.combinations(sets, 2)
        if block_a == block_b
        and abs(day_a - day_b) <= max_gap
        and meets_jaccard_threshold(codes_a, codes_b)
    }
    sets_df = table(spark, sets, "node int, block string, day int, codes array<string>")
    links = collect_tuples(spanning_links(sets_df, smallest=4, max_gap=max_gap))
    assert set(links) <= pairs
    assert reference_connected_components(links) == reference_connected_components(
        pairs
    )


@pytest.mark.parametrize("shared_codes", [6, 40])
def test_large_near_duplicate_group_needs_few_links(spark, shared_codes):
    codes_sql = f"array_append(transform(sequence(100, {99 + shared_codes}), code -> string(code)), concat('own', id))"
    sets_df = spark.range(1000).selectExpr(
        "id AS node", "0 AS block", "0 AS day", f"{codes_sql} AS codes"
    )
    links = collect_tuples(spanning_links(checkpoint(sets_df), 4, 0))
    assert len(links) < 10_000
    assert reference_connected_components(links) == dict.fromkeys(range(1000), 0)


def test_candidate_pairs_grow_subquadratically_for_large_unrelated_sets(
    spark, monkeypatch
):
    candidate_counts = []
    original_similar_pairs = similar_sets._similar_pairs

    def similar_pairs_spy(pairs, *args):
        candidate_counts.append(pairs.where("id <> other").count())
        return original_similar_pairs(pairs, *args)

    def count_comparisons(n_sets: int) -> int:
        # Draw 14 codes from a skewed distribution in which a few codes are very common.
        draws_sql = "transform(sequence(1, 14), draw -> string(int(pow(500, pmod(xxhash64(id, draw), 1000) / 1000))))"
        codes_sql = f"sort_array(array_distinct({draws_sql})) AS codes"
        candidate_counts.clear()
        spanning_links(
            checkpoint(
                spark.range(n_sets).selectExpr(
                    "id AS node", "0 AS block", "0 AS day", codes_sql
                )
            ),
            5,
            0,
        )
        return sum(candidate_counts)

    monkeypatch.setattr(similar_sets, "_similar_pairs", similar_pairs_spy)
    assert count_comparisons(4000) < 3 * count_comparisons(2000)


def test_linking_keeps_broadcast_size_bounded(spark, monkeypatch):
    broadcast_sizes = []
    original_broadcast = broadcast

    def broadcast_spy(df):
        broadcast_sizes.append(df.selectExpr(estimated_bytes_sql(df)).first()[0])
        return original_broadcast(df)

    # Two synthetic reports per district, differing in one of their 12 codes.
    reports = spark.range(24_000).selectExpr(
        "lpad(string(id), 60, '0') AS dr_no",
        "'310' AS crm_cd",
        "string(id DIV 2) AS rpt_dist_no",
        "'01/01/2021' AS date_occ",
        "concat('a b c d e f g h i j k ', id % 2) AS mocodes",
    )
    monkeypatch.setattr(F, "broadcast", broadcast_spy)
    with configured(spark, {EDGES_PER_TASK.key: 5000}):
        result = sorted(collect_tuples(link_crime_series(reports)))
    assert result == [
        (f"{number:060d}", f"{number - number % 2:060d}", 2) for number in range(24_000)
    ]
    assert max(broadcast_sizes, default=0) <= 1024 * 1024


def haversine_metres(a, b) -> float:
    (lat_a, lon_a), (lat_b, lon_b) = (map(math.radians, point) for point in (a, b))
    sin_half_dlat = math.sin((lat_b - lat_a) / 2)
    sin_half_dlon = math.sin((lon_b - lon_a) / 2)
    haversine = sin_half_dlat**2 + math.cos(lat_a) * math.cos(lat_b) * sin_half_dlon**2
    return 2 * 6_371_000 * math.asin(math.sqrt(haversine))


def test_counts_later_neighbours_in_dense_cluster_at_pole_and_across_antimeridian(
    spark, any_size
):
    rng = random.Random(4)
    points = [
        (31.5 + rng.gauss(0, stddev), -141.5 + rng.gauss(0, stddev))
        for stddev in [0.001] * 200 + [1e-7] * 100
    ]
    points += [(90 - rng.random() / 500, rng.uniform(-180, 180)) for _ in range(50)]
    points += [
        (rng.gauss(0, 0.001), rng.choice([-1, 1]) * (180 - rng.random() / 500))
        for _ in range(50)
    ]
    weights = {
        (rng.choice("aab"), rng.randrange(-12, 12), *point): rng.randint(1, 3)
        for point in points
    }
    expected = Counter()
    for source, (target, weight) in itertools.product(weights, weights.items()):
        is_candidate = source[0] == target[0] and 1 <= target[1] - source[1] <= 10
        if is_candidate and haversine_metres(source[2:], target[2:]) <= 150:
            expected[source] += weight
    schema = "kind string, day int, lat double, lon double, n int"
    events_df = table(spark, [(*key, n) for key, n in weights.items()], schema)
    assert {
        row[:4]: row[4]
        for row in collect_tuples(
            count_later_neighbours(events_df, metres=150, days=10)
        )
    } == expected
