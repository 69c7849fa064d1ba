"""Tests for the accuracy guarantees of sketches, similarity search and sampling."""

import itertools
import math
from collections import Counter, defaultdict

import pytest

from beatbook.methods.jobs import approx_similar_mo_patterns
from beatbook.places import sketches
from beatbook.places.jobs import approx_distinct_addresses, approx_frequent_addresses
from beatbook.quality import audit
from beatbook.quality.jobs import audit_sample_by_area
from beatbook.sources.tables import read_incidents
from tests.helpers import read_reference_reports, collect_tuples


def test_distinct_address_estimates_are_within_tolerance_per_period(spark, any_dir):
    addresses_by_key = defaultdict(list)
    for row in (
        read_reference_reports(any_dir)
        .dropna(subset=["area", "address", "day"])
        .itertuples()
    ):
        for period in (row.year_month, row.year_month[:4], "all"):
            addresses_by_key[row.area, period].append(row.address)
    actual = approx_distinct_addresses(spark, any_dir).collect()
    assert {(row.area, row.period): row.n for row in actual} == {
        key: len(addresses) for key, addresses in addresses_by_key.items()
    }
    for row in actual:
        assert row.n_addresses == pytest.approx(
            len(set(addresses_by_key[row.area, row.period])), rel=0.03, abs=2
        )


def test_merged_sketches_stay_accurate_at_high_cardinality(spark):
    incidents = spark.range(300_000).selectExpr(
        "'01' AS area",
        "concat(id % 7 + 1, '/1/2021') AS date_occ",
        "concat(id % 100000, ' A ST') AS location",
    )
    estimates = sketches.distinct_addresses(
        sketches.monthly_address_sketches(incidents)
    )
    (overall,) = estimates.where("period = 'all'").collect()
    assert overall.n_addresses == pytest.approx(100_000, rel=0.05)


def assert_heavy_hitter_estimates(estimates, exact_counts: Counter) -> None:
    total = exact_counts.total()
    assert {row.address for row in estimates} >= {
        address for address, n in exact_counts.items() if n >= total / 1000
    }
    for row in estimates:
        assert exact_counts[row.address] >= total / 2000
        assert abs(row.n_estimate - exact_counts[row.address]) <= total / 2000
        assert row.n_total == total


def test_frequent_address_estimates_are_within_error_bounds(spark, any_dir):
    counts = Counter(read_reference_reports(any_dir).address.dropna())
    assert_heavy_hitter_estimates(
        approx_frequent_addresses(spark, any_dir).collect(), counts
    )


def test_detects_frequent_addresses_in_long_tailed_data(spark):
    address_expr = "CASE WHEN id < 1000 THEN 'JUST IN' WHEN id < 1499 THEN 'JUST OUT' ELSE string(id) END"
    incidents = spark.range(1_000_000, numPartitions=5).selectExpr(
        f"{address_expr} AS location"
    )
    counts = Counter(
        {"JUST IN": 1000, "JUST OUT": 499}
        | dict.fromkeys(map(str, range(1499, 1_000_000)), 1)
    )
    assert_heavy_hitter_estimates(
        sketches.frequent_addresses(incidents).collect(), counts
    )


def test_similarity_search_finds_a_valid_match_whenever_one_exists(spark, any_dir):
    counts = Counter(
        " ".join(codes)
        for codes in read_reference_reports(any_dir).codes.dropna()
        if len(codes) >= 5
    )
    code_sets = {pattern: frozenset(pattern.split()) for pattern in counts}
    neighbors = defaultdict(dict)
    for (a, codes_a), (b, codes_b) in itertools.combinations(code_sets.items(), 2):
        if (overlap := len(codes_a & codes_b)) >= 4 and (
            jaccard := overlap / len(codes_a | codes_b)
        ) >= 0.75:
            neighbors[a][b] = neighbors[b][a] = jaccard
    actual = approx_similar_mo_patterns(spark, any_dir).collect()
    assert sorted(row.pattern for row in actual) == sorted(neighbors)
    for row in actual:
        assert (row.n, row.similarity) == (
            counts[row.pattern],
            neighbors[row.pattern][row.similar_pattern],
        )


def test_audit_sample_has_exact_size_and_is_unbiased(spark, any_dir):
    population = read_reference_reports(any_dir).groupby("area").dr_no.unique()
    sample = audit_sample_by_area(spark, any_dir).toPandas()
    assert set(sample.area) == set(population.index)
    for area, area_sample in sample.groupby("area"):
        dr_nos = sorted(population[area])
        k = len(area_sample)
        assert (
            len(set(area_sample.dr_no) & set(dr_nos))
            == k
            == math.ceil(len(dr_nos) / 50)
        )
        assert set(zip(area_sample.n_reports, area_sample.weight)) == {
            (len(dr_nos), len(dr_nos) / k)
        }
        assert abs(
            area_sample.dr_no.isin(dr_nos[: len(dr_nos) // 2]).sum() - k / 2
        ) <= 2.5 * math.sqrt(k)


def test_audit_sample_selects_lowest_hashes_regardless_of_row_order(
    spark, awkward_dir, as_if_large
):
    incidents = read_incidents(spark, awkward_dir)
    hashes_by_area = defaultdict(set)
    hashed = incidents.dropna(subset="area").selectExpr(
        "area", "dr_no", "xxhash64(7, area, dr_no)"
    )
    for area, dr_no, hash_value in collect_tuples(hashed):
        hashes_by_area[area].add((hash_value, dr_no))
    expected = {
        (area, dr_no)
        for area, pairs in hashes_by_area.items()
        for _, dr_no in sorted(pairs)[: math.ceil(len(pairs) / 3)]
    }
    sample = audit.audit_sample_by_area(
        incidents.union(incidents).repartition(5), one_in=3, seed=7
    )
    assert sorted(collect_tuples(sample.select("area", "dr_no"))) == sorted(expected)
