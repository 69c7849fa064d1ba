"""Tests that compare URL filtering with brute-force rule matching, and the Bloom filter cascade with exact set membership."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from beatbook.llm import jobs, statements
from beatbook.llm.bloom_cascade import Cascade, digest, expected_bytes
from beatbook.llm.recipe import URL_RULES
from beatbook.llm.url_filter import apply_url_rules
from beatbook.settings import BROADCAST_BYTES
from tests.helpers import assert_same_rows, configured, collect_tuples
from tests.llm.helpers import get_executed_plan, run_sql, table, with_clashing_columns

RULES_SCHEMA = "verdict string, host string, path string"
PAGES_SCHEMA = "page_id long, url string"
DEEP_HOST = "a." * 20_000 + "net"
LONG_PATH = "/fr/" + "x" * 100_000

# Synthetic URLs mapped to their expected (host, path, rule, verdict).
CASES = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "example.com/en/": ("", "", None, "allow"),
    "https://example.com?x=/en/": ("example.com", "", None, "allow"),
    "HTTP://M.Example.COM/en/a\n#b?c": (
        "m.example.com",
        "/en/a\n",
        "example.com/en/",
        "block",
    ),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://É.www.example.com/en/": (
        "É.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "://net/es/?u=http://a.com/": ("net", "/es/", "net/es/", "block"),
    "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
    f"http://{DEEP_HOST}{LONG_PATH}": (DEEP_HOST, LONG_PATH, "net/fr/", "block"),
    "http://a.org/bc": ("a.org", "/bc", "a.org/", "allow"),
    "http://both.info": ("both.info", "", "both.info", "block"),
}
TIED_RULES = [
    ("allow", "a.org", "/"),
    ("block", "org", "/bc"),
    ("allow", "both.info", ""),
    ("block", "Both.Info", None),
]


def test_bloom_cascade_is_exact_over_universe_and_within_size_estimate(spark):
    universe_df = spark.range(60_000).selectExpr("id", "string(id) AS key")
    cascade = Cascade.build(universe_df.where("id % 20 = 0"), universe_df, 60_000)
    digests = (
        universe_df.orderBy("id")
        .select(digest(col("key")))
        .toArrow()
        .column(0)
        .combine_chunks()
    )
    assert cascade.contains(digests).tolist() == [
        key_id % 20 == 0 for key_id in range(60_000)
    ]
    assert len(cascade.filters) > 3
    assert sum(level.bits.nbytes for level in cascade.filters) < expected_bytes(
        3000, 60_000
    )


@pytest.mark.parametrize(
    "settings", [{}, {BROADCAST_BYTES.key: 10}], ids=["one cascade", "several cascades"]
)
def test_applies_longest_matching_rule_without_join(spark, settings):
    pages = [*enumerate(CASES), (4, list(CASES)[4]), (None, None)]
    rules_df = table(
        spark,
        [
            *URL_RULES,
            *TIED_RULES,
            URL_RULES[0],
            (None, "com", "/EN"),
            ("block", None, "/"),
        ],
        RULES_SCHEMA,
    )
    with configured(spark, settings):
        verdicts_df = apply_url_rules(
            with_clashing_columns(table(spark, pages, PAGES_SCHEMA)), rules_df
        )
    assert Counter(collect_tuples(verdicts_df)) == Counter(
        (page_id, *CASES[url]) for page_id, url in pages
    )
    assert "Join" not in get_executed_plan(verdicts_df)


def test_uses_default_verdict_when_rules_are_empty(spark):
    verdicts_df = apply_url_rules(
        table(spark, [(1, "http://a.com/")], PAGES_SCHEMA),
        table(spark, [], RULES_SCHEMA),
        default="block",
    )
    assert collect_tuples(verdicts_df) == [(1, "a.com", "/", None, "block")]


def test_sample_page_verdicts_match_sql_reference(spark, data_dir):
    assert_same_rows(
        jobs.url_verdicts(spark, data_dir), run_sql(data_dir, statements.URL_VERDICTS)
    )
