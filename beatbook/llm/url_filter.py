"""Apply URL allow and block rules to pages without joining the two tables.

A rule can only match a URL if it consists of a suffix of the host and a prefix of the path. These candidate
keys, across all pages, form the universe of a Bloom filter cascade, so lookups on them are exact.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    from_json,
    left,
    length,
    lit,
    pmod,
    raise_error,
    regexp_extract,
    replace,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from beatbook.llm.bloom_cascade import Cascade, expected_bytes
from beatbook.llm.columns import text_of
from beatbook.llm.tables import store
from beatbook.operators.once import with_expensive_columns
from beatbook.settings import BROADCAST_BYTES
from beatbook.sources.workspace import checkpoint, with_observation

ALLOW, BLOCK = "allow", "block"

_URL = r"://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, best matching ``rule`` (if any) and ``verdict``.

    `rules` has ``host``, ``path`` and ``verdict`` columns. A rule matches URLs on its host or any subdomain
    whose path starts with the rule's path. The longest rule wins; ties go to the longer host, then to
    block over allow. Unmatched pages get the `default` verdict.

    A URL that is null or lacks ``://`` has an empty host and path. Duplicate pages are preserved, and other
    columns are ignored. A null rule path is treated as empty; rules with a null host or verdict are ignored.
    The result is empty if `pages` is empty.
    """
    spark = pages.sparkSession
    rule_keys, observation = with_observation(
        _rule_keys(rules),
        n_rules="count(*)",
        shapes="to_json(sort_array(collect_set(shape)))",
    )
    rule_keys = checkpoint(rule_keys.select("key"))
    shapes = from_json(
        lit(observation.get["shapes"]),
        "array<struct<verdict: string, labels: int, path_length: int>>",
    )

    urls = pages.select(
        "page_id",
        _ascii_lower(regexp_extract(text_of("url"), _URL, 1)).alias("host"),
        regexp_extract(text_of("url"), _URL, 2).alias("path"),
    )
    df = with_expensive_columns(urls, candidates=_candidate_rules(shapes)).withColumn(
        "best", lit(None)
    )
    candidate_keys = transform(
        "candidates", lambda rule: _key(rule["verdict"], rule["host"], rule["path"])
    )
    universe = df.select(explode(candidate_keys).alias("key"))
    n_universe = pages.count() * observation.get["shapes"].count("{")

    # If the rule set is too large for one broadcast, hash-partition it into several cascades, one pass each.
    n_partitions = (
        math.ceil(
            expected_bytes(observation.get["n_rules"], n_universe)
            / max(BROADCAST_BYTES.of(spark), 8)
        )
        or 1
    )
    for partition_id in range(n_partitions):
        in_partition = _hash_partition_predicate(partition_id, n_partitions)
        cascade = Cascade.build(
            rule_keys.where(in_partition("key")),
            universe.where(in_partition("key")),
            n_universe // n_partitions,
        )
        df = (store(df) if partition_id else df).withColumn(
            "flags", cascade.flags(spark, candidate_keys)
        )
        df = df.withColumn(
            "flags",
            zip_with(
                "flags", candidate_keys, lambda flag, key: flag & in_partition(key)
            ),
        )
        df = df.withColumn(
            "best",
            expr(
                "greatest(best, array_max(filter(candidates, (rule, i) -> flags[i])))"
            ),
        )
    verdict = coalesce("best.verdict", lit(default))
    return df.select(
        "page_id",
        "host",
        "path",
        expr("best.host || best.path AS rule"),
        verdict.alias("verdict"),
    )


def _hash_partition_predicate(partition_id: int, n_partitions: int):
    return lambda key: pmod(xxhash64(key), n_partitions) == partition_id


def _ascii_lower(text: Column) -> Column:
    return translate(text, _UPPER, _UPPER.lower())


def _key(verdict: Column, host: Column, path: Column) -> Column:
    """Build a rule's lookup key. ``#`` is a safe delimiter because it never occurs in a URL's host or path."""
    return concat_ws("#", verdict, host, path)


def _count_host_labels(host: Column) -> Column:
    return length(host) - length(replace(host, lit("."))) + 1


def _rule_keys(rules: DataFrame) -> DataFrame:
    """Return each rule's ``key`` and ``shape`` (verdict, host label count and path length)."""
    host = _ascii_lower(col("host"))
    path = text_of("path")
    valid_verdict = when(col("verdict").isin(ALLOW, BLOCK), col("verdict"))
    verdict = valid_verdict.otherwise(
        raise_error(concat(lit("A rule must allow or block, not: "), "verdict"))
    )
    shape = struct(
        verdict.alias("verdict"),
        _count_host_labels(host).alias("labels"),
        length(path).alias("path_length"),
    )
    non_null_rules = rules.where("host IS NOT NULL AND verdict IS NOT NULL")
    return non_null_rules.select(
        _key(verdict, host, path).alias("key"), shape.alias("shape")
    )


def _candidate_rules(shapes: Column) -> Column:
    """Build the rule that would match the URL for each shape, with struct fields in precedence order."""

    def can_match(shape: Column) -> Column:
        return (shape["labels"] <= _count_host_labels(col("host"))) & (
            shape["path_length"] <= length("path")
        )

    def build_candidate(shape: Column) -> Column:
        host = call_function("substring_index", col("host"), lit("."), -shape["labels"])
        return struct(
            (length(host) + shape["path_length"]).alias("length"),
            shape["labels"].alias("labels"),
            shape["verdict"].alias("verdict"),
            host.alias("host"),
            left("path", shape["path_length"]).alias("path"),
        )

    return transform(F.filter(shapes, can_match), build_candidate)
