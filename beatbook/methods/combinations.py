"""Co-occurrence and frequent itemsets of MO codes. Order and duplicates within a report are ignored."""

import functools
import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_intersect, expr

from beatbook.operators.counting import roll_up_counts, count_by_keys, scalar_aggregate
from beatbook.operators.once import filter_with_mo_codes, block_filter_pushdown
from beatbook.operators.skew import Lookup
from beatbook.sources.workspace import checkpoint, checkpoint_and_measure


def pair_counts(incidents: DataFrame) -> DataFrame:
    """Count reports per pair ``code_a`` <= ``code_b``; ``n_first`` counts those whose lowest code is ``code_a``.

    Pairs are generated within each report and partially aggregated before the shuffle. Self-pairs give
    single-code counts in the same pass, and their ``n_first`` values sum to the number of reports.
    """
    return block_filter_pushdown(
        filter_with_mo_codes(incidents)
        .selectExpr("codes", "posexplode(codes) AS (index, code_a)")
        .selectExpr(
            "index", "code_a", "explode(slice(codes, index + 1, size(codes))) AS code_b"
        )
        .groupBy("code_a", "code_b")
        .agg(expr("count(*) AS n"), expr("count_if(index = 0) AS n_first"))
    )


def mo_code_pairs(incidents: DataFrame) -> DataFrame:
    """Return the report count, confidence in both directions, and lift for each pair of distinct codes."""
    counts = pair_counts(incidents)
    code_counts = counts.where("code_a = code_b")
    return (
        counts.where("code_a < code_b")
        .join(code_counts.selectExpr("code_a", "n AS n_a"), "code_a")
        .join(code_counts.selectExpr("code_b", "n AS n_b"), "code_b")
        .withColumn("n_all", scalar_aggregate(code_counts, "sum(n_first)"))
        .selectExpr(
            "code_a",
            "code_b",
            "n",
            "n / n_a AS confidence_ab",
            "n / n_b AS confidence_ba",
            "double(n) * n_all / (double(n_a) * n_b) AS lift",
        )
    )


def frequent_mo_sets(
    incidents: DataFrame,
    max_size: int = 5,
    min_count: int = 10,
    support_divisor: int = 500,
) -> DataFrame:
    """Find itemsets of 2 to `max_size` codes with count >= `min_count` and support >= 1 / `support_divisor`.

    As in Apriori, only frequent itemsets are extended, one code at a time, so a report with a hundred
    codes never generates all its subsets. Infrequent codes are dropped first, which collapses many
    reports into the same code set. Each itemset size then takes one pass over those distinct sets.
    """
    patterns, n_reports = checkpoint_and_measure(
        count_by_keys(filter_with_mo_codes(incidents), "codes"), "coalesce(sum(n), 0)"
    )
    min_support_count = max(min_count, math.ceil(n_reports / support_divisor))

    patterns = _drop_rare_codes(patterns, min_support_count)
    itemsets = patterns.selectExpr(
        "n", "codes AS pattern", "posexplode(codes) AS (last, codes)"
    )
    results = []
    for size in range(2, max_size + 1):
        candidates = _extend_itemsets(itemsets)
        frequent = Lookup(
            roll_up_counts(candidates, "codes").where(f"n >= {min_support_count}"),
            ["codes"],
        )
        results.append(
            frequent.table.selectExpr(
                "codes",
                f"{size} AS size",
                "n",
                f"try_divide(n, {n_reports}) AS support",
            )
        )
        if frequent.is_empty():
            break
        itemsets = frequent.join(candidates, "left_semi")
    return functools.reduce(DataFrame.union, results)


def _drop_rare_codes(patterns: DataFrame, min_support_count: int) -> DataFrame:
    """Drop infrequent codes from each pattern. Minimum support leaves few enough codes to send to every task."""
    frequent_codes = roll_up_counts(
        patterns.selectExpr("n", "explode(codes) AS code"), "code"
    ).where(f"n >= {min_support_count}")
    pruned = patterns.select(
        "n",
        array_intersect(
            "codes", scalar_aggregate(frequent_codes, "collect_list(code)")
        ).alias("codes"),
    )
    return checkpoint(
        block_filter_pushdown(roll_up_counts(pruned, "codes")).where("size(codes) > 1")
    )


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Generate candidates by extending ``codes`` with each code in ``pattern`` after index ``last``."""
    extensions = itemsets.selectExpr(
        "*", "posexplode(slice(pattern, last + 2, size(pattern))) AS (step, code)"
    )
    return extensions.selectExpr(
        "n", "pattern", "last + step + 1 AS last", "concat(codes, ' ', code) AS codes"
    )
