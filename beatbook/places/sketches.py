"""Approximate address statistics using fixed-size sketches, which avoid shuffling every distinct address."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from beatbook.functions.dates import month_number, month_number_label
from beatbook.operators.once import filter_with_address, filter_with_day

# 2^13 HyperLogLog registers give a standard error of 1.2%.
_REGISTER_BITS = 13

# Frequent-item sketches are first merged in this many groups, so no single task merges every partition's sketch.
_MERGE_GROUPS = 256
# Twenty counters per address that could reach the threshold keep the count error below a seventh of that threshold.
_COUNTERS_PER_ITEM = 20


def monthly_address_sketches(incidents: DataFrame) -> DataFrame:
    """Count reports with an address and build a HyperLogLog ``sketch`` of the addresses, per area and month."""
    return (
        filter_with_address(filter_with_day(incidents.where("area IS NOT NULL")))
        .groupBy("area", month_number().alias("month"))
        .agg(
            expr("count(*) AS n"),
            expr(f"hll_sketch_agg(address, {_REGISTER_BITS}) AS sketch"),
        )
        .select("area", month_number_label().alias("year_month"), "n", "sketch")
    )


def distinct_addresses(sketches: DataFrame) -> DataFrame:
    """Estimate distinct addresses per area and ``period`` (month, year or ``all``) by merging monthly sketches."""
    return (
        sketches.selectExpr(
            "*", "explode(array(year_month, left(year_month, 4), 'all')) AS period"
        )
        .groupBy("area", "period")
        .agg(
            expr("sum(n) AS n"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS n_addresses"),
        )
    )


def frequent_addresses(incidents: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find heavy-hitter addresses in a single pass.

    Returns every address with at least `min_share` of the reports that have an address, and none below half that.
    """
    n_counters = math.ceil(_COUNTERS_PER_ITEM / min_share)
    return (
        filter_with_address(incidents)
        .withColumn("merge_group", expr(f"spark_partition_id() % {_MERGE_GROUPS}"))
        .groupBy("merge_group")
        .agg(
            expr("count(*) AS n"),
            expr(f"approx_top_k_accumulate(address, {n_counters}) AS sketch"),
        )
        # Spark cannot combine zero sketches, so group by a constant, which yields no group for empty input.
        .groupBy(lit("all"))
        .agg(
            expr("sum(n) AS n_total"),
            expr(f"approx_top_k_combine(sketch, {n_counters}) AS sketch"),
        )
        .selectExpr(
            "n_total",
            f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / min_share)}))",
        )
        .where(f"count >= 0.75 * {min_share} * n_total")
        .selectExpr("item AS address", "count AS n_estimate", "n_total")
    )
