"""Counts, rankings and quantiles. A count is always a bigint column named ``n``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    isnull,
    lag,
    lead,
    row_number,
    when,
)

from beatbook.operators.once import block_filter_pushdown


def count_by_keys(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Count rows per key combination, including null keys. Applies `block_filter_pushdown` to the result."""
    return block_filter_pushdown(df.groupBy(*keys).agg(expr("count(*) AS n")))


def count_by_non_null_keys(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Count rows per key combination, excluding combinations that contain a null."""
    counts = count_by_keys(df, *keys)
    return counts.where(" AND ".join(f"{key} IS NOT NULL" for key in counts.columns))


def roll_up_counts(counts: DataFrame, *keys: Column | str) -> DataFrame:
    """Roll counts up to coarser keys."""
    return counts.groupBy(*keys).agg(expr("sum(n) AS n"))


def scalar_aggregate(df: DataFrame, aggregate: str = "sum(n)") -> Column:
    """Return an aggregate over the whole DataFrame as a scalar subquery."""
    return df.selectExpr(aggregate).scalar()


def total_over_keys(*keys: str) -> Column:
    """Sum ``n`` over a window partitioned by `keys`. Intended for aggregated counts, not raw rows."""
    return F.sum("n").over(Window.partitionBy(*keys))


def top_k(counts: DataFrame, key: str, k: int, fewest: bool = False) -> DataFrame:
    """Return the k keys with the most (or fewest) rows and their 1-based ``rank``, breaking ties by smallest key.

    Each partition keeps only its local top k, which avoids a full sort, and only k rows are ranked.
    """
    order = [asc("n") if fewest else desc("n"), key]
    return (
        counts.orderBy(*order)
        .limit(k)
        .select(row_number().over(Window.orderBy(*order)).alias("rank"), "*")
    )


def filter_top_k(df: DataFrame, counts: DataFrame, key: str, k: int) -> DataFrame:
    """Keep rows whose key is among the k most frequent in `counts`. Only those k keys are broadcast."""
    top_keys = counts.orderBy(desc("n"), key).limit(k).select(key)
    return df.join(broadcast(top_keys), key, "left_semi").selectExpr(*df.columns)


def most_frequent(value: str) -> Column:
    """Build an aggregate for the non-null value with the highest ``n``, breaking ties by smallest value."""
    return expr(
        f"min(IF({value} IS NOT NULL, struct(-n AS rarity, {value} AS value), NULL)).value"
    )


def quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value: str,
    *aggregates: Column,
    **percents: int,
) -> DataFrame:
    """Compute exact quantiles per key from value counts, along with any other `aggregates` of the same groups.

    A quantile is the smallest value whose cumulative count reaches the given percentage of the rows.
    Each task processes a key's distinct values rather than its raw rows.
    """
    cumulative = Window.partitionBy(*keys).orderBy(value)
    unbounded = cumulative.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    quantile_exprs = [
        expr(
            f"min(IF(n > 0 AND 100 * _through >= {percent} * _total, {value}, NULL)) AS {name}"
        )
        for name, percent in percents.items()
    ]
    return (
        histogram.withColumns(
            {
                "_through": F.sum("n").over(cumulative),
                "_total": F.sum("n").over(unbounded),
            }
        )
        .groupBy(*keys)
        .agg(*aggregates, *quantile_exprs)
    )


def fill_gaps(
    counts: DataFrame,
    key: str,
    period: str,
    first: Column | None = None,
    last: Column | None = None,
) -> DataFrame:
    """Zero-fill missing counts so that each key has a row for every integer period from `first` to `last`.

    The bounds default to each key's first and last period, and must cover all of its existing periods.
    """
    window = Window.partitionBy(key).orderBy(period)
    current = col(period)
    start = (
        current
        if first is None
        else when(isnull(lag(period).over(window)), first).otherwise(current)
    )
    stop = coalesce(lead(period).over(window) - 1, current if last is None else last)
    return (
        counts.withColumns({"_start": start, "_stop": stop})
        .selectExpr(
            key,
            "n",
            f"{period} AS _counted",
            f"explode(sequence(_start, _stop)) AS {period}",
        )
        .selectExpr(key, period, f"IF({period} = _counted, n, 0) AS n")
    )
