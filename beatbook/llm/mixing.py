"""Mix sources to target weights by upsampling and downsampling their documents.

Only partial aggregates are shuffled by source, so heavily skewed sources and any number of sources
are supported. Empty input produces an empty mix.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    expr,
    floor,
    isnull,
    least,
    lit,
    shiftrightunsigned,
    size,
    struct,
    try_divide,
    xxhash64,
)

from beatbook.llm.columns import text_of, split_words
from beatbook.operators.ordered import OrderedWindow, SumBefore, Total
from beatbook.operators.skew import Lookup
from beatbook.sources.workspace import checkpoint, checkpoint_and_measure

SEEDS = range(16)


def document_sizes(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``source`` and ``size`` (word count, 0 for null text)."""
    return checkpoint(
        docs.select(
            "doc_id", "source", size(split_words(text_of())).cast("long").alias("size")
        )
    )


def source_sizes(sizes: DataFrame) -> DataFrame:
    """Sum ``size`` (words or tokens) per ``source`` as ``source_size``. Null is treated as its own source."""
    return checkpoint(
        sizes.groupBy("source").agg(expr("coalesce(sum(size), 0) AS source_size"))
    )


def assign_round_robin_weights(
    sources: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign each source a ``weight`` by cycling through `weights`, with sources in code point order, nulls last."""
    ranked = OrderedWindow.globally(
        sources.withColumn("is_null", isnull("source")), ["is_null", "source"]
    )
    weight = lit([float(weight) for weight in weights])[col("rank") % len(weights)]
    return (
        ranked.add(rank=SumBefore("1"))
        .rows()
        .select(*sources.columns, weight.alias("weight"))
    )


def repetition_rates(sources: DataFrame, budget: float, max_rate: float) -> DataFrame:
    """Compute each source's ``target`` size and sampling ``rate`` from its ``source_size`` and ``weight``.

    Allocates `budget` times the total size by weight. Each target is capped at `max_rate` times its source's
    size, and the excess is redistributed among uncapped sources. A source with no size or weight gets 0.
    """
    with_caps = sources.selectExpr(
        "source",
        "source_size",
        "greatest(double(weight), 0) AS weight",
        f"source_size * {max_rate}D AS ceiling",
    )
    # Water-filling: order sources by when they reach their cap. Each row assumes earlier sources are capped and
    # splits the remaining budget by weight. A wrong assumption only underestimates the share, so take the maximum.
    window = OrderedWindow.globally(
        with_caps.withColumn("full_at", try_divide("ceiling", "weight")),
        ["full_at", "source"],
    )
    sums = window.add(
        filled=SumBefore("IF(weight > 0, ceiling, 0)"),
        weight_before=SumBefore("weight"),
        total_weight=Total("weight"),
        total_size=Total("source_size"),
    )
    share_expr = (
        f"try_divide({budget}D * total_size - filled, total_weight - weight_before)"
    )
    sums, size_per_weight = checkpoint_and_measure(
        sums.rows(), f"coalesce(max({share_expr}), 0D)"
    )
    target = least("ceiling", col("weight") * size_per_weight)
    rate = least(
        coalesce(try_divide(target, "source_size"), lit(0.0)), lit(float(max_rate))
    )
    return sums.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def choose_seeds(
    sizes: DataFrame, rates: DataFrame, seeds: Sequence[int] = SEEDS
) -> DataFrame:
    """For each source from `repetition_rates`, choose the ``seed`` whose sampled size is closest to the target.

    Any seed works for a large source, but sampling error matters for small ones or those with a few long documents.
    """

    def evaluate_seed(seed: int) -> Column:
        sampled_size = F.sum(col("doc.size") * _copy_count(lit(seed)))
        return struct(
            F.abs(sampled_size - col("target")).alias("miss"), lit(seed).alias("seed")
        )

    by_source = _join_rates(sizes, rates).groupBy(
        "doc.source", *rates.drop("source").columns
    )
    return by_source.agg(
        array_min(array(*map(evaluate_seed, seeds)))["seed"].alias("seed")
    )


def count_copies(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Return each document as a ``doc`` struct, joined to its source's `rates` row, with its number of ``copies``.

    The count is ``floor(rate)``, plus one with probability equal to the fractional part. Sampling hashes the
    source's ``seed``, the document ID and the source, so it is deterministic, and rows with the same ID and
    source (including nulls) get the same count. Sources without a rate get no copies.
    """
    return _join_rates(docs, rates).withColumn("copies", _copy_count(col("seed")))


def mix_documents(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Repeat or drop each document according to `count_copies`, preserving all columns regardless of name."""
    return (
        count_copies(docs, rates)
        .selectExpr("doc", "explode(array_repeat(0, int(copies)))")
        .select("doc.*")
    )


def _join_rates(docs: DataFrame, rates: DataFrame) -> DataFrame:
    join_key = struct("source").alias("key")
    rate_lookup = Lookup(rates.select(join_key, *rates.drop("source").columns), ["key"])
    return rate_lookup.join(docs.select(join_key, struct("*").alias("doc"))).drop("key")


def _copy_count(seed: Column) -> Column:
    uniform = shiftrightunsigned(
        xxhash64(seed.cast("long"), "doc.doc_id", "doc.source"), 11
    ) / float(1 << 53)
    return coalesce(
        floor("rate") + (uniform < col("rate") - floor("rate")).cast("long"), lit(0)
    )
