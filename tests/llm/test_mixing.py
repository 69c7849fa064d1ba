"""Tests for source mixing: targets match iterative redistribution, and copy counts match repetition rates."""

import random
from collections import Counter

import pytest

from beatbook.llm import jobs, mixing, recipe
from tests.helpers import collect_tuples
from tests.llm.helpers import (
    make_edge_case_rows,
    read_sample_rows,
    table,
    with_clashing_columns,
    split_words,
)


def reference_targets(
    sizes: dict, weights: dict, budget: float = 1.5, max_rate: float = 2
) -> dict:
    capped_targets = {}
    while True:
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped_targets
        )
        share = (budget * sum(sizes.values()) - sum(capped_targets.values())) / (
            uncapped_weight or 1
        )
        targets = {
            source: weight * share for source, weight in weights.items()
        } | capped_targets
        if not (
            over_cap := [
                source for source in sizes if targets[source] > max_rate * sizes[source]
            ]
        ):
            return targets
        capped_targets |= {source: max_rate * sizes[source] for source in over_cap}


@pytest.mark.parametrize("budget", [0.3, 1.5, 3])
def test_redistributes_excess_until_no_source_exceeds_cap(spark, as_if_large, budget):
    rng = random.Random(1)
    sizes = {
        source: rng.choice([0, 10, 10, 300, 5000])
        for source in [None, *map(str, range(60))]
    }
    weights = {source: rng.choice([0.0, 1.0, 2.0, 5.0]) for source in sizes}
    rows = zip(sizes, sizes.values(), weights.values())
    sources_df = table(spark, rows, "source string, source_size long, weight double")
    targets_df = mixing.repetition_rates(sources_df, budget, 2).select(
        "source", "target"
    )
    assert dict(collect_tuples(targets_df)) == pytest.approx(
        reference_targets(sizes, weights, budget)
    )


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    sources_df = table(spark, zip([None, "😀", "a", "￿", "B", ""]), "source string")
    actual = dict(
        collect_tuples(mixing.assign_round_robin_weights(sources_df, [5, 2, 1]))
    )
    assert actual == {"": 5, "B": 2, "a": 1, "￿": 5, "😀": 2, None: 1}


def test_repeats_by_integer_part_of_rate_and_samples_fractional_part(spark):
    docs_df = spark.range(9000).selectExpr(
        "id AS doc_id", "array('a', NULL, 'unrated')[int(id % 3)] AS source"
    )
    rates_df = table(
        spark, [("a", 2.25, 0), (None, 0.5, 0)], "source string, rate double, seed int"
    )
    copy_counts = Counter(collect_tuples(mixing.mix_documents(docs_df, rates_df)))
    histogram = Counter((source, copies) for (_, source), copies in copy_counts.items())
    assert histogram == pytest.approx(
        {("a", 2): 2250, ("a", 3): 750, (None, 1): 1500}, abs=100
    )
    assert (
        Counter(collect_tuples(mixing.mix_documents(docs_df.repartition(5), rates_df)))
        == copy_counts
    )


def test_upsampling_preserves_edge_case_rows(spark):
    rows = [
        *((*row, None) for row in make_edge_case_rows()),
        (99, "word " * 900_000, "large"),
    ]
    docs_df = with_clashing_columns(
        table(spark, rows, "doc_id long, text string, source string")
    )
    rates_df = recipe.mix_rates(mixing.document_sizes(docs_df))
    size = sum(len(split_words(text)) for _, text, _ in rows[:-1])
    assert collect_tuples(rates_df.where("source IS NULL").drop("seed")) == [
        (None, size, 2 * size, 2)
    ]
    mixed_df = mixing.mix_documents(docs_df, rates_df).where("source IS NULL")
    assert mixed_df.columns == docs_df.columns
    assert Counter(row[:3] for row in collect_tuples(mixed_df)) == Counter(
        rows[:-1] * 2
    )


def test_sample_corpus_mix_is_within_tolerance_of_source_targets(spark, data_dir):
    source_by_doc_id = dict(read_sample_rows(data_dir, "documents", "doc_id", "source"))
    mix_pdf = jobs.source_mix(spark, data_dir).toPandas()
    texts = read_sample_rows(data_dir, "documents", "doc_id", "text")
    assert dict(zip(mix_pdf.doc_id, mix_pdf["size"])) == {
        doc_id: len(split_words(text)) for doc_id, text in texts
    }

    by_source = mix_pdf.groupby(mix_pdf.doc_id.map(source_by_doc_id))
    sizes = by_source["size"].sum().to_dict()
    targets = reference_targets(
        sizes,
        {source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted(sizes))},
    )
    assert by_source.target.first().to_dict() == pytest.approx(targets)
    assert (mix_pdf.taken <= 2 * mix_pdf["size"]).all()
    assert by_source.taken.sum().to_dict() == pytest.approx(targets, rel=0.05)
