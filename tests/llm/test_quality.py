"""Tests that compare quality signals with a pure Python reference, and filter decisions with held-out labels."""

import math
import random
import re
from collections import Counter

import pytest

from beatbook.llm import quality, recipe
from beatbook.llm.tables import read
from tests.helpers import collect_tuples
from tests.llm.helpers import (
    make_documents_df,
    make_edge_case_rows,
    get_executed_plan,
    read_sample_rows,
    table,
    split_words,
)

NEUTRAL_NGRAM_RATIO = quality.NgramRatio((0.0,))


def reference_signals(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def make_distinct_word_text(n_words: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{index}" for index in range(n_words))


def test_signals_match_reference_for_edge_case_and_repetitive_texts(spark):
    rng = random.Random(1)
    fragments, weights = ["a ", "b ", "a\n", "#b\r\n", " \n"], [9, 9, 1, 1, 1]
    random_texts = [
        "".join(rng.choices(fragments, weights, k=k)) for k in range(0, 120, 3)
    ]
    repeated_phrase = (
        f"{make_distinct_word_text(9, 'r')} {make_distinct_word_text(9, 'r')}"
    )
    boundary_texts = [
        make_distinct_word_text(19),
        make_distinct_word_text(20),
        *(f"{repeated_phrase} {make_distinct_word_text(n)}" for n in (41, 42)),
    ]
    rows = make_edge_case_rows(*boundary_texts, *random_texts)
    quality_df = quality.evaluate_quality(
        make_documents_df(spark, rows), NEUTRAL_NGRAM_RATIO
    )
    expected = [(doc_id, *reference_signals(text)) for doc_id, text in rows]
    assert Counter(collect_tuples(quality_df)) == Counter(
        (*row, not row[-1], 0) for row in expected
    )
    assert [row[-1] for row in expected[:4]] == [True, False, True, False]
    assert not re.search("Python|Pandas|Arrow|Exchange", get_executed_plan(quality_df))


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    raw_df = make_documents_df(spark, [(1, "a b"), (2, "a !!"), (3, None)])
    model = quality.NgramRatio.fit(raw_df.where("doc_id = 1"), raw_df)
    scores_df = quality.evaluate_quality(
        make_documents_df(spark, [(1, "a b"), (2, "a!!")]), model
    ).select("doc_id", "score")
    # Half of each text's n-grams are equally frequent in the trusted and raw corpora. The rest have an expected count of 0.5.
    assert dict(collect_tuples(scores_df)) == pytest.approx(
        {1: math.log(3 / 2.5) / 2, 2: math.log(2 / 2.5) / 2}, abs=1e-4
    )


def test_filters_by_rules_only_without_trusted_documents(spark):
    docs_df = make_documents_df(
        spark,
        [
            *[(1, make_distinct_word_text(30))] * 2,
            (2, None),
            (None, "!! " * 7 + make_distinct_word_text(20)),
        ],
    )
    labels_df = table(
        spark,
        [(1, 1, 1), (1, None, 0), (None, 1, 0)],
        "doc_id long, quality int, toxic int",
    )
    filtered_df = quality.filter_by_quality(
        docs_df, recipe.train_quality_model(docs_df, labels_df)
    )
    assert (
        filtered_df.columns,
        Counter(row.doc_id for row in filtered_df.collect()),
    ) == (docs_df.columns, {1: 2, None: 1})


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_predictions_match_held_out_labels(spark, data_root, scale):
    corpus_dir = str(data_root / scale)
    docs_df = read(spark, corpus_dir, "documents")
    model = recipe.train_quality_model(
        docs_df, read(spark, corpus_dir, "labels").where("doc_id % 3 > 0")
    )
    results_by_id = {
        row.doc_id: row for row in quality.evaluate_quality(docs_df, model).collect()
    }
    for doc_id, text in read_sample_rows(corpus_dir, "documents", "doc_id", "text"):
        assert results_by_id[doc_id][1:7] == reference_signals(text)
    labels = read_sample_rows(corpus_dir, "labels", "doc_id", "quality")
    held_out = [
        (results_by_id[doc_id], label) for doc_id, label in labels if doc_id % 3 == 0
    ]
    is_correct = [
        row.kept == bool(label) for row, label in held_out if not row.base_failed
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)
