"""Tests for the unigram baseline and the attention model, using reference implementations and probability invariants."""

import itertools
import math
import tracemalloc
import zlib
from collections import Counter
from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from beatbook.llm import jobs, ragged, recipe
from beatbook.llm.attention import _TOKENS_PER_BATCH, Architecture, AttentionModel
from beatbook.llm.lm_scoring import most_frequent_words, score_documents, train_model
from beatbook.llm.subwords import WordEncoder
from beatbook.llm.tables import tokenizer_path
from tests.helpers import collect_tuples
from tests.llm.helpers import (
    ascii_lower,
    make_documents_df,
    make_edge_case_rows,
    read_sample_rows,
    table,
    split_words,
)

VOCABULARY = list("$abcde")
TINY_ARCHITECTURE = Architecture(width=4, window=6, overlap=2, n_classes=4)


def reference_baseline(rows: list[tuple], is_held_out) -> list[tuple]:
    tokenized_docs = [
        (doc_id, [*split_words(ascii_lower(text)), None]) for doc_id, text in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    return [
        (
            doc_id,
            is_held_out(doc_id),
            len(tokens),
            sum(token in counts for token in tokens),
            total,
        )
        + (
            pytest.approx(
                sum(
                    math.log10((counts[token] + 1) / (total + len(counts) + 1))
                    for token in tokens
                )
            ),
        )
        for doc_id, tokens in tokenized_docs
    ]


def sort_by_id(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: (row[0] or 0, row[0] is None, row[2]))


def score_texts(model: AttentionModel, *texts: list[int]) -> np.ndarray:
    return model.log10_probabilities(
        np.concatenate(texts), ragged.offsets_of(list(map(len, texts)))
    )


def reference_score(model: AttentionModel, text: list[int]) -> float:
    layers = model._layers()
    paths = model.paths
    window = model.architecture.window
    overlap = model.architecture.overlap
    total = 0.0
    for position, target in enumerate(text):
        start = max(0, position - overlap) // (window - overlap) * (window - overlap)
        context = (
            layers.embedding[[0, *text][start : position + 1]]
            + layers.position[: position + 1 - start]
        )
        attention = 2 ** (context[-1] @ layers.query_key @ context.T)
        hidden = context[-1] + attention / attention.sum() @ context @ layers.value
        class_odds = model.class_priors * 2 ** (layers.output @ hidden)
        total += math.log10(class_odds[model.token_class[target]] / class_odds.sum())
        for step in range(paths.offsets[target], paths.offsets[target + 1]):
            logit = paths.usual_logits[step] + paths.sides[step] * (
                layers.fork[paths.forks[step]] @ hidden
            )
            total -= math.log10(1 + 2**-logit)
    return total


def make_alternating_token_texts(seed: int, n_texts: int) -> list[list[int]]:
    """Generate texts that alternate two random tokens, so predicting a token requires attending two positions back."""
    return [
        [*pair.tolist() * 12, 0]
        for pair in np.random.default_rng(seed).integers(1, 6, (n_texts, 2))
    ]


def train_attention_model(
    texts: list[list[int]], vocabulary_size: int
) -> AttentionModel:
    ids = np.concatenate(texts)
    vocabulary = [f"{token:04d}" for token in range(vocabulary_size)]
    model = AttentionModel.untrained(
        np.bincount(ids, minlength=vocabulary_size), vocabulary, Architecture()
    )
    model.train(ids, ragged.offsets_of(list(map(len, texts))), np.random.default_rng(0))
    return model


@pytest.fixture
def random_model() -> AttentionModel:
    model = AttentionModel.untrained(
        np.array([3, 9, 1, 4, 0, 7]), VOCABULARY, TINY_ARCHITECTURE
    )
    return replace(
        model, weights=np.random.default_rng(1).normal(0, 0.5, model.weights.shape)
    )


@pytest.mark.parametrize("length", range(15))
def test_next_token_probabilities_sum_to_one(random_model, length):
    prefix = [1 + position * position % 5 for position in range(length)]
    *scores, _ = score_texts(
        random_model, *itertools.chain(*(([*prefix, token], [0]) for token in range(6)))
    )
    prefix_score = score_texts(random_model, prefix, [0])[0] if prefix else 0
    assert (10 ** (np.array(scores[::2]) - prefix_score)).sum() == pytest.approx(
        1, rel=1e-5
    )


def test_score_is_independent_of_other_texts_in_batch(random_model):
    texts = [[0], *make_alternating_token_texts(2, 500), [3, 0]]
    individual_scores = [
        score_texts(random_model, texts[index])[0] for index in (0, 400, -1)
    ]
    assert score_texts(random_model, *texts)[[0, 400, -1]] == pytest.approx(
        individual_scores
    )


def test_gradient_matches_finite_differences(random_model):
    text = [1, 2, 3, 4, 5, 2, 2, 1, 0]
    (batch,) = random_model._batches(np.array(text), np.array([0, len(text)]))
    _, gradient = random_model._gradient(random_model._layers(), batch)
    for index in np.ndindex(gradient.shape):
        perturbed = random_model.copy()
        perturbed.weights[index] += 1e-6
        slope = (
            (score_texts(random_model, text) - score_texts(perturbed, text))[0]
            / 1e-6
            / math.log10(2)
        )
        assert gradient[index] * _TOKENS_PER_BATCH == pytest.approx(
            slope, rel=1e-3, abs=1e-4
        )


@pytest.mark.parametrize(
    "sizes", [(4, 6, 2, 4), (3, 5, 0, 1), (1, 4, 3, 1000), (2, 1, 0, 2)]
)
def test_scores_and_gradients_match_per_token_reference(sizes):
    model = AttentionModel.untrained(
        np.array([3, 9, 1, 4, 0, 7]), VOCABULARY, Architecture(*sizes)
    )
    model = replace(
        model, weights=np.random.default_rng(1).normal(0, 0.5, model.weights.shape)
    )
    texts = [[0], [5, 2, 2, 4, 5, 5, 4, 2, 5, 2, 4, 0], [4, 0], [2, 5, 4, 4, 2, 0]]
    expected = [reference_score(model, text) for text in texts]
    assert score_texts(model, *texts) == pytest.approx(expected)

    (batch,) = model._batches(
        np.concatenate(texts),
        ragged.offsets_of(list(map(len, texts))),
        np.random.default_rng(0),
    )
    row_indices, row_gradients = model._gradient(model._layers(), batch)
    gradient = np.zeros_like(model.weights)
    gradient[row_indices] = row_gradients
    for index in np.ndindex(gradient.shape):
        perturbed = model.copy()
        perturbed.weights[index] += 1e-6
        slope = (
            (sum(expected) - sum(reference_score(perturbed, text) for text in texts))
            / 1e-6
            / math.log10(2)
        )
        assert gradient[index] * _TOKENS_PER_BATCH == pytest.approx(
            slope, rel=1e-3, abs=1e-4
        )


def test_attention_is_computed_once_per_token_in_overlapping_windows(random_model):
    text = [*[1, 2, 3] * 7, 0]
    (batch,) = random_model._batches(np.array(text), np.array([0, len(text)]))
    assert (
        random_model._forward(random_model._layers(), batch).attended.size
        == len(text) * TINY_ARCHITECTURE.width
    )


def test_attention_computes_few_exponentials_for_masked_positions(monkeypatch):
    model = train_attention_model(make_alternating_token_texts(2, 500), 6)
    text = [*np.random.default_rng(0).integers(1, 6, 200).tolist(), 0]
    assert score_texts(model, text) == pytest.approx(
        [reference_score(model, text)], rel=1e-5
    )

    (batch,) = model._batches(np.array(text), np.array([0, len(text)]))
    monkeypatch.setattr(np, "exp", Mock(wraps=np.exp))
    activations = model._forward(model._layers(), batch)
    n_computed = (
        sum(call.args[0].size for call in np.exp.call_args_list)
        - activations.class_odds.size
    )
    assert 1 <= n_computed / sum(map(np.count_nonzero, activations.attention)) < 1.15


def test_gradient_peak_memory_is_bounded_per_visited_tree_node():
    ids = np.random.default_rng(0).integers(0, 2048, 1500)
    model = train_attention_model([ids], 2048)
    (batch,) = model._batches(ids, np.array([0, len(ids)]))
    path_vector_bytes = (
        np.diff(model.paths.offsets)[ids].sum() * model.weights[0].nbytes
    )
    tracemalloc.start()
    try:
        model._gradient(model._layers(), batch)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes / path_vector_bytes < 6


@pytest.mark.parametrize("n_classes", [1, 4, 1000])
def test_untrained_model_matches_add_one_smoothed_unigram(n_classes):
    counts = np.array([3, 9, 1, 4, 0, 7])
    texts = [[token, 0] for token in range(6)]
    model = AttentionModel.untrained(
        counts, VOCABULARY[::-1], replace(TINY_ARCHITECTURE, n_classes=n_classes)
    )
    assert score_texts(model, *texts) == pytest.approx(
        np.log10((counts + 1) / 30)[texts].sum(axis=1)
    )


def test_context_distinguishes_tokens_in_same_class():
    repeated_pairs = [[token, token, 0] for token in range(1, 201)]
    model = train_attention_model(repeated_pairs * 50, 201)
    same_class_pairs = [
        [a, b, 0]
        for a, b in itertools.pairwise(range(1, 201))
        if model.token_class[a] == model.token_class[b]
    ]
    assert len(same_class_pairs) > 100
    assert (
        score_texts(model, *([a, a, 0] for a, _, _ in same_class_pairs))
        > score_texts(model, *same_class_pairs) + 1
    ).all()


def test_default_model_learns_dependency_across_forty_tokens():
    def make_text(first: int, last: int) -> list[int]:
        return [first, *[3] * 40, last, 0]

    model = train_attention_model([make_text(1, 1), make_text(2, 2)] * 8000, 4)
    assert (
        score_texts(model, make_text(1, 1), make_text(2, 2))
        > score_texts(model, make_text(1, 2), make_text(2, 1)) + 1
    ).all()


def test_model_averaging_learns_context_and_is_independent_of_partitioning(spark):
    rows = [
        (doc_id, np.array(text, np.uint16).tobytes())
        for doc_id, text in enumerate(make_alternating_token_texts(3, 12_000))
    ]
    encoded_df = table(spark, rows, "doc_id long, ids binary")
    model, repartitioned_model = (
        train_model(df, VOCABULARY, Architecture(), 40_000)
        for df in (encoded_df, encoded_df.repartition(5))
    )
    np.testing.assert_array_equal(model.weights, repartitioned_model.weights)
    # Without attention, each of the 24 tokens would have probability 1/5.
    assert score_texts(
        model, *make_alternating_token_texts(4, 100)
    ).mean() > 0.6 * 24 * math.log10(1 / 5)


@pytest.mark.parametrize("held_out", ["doc_id % 2 = 1", "true"])
def test_scores_edge_case_rows_with_partially_broadcast_vocabulary(spark, held_out):
    rows = make_edge_case_rows("The cat and THE dog", "the bird and the cat", "É é")
    path = tokenizer_path(recipe.SCORING_TOKENIZER)
    actual = sort_by_id(
        collect_tuples(
            score_documents(
                make_documents_df(spark, rows), expr(held_out), path, common_words=3
            )
        )
    )
    expected = reference_baseline(
        rows, lambda doc_id: held_out == "true" or (doc_id or 0) % 2 == 1
    )
    assert [row[:-1] for row in actual] == sort_by_id(expected)
    assert all(-math.inf < row[-1] < 0 for row in actual)


def test_model_outperforms_subword_unigram_on_held_out_documents(spark, data_dir):
    rows = sorted(read_sample_rows(data_dir, "documents", "doc_id", "text"))
    actual = sort_by_id(collect_tuples(jobs.language_model_scores(spark, data_dir)))
    assert [row[:-1] for row in actual] == reference_baseline(
        rows, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 7 == 2
    )

    encoder = WordEncoder(tokenizer_path(recipe.SCORING_TOKENIZER))
    words, offsets = ragged.split_lowercase_words(pa.array([text for _, text in rows]))
    ids, offsets = encoder.encode(words.dictionary_encode(), offsets)
    held_out = np.repeat([row[1] for row in actual], np.diff(offsets))
    counts = np.bincount(ids[~held_out], minlength=len(encoder.spellings)) + 1
    assert (
        sum(row[-1] for row in actual if row[1])
        > 0.9 * np.log10(counts / counts.sum())[ids[held_out]].sum()
    )


@pytest.mark.parametrize(
    ("max_words", "max_bytes", "n_kept"),
    [(4, 1003, 4), (3, 1003, 2), (4, 1000, 1), (4, 0, 0)],
)
def test_broadcast_vocabulary_respects_word_and_byte_limits(
    spark, max_words, max_bytes, n_kept
):
    rows = [("a", 90), ("x" * 1000, 20), ("b", 1), ("c", 1)]
    top_words_df = most_frequent_words(
        table(spark, rows, "word string, n_all long"), max_words, max_bytes
    )
    assert set(map(tuple, top_words_df.collect())) == set(rows[:n_kept])
