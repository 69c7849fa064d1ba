"""Tests that compare token counts from the compiled transducers with the `tokenizers` library."""

import itertools
import random
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from beatbook.llm import jobs, recipe, token_counts, transducers
from beatbook.llm.tables import tokenizer_path
from beatbook.llm.transducers import (
    CHUNK,
    Transducer,
    running_totals,
    to_chunks,
    transduce,
)
from tests.helpers import collect_tuples
from tests.llm.helpers import (
    EDGE_CASE_TEXT_STRATEGY,
    make_documents_df,
    make_edge_case_rows,
    get_executed_plan,
    read_sample_rows,
)


@pytest.fixture(scope="module")
def counter():
    return token_counts.TokenCounter(tokenizer_path(recipe.COUNTING_TOKENIZER))


@pytest.fixture(scope="module")
def library_counts():
    tokenizer = Tokenizer.from_file(tokenizer_path(recipe.COUNTING_TOKENIZER))
    return lambda texts: [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def test_composed_transitions_match_sequential_run_when_states_never_converge():
    symbols = np.random.default_rng(1).integers(0, 7, 37 * CHUNK)
    transducer = Transducer(0, lambda total, symbol: ((total + symbol) % 7,) * 2)
    expected = np.cumsum(symbols) % 7
    assert transduce(transducer, symbols).tolist() == expected.tolist()
    totals = running_totals(transducer, to_chunks(symbols))
    assert totals.tolist() == np.cumsum(expected)[CHUNK - 1 :: CHUNK].tolist()


@settings(max_examples=40, deadline=None)
@given(strategies.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=30))
def test_counts_match_library_for_arbitrary_text(counter, library_counts, texts):
    texts = [*texts, "".join(texts)]
    assert counter.count(pa.array(texts)).tolist() == library_counts(texts)


def test_counts_match_library_for_character_class_combinations(counter, library_counts):
    texts = list(
        map("".join, itertools.product([*" \n'srel1!", "<|endoftext|>"], repeat=4))
    )
    assert counter.count(pa.array(texts)).tolist() == library_counts(texts)


def test_counts_match_library_for_multi_chunk_pretokens_when_transition_table_resets(
    counter, library_counts, monkeypatch
):
    monkeypatch.setattr(transducers, "_MAX_TRANSITIONS", 0)
    monkeypatch.setattr(transducers, "_CHUNKS_PER_BLOCK", 7)
    rng = random.Random(2)
    for alphabet in (string.ascii_lowercase, "aeht", "01", "-=*.", "漢字かな"):
        texts = ["".join(rng.choices(alphabet, k=3000)), "x" + alphabet[0] * 2000]
        assert counter.count(pa.array(texts)).tolist() == library_counts(texts)


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        token_counts.TokenCounter(tokenizer_path(recipe.OUTPUT_TOKENIZER))


def test_counts_tokens_in_edge_case_rows_without_shuffle(spark, library_counts):
    doc_ids, texts = zip(*make_edge_case_rows())
    counts_df = token_counts.count_tokens(
        make_documents_df(spark, make_edge_case_rows()),
        tokenizer_path(recipe.COUNTING_TOKENIZER),
    )
    expected = zip(
        doc_ids, (len((text or "").encode()) for text in texts), library_counts(texts)
    )
    assert Counter(
        collect_tuples(counts_df.select("doc_id", "n_bytes", "n_tokens"))
    ) == Counter(expected)
    assert "Exchange" not in get_executed_plan(counts_df)


def test_sample_corpus_counts_match_library(spark, data_dir, library_counts):
    doc_ids, texts = zip(
        *sorted(read_sample_rows(data_dir, "documents", "doc_id", "text"))
    )
    expected = [
        (doc_id, n, n > 1024) for doc_id, n in zip(doc_ids, library_counts(texts))
    ]
    assert (
        sorted(collect_tuples(jobs.token_counts(spark, data_dir).drop("n_bytes")))
        == expected
    )
