"""Test the decontamination automaton against a brute-force n-gram search."""

import random
import re
from collections import Counter

import pytest

from beatbook.llm import jobs, statements
from beatbook.llm.decontamination import (
    AUTOMATON_BYTES,
    drop_contaminated,
    find_contamination,
)
from tests.helpers import assert_same_rows, configured, collect_tuples
from tests.llm.helpers import (
    ascii_lower,
    make_documents_df,
    make_edge_case_rows,
    get_executed_plan,
    run_sql,
    table,
)

ITEMS_SCHEMA = "item_id long, text string"


def reference_overlap(text: str | None, items: list[tuple], window_words: int) -> tuple:
    def tokenize(raw_text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(raw_text))

    words = tokenize(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        n = min(window_words, len(tokenize(item_text)))
        ngrams = {
            tuple(tokenize(item_text)[start : start + n])
            for start in range(len(tokenize(item_text)) - n + 1)
        }
        for start in range(len(words) if n else 0):
            if tuple(words[start : start + n]) in ngrams:
                matched_positions.update(range(start, start + n))
                item_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        tuple(sorted(map(str, item_ids - {None}))),
    )


@pytest.mark.parametrize(
    "settings", [{}, {AUTOMATON_BYTES.key: 20_000}], ids=["one automaton", "several"]
)
def test_finds_all_ngram_matches(spark, settings):
    rng = random.Random(1)

    def random_text(n_words: int) -> str:
        return "".join(
            rng.choice(["a", "A", "aa", "é", "É"]) + rng.choice([" ", "_", ",\n"])
            for _ in range(n_words)
        )

    items = [
        (item_id, random_text(n_words))
        for item_id, n_words in zip([2, 10, 3, 3, None], [3, 4, 9, 12, 5])
    ]
    items += [items[0], (7, items[1][1]), (8, None), (9, "?!"), (11, "ONE")]
    rows = make_edge_case_rows(*(random_text(rng.randrange(80)) for _ in range(60)))
    with configured(spark, settings):
        actual = find_contamination(
            make_documents_df(spark, rows),
            table(spark, items, ITEMS_SCHEMA),
            window_words=4,
        ).collect()
    expected = Counter(
        (doc_id, *reference_overlap(text, items, 4)) for doc_id, text in rows
    )
    assert (
        Counter(
            (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids)) for row in actual
        )
        == expected
    )


def test_question_and_answer_spans_use_original_text_offsets(spark):
    benchmark_df = table(
        spark,
        [("q1", "What is the café's name?", "Le Chat")],
        "item_id string, q string, a string",
    )
    text = "😀 So...  WHAT is\nthe café's   name?! Not le chateau but (le chat)."
    result_df = find_contamination(
        make_documents_df(spark, [(1, text)]), benchmark_df, item_texts=["q", "a"]
    )
    assert [text[span.start : span.end] for span in result_df.first().spans] == [
        "WHAT is\nthe café's   name",
        "le chat",
    ]
    assert "Exchange" not in get_executed_plan(result_df)


@pytest.mark.parametrize(
    ("items", "kept"), [([(1, "the answer")], [2, 3, 3]), ([], [1, 2, 3, 3])]
)
def test_preserves_uncontaminated_rows_and_input_columns(spark, items, kept):
    docs_df = make_documents_df(
        spark, [(1, "The answer."), (2, None), (3, "the answers"), (3, "the answers")]
    )
    clean_df = drop_contaminated(docs_df, table(spark, items, ITEMS_SCHEMA))
    assert (clean_df.columns, sorted(row[0] for row in collect_tuples(clean_df))) == (
        docs_df.columns,
        kept,
    )


def test_sample_corpus_overlap_matches_reference_sql(spark, data_dir):
    expected = run_sql(data_dir, statements.BENCHMARK_OVERLAP)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(jobs.benchmark_overlap(spark, data_dir).drop("spans"), expected)
