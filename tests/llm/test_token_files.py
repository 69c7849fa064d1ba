"""Tests that compare token IDs with the `tokenizers` library and check round trips through rANS blocks and token files."""

import itertools
import struct
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer, pre_tokenizers

from beatbook.llm import jobs, rans, recipe, token_files
from beatbook.llm.subwords import TextEncoder, WordCache
from beatbook.llm.tables import tokenizer_path
from tests.helpers import collect_tuples
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_TEXT_STRATEGY,
    make_documents_df,
    make_edge_case_rows,
    read_sample_rows,
)


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def assert_same_ids(
    encoder: TextEncoder, tokenizer: Tokenizer, texts: list[str]
) -> None:
    ids, offsets = encoder.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        reference_token_ids(tokenizer, text) for text in texts
    ]


@pytest.fixture(
    scope="module", params=[recipe.OUTPUT_TOKENIZER, recipe.COUNTING_TOKENIZER]
)
def encoder_and_library(request):
    return TextEncoder(tokenizer_path(request.param), end_id=1), Tokenizer.from_file(
        tokenizer_path(request.param)
    )


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path(recipe.OUTPUT_TOKENIZER))


@settings(max_examples=100, deadline=None)
@given(strategies.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=10))
def test_per_word_encoding_matches_full_text_encoding(encoder_and_library, texts):
    assert_same_ids(*encoder_and_library, texts)


def test_token_ids_match_library_for_character_class_combinations(encoder_and_library):
    assert_same_ids(
        *encoder_and_library,
        list(map("".join, itertools.product(" \n\xa0'sÉ×1.́", repeat=4))),
    )


def test_falls_back_to_full_text_encoding_for_context_dependent_tokenizer(tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_path(recipe.COUNTING_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "other.json"))
    assert_same_ids(
        TextEncoder(str(tmp_path / "other.json"), end_id=1),
        tokenizer,
        EDGE_CASE_TEXTS[1:-1],
    )


def test_full_cache_retains_earliest_entries():
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.extend(words) or [[int(word)] for word in words],
        np.dtype("u2"),
        2000,
    )
    words = pa.array(map(str, range(100))).dictionary_encode()
    for _ in range(2):
        assert cache.encode(words, np.array([0, 100]), end_id=7)[0].tolist() == [
            *range(100),
            7,
        ]
    assert (cache_misses.count("0"), cache_misses.count("99")) == (1, 2)


@pytest.mark.parametrize("n_symbols", [0, 1, 255, 256, 70_001, 1_200_003])
def test_block_supports_full_and_random_access_decoding(n_symbols):
    symbols = np.random.default_rng(n_symbols).zipf(1.3, n_symbols) % 70_000
    coder = rans.Coder(rans.scale_counts(np.bincount(symbols)))
    block = coder.encode(symbols)
    for start, end in [
        (0, None),
        (n_symbols // 2, n_symbols // 2 + 9),
        (n_symbols // 3, 2 * n_symbols),
    ]:
        np.testing.assert_array_equal(
            coder.decode(block, start, end), symbols[start:end]
        )


def test_block_size_is_near_entropy_and_corruption_is_confined_to_one_segment():
    symbols = np.random.default_rng(1).zipf(1.3, 1_200_000) % 5000
    counts = np.bincount(symbols)
    coder = rans.Coder(rans.scale_counts(counts))
    block = coder.encode(symbols)
    assert (
        8 * len(block.payload) < -1.01 * np.log2(counts[symbols] / len(symbols)).sum()
    )

    # Simulate corruption with a single bit flip and a truncated payload.
    flipped_block = block._replace(
        payload=bytes([block.payload[0] ^ 1]) + block.payload[1:]
    )
    for corrupt_block in (flipped_block, block._replace(payload=block.payload[:-5])):
        with pytest.raises(rans.CorruptBlockError):
            coder.decode(corrupt_block)
    np.testing.assert_array_equal(
        coder.decode(flipped_block, 600_000), symbols[600_000:]
    )


def test_edge_case_rows_round_trip_in_order_across_blocks_and_shards(
    spark, tokenizer, tmp_path
):
    rows = [*make_edge_case_rows("first"), *[(3, "a hot row")] * 300][::-1]
    output_dir = str(tmp_path / "tokens")
    tokenizer_file = tokenizer_path(recipe.OUTPUT_TOKENIZER)
    token_files.write_tokens(
        make_documents_df(spark, rows),
        output_dir,
        tokenizer_file,
        end_id=1,
        block_tokens=100,
        shard_tokens=50_000,
    )

    actual = token_files.read_documents(spark, output_dir).orderBy("start").collect()
    expected = Counter(
        (doc_id, tuple(reference_token_ids(tokenizer, text))) for doc_id, text in rows
    )
    assert Counter((row.doc_id, tuple(row.ids)) for row in actual) == expected
    assert [row.doc_id for row in actual] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in actual] == [
        0,
        *itertools.accumulate(len(row.ids) for row in actual[:-1]),
    ]
    hot_key_blocks_df = spark.read.parquet(f"{output_dir}/blocks").where(
        "array_contains(doc_ids, 3)"
    )
    assert hot_key_blocks_df.select("shard").distinct().count() > 2

    parts = (
        token_files.read_range(spark, output_dir, 150, 2000).orderBy("start").collect()
    )
    stream = [token for row in actual for token in row.ids]
    assert (parts[0].start, [token for part in parts for token in part.ids]) == (
        150,
        stream[150:2000],
    )


def test_sample_corpus_round_trip_checksums_match_library(spark, data_dir, tokenizer):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_sample_rows(data_dir, "documents", "doc_id", "text")
    ):
        ids = reference_token_ids(tokenizer, text)
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        start += len(ids)
    assert sorted(collect_tuples(jobs.token_stream(spark, data_dir))) == expected
