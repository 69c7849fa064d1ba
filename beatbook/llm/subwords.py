"""Subword tokenization using each tokenizer's native library, with a cache to avoid re-encoding repeated words."""

import functools
import itertools
import json
import re
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from beatbook.llm import ragged
from beatbook.llm.tasks import map_slices

_CACHE_BYTES = 48 * 1024 * 1024
_WORDS_PER_CALL = 512

# Letters that normalizers never combine with adjacent characters and that pre-tokenizer patterns never split.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")

# Tokenizer steps known never to depend on context across the boundaries from `_split_points`.
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]


def id_type(vocabulary_size: int) -> np.dtype:
    """Return the smallest supported dtype that can hold a vocabulary's token IDs."""
    return np.dtype(np.uint16 if vocabulary_size <= 1 << 16 else np.uint32)


def count_ids(df: DataFrame, vocabulary_size: int) -> np.ndarray:
    """Count the occurrences of each token ID in the binary ``ids`` column."""

    def count_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
        counts = np.bincount(
            ragged.from_binary(batch["ids"], id_type(vocabulary_size))[0]
        )
        return [np.flatnonzero(counts), counts[counts > 0]]

    partial_counts = map_slices(df.select("ids"), count_batch, "token long, n long")
    totals = partial_counts.groupBy("token").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(vocabulary_size, np.int64)
    counts[totals["token"].to_numpy()] = totals["n"].to_numpy()
    return counts


def is_plain_byte_level(spec: dict) -> bool:
    """Check that a tokenizer has no normalizer and pre-tokenizes with the standard byte-level BPE pattern."""
    splitter = spec["pre_tokenizer"] or {}
    is_standard = (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
    )
    return (
        is_standard
        and spec["normalizer"] is None
        and _added_tokens_are_independent(spec)
    )


class WordCache:
    """A per-worker cache that maps words to token IDs.

    When full, it evicts the newest entries, since the words seen first tend to be the most frequent.
    Words and IDs are stored in Arrow arrays with a sorted hash index, using a quarter of the memory of a dict.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], Iterable[list[int]]],
        dtype: np.dtype,
        max_bytes=_CACHE_BYTES,
    ):
        self._encode = encode
        self._dtype = dtype
        self._max_bytes = max_bytes
        # Entry 0 is a sentinel: the empty word, indexed under the maximum hash to keep every search in bounds.
        self._words = pa.array([""])
        self._ids = pa.array([b""])
        self._hashes = np.array([np.iinfo(np.int64).max])
        self._entries = np.zeros(1, np.int32)

    def encode(
        self, words: pa.DictionaryArray, offsets: np.ndarray, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token IDs and offsets for texts already split into words, appending `end_id` to each text."""
        entries = self._enter(words.dictionary.cast(pa.string()))
        ids, word_offsets = ragged.from_binary(
            self._ids.take(entries).take(words.indices), self._dtype
        )
        self._shrink()
        text_offsets = word_offsets[offsets]
        return np.insert(ids, text_offsets[1:], end_id), text_offsets + np.arange(
            len(offsets)
        )

    def _enter(self, distinct_words: pa.StringArray) -> np.ndarray:
        """Return each word's entry index, encoding and inserting any cache misses."""
        words = distinct_words.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(hash, words), np.int64, len(words))
        order = np.argsort(hashes)
        positions = np.empty(len(words), np.intp)
        positions[order] = np.searchsorted(self._hashes, hashes[order])
        entries = self._entries[positions]
        is_miss = pc.not_equal(self._words.take(entries), distinct_words).to_numpy(
            zero_copy_only=False
        )
        misses = np.flatnonzero(is_miss)
        misses_by_hash = order[is_miss[order]]

        batches = itertools.batched(words[misses], _WORDS_PER_CALL)
        ids = pa.array(
            [ids for batch in batches for ids in self._encode(list(batch))],
            pa.list_(pa.uint32()),
        )
        ids, offsets = ragged.from_lists(ids)
        entries[misses] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, distinct_words.take(misses)])
        self._ids = pa.concat_arrays(
            [
                self._ids,
                ragged.to_binary(ids.astype(self._dtype), offsets).cast(pa.binary()),
            ]
        )
        self._hashes = np.insert(
            self._hashes, positions[misses_by_hash], hashes[misses_by_hash]
        )
        self._entries = np.insert(
            self._entries, positions[misses_by_hash], entries[misses_by_hash]
        )
        return entries

    def _shrink(self) -> None:
        size_bytes = sum(
            array.nbytes
            for array in (self._words, self._ids, self._hashes, self._entries)
        )
        if size_bytes > self._max_bytes:
            n_kept = 1 + int(0.8 * len(self._words) * self._max_bytes / size_bytes)
            self._words, self._ids = self._words[:n_kept], self._ids[:n_kept]
            self._hashes, self._entries = (
                self._hashes[self._entries < n_kept],
                self._entries[self._entries < n_kept],
            )


class TextEncoder:
    """An encoder that exactly matches a ``tokenizers`` file's IDs, without truncation, padding or added special tokens.

    Tokenizers that may depend on context across words fall back to encoding whole texts, which is slower.
    Broadcast the encoder: the tokenizer and cache are initialized lazily, once per worker.
    """

    def __init__(self, path: str, end_id: int):
        self._json = Path(path).read_text(encoding="utf-8")
        spec = json.loads(self._json)
        self._by_word = is_plain_byte_level(spec) or _is_plain_word_level(spec)
        self.end_id = end_id
        self.vocabulary_size = (
            max(end_id, *Tokenizer.from_str(self._json).get_vocab().values()) + 1
        )
        self.dtype = id_type(self.vocabulary_size)

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return token IDs and offsets for the texts, appending `end_id` to each text."""
        data, offsets = ragged.from_binary(texts)
        is_boundary = (
            _split_points(data) if self._by_word else np.zeros(len(data) + 1, bool)
        )
        # Keep a text's trailing whitespace attached to what precedes it, regardless of the next text.
        last_byte_indices = offsets[offsets > 0] - 1
        is_boundary[last_byte_indices] &= ~_is_space(data[last_byte_indices])
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = ragged.to_binary(data, boundaries).dictionary_encode()
        return self._cache.encode(
            words, np.searchsorted(boundaries, offsets), self.end_id
        )

    @functools.cached_property
    def _cache(self) -> WordCache:
        tokenizer = Tokenizer.from_str(self._json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        by_word = self._by_word
        tokenize = tokenizer.model.tokenize
        translation_table = (
            [_pretokenize_character(tokenizer, chr(code)) for code in range(256)]
            if by_word
            else []
        )

        def encode(word: str) -> list[int]:
            # Normalization and pre-tokenization dominate the runtime, but reduce to a character lookup for plain words.
            if by_word and _PLAIN_WORD.fullmatch(word):
                return [
                    token.id for token in tokenize(word.translate(translation_table))
                ]
            return tokenizer.encode(word, add_special_tokens=False).ids

        return WordCache(functools.partial(map, encode), self.dtype)


class WordEncoder:
    """A SentencePiece encoder for texts already split into words. Broadcast it like a `TextEncoder`."""

    def __init__(self, path: str):
        self._model = Path(path).read_bytes()
        processor = SentencePieceProcessor(model_proto=self._model)
        self.spellings = processor.id_to_piece(list(range(processor.vocab_size())))
        self.end_id = processor.eos_id()
        self.dtype = id_type(len(self.spellings))

    def encode(
        self, words: pa.DictionaryArray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token IDs and offsets for the texts, appending `end_id` to each text."""
        return self._cache.encode(words, offsets, self.end_id)

    @functools.cached_property
    def _cache(self) -> WordCache:
        processor = SentencePieceProcessor(model_proto=self._model)
        return WordCache(functools.partial(processor.encode, num_threads=1), self.dtype)


def _pretokenize_character(tokenizer: Tokenizer, char: str) -> str:
    normalized = (
        tokenizer.normalizer.normalize_str(char)
        if tokenizer.normalizer is not None
        else char
    )
    return "".join(
        piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
    )


def _is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | (data - np.uint8(0x09) < 5)


def _split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of safe split points in UTF-8 bytes.

    Splits fall before a word's leading space, around a line break that precedes a word, and after a word's letters.
    """
    # All non-ASCII whitespace starts with one of the lead bytes C2, E1, E2 or E3.
    is_visible = (data > 0x20) & (data != 0xC2) & (data - np.uint8(0xE1) >= 3)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_letter[1:] |= (
        (data[:-1] == 0xC3)
        & (data[1:] != "×".encode()[1])
        & (data[1:] != "÷".encode()[1])
    )
    is_punct_or_digit = (data - np.uint8(ord("!")) <= ord(";") - ord("!")) | (
        data == ord("?")
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = _is_space(data[:-1]) & is_visible[1:]
    is_boundary[1:] |= is_boundary[:-1] & (data != 0x20)
    is_boundary[1:-1] |= is_letter[:-1] & is_punct_or_digit[1:]
    return is_boundary


def _added_tokens_are_independent(spec: dict) -> bool:
    """Check that no added token depends on its context, contains a split point, or can occur inside a plain word."""
    return not any(
        any(token[option] for option in ("single_word", "lstrip", "rstrip"))
        or _split_points(np.frombuffer(f"{token['content']}a".encode(), np.uint8)).any()
        or _PLAIN_WORD.fullmatch(token["content"])
        for token in spec["added_tokens"]
    )


def _is_plain_word_level(spec: dict) -> bool:
    splitter = spec["pre_tokenizer"] or {}
    normalizer = spec["normalizer"] or {"normalizers": []}
    first_step, *remaining_steps = splitter.get("pretokenizers") or [splitter]
    return (
        first_step == _WORD_SPLIT
        and all(
            step["type"] == "ByteLevel" and not step["add_prefix_space"]
            for step in remaining_steps
        )
        and all(
            step in _WORD_NORMALIZERS
            for step in normalizer.get("normalizers", [normalizer])
        )
        and _added_tokens_are_independent(spec)
    )
