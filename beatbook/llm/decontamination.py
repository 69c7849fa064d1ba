"""Detect benchmark contamination with an Aho-Corasick automaton, in one corpus scan and without a shuffle.

The corpus and benchmark are normalised the same way: A-Z is lowercased, and text is split into words
on ASCII punctuation, whitespace and control characters. The search patterns are all word n-grams
(sliding windows) of the benchmark's questions and answers.
"""

import math
import re
from collections.abc import Iterable, Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, lit, pmod, struct, xxhash64

from beatbook.llm.columns import text_of
from beatbook.llm.tables import store
from beatbook.llm.tasks import map_column
from beatbook.settings import Setting

WINDOW_WORDS = 10

# Memory budget per automaton. Larger benchmarks are split into shards, with one corpus scan per shard.
AUTOMATON_BYTES = Setting("spark.beatbook.automatonBytes", 256 * 1024 * 1024)

_BYTES_PER_NODE = 64
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if _WORD.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()
_OVERLAP_SCHEMA = (
    "struct<n_words: long, n_hit: long, item_ids: array<string>,"
    " spans: array<struct<first_word: long, end_word: long, start: long, end: long>>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    item_texts: Sequence[str] = ("text",),
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, matched word count (``n_hit``), ``item_ids`` and ``spans``.

    `item_texts` names the benchmark's question and answer columns. A text shorter than `window_words` is
    used whole as one pattern; a text with no words is skipped. ``item_ids`` holds the distinct IDs of
    matched items as sorted strings; items with a null ID still match but are not listed. Each span is a
    maximal run of matched words, as end-exclusive word indices and code point offsets in the original text.

    Null text has no words. Duplicate rows are preserved, and other columns are ignored. An empty
    corpus returns no rows, and an empty benchmark produces no matches.
    """
    scanned = _scan(docs.select("doc_id", "text"), benchmark, window_words, item_texts)
    return scanned.select("doc.doc_id", "overlap.*")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    item_texts: Sequence[str] = ("text",),
) -> DataFrame:
    """Return the rows with no `find_contamination` matches, preserving all columns regardless of name."""
    return (
        _scan(docs, benchmark, window_words, item_texts)
        .where("overlap.n_hit = 0")
        .select("doc.*")
    )


def _scan(
    docs: DataFrame, benchmark: DataFrame, window_words: int, item_texts: Sequence[str]
) -> DataFrame:
    texts = explode(array(*map(text_of, item_texts))).alias("text")
    items = benchmark.select(col("item_id").cast("string"), texts).distinct()
    # Each byte appears in at most `window_words` n-grams, which bounds the node count before collecting any items.
    n_bytes = items.agg(expr("coalesce(sum(octet_length(text) + 2), 0)")).first()[0]
    n_shards = (
        math.ceil(
            n_bytes
            * window_words
            * _BYTES_PER_NODE
            / AUTOMATON_BYTES.of(docs.sparkSession)
        )
        or 1
    )

    df = docs.select(
        struct("*").alias("doc"), lit(None).cast(_OVERLAP_SCHEMA).alias("overlap")
    )
    for shard in range(n_shards):
        shard_items = items.where(pmod(xxhash64("item_id", "text"), n_shards) == shard)
        df = (store(df) if shard else df).withColumn(
            "overlap", _accumulate_overlap(shard_items, window_words)
        )
    return df


def _accumulate_overlap(items: DataFrame, window_words: int) -> Column:
    spark = items.sparkSession
    automaton = spark.sparkContext.broadcast(
        _build_automaton(items.collect(), window_words)
    )

    def scan_batch(batch: pa.StructArray) -> list[tuple]:
        texts = batch.field("text").cast(pa.large_binary()).to_pylist()
        overlaps = batch.field("overlap").to_pylist()
        return [
            _scan_overlap(automaton.value, text, prior_overlap)
            for text, prior_overlap in zip(texts, overlaps)
        ]

    return map_column(
        spark,
        struct(text_of("doc.text").alias("text"), "overlap"),
        scan_batch,
        _OVERLAP_SCHEMA,
    )


def _words(text: bytes) -> list[bytes]:
    return text.translate(_BYTE_NORMALIZATION_TABLE).split()


def _pad_words(words: list[bytes]) -> str:
    """Join and pad words with spaces so only whole words match. Latin-1 maps each byte to one character."""
    return f" {b' '.join(words).decode('latin-1')} "


def _build_automaton(
    items: Iterable[tuple[str | None, str]], window_words: int
) -> ahocorasick.Automaton:
    """Build an automaton that maps each n-gram to its ID, word count and benchmark item IDs."""
    ngrams: dict[str, tuple[int, int, set[str]]] = {}
    for item_id, text in items:
        words = _words(text.encode())
        length = min(len(words), window_words)
        for start in range(len(words) - length + 1 if words else 0):
            _, _, item_ids = ngrams.setdefault(
                _pad_words(words[start : start + length]), (len(ngrams), length, set())
            )
            item_ids.update({item_id} - {None})
    automaton = ahocorasick.Automaton()
    for ngram, value in ngrams.items():
        automaton.add_word(ngram, value)
    automaton.make_automaton()
    return automaton


def _scan_overlap(
    automaton: ahocorasick.Automaton, text: bytes, prior_overlap: dict | None
) -> tuple:
    """Scan a text for matches and merge them with the results from earlier benchmark shards."""
    words = _words(text)
    normalized = _pad_words(words)
    matches = (
        [(span["first_word"], span["end_word"]) for span in prior_overlap["spans"]]
        if prior_overlap
        else []
    )
    items_by_ngram = {None: prior_overlap["item_ids"]} if prior_overlap else {}
    position = end_word = 0
    for match_end, (ngram_id, length, item_ids) in (
        automaton.iter(normalized) if len(automaton) else ()
    ):
        position, end_word = match_end, end_word + normalized.count(
            " ", position, match_end
        )
        matches.append((end_word - length, end_word))
        items_by_ngram[ngram_id] = item_ids
    if not matches:
        return len(words), 0, [], []
    offsets = [word.span() for word in _WORD.finditer(text.decode())]
    spans = [
        (start, end, offsets[start][0], offsets[end - 1][1])
        for start, end in _merge_spans(sorted(matches))
    ]
    n_hit = sum(end - start for start, end, _, _ in spans)
    return len(words), n_hit, sorted(set().union(*items_by_ngram.values())), spans


def _merge_spans(spans: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    start, end = spans[0]
    for next_start, next_end in spans:
        if next_start > end:
            yield start, end
            start = next_start
        end = max(end, next_end)
    yield start, end
