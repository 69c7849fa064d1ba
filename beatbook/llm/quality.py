"""Evaluate document quality using native Spark expressions.

Two heuristics reject short or repetitive texts. The rest are filtered by the log-likelihood ratio of two
multinomials over hashed unigrams and bigrams, one fitted on trusted texts and one on the full raw corpus
(Xie et al., 2023). Punctuation runs count as tokens and case is preserved, since both help detect junk.
"""

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    broadcast,
    col,
    concat_ws,
    explode_outer,
    expr,
    from_json,
    get,
    greatest,
    least,
    length,
    lit,
    pmod,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from beatbook.llm.columns import let, text_of, split_words
from beatbook.llm.tables import hash_sample
from beatbook.operators.once import with_expensive_columns

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
BUCKETS = 1 << 14
MAX_TRUSTED = 20_000

# The raw corpus is mostly good text, so good text scores near 0 and low-quality text scores much lower.
THRESHOLD = -0.2

_TOKEN = r"[\p{L}\p{N}\p{M}]++|[^\s\p{L}\p{N}\p{M}]++"

# Additive smoothing pseudocount per bucket. Raw counts are scaled to the trusted total, so both are smoothed equally.
_SMOOTHING = 2


@dataclass(frozen=True)
class NgramRatio:
    """Hashed n-gram model storing the natural log of each bucket's trusted-to-raw probability ratio."""

    log_ratios: tuple[float, ...]

    @classmethod
    def fit(
        cls, trusted: DataFrame, raw: DataFrame, buckets: int = BUCKETS
    ) -> "NgramRatio":
        """Fit on the n-gram counts of ``text`` in both DataFrames. If either has no n-grams, all log ratios are 0."""
        hashed = [
            docs.select(_token_hashes(text_of()).alias("hashes"))
            for docs in (trusted, raw)
        ]
        tokens = (
            hashed[0]
            .withColumn("trusted", lit(True))
            .union(hashed[1].withColumn("trusted", lit(False)))
        )
        bucket_ids = _ngram_buckets(
            expr("get(hashes, place - 1)"), col("token"), buckets
        )
        counts = (
            tokens.select(
                "trusted", "hashes", posexplode_outer("hashes").alias("place", "token")
            )
            .where("token IS NOT NULL")
            .withColumn("bucket", explode_outer(array(*bucket_ids)))
            .groupBy("bucket")
            .agg(
                expr("count_if(trusted) AS trusted"),
                expr("count_if(NOT trusted) AS raw"),
            )
            .collect()
        )
        scale = sum(row.trusted for row in counts) / max(
            sum(row.raw for row in counts), 1
        )
        log_ratios = [0.0] * buckets
        for row in counts if any(row.raw for row in counts) else ():
            log_ratios[row.bucket] = round(
                math.log((row.trusted + _SMOOTHING) / (row.raw * scale + _SMOOTHING)), 4
            )
        return cls(tuple(log_ratios))

    def score(self, text: Column) -> Column:
        """Return the mean log-likelihood ratio of a text's n-grams, or 0 if it has none."""
        log_ratios = from_json(
            lit(json.dumps(self.log_ratios, separators=",:")), "array<double>"
        )

        def average_log_ratios(hashes: Column) -> Column:
            def score_token(token: Column, index: Column) -> Column:
                unigram, bigram = _ngram_buckets(
                    get(hashes, index - 1), token, len(self.log_ratios)
                )
                return log_ratios[unigram] + log_ratios[bigram]

            total = aggregate(
                transform(hashes, score_token), lit(0.0), lambda acc, ratio: acc + ratio
            )
            return total / greatest(2 * F.size(hashes), lit(1))

        return let(_token_hashes(text), average_log_ratios)


def trusted_documents(
    docs: DataFrame, labels: DataFrame, max_trusted: int = MAX_TRUSTED
) -> DataFrame:
    """Return documents labelled high quality and not flagged toxic, sampling if there are over `max_trusted` IDs."""
    trusted_ids = hash_sample(
        labels.where("quality = 1 AND toxic IS DISTINCT FROM 1").select("doc_id"),
        max_trusted,
    )
    return docs.select("doc_id", "text").join(
        broadcast(trusted_ids), "doc_id", "left_semi"
    )


def evaluate_quality(
    docs: DataFrame, model: NgramRatio, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id``, quality signals, ``base_failed`` and ``kept`` flags, and ``score``.

    The signals are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that
    duplicate an earlier line) and ``n_repeat_words`` (words covered by 8-grams that occur more than once).
    A document is kept if it passes the heuristics and scores at least `threshold`. Null text has no words
    and so fails. Duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    """
    text = col("text")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    return _with_quality_signals(
        docs.select("doc_id", "text"), model, threshold
    ).select(
        "doc.doc_id",
        "n_words",
        length(concat_ws("", "words")).cast("long").alias("word_chars"),
        regexp_count(text, lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, _count_duplicates).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        "base_failed",
        "kept",
        "score",
    )


def filter_by_quality(
    docs: DataFrame, model: NgramRatio, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as ``kept``, preserving all columns regardless of name."""
    return _with_quality_signals(docs, model, threshold).where("kept").select("doc.*")


def _with_quality_signals(
    docs: DataFrame, model: NgramRatio, threshold: float
) -> DataFrame:
    df = docs.select(struct("*").alias("doc"), text_of().alias("text")).withColumn(
        "words", split_words(col("text"))
    )
    df = with_expensive_columns(
        df,
        n_words=F.size("words").cast("long"),
        n_repeat_words=_count_repeated_words(col("words")),
        score=model.score(col("text")),
    )
    failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    return df.withColumns(
        {"base_failed": failed, "kept": ~failed & (col("score") >= threshold)}
    )


def _token_hashes(text: Column) -> Column:
    return transform(
        regexp_extract_all(text, lit(_TOKEN), 0), lambda token: F.hash(token)
    )


def _ngram_buckets(
    previous: Column, token: Column, buckets: int
) -> tuple[Column, Column]:
    """Return the buckets of the unigram and bigram ending at a hashed token. `previous` is null for the first token."""
    return pmod(token, buckets), pmod(F.hash(previous, token), buckets)


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(array_distinct(values))


def _window_hashes(words: Column, size: int) -> Column:
    """Hash the `size`-word window starting at each word by recursively combining the hashes of its two halves."""
    if size == 1:
        return transform(words, lambda word: xxhash64(word))

    def combine_halves(hashes: Column) -> Column:
        return zip_with(
            hashes,
            F.slice(hashes, size // 2 + 1, F.size(hashes)),
            lambda a, b: xxhash64(a, b),
        )

    return let(_window_hashes(words, size - size // 2), combine_halves)


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by repeated n-grams. Most texts have unique n-gram hashes and skip the exact, sort-based check."""

    def encode_ngram(start: Column) -> Column:
        return concat_ws(
            "\t", concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)), start
        )

    def find_duplicate_starts(entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return (entry[0] == get(entries, index - 1)[0]) | (
                entry[0] == get(entries, index + 1)[0]
            )

        return sort_array(
            transform(
                F.filter(entries, is_duplicate), lambda entry: entry[1].cast("int")
            )
        )

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, increment: acc + increment)

    # Spark sorts strings much faster than structs. Tab is a safe delimiter because words never contain one.
    ngrams = sort_array(
        transform(sequence(lit(1), F.size(words) - REPEAT_WINDOW + 1), encode_ngram)
    )
    exact_count = let(
        let(transform(ngrams, lambda ngram: split(ngram, "\t")), find_duplicate_starts),
        count_covered_words,
    )
    # Outside a lambda, array_distinct uses codegen and avoids boxing.
    hashes_unique = F.size(
        array_distinct(_window_hashes(words, REPEAT_WINDOW))
    ) == F.size(words)
    return (
        when(F.size(words) <= REPEAT_WINDOW, 0)
        .when(hashes_unique, 0)
        .otherwise(exact_count)
        .cast("long")
    )
