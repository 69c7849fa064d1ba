"""Score documents with two language models trained on the corpus itself.

The baseline is a word unigram model with add-one smoothing, built from exact counts. The main model uses
causal self-attention over subword IDs and trains for one epoch. Each round takes a new subset of the
corpus, trains one replica per shard, and averages their parameters in Spark (McDonald, Hall and Mann,
2010). Rows are assigned to rounds and shards by hash, so the model does not depend on the cluster.
"""

import math
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from beatbook.llm import ragged
from beatbook.llm.attention import Architecture, AttentionModel
from beatbook.llm.columns import text_of
from beatbook.llm.subwords import WordEncoder, count_ids, id_type
from beatbook.llm.tables import store
from beatbook.llm.tasks import map_column, map_partitions, map_slices
from beatbook.settings import BROADCAST_BYTES
from beatbook.sources.workspace import with_observation

ROUNDS = 4
COMMON_WORDS = 200_000
TOKENS_PER_REPLICA = 1 << 21

_WORDS_PER_TASK = 1_000_000

# Once this limit is reached, shard size grows instead of the replica count.
_MAX_REPLICAS = 8192

# Shard size also scales with the active vocabulary, so shuffled weight deltas do not exceed the corpus size.
_TOKENS_PER_WEIGHT = 8

# Sum weight deltas as fixed-point integers so the result does not depend on replica order.
_FIXED_POINT = float(1 << 32)


def score_documents(
    docs: DataFrame,
    held_out: Column,
    tokenizer_file: str,
    architecture: Architecture = Architecture(),
    common_words: int = COMMON_WORDS,
) -> DataFrame:
    """Train on the rows that are not `held_out`, then score all rows. `tokenizer_file` is a SentencePiece model.

    A text's tokens are its words, with A-Z lowercased, plus an end-of-sequence (EOS) token. Returns
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and the
    text's log10 probability under the baseline (``base_score``) and the attention model (``score``).

    Null or empty text has only the EOS token. Rows where `held_out` is null are used for training.
    Duplicate rows are counted and scored separately. With no training rows, both models are uniform.
    Empty input returns no rows, and other columns are ignored.

    To avoid join skew, counts for the most frequent words (up to `common_words` words and `BROADCAST_BYTES`
    of text) are broadcast, and only the rest are joined. Neither limit affects the result.
    """
    texts = docs.select(
        "doc_id",
        coalesce(held_out, lit(False)).alias("held_out"),
        text_of().alias("text"),
    )
    counts, word_stats = with_observation(
        _word_counts(texts),
        total="coalesce(sum(n_train), 0)",
        distinct="count_if(n_train > 0)",
    )
    counts = store(counts)
    common_counts = most_frequent_words(
        counts, common_words, BROADCAST_BYTES.of(docs.sparkSession)
    )
    common_counts = common_counts.select("word", "n_train").toArrow()

    encoder = WordEncoder(tokenizer_file)
    encoded, train_stats = with_observation(
        _encode(texts, common_counts, encoder), n_docs="count_if(NOT held_out)"
    )
    encoded = store(encoded.withColumn("row", monotonically_increasing_id()))
    model = train_model(encoded.where("NOT held_out"), encoder.spellings, architecture)

    rare_sums = _rare_word_sums(encoded, counts, word_stats.get["distinct"])
    n_eos_tokens = train_stats.get["n_docs"]
    train_tokens = word_stats.get["total"] + n_eos_tokens
    log_denominator = math.log10(
        train_tokens + word_stats.get["distinct"] + (n_eos_tokens > 0) + 1
    )
    log_numerator = expr("common_logs + coalesce(rare_logs, 0)") + math.log10(
        n_eos_tokens + 1
    )
    scored = encoded.withColumn("score", _log10_probability(encoded, model))
    return scored.join(rare_sums, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        expr(
            f"common_known + coalesce(rare_known, 0) + {int(n_eos_tokens > 0)} AS n_known"
        ),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (log_numerator - col("n_tokens") * log_denominator).alias("base_score"),
        "score",
    )


def train_model(
    encoded: DataFrame,
    vocabulary: list[str],
    architecture: Architecture,
    tokens_per_replica: int = TOKENS_PER_REPLICA,
) -> AttentionModel:
    """Train for one epoch on stored rows of ``doc_id`` and ``ids`` (binary-packed indices into `vocabulary`)."""
    counts = count_ids(encoded, len(vocabulary))
    model = AttentionModel.untrained(counts, vocabulary, architecture)
    n_active_weights = 2 * np.count_nonzero(counts) * architecture.width
    tokens_per_replica = max(tokens_per_replica, _TOKENS_PER_WEIGHT * n_active_weights)
    n_replicas = min(
        _MAX_REPLICAS, math.ceil(counts.sum() / ROUNDS / tokens_per_replica)
    )
    hashed = encoded.select("ids", xxhash64("doc_id", "ids").alias("lot"))
    for round_index in range(ROUNDS if n_replicas else 0):
        replica_id = expr(f"int(pmod(shiftright(lot, 16), {n_replicas}))")
        shards = hashed.where(pmod("lot", ROUNDS) == round_index).repartitionById(
            n_replicas, replica_id
        )
        model = _train_and_average_replicas(
            model, shards.sortWithinPartitions("lot"), n_replicas
        )
    return model


def _train_and_average_replicas(
    model: AttentionModel, shards: DataFrame, n_replicas: int
) -> AttentionModel:
    broadcast = shards.sparkSession.sparkContext.broadcast(model)

    def train_replica(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        initial_model = broadcast.value
        rng = np.random.default_rng(0)
        replica = initial_model.copy()
        for batch in batches:
            replica.train(
                *ragged.from_binary(
                    batch["ids"], id_type(len(initial_model.token_class))
                ),
                rng,
            )
        deltas = np.hstack(
            [
                replica.weights - initial_model.weights,
                replica.squares - initial_model.squares,
            ]
        )
        rows = np.flatnonzero(deltas.any(axis=1))
        yield [
            rows,
            *np.rint(deltas[rows].T * _FIXED_POINT).astype(np.int64, order="C"),
        ]

    columns = [f"change_{index}" for index in range(2 * model.architecture.width)]
    deltas = map_partitions(
        shards, train_replica, ", ".join(f"{name} long" for name in ["row", *columns])
    )
    rows, *sums = (
        column.to_numpy()
        for column in deltas.groupBy("row").sum(*columns).toArrow().columns
    )
    broadcast.destroy()
    state = np.hstack([model.weights, model.squares])
    state[rows] += np.column_stack(sums) / _FIXED_POINT / n_replicas
    weights, squares = map(np.ascontiguousarray, np.hsplit(state, 2))
    return replace(model, weights=weights, squares=squares)


def _log10_probability(encoded: DataFrame, model: AttentionModel) -> Column:
    broadcast = encoded.sparkSession.sparkContext.broadcast(model)

    def score_batch(ids: pa.BinaryArray) -> np.ndarray:
        return broadcast.value.log10_probabilities(
            *ragged.from_binary(ids, id_type(len(broadcast.value.token_class)))
        )

    return map_column(encoded.sparkSession, col("ids"), score_batch, "double")


def _word_counts(texts: DataFrame) -> DataFrame:
    """Count each ``word`` across all texts (``n_all``) and across training texts (``n_train``)."""

    def count_batch(batch: pa.RecordBatch) -> list:
        words, offsets = ragged.split_lowercase_words(batch["text"])
        words = words.dictionary_encode()
        train_mask = np.repeat(
            ~batch["held_out"].to_numpy(zero_copy_only=False), np.diff(offsets)
        )
        word_ids = words.indices.to_numpy()
        n_distinct = len(words.dictionary)
        return [
            words.dictionary,
            *(
                np.bincount(ids, minlength=n_distinct)
                for ids in (word_ids, word_ids[train_mask])
            ),
        ]

    partial_counts = map_slices(
        texts.select("held_out", "text"),
        count_batch,
        "word string, n_all long, n_train long",
    )
    return partial_counts.groupBy("word").agg(
        expr("sum(n_all) AS n_all"), expr("sum(n_train) AS n_train")
    )


def most_frequent_words(counts: DataFrame, max_words: int, max_bytes: int) -> DataFrame:
    """Return the top words by ``n_all`` that fit both limits. The cutoff comes from a histogram to avoid a sort."""
    bucket = expr("floor(8 * log2(n_all))")
    histogram = counts.groupBy(bucket).agg(count("*"), F.sum(octet_length("word")))
    for bucket_id, n_words, n_bytes in sorted(histogram.collect(), reverse=True):
        max_words = max_words - n_words
        max_bytes = max_bytes - n_bytes
        if min(max_words, max_bytes) < 0:
            return counts.where(bucket > bucket_id)
    return counts


def _rare_word_sums(encoded: DataFrame, counts: DataFrame, n_known: int) -> DataFrame:
    """Sum each row's baseline terms for ``rare_words``. Join partitions are sized so each hash table fits in memory."""
    n_partitions = max(
        int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        n_known // _WORDS_PER_TASK,
    )
    known_words = (
        counts.where("n_train > 0")
        .select("word", "n_train")
        .repartition(n_partitions, "word")
        .hint("shuffle_hash")
    )
    return (
        encoded.select("row", explode("rare_words").alias("word"))
        .join(known_words, "word")
        .groupBy("row")
        .agg(
            expr("count(*) AS rare_known"), expr("sum(log10(n_train + 1)) AS rare_logs")
        )
    )


def _encode(
    texts: DataFrame, common_counts: pa.Table, encoder: WordEncoder
) -> DataFrame:
    """Encode each text as subword ``ids``, sum the baseline terms for its common words, and list its rare words."""
    broadcast = texts.sparkSession.sparkContext.broadcast(
        (common_counts.combine_chunks(), encoder)
    )

    def encode_batch(batch: pa.RecordBatch) -> list:
        common_counts, encoder = broadcast.value
        words, offsets = ragged.split_lowercase_words(batch["text"])
        words = words.dictionary_encode()
        counts = (
            common_counts["n_train"]
            .take(pc.index_in(words.dictionary, common_counts["word"]))
            .fill_null(-1)
            .to_numpy()
        )
        word_ids = words.indices.to_numpy()
        rare_positions = np.flatnonzero((counts < 0)[word_ids])
        rare_or_unseen_positions = np.flatnonzero((counts <= 0)[word_ids])
        log_counts = np.log10(np.maximum(counts, 0) + 1)[word_ids]
        return [
            batch["doc_id"],
            batch["held_out"],
            np.diff(offsets) + 1,
            np.diff(offsets - np.searchsorted(rare_or_unseen_positions, offsets)),
            np.bincount(ragged.row_numbers(offsets), log_counts, len(batch)),
            ragged.to_lists(
                words.dictionary.take(word_ids[rare_positions]),
                np.searchsorted(rare_positions, offsets),
            ),
            ragged.to_binary(*encoder.encode(words, offsets)),
        ]

    schema = (
        "doc_id long, held_out boolean, n_tokens long, common_known long, common_logs double,"
        " rare_words array<string>, ids binary"
    )
    return map_slices(texts, encode_batch, schema)
