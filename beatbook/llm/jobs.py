"""Jobs that run the corpus operators on a data directory, using the settings in `recipe`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from beatbook.llm import (
    chat,
    decontamination,
    lm_scoring,
    mixing,
    quality,
    recipe,
    secret_scan,
    simhash,
)
from beatbook.llm.tables import read, tokenizer_path
from beatbook.llm.token_counts import count_tokens
from beatbook.llm.url_filter import apply_url_rules
from beatbook.sources.tables import literal_table


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def url_verdicts(
    spark: SparkSession, data_dir: str, rules: Sequence[tuple] = recipe.URL_RULES
) -> DataFrame:
    """Return whether each page is allowed or blocked, along with the matching rule."""
    rows = [
        {"verdict": verdict, "host": host, "path": path}
        for verdict, host, path in rules
    ]
    rules_df = literal_table(spark, rows, "verdict string, host string, path string")
    return apply_url_rules(read(spark, data_dir, "pages"), rules_df)


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as training text with loss spans."""
    return chat.format_conversations(read(spark, data_dir, "conversations"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the training mix, with its source's size and target."""
    sizes = mixing.document_sizes(read(spark, data_dir, "documents"))
    copies = mixing.count_copies(sizes, recipe.mix_rates(sizes))
    return copies.selectExpr(
        "doc.doc_id",
        "doc.size",
        "source_size",
        "target",
        "copies * doc.size AS taken",
        "copies",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find credentials in each document, with counts and a digest of those matching known patterns."""

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    docs = read(spark, data_dir, "documents")
    model = secret_scan.RandomnessModel.fit(secret_scan.labelled_samples(docs))
    return secret_scan.find_secrets(docs, model).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*secret_scan.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score each document with two language models trained on six sevenths of the corpus."""
    held_out = expr("crc32(string(doc_id)) % 7 = 2")
    tokenizer = tokenizer_path(recipe.SCORING_TOKENIZER, tokenizer_dir)
    return lm_scoring.score_documents(
        read(spark, data_dir, "documents"), held_out, tokenizer
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find benchmark passages in each document, with a count and digest of the matching items."""
    overlap = decontamination.find_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    return overlap.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "array_join(transform(spans, span -> span.start || ':' || span.end), ',') AS spans",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it passes the quality filter."""
    docs = read(spark, data_dir, "documents")
    return quality.evaluate_quality(
        docs, recipe.train_quality_model(docs, read(spark, data_dir, "labels"))
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context window."""
    counts = count_tokens(
        read(spark, data_dir, "documents"),
        tokenizer_path(recipe.COUNTING_TOKENIZER, tokenizer_dir),
    )
    return counts.selectExpr(
        "doc_id",
        "n_bytes",
        "n_tokens",
        f"n_tokens > {recipe.CONTEXT_TOKENS} AS over_limit",
    )


def token_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, and read back each document's position and checksum."""
    return recipe.write_and_verify(
        read(spark, data_dir, "documents"), output, tokenizer_dir
    )
