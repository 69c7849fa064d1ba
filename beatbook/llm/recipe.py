"""Production settings shared by the jobs and the corpus pipeline."""

from pyspark.sql import DataFrame

from beatbook.llm import mixing, quality, token_files
from beatbook.llm.tables import tokenizer_path
from beatbook.llm.url_filter import ALLOW, BLOCK
from beatbook.sources.workspace import new_folder

URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_REPETITIONS = 2

CONTEXT_TOKENS = 1024
END_ID = 1

COUNTING_TOKENIZER = "byte_bpe_50k.json"
SCORING_TOKENIZER = "piece_bpe_32k.model"
OUTPUT_TOKENIZER = "word_bpe_49k.json"


def train_quality_model(docs: DataFrame, labels: DataFrame) -> quality.NgramRatio:
    """Fit an n-gram ratio model that compares documents labeled as good with the full corpus."""
    return quality.NgramRatio.fit(quality.trusted_documents(docs, labels), docs)


def mix_rates(doc_sizes: DataFrame) -> DataFrame:
    """Compute each source's repetition rate and seed for the training mix from `mixing.document_sizes` output."""
    sources = mixing.assign_round_robin_weights(
        mixing.source_sizes(doc_sizes), SOURCE_WEIGHTS
    )
    return mixing.choose_seeds(
        doc_sizes, mixing.repetition_rates(sources, MIX_BUDGET, MAX_REPETITIONS)
    )


def write_and_verify(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files to a new directory and verify them by decoding."""
    target_dir = output_dir or new_folder(docs.sparkSession, "token-files")
    token_files.write_tokens(
        docs, target_dir, tokenizer_path(OUTPUT_TOKENIZER, tokenizer_dir), END_ID
    )
    return token_files.verify_documents(docs.sparkSession, target_dir)
