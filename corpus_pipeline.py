"""Corpus pipeline: quality filtering, near-deduplication, decontamination, source mixing and tokenization.

Each stage is a function of ``(spark, docs, sf_dir)``, where `sf_dir` is the data directory with the
labels and the benchmark. A stage fits any models or statistics it needs on its input documents.
All stages except the last preserve the input columns, regardless of their names, and every stage
accepts an empty DataFrame.
"""

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from beatbook.llm import decontamination, mixing, quality, recipe, simhash
from beatbook.llm.tables import read, store
from beatbook.sources import files
from beatbook.sources.outputs import VersionedOutput, build_version_label
from beatbook.sources.tables import table_path
from beatbook.sources.workspace import cleaning_up, new_folder

INPUTS = ("documents", "labels", "benchmark")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Does not deduplicate."""
    return quality.filter_by_quality(
        docs, recipe.train_quality_model(docs, read(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate cluster. Texts without words form one cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark. Null and empty texts never match. Does not deduplicate."""
    return decontamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target.

    Upsampled rows keep their id, a null source counts as its own source, and a null text has size 0.
    """
    return mixing.mix_documents(docs, recipe.mix_rates(mixing.document_sizes(docs)))


def write_token_files(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write every row to token files and return its location and checksum, as read back from the output.

    Duplicate rows are written too, and a null text is treated as empty.
    """
    return recipe.write_and_verify(docs, output)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("token_output", write_token_files),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materialising each result as Parquet for the next stage.

    Token files are written to the new directory `output`, or to the shared directory by default. The
    intermediate tables, each about as large as the corpus, are deleted when the run ends unless `work_dir`
    is set. In that case they are kept there, and a rerun on the same inputs resumes after the last completed stage.
    """
    docs = read(spark, sf_dir, "documents")
    *transform_stages, (_, write_stage) = STAGES
    version_parts = (
        [files.fingerprint_path(spark, table_path(sf_dir, name)) for name in INPUTS]
        if work_dir
        else []
    )
    with cleaning_up(spark):
        for name, stage in transform_stages:
            run_stage = functools.partial(stage, spark, docs, sf_dir)
            version_parts.append(name)
            docs = (
                _load_or_compute_stage(
                    VersionedOutput(spark, f"{work_dir}/{name}"),
                    build_version_label(version_parts),
                    run_stage,
                )
                if work_dir
                else store(run_stage())
            )
        return store(
            write_stage(spark, docs, sf_dir, output), new_folder(spark, "token-places")
        )


def _load_or_compute_stage(
    table: VersionedOutput, version_label: str, run_stage: Callable[[], DataFrame]
) -> DataFrame:
    """Load a stage's output, computing and publishing it first unless `version_label` is already current."""
    if not table.is_current(version_label):
        with table.publish(version_label) as version_dir:
            store(run_stage(), version_dir)
    return table.spark.read.parquet(table.current().path)
