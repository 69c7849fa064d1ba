"""End-to-end tests for the corpus pipeline, and empty-input tests for every job."""

import itertools
import random
import shutil
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from beatbook.catalog import discover_jobs
from beatbook.llm import jobs, token_files
from beatbook.llm.tables import read, store
from beatbook.sources.workspace import shared_folder
from tests.helpers import checkpoint_folders, side_by_side, collect_tuples
from tests.llm.helpers import table, with_clashing_columns

JOBS = {"pipeline": corpus_pipeline.run} | discover_jobs(jobs)
CLEAN_DOC_IDS = range(60)
JUNK, SHORT, NULL, COPY, NEAR_COPY, LEAK = range(100, 106)


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory) -> str:
    """Write a synthetic corpus with documents for each filtering stage to remove, and return its directory."""
    rng = random.Random(1)
    corpus_dir = tmp_path_factory.mktemp("planted")

    def make_text(n_words: int) -> str:
        return " ".join(f"word{rng.randrange(300)}" for _ in range(n_words))

    texts, question = {
        doc_id: make_text(100 if doc_id else 20_000) for doc_id in CLEAN_DOC_IDS
    }, make_text(15)
    texts |= {
        JUNK: make_text(400).replace(" ", "!! "),
        SHORT: "",
        NULL: None,
        None: make_text(100),
    }
    texts |= {
        COPY: texts[1],
        NEAR_COPY: f"{texts[0]} word1",
        LEAK: f"{make_text(50)} {question}. {make_text(50)}",
    }
    rows = [
        (doc_id, text, ("a", "b", None)[index % 3])
        for index, (doc_id, text) in enumerate(texts.items())
    ]
    tables = {
        "documents": with_clashing_columns(
            table(spark, [*rows, rows[2]], "doc_id long, text string, source string")
        ),
        "labels": table(
            spark,
            [(doc_id, 1, 0) for doc_id in CLEAN_DOC_IDS[::2]],
            "doc_id long, quality int, toxic int",
        ),
        "benchmark": table(spark, [(1, question)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def list_intermediate_dirs(spark) -> set[Path]:
    return checkpoint_folders(spark) | set(
        Path(shared_folder(spark)).glob("beatbook/corpus-*")
    )


def test_stages_remove_expected_documents_and_token_files_match_mix(
    spark, planted_dir, tmp_path
):
    docs_df = read(spark, planted_dir, "documents")
    columns = docs_df.columns
    id_counts_by_stage = [Counter(row.doc_id for row in docs_df.collect())]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = store(stage(spark, docs_df, planted_dir))
        assert docs_df.columns == columns
        id_counts_by_stage.append(Counter(row.doc_id for row in docs_df.collect()))
    removed_ids = [
        sorted((before - after).elements())
        for before, after in itertools.pairwise(id_counts_by_stage[:4])
    ]
    assert removed_ids == [[JUNK, SHORT, NULL], [2, COPY, NEAR_COPY], [LEAK]]
    assert (
        id_counts_by_stage[4].keys() <= id_counts_by_stage[3].keys()
        and max(id_counts_by_stage[4].values()) == 2
    )

    dirs_before = list_intermediate_dirs(spark)
    result_df = corpus_pipeline.run(spark, planted_dir, str(tmp_path / "tokens"))
    assert list_intermediate_dirs(spark) == dirs_before
    assert Counter(row.doc_id for row in result_df.collect()) == id_counts_by_stage[4]
    assert Counter(
        collect_tuples(token_files.verify_documents(spark, str(tmp_path / "tokens")))
    ) == Counter(collect_tuples(result_df))


def test_interrupted_run_resumes_unless_input_changed(
    spark, planted_dir, tmp_path, monkeypatch
):
    corpus_dir = shutil.copytree(planted_dir, tmp_path / "corpus")
    started_stages = []

    def make_drop_stage(doc_id: int):
        def stage(spark, docs_df, *dirs):
            started_stages.append(doc_id)
            if started_stages == [0, 1]:
                raise InterruptedError
            return docs_df.where(docs_df.doc_id != doc_id)

        return stage

    def run_and_get_lowest_ids() -> list[int]:
        result_df = corpus_pipeline.run(
            spark, str(corpus_dir), work_dir=str(tmp_path / "work")
        )
        assert result_df.columns == read(spark, planted_dir, "documents").columns
        return sorted(row.doc_id for row in result_df.collect())[:2]

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(f"drop_{doc_id}", make_drop_stage(doc_id)) for doc_id in range(3)],
    )
    with pytest.raises(InterruptedError):
        run_and_get_lowest_ids()
    assert (run_and_get_lowest_ids(), started_stages) == ([3, 4], [0, 1, 1, 2])

    new_item_df = table(spark, [(2, "a new question")], "item_id long, text string")
    new_item_df.write.parquet(str(corpus_dir / "benchmark.parquet"), mode="append")
    assert (run_and_get_lowest_ids(), started_stages[4:]) == ([3, 4], [0, 1, 2])


@pytest.fixture(scope="module")
def empty_results(request, spark, data_dir, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in ("documents", "labels", "benchmark", "pages", "conversations"):
        pq.write_table(
            pq.read_schema(f"{data_dir}/{name}.parquet").empty_table(),
            corpus_dir / f"{name}.parquet",
        )
    with side_by_side(
        request, lambda name: JOBS[name](spark, str(corpus_dir)).collect()
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_empty_result(empty_results, name):
    assert empty_results[name].result() == []
