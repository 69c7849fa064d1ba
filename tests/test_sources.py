"""Test versioned outputs, keyed tables and the shared workspace directory."""

import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest.mock import Mock

import pytest

from beatbook.settings import BROADCAST_BYTES, ROWS_PER_FILE
from beatbook.sources.keyed_table import KeyedTable
from beatbook.sources.outputs import VersionedOutput
from beatbook.sources.tables import literal_table
from beatbook.sources.workspace import (
    checkpoint,
    cleaning_up,
    intermediate_folder,
    new_folder,
    scratch_folder,
    shared_folder,
)
from tests.helpers import checkpoint_folders, configured, collect_tuples


def test_uncommitted_version_is_never_current_or_reused(spark, tmp_path):
    output = VersionedOutput(spark, str(tmp_path))
    with output.publish() as first:
        Path(first).mkdir()
    with pytest.raises(InterruptedError), output.publish() as second:
        Path(second).mkdir()
        raise InterruptedError
    assert output.current().path == first
    with output.publish() as third:
        assert third not in (first, second)
    assert [version.path for version in output.versions()] == [third]


def test_keyed_table_upserts_match_dict_and_keep_part_count_bounded(spark, tmp_path):
    rng = random.Random(5)
    table, expected = (
        KeyedTable(spark, str(tmp_path), "key int, value int", ["key"]),
        {},
    )
    for batch_id in range(21):
        updates = {
            key: [batch_id] * rng.randint(1, 2) for key in rng.sample(range(40), 3)
        }
        rows = [
            {"key": key, "value": value}
            for key, values in updates.items()
            for value in values
        ]
        table.upsert(literal_table(spark, rows, table.schema).coalesce(1), batch_id)
        expected |= updates
    expected_rows = sorted(
        (key, value) for key, values in expected.items() for value in values
    )

    def count_parts_read() -> int:
        return len({Path(file).parent for file in table.read().inputFiles()})

    assert (sorted(collect_tuples(table.read())), count_parts_read()) == (
        expected_rows,
        3,
    )
    assert len(list(tmp_path.glob("version=*"))) == len(list(tmp_path.glob("_*"))) == 3
    table.compact()
    assert (sorted(collect_tuples(table.read())), count_parts_read()) == (
        expected_rows,
        1,
    )
    assert table.has_batch(20) and not table.has_batch(21)


def test_publish_deletes_only_versions_from_current_run(spark, tmp_path):
    (tmp_path / "version=2").mkdir()
    for name in ("notes.txt", "version=2/notes.txt"):
        (tmp_path / name).write_text("mine")
    previous_run = VersionedOutput(spark, str(tmp_path))
    current_run = VersionedOutput(spark, str(tmp_path))
    for index, output in enumerate([previous_run, current_run, current_run]):
        with output.publish() as version_dir:
            Path(version_dir).mkdir()
            Path(version_dir, f"{index}.txt").touch()
    remaining_files = sorted(
        str(path.relative_to(tmp_path)) for path in tmp_path.rglob("*.txt")
    )
    assert remaining_files == [
        "_replaced/000001/0.txt",
        "notes.txt",
        "version=000003/2.txt",
        "version=2/notes.txt",
    ]


def test_lookup_and_upsert_prune_files_by_key(spark, tmp_path):
    def make_df(*keys: int):
        return literal_table(
            spark, [{"key": key, "value": -1} for key in keys], table.schema
        )

    table = KeyedTable(spark, str(tmp_path), "key bigint, value bigint", ["key"])
    with configured(spark, {ROWS_PER_FILE.key: 100, BROADCAST_BYTES.key: 40}):
        table.replace(
            spark.range(1000).selectExpr("id * 7 % 1000 AS key", "key AS value")
        )
        base_files = set(table.read().inputFiles())
        result = table.read(matching=make_df(555).select("key"))
        assert (collect_tuples(result), len(result.inputFiles()), len(base_files)) == (
            [(555, 555)],
            1,
            10,
        )

        table.upsert(make_df(5, 99))
        assert base_files < set(table.read().inputFiles())
        table.upsert(make_df(900, 2000))
        assert len(base_files - set(table.read().inputFiles())) == 2
    expected = {key: key for key in range(1000)} | dict.fromkeys([5, 99, 900, 2000], -1)
    assert sorted(collect_tuples(table.read())) == sorted(expected.items())


def test_intermediate_results_use_session_checkpoint_dir(spark):
    assert new_folder(spark, "anything").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


def test_scratch_folder_deletes_only_its_own_directory(spark):
    with scratch_folder(spark, "same") as outer:
        with scratch_folder(spark, "same") as inner:
            Path(inner, "file").touch()
        assert (Path(outer).exists(), Path(inner).exists()) == (True, False)


def test_cleanup_removes_only_intermediate_results_from_its_own_scope(spark):
    existing_df = checkpoint(spark.range(1))
    with pytest.raises(InterruptedError), cleaning_up(
        spark
    ), ThreadPoolExecutor() as pool:
        concurrent_df = pool.submit(checkpoint, spark.range(2)).result()
        checkpoints_before = checkpoint_folders(spark)
        scoped_df = checkpoint(spark.range(3))
        with cleaning_up(spark):
            checkpoint(scoped_df.where("false"))
        assert len(checkpoint_folders(spark) - checkpoints_before) == 1
        intermediate_dir = intermediate_folder(spark, "table")
        output_dir = new_folder(spark, "output")
        scoped_df.write.parquet(intermediate_dir)
        scoped_df.write.parquet(output_dir)
        raise InterruptedError
    assert (
        checkpoint_folders(spark) == checkpoints_before
        and not Path(intermediate_dir).exists()
    )
    assert [
        df.count()
        for df in (existing_df, concurrent_df, spark.read.parquet(output_dir))
    ] == [1, 2, 3]
