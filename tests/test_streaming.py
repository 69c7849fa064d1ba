"""Test that streaming tables give consistent results with late data, restarts and replayed batches."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from beatbook.catalog import JOBS
from beatbook.plain_sql import load_statements
from beatbook.schema import UPDATES
from beatbook.streaming import jobs
from beatbook.streaming.counts import DailyAreaCounts
from beatbook.streaming.csv_load import NormalizedLoad
from beatbook.streaming.live import read_stream
from tests.helpers import (
    HEADER_LINE,
    add_parquet_file,
    assert_same_rows,
    checkpoint_folders,
    configured,
    csv_line,
    make_line_rows,
    run_sql,
    side_by_side,
    collect_tuples,
    update,
)

STREAMING_SOURCES = ("incident_updates.parquet", "incident_lines_big.parquet")


def delete_last_commit(output_dir: Path) -> None:
    """Delete the last checkpoint commit to force a replay, simulating a crash between a batch's write and commit."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture(scope="class")
def interrupted_runs(request, spark, awkward_dir, tmp_path_factory):
    """Run each job three times, adding one file per source before each run and replaying the second batch."""
    root = tmp_path_factory.mktemp("interrupted")

    def run_with_restarts(name: str) -> DataFrame:
        landing_dir = root / name / "landing"
        output_dir = root / name / "output"
        shutil.copytree(
            awkward_dir,
            landing_dir,
            ignore=lambda path, names: (
                names if Path(path).name in STREAMING_SOURCES else []
            ),
        )
        for part in range(3):
            for table in STREAMING_SOURCES:
                shutil.copy(
                    Path(awkward_dir, table, f"part-{part}.parquet"),
                    landing_dir / table,
                )
            result_df = JOBS[name](spark, str(landing_dir), str(output_dir))
            if part == 1:
                delete_last_commit(output_dir)
        return result_df

    with side_by_side(request, run_with_restarts) as futures:
        yield futures


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if job.__module__ == jobs.__name__]
)
class TestInterruptedRuns:
    def test_matches_batch_sql_after_restarts_and_replays(
        self, interrupted_runs, awkward_dir, name
    ):
        assert_same_rows(
            interrupted_runs[name].result(),
            run_sql(awkward_dir, load_statements()[name]),
        )


def test_compaction_preserves_counts(spark, tmp_path):
    for update_id in range(5):
        add_parquet_file(
            tmp_path,
            "incident_updates",
            [update(update_id, hours=0), update(0, hours=0)],
        )
    single_file_reader = spark.readStream.schema(UPDATES).option(
        "maxFilesPerTrigger", 1
    )
    table = DailyAreaCounts(spark, str(tmp_path / "output"))
    counts_df = table.catch_up(
        single_file_reader.parquet(str(tmp_path / "incident_updates.parquet"))
    )
    assert [row.n for row in counts_df.collect()] == [5]
    assert len({Path(file).parent for file in counts_df.inputFiles()}) == 2


def test_duplicate_only_batch_does_not_change_counts(spark, tmp_path):
    for _ in range(2):
        add_parquet_file(tmp_path, "incident_updates", [update(1, hours=0)] * 1000)
        counts_df = jobs.stream_daily_area_counts(
            spark, str(tmp_path), str(tmp_path / "output")
        )
        assert [row.n for row in counts_df.collect()] == [1]


def test_late_filing_merges_two_bursts(spark, tmp_path):
    def compute_burst_sizes() -> list[int]:
        return [
            row.n
            for row in jobs.stream_address_bursts(
                spark, str(tmp_path), str(tmp_path / "output")
            ).collect()
        ]

    add_parquet_file(
        tmp_path,
        "incident_updates",
        [update(n, hours) for n, hours in enumerate([0, 1, 2, 50, 51, 52])],
    )
    assert compute_burst_sizes() == [3, 3]
    add_parquet_file(
        tmp_path, "incident_updates", [update(9, hours=25, location=" 1 a  st")]
    )
    assert compute_burst_sizes() == [7]


def test_running_stream_counts_late_filings_and_uses_requested_state_partitions(
    spark, tmp_path
):
    add_parquet_file(tmp_path, "incident_updates", [update(1, hours=5000)])
    table = DailyAreaCounts(spark, str(tmp_path / "output"))
    query = table.start(
        read_stream(spark, str(tmp_path), "incident_updates"), state_partitions=3
    )
    try:
        query.processAllAvailable()
        add_parquet_file(
            tmp_path / "next",
            "incident_updates",
            [update(1, hours=5000), update(2, hours=0)],
        )
        late_file = tmp_path / "incident_updates.parquet" / "late.parquet"
        late_file.hardlink_to(
            tmp_path / "next" / "incident_updates.parquet" / "part-0.parquet"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert [row.n for row in table.read().collect()] == [1, 1]
    assert (
        len(list((tmp_path / "output" / "checkpoint" / "state" / "0").glob("[0-9]*")))
        == 3
    )


def test_csv_files_are_loaded_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "incident_lines_big.csv"
    output_dir = tmp_path / "output"
    landing_dir.mkdir()
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": 500,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    }
    with configured(spark, small_split_conf):
        for name in "ab":
            (landing_dir / name).write_text(
                "\n".join(
                    [HEADER_LINE, *(csv_line(dr_no=f"{name}{n}") for n in range(2, 40))]
                )
            )
            jobs.stream_csv_load(spark, str(tmp_path), str(output_dir))
        delete_last_commit(output_dir)
        loaded_df = jobs.stream_csv_load(spark, str(tmp_path), str(output_dir))
    actual = sorted(
        (Path(row.file_name).name, row.line_no, row.id) for row in loaded_df.collect()
    )
    assert actual == [(name, n, f"{name}{n}") for name in "ab" for n in range(2, 40)]


def test_loads_valid_records_and_quarantines_malformed_lines(spark, tmp_path):
    # The last two lines are deliberately malformed.
    add_parquet_file(
        tmp_path,
        "incident_lines_big",
        make_line_rows([HEADER_LINE, csv_line(), "", '1,"2']),
    )
    table = NormalizedLoad(spark, str(tmp_path / "output"))
    assert (
        table.catch_up(read_stream(spark, str(tmp_path), "incident_lines_big")).count()
        == 1
    )
    assert sorted(collect_tuples(table.quarantined())) == [
        ("a.csv", 3, "blank", ""),
        ("a.csv", 4, "quoting", '1,"2'),
    ]


def test_read_stream_raises_on_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_stream(spark, str(tmp_path), "incident_updates")


def test_stream_preserves_session_conf_and_leaves_no_active_queries(spark, tmp_path):
    add_parquet_file(tmp_path, "incident_updates", [update(1, hours=0)])
    conf_before = spark.conf.getAll
    jobs.stream_current_reports(spark, str(tmp_path))
    assert (spark.conf.getAll, spark.streams.active) == (conf_before, [])


def test_micro_batch_does_not_leak_checkpoints(spark, awkward_dir, tmp_path):
    checkpoints_before = checkpoint_folders(spark)
    counts_df = DailyAreaCounts(spark, str(tmp_path)).catch_up(
        read_stream(spark, awkward_dir, "incident_updates")
    )
    assert checkpoint_folders(spark) == checkpoints_before
    assert counts_df.count() > 0
