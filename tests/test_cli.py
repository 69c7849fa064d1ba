"""Tests for the command-line interface."""

from beatbook.catalog import JOBS
from beatbook.cli import main
from tests.helpers import read_output_lines
from tests.twelve_reports import CSV_LINES


def test_list_prints_one_line_per_job(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


def test_run_publishes_and_shows_result(spark, data_dir, tmp_path, capsys):
    main(
        [
            "run",
            "top_weapons",
            "--data",
            data_dir,
            "--output",
            str(tmp_path),
            "--show",
            "3",
        ]
    )
    assert spark.read.parquet(str(tmp_path / "version=000001")).count() == 10
    assert "only showing top 3 rows" in capsys.readouterr().out


def test_run_passes_output_path_to_job_that_writes_files(spark, data_dir, tmp_path):
    main(
        [
            "run",
            "validate_incidents",
            "--data",
            data_dir,
            "--output",
            str(tmp_path),
            "--show",
            "0",
        ]
    )
    assert (tmp_path / "version=000001" / "totals.json").exists()


def test_reports_run_from_single_csv_file(spark, tmp_path):
    (tmp_path / "export.csv").write_text("\n".join(CSV_LINES))
    report_name = "weapon_rankings_report"
    main(
        [
            "reports",
            "--export",
            str(tmp_path / "export.csv"),
            "--output",
            str(tmp_path / "out"),
            "--only",
            report_name,
        ]
    )
    assert sorted(path.name for path in (tmp_path / "out").iterdir()) == [
        "manifest",
        report_name,
    ]
    assert (
        read_output_lines(tmp_path / "out" / report_name / "version=000001" / "text")[0]
        == "KNIFE, 3"
    )
