"""Test report outputs and resuming interrupted runs."""

import csv
import dataclasses
import json
from pathlib import Path

import pytest

from beatbook.ingest.export import export_csv
from beatbook.reports import jobs, runner
from beatbook.reports.seasonal import CHARTS
from beatbook.schema import COLUMNS
from beatbook.sources.outputs import VersionedOutput
from beatbook.sources.tables import BIG_EXPORT, EXPORT
from tests.helpers import (
    HEADER_LINE,
    csv_line,
    make_incidents_df,
    report,
    read_output_lines,
    collect_tuples,
)
from tests.twelve_reports import CSV_LINES

# Synthetic malformed input: a blank line, a truncated line and a stray quote.
MALFORMED_LINES = ["", "13,02/01/2020", csv_line(location='1 "A" ST')]


def write_exports(export_dir: Path) -> dict[str, str]:
    (export_dir / f"{EXPORT}.csv").write_text(
        "\r\n".join([*CSV_LINES, *MALFORMED_LINES, HEADER_LINE])
    )
    (export_dir / f"{BIG_EXPORT}.csv").write_text(
        "\n".join([*CSV_LINES, *[csv_line(weapon_desc="CLUB")] * 4])
    )
    return {
        source: str(export_dir / f"{source}.csv") for source in (EXPORT, BIG_EXPORT)
    }


def get_report_dirs(manifest) -> dict[str, Path]:
    return {row.report: Path(row.output_path) for row in manifest.collect()}


def read_chart_rows(report_dir: Path, chart_name: str) -> list[dict]:
    return list(
        csv.DictReader(read_output_lines(report_dir / "charts" / f"chart={chart_name}"))
    )


@pytest.fixture(scope="module")
def run_dir(tmp_path_factory):
    path = tmp_path_factory.mktemp("run")
    write_exports(path)
    return path


@pytest.fixture(scope="module")
def manifest(spark, run_dir):
    return jobs.run_all_reports(spark, str(run_dir), str(run_dir / "out"))


@pytest.fixture(scope="module")
def written(manifest):
    return get_report_dirs(manifest)


def test_manifest_accounts_for_every_line(spark, manifest, run_dir):
    expected = {(name, EXPORT, 17, 2, 12, 3) for name in runner.REPORTS}
    expected.add(("weapon_rankings_report", BIG_EXPORT, 17, 1, 16, 0))
    assert sorted(collect_tuples(manifest.drop("output_path"))) == sorted(expected)
    manifest_lines = read_output_lines(
        Path(VersionedOutput(spark, f"{run_dir}/out/manifest").current().path)
    )
    assert list(map(json.loads, manifest_lines)) == [
        row.asDict() for row in manifest.collect()
    ]


def test_malformed_lines_are_quarantined_with_line_numbers(spark, written):
    quarantined_df = spark.read.parquet(
        str(written["mo_code_report"] / "set_aside")
    ).select("line_no", "reason", "raw_line")
    assert sorted(collect_tuples(quarantined_df)) == list(
        zip([14, 15, 16], ["blank", "field_count", "quoting"], MALFORMED_LINES)
    )


def test_victim_summary_text(written):
    assert read_output_lines(written["victim_summary_report"] / "text")[:7] == [
        "Total Crimes: 12, Females: 5, Males: 4",
        "Crimes that had victims: 75%, Without: 25%",
        "Average victim age of Females: 28, Males: 20",
        "",
        "Most Dangerous Dates",
        "(02/01/2020,3)",
        "(01/01/2022,2)",
    ]


def test_area_text_and_chart(written):
    report_dir = written["safest_areas_report"]
    assert read_output_lines(report_dir / "text") == ["03, 2", "02, 4", "01, 6"]
    points = [
        (point["x"], point["n"], point["x_label"], point["y_label"])
        for point in read_chart_rows(report_dir, "area")
    ]
    assert points == [
        ("03", "2", "Code", "Count"),
        ("02", "4", "Code", "Count"),
        ("01", "6", "Code", "Count"),
    ]


def test_weapon_report_ranks_each_export_separately(written):
    report_dir = written["weapon_rankings_report"]
    descriptions = ["CLUB, 4", "KNIFE, 3", "HANDGUN, 2", "None, 1"]
    codes = ["200, 3", "100, 2", "999, 1"]
    assert read_output_lines(report_dir / "text") == [*descriptions, "", *codes]
    assert [point["x"] for point in read_chart_rows(report_dir, "description")] == [
        "CLUB",
        "KNIFE",
        "HANDGUN",
        "None",
    ]


def test_seasonal_charts_are_labelled_and_in_plot_order(written):
    charts = {
        chart.name: read_chart_rows(written["seasonal_trends_report"], chart.name)
        for chart in CHARTS
    }
    assert [points[0]["title"] for points in charts.values()] == [
        chart.title for chart in CHARTS
    ]
    x_values = {
        name: [point["x"] for point in points] for name, points in charts.items()
    }
    assert x_values["type"] == ["ROBBERY", "THEFT", "VANDALISM", "ASSAULT, AGGRAVATED"]
    assert x_values["weekday"] == ["2", "3", "4", "7", "6", "5"]
    assert x_values["weapon_hour"] == ["9", "12", "12", "23"]
    assert x_values["month"] == ["2020-01", "2020-02", "2021-01", "2021-12"]


def test_previews_contain_twenty_rows(spark, data_dir, tmp_path):
    jobs.seasonal_trends_report(spark, data_dir, str(tmp_path / "seasonal"))
    header, *records = csv.reader(
        read_output_lines(tmp_path / "seasonal" / "version=000001" / "preview")
    )
    assert (header, len(records)) == (list(COLUMNS), 20)

    jobs.mo_code_report(spark, data_dir, str(tmp_path / "codes"))
    preview = csv.DictReader(
        read_output_lines(tmp_path / "codes" / "version=000001" / "preview")
    )
    assert [int(row["rank"]) for row in preview] == list(range(1, 21))


def test_standalone_report_matches_full_run(spark, run_dir, written, tmp_path):
    jobs.victim_summary_report(spark, str(run_dir), str(tmp_path))
    assert read_output_lines(tmp_path / "version=000001" / "text") == read_output_lines(
        written["victim_summary_report"] / "text"
    )


def test_rerun_rebuilds_only_interrupted_or_stale_reports(spark, tmp_path, monkeypatch):
    input_paths = write_exports(tmp_path)
    output_dir = str(tmp_path / "out")
    report_names = ["safest_areas_report", "weapon_rankings_report"]
    areas_report = runner.REPORTS["safest_areas_report"]

    def write_then_interrupt(exports, folder):
        areas_report.write(exports, folder)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setitem(
            runner.REPORTS,
            areas_report.name,
            dataclasses.replace(areas_report, write=write_then_interrupt),
        )
        runner.run_reports(spark, input_paths, output_dir, report_names)
    assert VersionedOutput(spark, f"{output_dir}/{areas_report.name}").current() is None
    assert VersionedOutput(spark, f"{output_dir}/manifest").current() is None

    resumed_dirs = get_report_dirs(
        runner.run_reports(spark, input_paths, output_dir, report_names)
    )
    assert [resumed_dirs[name].name for name in report_names] == [
        "version=000002",
        "version=000001",
    ]
    assert read_output_lines(resumed_dirs[areas_report.name] / "text") == [
        "03, 2",
        "02, 4",
        "01, 6",
    ]

    Path(input_paths[BIG_EXPORT]).write_text("\n".join(CSV_LINES))
    refreshed_dirs = get_report_dirs(
        runner.run_reports(spark, input_paths, output_dir, report_names)
    )
    assert [refreshed_dirs[name].name for name in report_names] == [
        "version=000002",
        "version=000002",
    ]
    assert (
        read_output_lines(refreshed_dirs["weapon_rankings_report"] / "text")[0]
        == "KNIFE, 3"
    )


def test_rewritten_export_is_not_double_counted(spark, tmp_path):
    for _ in range(2):
        export_csv(make_incidents_df(spark, [report()] * 3), str(tmp_path / "export"))
    name = "victim_summary_report"
    manifest = runner.run_reports(
        spark, {EXPORT: str(tmp_path / "export")}, str(tmp_path / "out"), [name]
    )
    assert (
        read_output_lines(get_report_dirs(manifest)[name] / "text")[0]
        == "Total Crimes: 3, Females: 3, Males: 0"
    )
    assert spark.read.csv(str(tmp_path / "export"), header=True).count() == 3


def test_reports_handle_large_and_zero_padded_integers(spark, tmp_path):
    large_int_line = csv_line(vict_sex="M", vict_age=9 * 10**18, time_occ=10**12)
    lines = [
        csv_line(vict_age=20),
        csv_line(vict_age="0000000040", time_occ="0000000930"),
        large_int_line,
        large_int_line,
    ]
    (tmp_path / f"{EXPORT}.csv").write_text("\n".join([HEADER_LINE, *lines]))
    summary = dict(collect_tuples(jobs.victim_summary_report(spark, str(tmp_path))))
    assert summary[3] == f"Average victim age of Females: 30, Males: {9 * 10**18}"
    hourly_df = jobs.seasonal_trends_report(spark, str(tmp_path)).where(
        "chart = 'hour'"
    )
    assert dict(collect_tuples(hourly_df.select("x", "n"))) == {
        "9": 1,
        "12": 1,
        str(10**10): 2,
    }
