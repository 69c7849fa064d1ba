"""Tests for ingestion and export, covering stored output and rerun behavior."""

import functools
import math
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from beatbook.ingest import by_header, export, inference, jobs, load, normalize
from beatbook.schema import TEXT_COLUMNS
from beatbook.sources.csv_export import read_csv_incidents, read_lines
from beatbook.sources.outputs import VersionedOutput
from beatbook.sources.tables import read_incidents
from tests.helpers import (
    HEADER_LINE,
    add_parquet_file,
    configured,
    csv_line,
    make_incidents_df,
    make_lines_df,
    report,
    collect_tuples,
)

# Synthetic invalid lines, keyed by the first rejection reason that applies.
INVALID_LINES_BY_REASON = {
    "blank": "",
    "quoting": '"1,2',
    "field_count": csv_line(dr_no=None) + ",",
    "missing": csv_line(vict_age='""', time_occ="noon"),
    "number": csv_line(lat="31.", date_occ="02/30/2021"),
    "date": csv_line(date_rptd="2021-01-02"),
}


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    lines_by_file = {
        f"{name}.csv": [f"{name} {n}" if n % 7 else csv_line() for n in range(1, 200)]
        for name in ("a", "b")
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    expected = [
        (name, n, line)
        for name, lines in lines_by_file.items()
        for n, line in enumerate(lines, 1)
        if n % 7
    ]

    lines, table = read_lines(spark, str(tmp_path / "*.csv")), load.LoadedTable(
        spark, str(tmp_path / "table")
    )
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 1500,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        table.load(lines)
        quarantined = load.quarantine(lines, str(tmp_path / "quarantine"))
    for actual in (table.rejected().collect(), quarantined.collect()):
        assert (
            sorted(
                (Path(row.file_name).name, row.line_no, row.raw_line) for row in actual
            )
            == expected
        )


def test_quarantine_records_and_counts_first_rejection_reason(spark, tmp_path):
    quarantined = load.quarantine(
        make_lines_df(
            spark, [HEADER_LINE, csv_line(), *INVALID_LINES_BY_REASON.values()]
        ),
        str(tmp_path),
    )
    assert {
        row.reason: row.raw_line for row in quarantined.collect()
    } == INVALID_LINES_BY_REASON
    counts = spark.read.parquet(str(tmp_path / "version=000001" / "counts"))
    assert sorted(collect_tuples(counts)) == [
        ("a.csv", reason, 1) for reason in sorted(INVALID_LINES_BY_REASON)
    ]


def test_load_is_idempotent_and_records_totals_per_file(spark, tmp_path):
    first = make_lines_df(
        spark,
        [HEADER_LINE, csv_line(), csv_line(), *INVALID_LINES_BY_REASON.values()],
        "first.csv",
    )
    second = make_lines_df(
        spark, [HEADER_LINE, csv_line(dr_no="007", date_occ="5/6/2019")], "second.csv"
    )
    table = load.LoadedTable(spark, str(tmp_path))
    for lines in (first, first, first.union(second)):
        table.load(lines)

    assert sorted(collect_tuples(table.accepted().select("dr_no", "year"))) == [
        ("007", 2019),
        ("1", 2021),
        ("1", 2021),
    ]
    assert sorted(collect_tuples(table.rejected())) == [
        ("first.csv", line_no, *rejection)
        for line_no, rejection in enumerate(INVALID_LINES_BY_REASON.items(), 4)
    ]
    assert sorted(collect_tuples(table.totals())) == [
        ("first.csv", 1, 2, 6),
        ("second.csv", 1, 1, 0),
    ]
    assert sorted(path.name for path in tmp_path.glob("*/part=accepted/year=*")) == [
        "year=2019",
        "year=2021",
    ]


def test_incremental_load_reads_only_new_files(spark, tmp_path, monkeypatch):
    file_counts = []
    original_read = load.read_csv_lines
    monkeypatch.setattr(
        load,
        "read_csv_lines",
        lambda spark, paths: file_counts.append(len(paths))
        or original_read(spark, paths),
    )
    (tmp_path / "incident_lines_big.csv").mkdir()
    for name in ("week [1].csv", "week 2.csv", None):
        if name:
            (tmp_path / "incident_lines_big.csv" / name).write_text(
                f"{HEADER_LINE}\n{csv_line()}"
            )
        loaded = jobs.load_incident_csv(spark, str(tmp_path), str(tmp_path / "table"))
    assert (file_counts, loaded.count()) == ([1, 1], 2)


def test_store_normalized_overwrites_table_and_keeps_undated_rows(spark, tmp_path):
    normalize.store_normalized(
        make_incidents_df(spark, [report(dr_no="old")]), str(tmp_path)
    )
    rows = [
        report(dr_no="1"),
        report(dr_no="2", date_occ="UNKNOWN", time_occ=None, vict_sex=None),
    ]
    assert sorted(
        collect_tuples(
            normalize.store_normalized(make_incidents_df(spark, rows), str(tmp_path))
        )
    ) == [
        ("1", 2021, 1, 1, 12, "THEFT", 30, "F", "None"),
        ("2", None, None, None, None, "THEFT", 30, "X", "None"),
    ]


def test_parquet_reader_sees_only_latest_committed_version(spark, tmp_path):
    (tmp_path / "_notes.txt").write_text("mine")
    for dr_no in ("old", "new"):
        normalize.store_normalized(
            make_incidents_df(spark, [report(dr_no=dr_no)]), str(tmp_path)
        )
    with pytest.raises(InterruptedError), VersionedOutput(
        spark, str(tmp_path)
    ).publish() as staging_dir:
        normalize.normalize(
            make_incidents_df(spark, [report(dr_no="stopped")])
        ).write.partitionBy("year").parquet(staging_dir)
        raise InterruptedError
    assert collect_tuples(spark.read.parquet(str(tmp_path)).select("id")) == [("new",)]
    assert (tmp_path / "_notes.txt").read_text() == "mine"


def test_each_file_is_parsed_using_its_own_header(spark, tmp_path):
    # Synthetic files with reordered, missing and unknown columns, and invalid headers.
    lines_by_file = {
        "moved": [
            '\ufeff"Part 1-2",Extra,dr_no',
            '2,x,"0""7"',
            "PART 1 2,extra,DR-NO",
            "1,2",
            ",,",
        ],
        "nameless": ["AREA", "01"],
        "twice": ["DR_NO,AREA,Area", "1,2,3"],
        "broken": ['DR_NO,"AREA', "1,2"],
    }
    lines = functools.reduce(
        DataFrame.union,
        (
            make_lines_df(spark, file_lines, name)
            for name, file_lines in lines_by_file.items()
        ),
    )
    records = by_header.load_by_header(lines, str(tmp_path)).select(
        "file_name", "line_no", "dr_no", "part_1_2", "area"
    )
    assert sorted(collect_tuples(records)) == [
        ("moved", 2, '0"7', "2", None),
        ("moved", 5, None, None, None),
    ]

    layouts = {
        row.file_name: row
        for row in spark.read.parquet(f"{tmp_path}/version=000001/layouts").collect()
    }
    rejections = [layouts[name].rejection for name in lines_by_file]
    assert rejections == [
        None,
        "no_report_number",
        "repeated_column",
        "malformed_header",
    ]
    reordered = layouts["moved"]
    assert (reordered.moved, reordered.unknown, len(reordered.missing)) == (
        ["dr_no", "part_1_2"],
        ["extra"],
        26,
    )
    assert spark.read.parquet(f"{tmp_path}/version=000001/set_aside").count() == 7


def test_reversed_column_order_yields_same_record(spark, tmp_path):
    for name, step in (("usual.csv", 1), ("reversed.csv", -1)):
        lines = [
            ",".join(line.split(",")[::step]) for line in (HEADER_LINE, csv_line())
        ]
        (tmp_path / name).write_text("\n".join(lines), encoding="utf-8-sig")
    records = by_header.load_by_header(
        read_lines(spark, str(tmp_path / "*.csv")), str(tmp_path / "out")
    )
    assert (
        collect_tuples(records.drop("file_name"))
        == [(2, *(field or None for field in csv_line().split(",")))] * 2
    )


def test_single_value_widens_inferred_column_type(spark, tmp_path):
    lines = [
        csv_line(),
        csv_line(
            dr_no=2**31, area='"07"', vict_age="34.5", crm_cd=2**63, time_occ="09:30"
        ),
        "cut,off",
    ]
    records = inference.load_inferred(make_lines_df(spark, lines), str(tmp_path)).where(
        "line_no = 2"
    )
    selected = records.select(
        "dr_no", "area", "vict_age", "crm_cd", "time_occ", "mocodes"
    )
    assert [dtype for _, dtype in selected.dtypes] == [
        "bigint",
        "int",
        "double",
        "double",
        "string",
        "string",
    ]
    assert collect_tuples(selected) == [(2**31, 7, 34.5, 2.0**63, "09:30", None)]


def test_csv_export_round_trips(spark, data_dir, tmp_path):
    incidents = read_incidents(spark, data_dir)
    export_dir = export.export_csv(incidents.repartition(3), str(tmp_path))
    headers = [
        part_file.read_text(encoding="utf-8").partition("\n")[0]
        for part_file in Path(export_dir).glob("*.csv")
    ]
    assert headers == [HEADER_LINE] * 3
    expected = incidents.replace("", None, list(TEXT_COLUMNS))
    assert Counter(collect_tuples(read_csv_incidents(spark, export_dir))) == Counter(
        collect_tuples(expected)
    )


def test_reconcile_export_flags_reports_that_do_not_round_trip(spark, tmp_path):
    intact_rows = [report(), report(), report(cross_street="")]
    add_parquet_file(
        tmp_path,
        "incidents",
        [*intact_rows, report(dr_no="2", location="a\nb"), report(dr_no="3", lat=1e-5)],
    )
    assert sorted(collect_tuples(jobs.reconcile_export(spark, str(tmp_path)))) == [
        ("intact", None, 3),
        ("lost", "2", 1),
        ("lost", "3", 1),
        ("unexpected", "3", 1),
    ]


def test_export_quotes_fields_only_when_required(spark, tmp_path):
    cases = [
        ("dr_no", "#1", "#1"),
        ("location", " a\\b ", " a\\b "),
        ("location", 'a "b", c', '"a ""b"", c"'),
        ("location", "a\rb", '"a\rb"'),
        ("location", "a\r\nb", '"a\r\nb"'),
        ("location", "", ""),
        ("time_occ", 5, "0005"),
        ("time_occ", -5, "-5"),
        ("time_occ", 12345, "12345"),
        ("lon", 0.0, "0.0000"),
        ("lon", 1.23456, "1.2346"),
        ("lon", 1e15, "1000000000000000.0000"),
        ("lon", math.nan, ""),
        ("lon", -math.inf, ""),
    ]
    incidents = make_incidents_df(
        spark, [report(**{column: value}) for column, value, _ in cases]
    ).coalesce(1)
    coordinates = {"lat": "31.5000", "lon": "-141.5000"}
    expected = [
        csv_line(**coordinates | {column: serialized})
        for column, _, serialized in cases
    ]
    assert [row.line for row in export.csv_lines(incidents).collect()] == expected
    (part_file,) = Path(export.export_csv(incidents, str(tmp_path))).glob("*.csv")
    assert part_file.read_bytes().decode() == "\n".join([HEADER_LINE, *expected, ""])
