"""Tests for MO code usage with duplicate, null and skewed report numbers. All reports are synthetic."""

import pytest

from beatbook.methods.jobs import mo_code_usage
from tests.helpers import (
    LARGE_DATA_CONF,
    add_parquet_file,
    configured,
    report,
    collect_tuples,
)


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_CONF], ids=["small", "large"])
def test_counts_all_occurrences_and_distinct_non_null_report_numbers(
    spark, tmp_path, settings
):
    skewed_rows = [("1", "07 08 07")] * 30 + [(None, "07 09")] * 20
    rare_rows = [
        ("1", "7"),
        ("2", " 07  08 "),
        ("2", "08"),
        ("3", None),
        ("4", ""),
        ("5", "  "),
    ]
    for rows in (skewed_rows, skewed_rows + rare_rows):
        add_parquet_file(
            tmp_path,
            "incidents",
            [report(dr_no=dr_no, mocodes=codes) for dr_no, codes in rows],
        )
    add_parquet_file(
        tmp_path,
        "mo_codes",
        [{"mo_code": "07", "mo_desc": "Used"}, {"mo_code": "10", "mo_desc": "Unused"}],
    )
    with configured(spark, settings):
        assert sorted(collect_tuples(mo_code_usage(spark, str(tmp_path)))) == [
            ("07", True, "Used", None, 161, 2),
            ("08", False, None, None, 62, 2),
            ("09", False, None, None, 40, 0),
            ("10", True, "Unused", None, 0, 0),
            ("7", False, None, None, 1, 1),
        ]
