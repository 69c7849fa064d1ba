"""Tests for comparing exports with edge-case lines. All lines, including the malformed ones, are synthetic."""

import pytest

from beatbook.ingest.compare import compare_exports
from tests.helpers import (
    LARGE_DATA_CONF,
    HEADER_LINE,
    configured,
    csv_line,
    make_lines_df,
    collect_tuples,
)


@pytest.fixture(params=[{}, LARGE_DATA_CONF], ids=["small", "large"])
def changes(request, spark):
    with configured(spark, request.param):
        yield lambda old, new: sorted(
            collect_tuples(
                compare_exports(make_lines_df(spark, old), make_lines_df(spark, new))
            )
        )


def test_detects_text_shifted_between_adjacent_fields(changes):
    def make_lines(*locations: tuple) -> list[str]:
        return [
            csv_line(dr_no=dr_no, location=a, cross_street=b)
            for dr_no, (a, b) in enumerate(locations)
        ]

    old = make_lines(("A", None), ("AB", "C"), ('"A,B"', "C"), ('"A"",""B"', "C"))
    new = make_lines((None, "A"), ("A", "BC"), ("A", '"B,C"'), ("A", '"B"",""C"'))
    assert changes(old, new) == [
        (str(dr_no), "changed", "location,cross_street") for dr_no in range(4)
    ]


def test_ignores_quoting_duplicates_and_invalid_lines(changes):
    invalid_lines = [
        HEADER_LINE,
        "",
        None,
        "7,cut off",
        csv_line(dr_no=8, area='0"1'),
        csv_line(dr_no=None),
    ]
    assert (
        changes([csv_line()] * 3, [csv_line(dr_no='"1"', mocodes='""'), *invalid_lines])
        == []
    )
    assert changes(invalid_lines, []) == []


def test_compares_column_values_as_sets_per_report_number(changes):
    hot_key_lines = [csv_line(vict_age=age) for age in range(60)]
    old = [
        csv_line(dr_no=2, area="01", status="OP"),
        csv_line(dr_no=2, area="02", status="CA"),
    ]
    new = [
        csv_line(dr_no=2, area="01", status="CA"),
        csv_line(dr_no=2, area="02", status="OP"),
    ]
    old += [*hot_key_lines, csv_line(dr_no=3), csv_line(dr_no=3), csv_line(dr_no=4)]
    new += [
        *hot_key_lines,
        csv_line(vict_sex=None),
        csv_line(dr_no=4, area="01 "),
        csv_line(dr_no=5),
    ]
    expected = [
        ("1", "changed", "vict_sex"),
        ("3", "removed", None),
        ("4", "changed", "area"),
        ("5", "added", None),
    ]
    assert changes(old, new) == expected
