"""Tests for column expressions against plain Python reference results."""

import datetime
import itertools

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, array_size

from beatbook.functions.cases import age_band
from beatbook.functions.codes import code_list, split_codes, code_set
from beatbook.functions.csv_fields import (
    field_value,
    split_fields,
    to_decimal,
    to_integer,
)
from beatbook.functions.dates import (
    hour_of,
    iso_weekday,
    legacy_weekday,
    month_label,
    parse_day,
)
from beatbook.functions.places import address
from beatbook.sources.tables import literal_table


def evaluate_expression(spark, expression, values, dtype="string") -> list:
    df = literal_table(spark, [{"value": value} for value in values], f"value {dtype}")
    return [row[0] for row in df.select(expression).collect()]


def assert_maps(spark, expression, expected: dict, dtype="string") -> None:
    assert (
        dict(zip(expected, evaluate_expression(spark, expression, expected, dtype)))
        == expected
    )


def test_parse_day_accepts_only_valid_month_day_year_dates(spark):
    valid_dates = {
        "03/07/2021 12:00:00 AM": datetime.date(2021, 3, 7),
        "3/7/2021": datetime.date(2021, 3, 7),
        "2/29/2020 1/1/1999": datetime.date(2020, 2, 29),
        "10/10/1582": datetime.date(1582, 10, 10),
    }
    invalid_dates = [
        "2/29/2021",
        "0/1/2021",
        "3/7/21",
        "3/7/20211",
        " 3/7/2021",
        "3/7/2021\n",
        "2021-03-07",
        "",
        None,
    ]
    assert_maps(spark, parse_day("value"), valid_dates | dict.fromkeys(invalid_dates))


def test_iso_and_legacy_weekdays_over_four_years(spark):
    days = [
        datetime.date(2020, 1, 1) + datetime.timedelta(offset) for offset in range(1461)
    ]
    next_month_starts = [
        datetime.date(day.year + day.month // 12, day.month % 12 + 1, 1) for day in days
    ]
    shifted_days = [
        month_start + datetime.timedelta(day.day - 1)
        for day, month_start in zip(days, next_month_starts)
    ]
    assert evaluate_expression(spark, iso_weekday("value"), days, "date") == [
        day.isoweekday() for day in days
    ]
    assert evaluate_expression(spark, legacy_weekday("value"), days, "date") == [
        day.isoweekday() % 7 + 1 for day in shifted_days
    ]


def test_hour_of_truncates_without_range_validation(spark):
    assert_maps(
        spark,
        hour_of("value"),
        {5: 0, 930: 9, 2400: 24, 9999: 99, -5: 0, -130: -1, None: None},
        "int",
    )


def test_month_labels_are_zero_padded(spark):
    assert_maps(
        spark,
        month_label("value", "3"),
        {2020: "2020-03", 987: "0987-03", None: None},
        "int",
    )


def test_age_band_lower_bounds_are_inclusive(spark):
    bands = {
        0: None,
        1: "<18",
        17: "<18",
        18: "18-25",
        25: "25-40",
        39: "25-40",
        40: "40-60",
        60: ">=60",
        None: None,
    }
    assert_maps(spark, age_band("value"), bands, "int")


def test_numeric_parsing_accepts_only_plain_ascii_numbers(spark):
    invalid_numbers = dict.fromkeys(
        ["+5", " 5", "5\n", "1e3", ".5", "5.", "٥", "1234567890", "NaN", ""]
    )
    assert_maps(
        spark,
        to_integer("value"),
        {"0005": 5, "-3": -3, "34.5": None} | invalid_numbers,
    )
    assert_maps(
        spark, to_decimal("value"), {"0005": 5.0, "-34.50": -34.5} | invalid_numbers
    )


def test_address_normalizes_case_and_spaces_but_preserves_accents(spark):
    assert_maps(
        spark,
        address("value"),
        {" 1   a  st ": "1 A ST", "é\tst": "É\tST", "  ": None, "": None, None: None},
    )


def test_codes_parse_as_raw_tokens_list_and_set(spark):
    code_arrays = array(split_codes("value"), code_list("value"), code_set("value"))
    assert evaluate_expression(spark, code_arrays, ["2  1 2"]) == [
        [["2", "", "1", "2"], ["2", "1", "2"], ["1", "2"]]
    ]


def reference_parse_csv_line(line: str) -> list[str | None] | None:
    """Parse an RFC 4180 line character by character, returning None if it is malformed."""
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            state = "closed" if character == '"' else state
            fields[-1] += "" if character == '"' else character
        elif character == ",":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif character == '"' or state == "closed":
            return None
        else:
            fields[-1], state = fields[-1] + character, "plain"
    return None if state == "quoted" else [field or None for field in fields]


def assert_csv_split_matches_reference(spark, lines: list[str], width: int) -> None:
    lines_df = literal_table(spark, [{"line": line} for line in lines], "line string")
    fields_df = lines_df.select(split_fields("line").alias("fields"))
    values_df = fields_df.select(
        array_size("fields"), array(*(field_value("fields", i) for i in range(width)))
    )
    actual = [
        None if size is None else fields[:size] for size, fields in values_df.collect()
    ]
    assert dict(zip(lines, actual)) == {
        line: reference_parse_csv_line(line) for line in lines
    }


def test_csv_split_matches_reference_for_all_short_lines(spark):
    lines = [
        "".join(characters)
        for length in range(9)
        for characters in itertools.product('a,"', repeat=length)
    ]
    assert_csv_split_matches_reference(spark, lines, width=9)


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text('a é,,""\\\r\n', max_size=15), min_size=50, max_size=200))
def test_csv_split_handles_special_characters(spark, lines):
    assert_csv_split_matches_reference(spark, lines, width=16)


def test_very_long_fields_do_not_overflow_the_stack(spark):
    assert_csv_split_matches_reference(
        spark, ['"' + 'a""' * 200_000 + '",b', '"' + "a," * 200_000], width=2
    )
