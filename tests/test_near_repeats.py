"""Test that near-repeat counts are the same under every join strategy. All reports are synthetic."""

import datetime
import random

import pytest

from beatbook.places.jobs import near_repeat_counts
from beatbook.plain_sql import load_statements
from beatbook.settings import BROADCAST_BYTES, DENSE_CELL_ROWS
from tests.helpers import (
    LARGE_DATA_CONF,
    add_parquet_file,
    assert_same_rows,
    configured,
    report,
    run_sql,
    collect_tuples,
)

JOIN_STRATEGY_CONFIGS = {
    "broadcast": {},
    "shuffled by block": {BROADCAST_BYTES.key: 0, DENSE_CELL_ROWS.key: 30},
    "with heavy blocks": LARGE_DATA_CONF | {DENSE_CELL_ROWS.key: 30},
}


@pytest.fixture(params=JOIN_STRATEGY_CONFIGS)
def any_way(request, spark):
    with configured(spark, JOIN_STRATEGY_CONFIGS[request.param]):
        yield


def test_counts_near_repeats_once_across_cell_and_block_boundaries(
    spark, tmp_path, any_way
):
    # Cells and blocks of every size share a boundary at latitude 0, longitude 0 and 1970-01-01.
    rng = random.Random(7)
    points = [
        (rng.randint(-8, 8) / 2000, rng.randint(-8, 8) / 2000) for _ in range(600)
    ] + [(0.0005, 0.0)] * 200
    days = (
        datetime.date(1970, 1, 1) + datetime.timedelta(rng.randint(-20, 20))
        for _ in points
    )
    rows = [
        report(
            dr_no=str(rng.randrange(300)),
            crm_cd=rng.choice("11112"),
            date_occ=f"{day:%m/%d/%Y}",
            lat=lat,
            lon=lon,
        )
        for day, (lat, lon) in zip(days, points)
    ]
    add_parquet_file(tmp_path, "incidents", rows)
    assert_same_rows(
        near_repeat_counts(spark, str(tmp_path)),
        run_sql(tmp_path, load_statements()["near_repeat_counts"]),
    )


def test_dense_cell_aggregation_preserves_same_point_counts(spark, tmp_path, any_way):
    rows = [
        report(date_occ=f"1/{day}/2021", lat=31.5 + step / 1e5)
        for day in range(1, 32)
        for step in range(3)
    ]
    add_parquet_file(tmp_path, "incidents", rows)
    result = (
        near_repeat_counts(spark, str(tmp_path))
        .orderBy("day")
        .select("n_near", "n_same_point")
    )
    days_after = [min(14, 31 - day) for day in range(1, 32)]
    assert collect_tuples(result) == [
        (3 * days, days) for days in days_after for _ in range(3)
    ]


def test_deduplicates_events_and_drops_rows_missing_code_date_or_coordinates(
    spark, tmp_path, any_way
):
    later_report = report(dr_no="2", date_occ="1/15/2021")
    events = [
        report(),
        report(),
        report(dr_no=None),
        later_report,
        later_report,
        later_report | {"dr_no": None},
        later_report | {"lat": 31.5001},
    ]
    missing_values = [
        {"crm_cd": None},
        {"date_occ": None},
        {"date_occ": ""},
        {"lat": None},
        {"lat": 0.0, "lon": 0.0},
    ]
    add_parquet_file(
        tmp_path,
        "incidents",
        events + [later_report | override for override in missing_values],
    )
    result = (
        near_repeat_counts(spark, str(tmp_path))
        .orderBy("day", "dr_no")
        .select("dr_no", "n_near", "n_same_point")
    )
    assert collect_tuples(result) == [
        (None, 3, 2),
        ("1", 3, 2),
        (None, 0, 0),
        ("2", 0, 0),
        ("2", 0, 0),
    ]
