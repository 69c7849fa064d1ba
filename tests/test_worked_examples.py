"""Test jobs against hand-calculated results on small synthetic inputs covering ties, boundary values and nulls."""

import datetime
import math
from collections.abc import Sequence
from typing import NamedTuple

import pytest

from beatbook.catalog import JOBS
from beatbook.schema import TABLES
from tests.helpers import (
    FEED_START,
    add_parquet_file,
    csv_line,
    make_line_rows,
    report,
    side_by_side,
    collect_tuples,
    update,
)


class Example(NamedTuple):
    tables: dict[str, list[dict]]
    expected: list[tuple]
    columns: Sequence[str] = ("*",)
    where: str = "true"


def feed_timestamp(hours: float) -> datetime.datetime:
    return FEED_START + datetime.timedelta(hours=hours)


def day(iso_date: str) -> datetime.date:
    return datetime.date.fromisoformat(iso_date)


def reports(count: int, **fields) -> list[dict]:
    return [report(**{"dr_no": str(i)} | fields) for i in range(count)]


def make_district(
    district_no: str,
    area: str = "01",
    residents: int | None = None,
    corners: Sequence[tuple] = (),
) -> dict:
    boundary = [{"lat": lat, "lon": lon} for lat, lon in corners]
    return {
        "rpt_dist_no": district_no,
        "area": area,
        "residents": residents,
        "boundary": boundary,
    }


THEFT_CODE = {"crm_cd": "310", "crm_cd_desc": "Theft", "category": "PROPERTY"}

FEED_EXAMPLES = {
    "status_history": Example(
        {
            "incident_updates": [
                *[update(1, 0), update(1, 0), update(2, 1, "REVISED")],
                *[
                    update(4, 5, "REVISED", status=None),
                    update(3, 5, "REVISED", status="CA"),
                ],
                update(5, 9, "WITHDRAWN"),
            ]
        },
        [
            ("1", 1, "OP", feed_timestamp(0), feed_timestamp(5), 2),
            ("1", 2, "CA", feed_timestamp(5), feed_timestamp(5), 1),
            ("1", 3, None, feed_timestamp(5), feed_timestamp(9), 1),
            ("1", 4, "WITHDRAWN", feed_timestamp(9), None, 1),
        ],
    ),
    "feed_lateness": Example(
        {
            "incident_updates": [
                update(1, 30),
                update(2, 29),
                update(2, 29),
                update(3, 6),
                update(4, 5),
                update(5, 31),
            ]
        },
        [
            (day("2024-01-01"), 2, 0, 2, 1, 90_000),
            (day("2024-01-02"), 3, 1, 0, 0, 3600),
        ],
    ),
    # One of five cases is cleared on day 1. Two are censored on day 2, so day 3 clears one of two at risk: 1 - 4/5 * 1/2.
    "time_to_clearance": Example(
        {
            "incident_updates": [
                *(
                    update(update_id, 0, dr_no=dr_no)
                    for update_id, dr_no in enumerate("abcde")
                ),
                update(5, 24, "REVISED", dr_no="a", status="CA"),
                update(6, 48, "WITHDRAWN", dr_no="b", status=None),
                update(7, 50, "REVISED", dr_no="c", status="UF"),
                update(8, 95, "REVISED", dr_no="d", status="CO"),
            ]
        },
        [("01", 1, 5, 1, 0.2), ("01", 3, 2, 1, 0.6)],
    ),
    "stream_quick_clearances": Example(
        {
            "incident_updates": [
                *(
                    update(update_id, 10, dr_no=dr_no)
                    for update_id, dr_no in enumerate("abcd")
                ),
                update(5, 178, "REVISED", dr_no="a", status="CA"),
                update(6, 10, "REVISED", dr_no="b", status="CO"),
                update(7, 179, "REVISED", dr_no="c", status="CA"),
                update(8, 9, "REVISED", dr_no="d", status="CA"),
            ]
        },
        [
            ("a", feed_timestamp(178)),
            ("b", feed_timestamp(10)),
            ("c", None),
            ("d", None),
        ],
        ["dr_no", "cleared_at"],
    ),
    "stream_armed_sliding_counts": Example(
        {
            "incident_updates": [
                update(1, 0, weapon_desc="GUN"),
                update(2, 6, weapon_desc=""),
                update(3, 6, weapon_desc="None"),
            ]
        },
        [
            (feed_timestamp(start), "01", n, n)
            for start, n in [(-18, 1), (-12, 2), (-6, 2), (0, 2), (6, 1)]
        ],
    ),
    "open_case_backlog": Example(
        {
            "incidents": [report(), report(), report(area="02"), report(dr_no="2")],
            "incident_updates": [
                update(1, 0, "REVISED", area="02"),
                *[
                    update(2, 1, dr_no="3", area="03"),
                    update(3, 2, "REVISED", dr_no="3", status="CA"),
                ],
                *[update(4, 48, "WITHDRAWN", dr_no="2"), update(5, 49, "REVISED")],
            ],
        },
        [
            ("01", day("2024-01-01"), 1, 0, 1),
            ("01", day("2024-01-02"), 1, 0, 0),
            ("01", day("2024-01-03"), 1, 1, 1),
            ("02", day("2024-01-01"), 1, 0, 0),
            ("02", day("2024-01-02"), 1, 0, 0),
            ("02", day("2024-01-03"), 0, 0, 1),
        ],
    ),
    "revision_audit_trail": Example(
        {
            "incidents": [report(), report(date_rptd="1/1/2020", vict_age=99)],
            "incident_updates": [
                *[update(3, 1, vict_age=31)] * 2,
                *[
                    update(2, 2, "WITHDRAWN", vict_age=None),
                    update(1, 3, vict_age=31, vict_sex=None),
                ],
                update(4, 0, dr_no="new"),
            ],
        },
        [
            (1, "1", feed_timestamp(3), "vict_sex", "F", None, None, None),
            (3, "1", feed_timestamp(1), "vict_age", None, None, 30.0, 31.0),
        ],
    ),
}

QUALITY_EXAMPLES = {
    "deduplicate_reports": Example(
        {
            "incidents": [
                *[
                    report(date_rptd="12/31/2020", area="99"),
                    report(area=None),
                    report(area=""),
                    report(area=""),
                ],
                *[
                    report(dr_no="2", date_rptd="UNKNOWN", area="99"),
                    report(dr_no="2"),
                    report(dr_no="3", area=None),
                ],
            ]
        },
        [("1", "", 4, 3), ("2", "01", 2, 2), ("3", None, 1, 1)],
        ["dr_no", "area", "n_rows", "n_versions"],
    ),
    "probable_duplicate_reports": Example(
        {
            "incidents": [
                *[
                    report(dr_no="10", vict_sex=None),
                    report(dr_no="9", vict_sex=None, location=" 1 a  st"),
                ],
                *[report(dr_no="5")] * 2,
                *reports(2, time_occ=None),
            ]
        },
        [("9", "10")],
    ),
    "compare_exports": Example(
        {
            "incident_lines": make_line_rows(
                [csv_line(), csv_line(dr_no=2), csv_line(dr_no=3), csv_line(dr_no=None)]
            ),
            "incident_lines_big": make_line_rows(
                [
                    csv_line(area='"01"'),
                    csv_line(dr_no=2),
                    csv_line(dr_no=2, lat=None, area="1"),
                    csv_line(dr_no=4),
                ]
            ),
        },
        [("2", "changed", "area,lat"), ("3", "removed", None), ("4", "added", None)],
    ),
    "infer_csv_schema": Example(
        {
            "incident_lines": make_line_rows(
                [
                    csv_line(),
                    csv_line(dr_no=-(2**31), area="0", vict_age="3.", lat=None),
                ]
            )
        },
        [
            (0, "int", 0, 2, 0, 0, 0),
            (4, "int", 0, 2, 0, 0, 1),
            (11, "string", 0, 1, 0, 1, 0),
            (26, "double", 1, 0, 1, 0, 0),
        ],
        ["* EXCEPT (column_name)"],
        "column_name IN ('dr_no', 'area', 'vict_age', 'lat')",
    ),
    "code_label_conflicts": Example(
        {
            "incidents": [
                report(),
                report(area_name="NORTH"),
                *reports(3, area_name=None),
            ]
        },
        [("area", "01", "North", 1, "NORTH", 1)],
    ),
    "standardize_labels": Example(
        {
            "incidents": [
                *reports(2),
                report(area_name="N"),
                report(area_name=None),
                report(area=None, area_name="N"),
            ]
        },
        [*[("01", "North")] * 4, (None, "N")],
        ["area", "area_name"],
    ),
    "validate_incidents": Example(
        {
            "incidents": [
                *[
                    report(time_occ=2359, vict_age=110),
                    report(time_occ=1260, vict_age=111),
                ],
                report(dr_no="2", date_rptd=None, area="02", lat=0.0, lon=0.0),
            ],
            "crime_codes": [THEFT_CODE],
            "districts": [make_district("0101")],
        },
        [
            *[("1", "age", 1), ("1", "repeated", 2), ("1", "time", 1)],
            *[("2", "coordinates", 1), ("2", "date_rptd", 1), ("2", "district", 1)],
        ],
    ),
    "curate_incidents": Example(
        {
            "incidents": [
                report(area="7"),
                report(date_rptd=None, vict_age=50),
                report(dr_no="2"),
                report(dr_no="3"),
            ],
            "incident_updates": [
                update(1, 0, "WITHDRAWN", dr_no="2"),
                update(
                    2,
                    0,
                    dr_no="3",
                    crm_cd="1",
                    rpt_dist_no="1",
                    area="7",
                    time_occ=2400,
                    vict_age=0,
                    lon=181.0,
                ),
            ],
            "crime_codes": [THEFT_CODE],
            "districts": [make_district("0101")],
        },
        [
            ("1", 12, "01", "Theft", "PROPERTY", 30, 31.5),
            ("3", None, "7", "THEFT", None, None, None),
        ],
        ["dr_no", "hour", "area", "crime_type", "category", "age", "lat"],
    ),
    "publish_anonymous_incidents": Example(
        {
            "incidents": [
                *reports(5),
                *(
                    report(dr_no=str(n), rpt_dist_no=str(n), vict_sex="M")
                    for n in range(5)
                ),
                *(report(dr_no=str(n), area="02", vict_age=10 * n) for n in range(5)),
                *reports(5, dr_no="copied", rpt_dist_no="0102"),
            ]
        },
        [
            (0, "01", "0101", "F"),
            (1, "01", None, "M"),
            (2, "02", None, None),
            (3, None, None, None),
        ]
        * 5,
        ["level", "area", "rpt_dist_no", "sex"],
    ),
}

SPATIAL_EXAMPLES = {
    # District b is a square with a notch from its north edge to its centre; district a overlaps its southern part.
    "assign_districts": Example(
        {
            "incidents": [
                report(dr_no=str(lat), rpt_dist_no="b", lat=lat, lon=4.0)
                for lat in (1.0, 3.0, 7.0)
            ],
            "districts": [
                make_district("b", corners=[(0, 0), (0, 8), (8, 8), (4, 4), (8, 0)]),
                make_district("a", corners=[(0, 0), (0, 8), (2, 8), (2, 0)]),
                make_district("0", corners=[(0, 4), (9, 4)]),
            ],
        },
        [("1.0", "b", "a", False), ("3.0", "b", "b", True), ("7.0", "b", None, False)],
    ),
    # Counts of 1, 3 and 5 have mean 3 and population variance 8/3.
    "hotspot_scores": Example(
        {
            "incidents": [
                row
                for n, x in [(1, 0), (3, -1), (5, 2)]
                for row in reports(n, lat=1.0, lon=(x + 0.5) / 256)
            ]
        },
        [
            (256, -1, 3, 2, 4, -math.sqrt(1.5)),
            (256, 0, 1, 2, 4, -math.sqrt(1.5)),
            (256, 2, 5, 1, 5, math.sqrt(1.5)),
        ],
    ),
    "repeat_addresses": Example(
        {
            "incidents": [
                *(report(location=address) for address in ("1 A ST", "1 a  st", "É")),
                *reports(2, location="0", crm_cd=None),
            ]
        },
        [(1, "0", 2, 2, 0, 0.4), (2, "1 A ST", 2, 1, 1, 0.8)],
    ),
    # Gini coefficient: the absolute differences of counts 3, 2 and 1 sum to 8 over all nine pairs, giving 8 / (2 * 9 * 2).
    "crime_concentration": Example(
        {"incidents": [report(location=address) for address in "aaabbc "]},
        [("01", 2021, 6, 3, 1, 2 / 9)],
    ),
    "repeat_incident_gaps": Example(
        {
            "incidents": [
                *(report(dr_no=dr_no) for dr_no in "011"),
                report(dr_no="2", date_occ="1/1/2022"),
                report(dr_no="3", date_occ="1/2/2022"),
            ]
        },
        [("0", None, None, 0), ("1", "0", 0, 0), ("2", "1", 365, 2), ("3", "2", 1, 1)],
        ["dr_no", "previous_dr_no", "gap_days", "n_past_year"],
    ),
    "fill_missing_coordinates": Example(
        {
            "incidents": [
                report(),
                report(lat=31.0),
                report(lat=0.0, lon=0.0),
                report(dr_no="2", lat=None, cross_street=""),
            ]
        },
        [("1", "1 A ST", 31.0, -141.5, 1), ("2", "1 A ST", None, None, 0)],
    ),
}

MO_EXAMPLES = {
    "frequent_mo_sets": Example(
        {
            "incidents": [
                report(mocodes=codes)
                for codes in [*["c b  a d"] * 9, "a a b c", *["e"] * 10, None]
            ]
        },
        [
            ("a b", 2, 10, 0.5),
            ("a b c", 3, 10, 0.5),
            ("a c", 2, 10, 0.5),
            ("b c", 2, 10, 0.5),
        ],
    ),
    "mo_code_pairs": Example(
        {
            "incidents": [
                report(mocodes=codes) for codes in ("b a a", "a", "c", "c", " ", None)
            ]
        },
        [("a", "b", 1, 0.5, 1.0, 2.0)],
    ),
    "mo_code_usage": Example(
        {
            "incidents": [report(mocodes="344 344 ")] * 2,
            "mo_codes": [{"mo_code": "0344", "mo_desc": "Unused"}],
        },
        [("0344", True, "Unused", None, 0, 0), ("344", False, None, None, 4, 1)],
    ),
    "incident_mo_codes": Example(
        {
            "incidents": [
                report(mocodes="07  07"),
                report(dr_no="2", mocodes=""),
                report(dr_no="3"),
            ]
        },
        [("1", 1, "07"), ("1", 2, ""), ("1", 3, "07"), ("2", 1, "")],
    ),
}

TREND_EXAMPLES = {
    # A count of 4 on 14 of the 28 baseline days gives mean 2 and standard deviation 2, so 9 triggers an alert but 8 does not.
    "daily_spike_alerts": Example(
        {
            "incidents": [
                *(
                    report(area=area, date_occ=f"1/{day_of_month}/2021")
                    for area in "ab" * 4
                    for day_of_month in range(1, 15)
                ),
                *reports(8, area="a", date_occ="1/29/2021"),
                *reports(9, area="b", date_occ="1/29/2021"),
            ]
        },
        [("b", day("2021-01-29"), 9, 2.0, 2.0)],
    ),
    "district_trends": Example(
        {
            "incidents": [
                report(date_occ=date_str)
                for date_str in ("12/1/2019", "1/1/2020", *["3/1/2020"] * 4)
            ]
        },
        [("0101", 5, 1.5, 1)],
    ),
    # Only July has six months on each side. Its trend is (2/2 + 4 + 2/2) / 12.
    "seasonal_index_by_type": Example(
        {
            "incidents": [
                *reports(2, date_occ="1/1/2020"),
                *reports(4, date_occ="7/1/2020"),
                *reports(2),
            ]
        },
        [("THEFT", 7, 1, 8.0)],
    ),
    "year_over_year_by_type": Example(
        {
            "incidents": [
                report(date_occ=date_str)
                for date_str in ("1/1/2019", "2/1/2019", "2/2/2019", "2/1/2020")
            ]
        },
        [("THEFT", "2020-01", 0, 1, 0, 1, 0.0), ("THEFT", "2020-02", 1, 2, 1, 3, 0.5)],
    ),
    "rolling_daily_counts": Example(
        {"incidents": [*reports(2), report(date_occ="1/29/2021")]},
        [(7, 0, 2, 2, 0), (8, 0, 0, 2, 0), (28, 0, 0, 2, 0), (29, 1, 1, 1, 2)],
        ["day(day)", "n", "n_7", "n_28", "n_prior_28"],
        "day(day) IN (7, 8, 28, 29, 30)",
    ),
    "reporting_delay_by_type": Example(
        {
            "incidents": [
                report(date_occ="1/2/2021", date_rptd=f"1/{day_of_month}/2021")
                for day_of_month in (1, 2, 3, 4, 11)
            ]
        },
        [("THEFT", 4, 1, 3.0, 1, 9, 9)],
    ),
    "reporting_completeness": Example(
        {
            "incidents": [
                report(date_occ="1/31/2021", date_rptd=date_str)
                for date_str in ("1/30/2021", "1/31/2021", *["2/1/2021"] * 3)
            ]
        },
        [("2021-01", 0, 1, 1, 0.25), ("2021-01", 1, 3, 4, 1.0)],
    ),
}

BREAKDOWN_EXAMPLES = {
    "area_ranking": Example(
        {
            "incidents": [
                report(area=area, area_name=name)
                for area, name in [
                    ("01", "North"),
                    ("01", "A"),
                    ("7", None),
                    ("", "North"),
                    (None, "North"),
                ]
            ]
        },
        [
            ("", "North", 1, 0.25, 1, 2),
            ("01", "A", 2, 0.5, 3, 1),
            ("7", None, 1, 0.25, 2, 3),
        ],
    ),
    "area_rates_per_resident": Example(
        {
            "incidents": [
                report(area="99"),
                report(rpt_dist_no="0201"),
                report(rpt_dist_no=None),
            ],
            "districts": [
                make_district("0101", residents=100),
                make_district("0102", residents=400),
                make_district("0201", "02", 0),
            ],
        },
        [
            ("01", 2021, 1, 500, 2.0),
            ("02", 2021, 1, 0, None),
            ("UNKNOWN", 2021, 1, None, None),
        ],
    ),
    "clearance_rates": Example(
        {
            "incidents": [
                *(report(status=status) for status in ("CA", "CO", "UF", None, "ca")),
                report(crm_cd="1", status="UF"),
            ],
            "crime_codes": [THEFT_CODE],
        },
        [("01", "PROPERTY", 5, 2, 1, 1, 0.5), ("01", "UNKNOWN", 1, 0, 0, 1, None)],
    ),
    "leading_types_per_area": Example(
        {"incidents": [report(), report(crm_cd_desc="FRAUD"), *reports(2, area="02")]},
        [
            ("01", 1, "FRAUD", 1, 0.5, 2.0),
            ("01", 2, "THEFT", 1, 0.5, 2 / 3),
            ("02", 1, "THEFT", 2, 1.0, 4 / 3),
        ],
    ),
    "armed_share_by_month": Example(
        {
            "incidents": [
                report(weapon_desc=weapon)
                for weapon in ("KNIFE", "GUN", "None", "None", None)
            ]
        },
        [("01", "2021-01", 5, 2, 0.4, "GUN")],
    ),
    "offence_counts_all_codes": Example(
        {
            "incidents": [
                report(crm_cd_1="310", crm_cd_4="9"),
                report(crm_cd=None, crm_cd_2="310"),
            ],
            "crime_codes": [THEFT_CODE],
        },
        [("310", "Theft", 2, 1, 0.5), ("9", None, 1, 0, 1.0)],
    ),
    "weapon_premise_association": Example(
        {
            "incidents": [
                report(weapon_desc=weapon, premis_desc=premise)
                for weapon, premise in ("GB", "GS", "KS", "KS")
            ]
        },
        [("G", "B", 1, 0.5, 2.0), ("G", "S", 1, 1.5, 2 / 3), ("K", "S", 2, 1.5, 4 / 3)],
    ),
}

EXAMPLES = (
    FEED_EXAMPLES
    | QUALITY_EXAMPLES
    | SPATIAL_EXAMPLES
    | MO_EXAMPLES
    | TREND_EXAMPLES
    | BREAKDOWN_EXAMPLES
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("examples")

    def run_example(name: str) -> list[tuple]:
        example = EXAMPLES[name]
        for table in TABLES:
            add_parquet_file(root / name, table, example.tables.get(table, []))
        return collect_tuples(
            JOBS[name](spark, str(root / name))
            .where(example.where)
            .selectExpr(*example.columns)
        )

    with side_by_side(request, run_example) as futures:
        yield futures


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(results, name):
    def normalize_rows(rows: list[tuple]) -> list[tuple]:
        rounded_rows = (
            tuple(
                round(value, 9) if isinstance(value, float) else value for value in row
            )
            for row in rows
        )
        return sorted(rounded_rows, key=repr)

    assert normalize_rows(results[name].result()) == normalize_rows(
        EXAMPLES[name].expected
    )
