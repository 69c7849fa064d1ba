"""Tests for the core analyses on CSV input against hand-computed results, including row order."""

import pytest

from beatbook.catalog import JOBS
from beatbook.ingest.normalize import normalize
from beatbook.plans import trends
from beatbook.sources.tables import read_incidents
from tests.helpers import collect_tuples
from tests.twelve_reports import CSV_LINES

ASSAULT = "ASSAULT, AGGRAVATED"


def make_ranked_rows(counts: dict, *prefix: str) -> list[tuple]:
    return [(*prefix, rank, *entry) for rank, entry in enumerate(counts.items(), 1)]


def make_time_series_rows(counts: dict) -> list[tuple]:
    return [
        (period, name, n)
        for period, counts_by_name in counts.items()
        for name, n in counts_by_name.items()
    ]


EXPECTED = {
    "top_crime_types": make_ranked_rows(
        {"ROBBERY": 5, "THEFT": 4, "VANDALISM": 2, ASSAULT: 1}
    ),
    "top_weapons": make_ranked_rows({"KNIFE": 3, "HANDGUN": 2}),
    "incidents_by_hour": [(0, 3), (1, 1), (9, 2), (12, 3), (18, 1), (23, 2)],
    "incidents_by_weekday": make_ranked_rows({2: 1, 3: 1, 4: 1, 7: 1, 6: 3, 5: 5}),
    "incidents_by_weekday_legacy": make_ranked_rows(
        {3: 1, 4: 1, 6: 1, 1: 2, 7: 2, 2: 5}
    ),
    "incidents_by_month": [
        ("2020-01", 3),
        ("2020-02", 2),
        ("2021-01", 2),
        ("2021-12", 3),
    ],
    "top_crime_types_by_hour": make_time_series_rows(
        {
            0: {"THEFT": 2, "VANDALISM": 1},
            1: {"THEFT": 1},
            9: {ASSAULT: 1, "ROBBERY": 1},
            12: {"ROBBERY": 2, "THEFT": 1},
            18: {"ROBBERY": 1},
            23: {"ROBBERY": 1, "VANDALISM": 1},
        }
    ),
    "top_crime_types_by_month": make_time_series_rows(
        {
            "2020-01": {"THEFT": 3},
            "2020-02": {ASSAULT: 1, "ROBBERY": 1},
            "2021-01": {"ROBBERY": 1, "THEFT": 1},
            "2021-12": {"ROBBERY": 1, "VANDALISM": 2},
        }
    ),
    "top_weapons_by_hour": make_time_series_rows(
        {9: {"KNIFE": 2}, 12: {"HANDGUN": 1, "KNIFE": 1}, 23: {"HANDGUN": 1}}
    ),
    "top_weapons_by_month": make_time_series_rows(
        {"2020-02": {"KNIFE": 2}, "2021-01": {"HANDGUN": 1}, "2021-12": {"HANDGUN": 1}}
    ),
    "age_bands_by_month": make_time_series_rows(
        {
            "2020-01": {"18-25": 2, "<18": 1},
            "2020-02": {"25-40": 2},
            "2021-01": {"40-60": 2},
            "2021-12": {">=60": 1},
        }
    ),
    "victim_sex_by_month": make_time_series_rows(
        {
            "2020-01": {"F": 2, "M": 1},
            "2020-02": {"M": 2},
            "2021-01": {"F": 1},
            "2021-12": {"F": 1, "M": 1},
        }
    ),
    "victim_statistics": [(12, 5, 4, 75, 25, 24, 34, 28, 20)],
    "busiest_report_dates": [
        *make_ranked_rows(
            {"02/01/2020": 3, "01/01/2022": 2, "02/01/2021": 2, "03/01/2020": 2}
            | {"01/02/2022": 1, "01/03/2022": 1, "06/16/2023": 1},
            "all",
        ),
        *make_ranked_rows(
            {
                "03/01/2020": 2,
                "01/01/2022": 1,
                "01/02/2022": 1,
                "01/03/2022": 1,
                "02/01/2021": 1,
            },
            "armed",
        ),
    ],
    "safest_areas": make_ranked_rows({"03": 2, "02": 4, "01": 6}),
    "safest_areas_legacy": make_ranked_rows({"AREA": 1, "03": 2, "02": 4, "01": 6}),
    "weapon_description_counts": make_ranked_rows(
        {"KNIFE": 3, "HANDGUN": 2, "None": 1}
    ),
    "weapon_code_counts": make_ranked_rows({"200": 3, "100": 2, "999": 1}),
    "weapon_rankings_legacy": [
        *make_ranked_rows(
            {"": 6, "HANDGUN": 2, "KNIFE": 2, "200": 1, "None": 1, "Weapon Desc": 1},
            "description",
        ),
        *make_ranked_rows(
            {"": 6, "100": 2, "200": 2, "999": 1, "PARK": 1, "Weapon Used Cd": 1},
            "code",
        ),
    ],
    "mo_code_counts": make_ranked_rows(
        {"0344": 4, "0416": 3, "1822": 3, "0329": 2, "": 1}
    ),
}


@pytest.fixture(scope="module")
def csv_dir(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("csv")
    for table in ("incidents", "incident_lines", "incident_lines_big"):
        (input_dir / f"{table}.csv").write_text("\n".join(CSV_LINES) + "\n")
    return str(input_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows_in_order(spark, csv_dir, name):
    assert collect_tuples(JOBS[name](spark, csv_dir)) == EXPECTED[name]


def test_top_k_ranking_includes_years_excluded_from_output(spark, csv_dir):
    top_type_counts = trends.top_crime_types_by_month(
        normalize(read_incidents(spark, csv_dir)), k=1
    )
    assert collect_tuples(top_type_counts) == [
        (month, "ROBBERY", 1) for month in ("2020-02", "2021-01", "2021-12")
    ]


def test_later_cutoff_year_extends_monthly_series(spark, csv_dir):
    monthly_counts = trends.incidents_by_month(
        normalize(read_incidents(spark, csv_dir)), before_year=2024
    )
    assert collect_tuples(monthly_counts)[-2:] == [("2022-01", 1), ("2023-06", 1)]
