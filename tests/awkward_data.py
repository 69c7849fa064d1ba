"""Generate a small synthetic dataset of edge-case and corrupt rows.

Values are drawn from short lists so that ties, duplicates and boundary cases are common. The data is
skewed: one report number, one address and one set of codes each account for about a third of the rows.
"""

import csv
import datetime
import io
import math
import random
from pathlib import Path

from beatbook.schema import COLUMNS, TABLES
from tests.helpers import FEED_START, HEADER_LINE, add_parquet_file, make_line_rows

_EDGE_CASE_DATES = [
    None,
    "",
    " 1/5/2021",
    "02/30/2021",
    "2021-03-04",
    "3/4/21",
    "UNKNOWN",
    "13/01/2021",
    "2/29/2020 x",
]
_EDGE_CASE_POINTS = [
    (0.0, 0.0),
    (None, 5.0),
    (math.nan, 1.0),
    (1.0, math.inf),
    (-141.5, 31.5),
    (1e15, 2.0),
    (0.0, 7.0),
    (90.0, 10.0),
    (89.9995, -170.0),
    (10.0, 180.0),
    (10.0, -179.9995),
]
_CHOICES = {
    "time_occ": [1200, 1200, 1200, 5, 0, 930, 2359, 2400, 1275, 9999, -5, -130, None],
    "area": ["01", "01", "01", "02", "7", "07", "", "UNKNOWN", None],
    "area_name": ["North", "NORTH", "Süd", "", None],
    "rpt_dist_no": ["0101", "0101", "0101", "0102", "0201", "9999", "", None],
    "part_1_2": [1, 2, None],
    "crm_cd": ["310", "310", "310", "210", "740", "999", "", None],
    "crm_cd_desc": [
        *"ABCDEFGHIJ",
        "THEFT",
        "THEFT",
        "theft",
        " THEFT",
        'SAID "GO", THEN',
        "～",
        "\U0001f52a",
        "",
        None,
    ],
    "vict_age": [
        30,
        30,
        30,
        0,
        -1,
        1,
        17,
        18,
        24,
        25,
        39,
        40,
        59,
        60,
        110,
        111,
        999_999_999,
        None,
    ],
    "vict_sex": ["F", "F", "M", "M", "X", "f", "M ", "", None],
    "vict_descent": ["A", "#", None],
    "premis_cd": ["020", "027", None],
    "premis_desc": ["CAFÉ", "CAFÉ", "STREET", "", None],
    "weapon_used_cd": ["200", "999", "", None, None],
    "weapon_desc": [
        *"KLMNOPQRST",
        "KNIFE",
        "KNIFE",
        "None",
        "NONE",
        "A, B",
        "",
        None,
        None,
        None,
    ],
    "status": ["OP", "OP", "OP", "CA", "CO", "UF", "ca", "WITHDRAWN", None],
    "status_desc": ["Open", "open", "two\nlines", None],
    "crm_cd_1": ["310", "210", None],
    "crm_cd_2": ["740", "310", None, None],
    "crm_cd_3": ["", None, None],
    "crm_cd_4": [None],
    "location": [
        "1 A ST",
        "1  a st ",
        " 1 A ST",
        "2 É RD",
        "2 é rd",
        "2 E RD",
        "3 B\\",
        "4 C",
        "5 D",
        "  ",
        "",
        None,
    ],
    "cross_street": [None, None, "", "B ST"],
}


def write_edge_case_data(data_dir: Path, seed: int = 0) -> None:
    """Write all tables, splitting the larger ones across several files."""
    rng = random.Random(seed)
    incidents = [_random_report(rng) for _ in range(700)]
    incidents += rng.choices(incidents, k=50)
    incidents += [
        row | {"dr_no": str(rng.randrange(600))}
        for row in rng.choices(incidents[:12], k=80)
    ]
    updates = [_random_update(rng, 3 * i) for i in range(450)]
    updates += rng.choices(updates, k=60)
    rng.shuffle(updates)
    exported = [_random_report(rng) for _ in range(200)]
    revised = [
        row | {"area": "03"} if rng.random() < 0.2 else row for row in exported[20:]
    ]

    for part in range(3):
        add_parquet_file(data_dir, "incidents", incidents[part::3])
        add_parquet_file(data_dir, "incident_updates", updates[part::3])
        for table, rows in (
            ("incident_lines", exported),
            ("incident_lines_big", revised + incidents[:60]),
        ):
            lines = [
                HEADER_LINE,
                *(_random_csv_line(rng, row) for row in rows[part::3]),
            ]
            add_parquet_file(data_dir, table, make_line_rows(lines, f"{part}.csv"))
    add_parquet_file(data_dir, "districts", _edge_case_districts())
    crime_categories = {"310": "THEFT", "210": "VIOLENCE", "740": None, "111": "UNUSED"}
    mo_groups = {
        f"{code:04d}": ["ENTRY", "FORCE", None][code % 3]
        for code in [*range(2, 30), 900]
    }
    for table, group_by_code in (
        ("crime_codes", crime_categories),
        ("mo_codes", mo_groups),
    ):
        entries = (
            (code, f"Text of {code}", group) for code, group in group_by_code.items()
        )
        add_parquet_file(
            data_dir,
            table,
            [dict(zip(TABLES[table].names, entry)) for entry in entries],
        )


def _random_report(rng: random.Random) -> dict:
    if rng.random() < 0.6:
        day = datetime.date(2021, 12, 10) + datetime.timedelta(
            rng.choice([0, 0, 0, 1, 13, 14, 15, 22, 28, 365, 366])
        )
    else:
        day = datetime.date(2018, 6, 1) + datetime.timedelta(rng.randrange(1800))
    clustered_point = (
        round(31.5 + rng.randrange(40) / 1e4, 4),
        round(-141.5 + rng.randrange(40) / 1e4, 4),
    )
    scattered_point = (
        round(31.5 + rng.gauss(0, 0.01), 4),
        round(-141.5 + rng.gauss(0, 0.01), 4),
    )
    lat, lon = rng.choice(
        [
            clustered_point,
            clustered_point,
            scattered_point,
            (31.5001, -141.5001),
            rng.choice(_EDGE_CASE_POINTS),
        ]
    )
    row = {name: rng.choice(values) for name, values in _CHOICES.items()} | {
        "dr_no": rng.choice(["77", str(rng.randrange(600)), str(rng.randrange(600))]),
        "date_occ": _random_date_text(rng, day),
        "date_rptd": _random_date_text(
            rng, day + datetime.timedelta(rng.choice([0, 0, 1, 2, 31, 400, -1]))
        ),
        "mocodes": _random_mo_codes(rng),
        "lat": lat,
        "lon": lon,
    }
    return {name: row[name] for name in COLUMNS}


def _random_date_text(rng: random.Random, day: datetime.date) -> str | None:
    if rng.random() < 0.1:
        return rng.choice(_EDGE_CASE_DATES)
    padded = f"{day:%m/%d/%Y} 12:00:00 AM"
    return rng.choice([padded, padded, f"{day.month}/{day.day}/{day.year}"])


def _random_mo_codes(rng: random.Random) -> str | None:
    small_sample = rng.sample(range(10), rng.randint(1, 9))
    large_sample = rng.sample(range(20), rng.randint(9, 18))
    codes = [
        f"{code:04d}"
        for code in rng.choice(
            [range(5), range(5), small_sample, small_sample, small_sample, large_sample]
        )
    ]
    edge_cases = [
        "  ".join(codes) + " ",
        " ".join([*codes, codes[0], "7"]),
        "",
        " ",
        None,
    ]
    return rng.choice([" ".join(codes)] * 8 + edge_cases)


def _random_update(rng: random.Random, update_id: int) -> dict:
    change_type = rng.choice(["NEW", "NEW", "NEW", "REVISED", "WITHDRAWN", "withdrawn"])
    # Timestamps fall on, or a microsecond either side of, day, window and deadline boundaries, and span a DST change.
    hours = rng.choice([6 * rng.randrange(60), 24 * rng.randrange(300)])
    changed_at = FEED_START + datetime.timedelta(
        hours=hours, microseconds=rng.choice([0, 0, 0, -1, 1])
    )
    payload = _random_report(rng) | {
        "dr_no": rng.choice(
            ["77", str(rng.randrange(560, 640)), str(rng.randrange(560, 640))]
        )
    }
    if change_type == "WITHDRAWN":
        payload = {"dr_no": payload["dr_no"]}
    return {
        "update_id": update_id,
        "changed_at": changed_at,
        "change_type": change_type,
        **payload,
    }


def _random_csv_line(rng: random.Random, row: dict) -> str:
    fields = [
        "" if value is None else str(value).replace("\n", " ") for value in row.values()
    ]
    if rng.random() < 0.15:
        column_index = COLUMNS.index(
            rng.choice(["dr_no", "time_occ", "part_1_2", "vict_age", "lat"])
        )
        fields[column_index] = rng.choice(
            [
                "",
                "UNK",
                "34.5",
                "+5",
                " 5",
                "-0",
                "007",
                "5.",
                "٥",
                "3000000000",
                "9" * 20,
            ]
        )
    buffer = io.StringIO()
    csv.writer(
        buffer,
        quoting=rng.choice([csv.QUOTE_MINIMAL] * 4 + [csv.QUOTE_ALL]),
        lineterminator="",
    ).writerow(fields)
    line = buffer.getvalue()
    offset = rng.randrange(len(line))
    malformed_lines = [
        line[:offset],
        f'{line[:offset]}"{line[offset:]}',
        f"{line},extra",
        "",
        " ",
        HEADER_LINE,
    ]
    return rng.choice(malformed_lines) if rng.random() < 0.15 else line


def _edge_case_districts() -> list[dict]:
    """Return districts with concave, overlapping, self-intersecting, huge and invalid polygons.

    No vertex lies on the coordinate grid of the generated points.
    """
    polygons = {
        ("0101", "01", 1000): [
            (0, 0),
            (0, 41),
            (41, 41),
            (41, 30),
            (9, 20),
            (41, 11),
            (41, 0),
        ],
        ("0102", "01", None): [(-101, -103), (107, 109), (107, -103), (-101, 109)],
        ("0201", "02", 0): [(-2e6, -4e5), (-2e6, 2e6), (2e6, 2e6), (2e6, -4e5)],
        ("0001", "03", 5): [(0, 0), (50, 50)],
        ("0002", "03", None): [(0, 0), (0, 50), (math.nan, 50)],
        ("0003", "03", None): [(0, 0), (0, 50), (50, None)],
        ("0004", "03", None): [(9e6, 0), (9e6, 50), (1e7, 50)],
        ("0005", "UNKNOWN", 7): None,
    }

    def make_vertex(lat_offset: float, lon_offset: float | None) -> dict:
        return {
            "lat": 31.5000137 + lat_offset / 1e4,
            "lon": None if lon_offset is None else -141.5000291 + lon_offset / 1e4,
        }

    return [
        {
            "rpt_dist_no": code,
            "area": area,
            "residents": residents,
            "boundary": ring and [make_vertex(*offsets) for offsets in ring],
        }
        for (code, area, residents), ring in polygons.items()
    ]
