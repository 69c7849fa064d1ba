"""Twelve synthetic reports for tests with hand-calculated expected results.

The rows cover both sides of each age band boundary, midnight, month ends and the start of 2022.
One has a quoted comma and a double space, one has a duplicate MO code, and one has the literal
string "None" as its weapon description.
"""

from tests.helpers import HEADER_LINE, csv_line

_COLUMNS = "date_rptd date_occ time_occ area crm_cd_desc mocodes vict_age vict_sex weapon_used_cd weapon_desc".split()
_ROWS = [
    (
        "02/01/2020",
        "01/01/2020 12:00:00 AM",
        "0005",
        "01",
        "THEFT",
        "0344 1822",
        17,
        "F",
        None,
        None,
    ),
    (
        "02/01/2020",
        "01/31/2020 12:00:00 AM",
        "0059",
        "01",
        "THEFT",
        "0344",
        18,
        "M",
        None,
        None,
    ),
    (
        "02/01/2020",
        "01/31/2020 12:00:00 AM",
        "0100",
        "01",
        "THEFT",
        None,
        24,
        "F",
        None,
        None,
    ),
    (
        "03/01/2020",
        "02/29/2020",
        "0930",
        "02",
        '"ASSAULT, AGGRAVATED"',
        "0416  1822",
        25,
        "M",
        "200",
        "KNIFE",
    ),
    (
        "03/01/2020",
        "02/29/2020 12:00:00 AM",
        "0930",
        "02",
        "ROBBERY",
        "0416 0416",
        39,
        "M",
        "200",
        "KNIFE",
    ),
    (
        "02/01/2021",
        "01/31/2021 12:00:00 AM",
        "1200",
        "03",
        "ROBBERY",
        "0344",
        40,
        "F",
        "100",
        "HANDGUN",
    ),
    (
        "02/01/2021 12:00:00 AM",
        "1/5/2021",
        "1200",
        "01",
        "THEFT",
        None,
        59,
        "X",
        None,
        None,
    ),
    (
        "01/01/2022",
        "12/31/2021 12:00:00 AM",
        "2359",
        "01",
        "ROBBERY",
        "1822",
        60,
        "F",
        "100",
        "HANDGUN",
    ),
    (
        "01/01/2022",
        "12/31/2021 12:00:00 AM",
        "2359",
        "02",
        "VANDALISM",
        "0329",
        0,
        None,
        None,
        None,
    ),
    (
        "01/02/2022",
        "12/31/2021 12:00:00 AM",
        "0000",
        "01",
        "VANDALISM",
        "0329",
        -1,
        "M",
        "999",
        "None",
    ),
    (
        "01/03/2022",
        "01/01/2022 12:00:00 AM",
        "1200",
        "03",
        "ROBBERY",
        "0344",
        30,
        "H",
        "200",
        "KNIFE",
    ),
    (
        "06/16/2023",
        "06/15/2023 12:00:00 AM",
        "1815",
        "02",
        "ROBBERY",
        None,
        0,
        "F",
        None,
        None,
    ),
]

CSV_LINES = [
    HEADER_LINE,
    *(
        csv_line(dr_no=dr_no, premis_desc="PARK", **dict(zip(_COLUMNS, row)))
        for dr_no, row in enumerate(_ROWS, 1)
    ),
]
