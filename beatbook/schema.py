"""Schemas for the incident table, its CSV export, the change feed and the lookup tables."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INTEGER = IntegerType()
DECIMAL = DoubleType()

# The 28 report columns in file order: column name, CSV header, data type.
# Codes are stored as strings to preserve leading zeros.
_COLUMN_SPECS = (
    ("dr_no", "DR_NO", TEXT),
    ("date_rptd", "Date Rptd", TEXT),
    ("date_occ", "DATE OCC", TEXT),
    ("time_occ", "TIME OCC", INTEGER),
    ("area", "AREA", TEXT),
    ("area_name", "AREA NAME", TEXT),
    ("rpt_dist_no", "Rpt Dist No", TEXT),
    ("part_1_2", "Part 1-2", INTEGER),
    ("crm_cd", "Crm Cd", TEXT),
    ("crm_cd_desc", "Crm Cd Desc", TEXT),
    ("mocodes", "Mocodes", TEXT),
    ("vict_age", "Vict Age", INTEGER),
    ("vict_sex", "Vict Sex", TEXT),
    ("vict_descent", "Vict Descent", TEXT),
    ("premis_cd", "Premis Cd", TEXT),
    ("premis_desc", "Premis Desc", TEXT),
    ("weapon_used_cd", "Weapon Used Cd", TEXT),
    ("weapon_desc", "Weapon Desc", TEXT),
    ("status", "Status", TEXT),
    ("status_desc", "Status Desc", TEXT),
    ("crm_cd_1", "Crm Cd 1", TEXT),
    ("crm_cd_2", "Crm Cd 2", TEXT),
    ("crm_cd_3", "Crm Cd 3", TEXT),
    ("crm_cd_4", "Crm Cd 4", TEXT),
    ("location", "LOCATION", TEXT),
    ("cross_street", "Cross Street", TEXT),
    ("lat", "LAT", DECIMAL),
    ("lon", "LON", DECIMAL),
)

COLUMNS = tuple(name for name, _, _ in _COLUMN_SPECS)
HEADERS = tuple(header for _, header, _ in _COLUMN_SPECS)
TEXT_COLUMNS = tuple(name for name, _, dtype in _COLUMN_SPECS if dtype == TEXT)
INTEGER_COLUMNS = tuple(name for name, _, dtype in _COLUMN_SPECS if dtype == INTEGER)
DECIMAL_COLUMNS = tuple(name for name, _, dtype in _COLUMN_SPECS if dtype == DECIMAL)
DATE_COLUMNS = ("date_rptd", "date_occ")


def _struct(**fields: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in fields.items()])


_REPORT_FIELDS = {name: dtype for name, _, dtype in _COLUMN_SPECS}

INCIDENTS = _struct(**_REPORT_FIELDS)
LOADED_INCIDENTS = _struct(**_REPORT_FIELDS | dict.fromkeys(DATE_COLUMNS, DateType()))
UPDATES = _struct(
    update_id=LongType(),
    changed_at=TimestampNTZType(),
    change_type=TEXT,
    **_REPORT_FIELDS
)
LINES = _struct(file_name=TEXT, line_no=LongType(), raw_line=TEXT)
DISTRICTS = _struct(
    rpt_dist_no=TEXT,
    area=TEXT,
    residents=INTEGER,
    boundary=ArrayType(_struct(lat=DECIMAL, lon=DECIMAL)),
)
CRIME_CODES = _struct(crm_cd=TEXT, crm_cd_desc=TEXT, category=TEXT)
MO_CODES = _struct(mo_code=TEXT, mo_desc=TEXT, mo_group=TEXT)

TABLES = {
    "incidents": INCIDENTS,
    "incident_updates": UPDATES,
    "incident_lines": LINES,
    "incident_lines_big": LINES,
    "districts": DISTRICTS,
    "crime_codes": CRIME_CODES,
    "mo_codes": MO_CODES,
}
