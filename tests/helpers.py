"""Test helpers for building small tables and comparing results."""

import datetime
import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from beatbook import settings
from beatbook.plain_sql import with_views
from beatbook.schema import COLUMNS, HEADERS, INCIDENTS, LINES, TABLES, UPDATES
from beatbook.sources.tables import literal_table
from beatbook.sources.workspace import shared_folder

HEADER_LINE = ",".join(HEADERS)
FEED_START = datetime.datetime(2024, 1, 1)

# Force small inputs through the large-scale code paths: no broadcasts, skew handling, slicing and cell subdivision.
LARGE_DATA_CONF = {
    settings.HEAVY_KEY_ROWS.key: 5,
    settings.BROADCAST_BYTES.key: 0,
    settings.EDGES_PER_TASK.key: 50,
    settings.DENSE_CELL_ROWS.key: 4,
    settings.ROWS_PER_FILE.key: 200,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}

# A synthetic report that passes every validation rule.
DEFAULT_REPORT = dict.fromkeys(COLUMNS) | {
    "dr_no": "1",
    "date_rptd": "01/02/2021 12:00:00 AM",
    "date_occ": "01/01/2021 12:00:00 AM",
    "time_occ": 1200,
    "area": "01",
    "area_name": "North",
    "rpt_dist_no": "0101",
    "part_1_2": 1,
    "crm_cd": "310",
    "crm_cd_desc": "THEFT",
    "vict_age": 30,
    "vict_sex": "F",
    "status": "OP",
    "location": "1 A ST",
    "lat": 31.5,
    "lon": -141.5,
}


def report(**fields) -> dict:
    return DEFAULT_REPORT | fields


def update(update_id: int, hours: float, change_type: str = "NEW", **fields) -> dict:
    changed_at = FEED_START + datetime.timedelta(hours=hours)
    return {
        "update_id": update_id,
        "changed_at": changed_at,
        "change_type": change_type,
        **report(**fields),
    }


def csv_line(**fields) -> str:
    """Join a report's fields with commas, without quoting or escaping."""
    return ",".join(
        "" if value is None else str(value) for value in report(**fields).values()
    )


def make_line_rows(lines: Iterable[str], file_name: str = "a.csv") -> list[dict]:
    return [
        {"file_name": file_name, "line_no": line_no, "raw_line": line}
        for line_no, line in enumerate(lines, 1)
    ]


def make_incidents_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return literal_table(spark, list(rows), INCIDENTS)


def make_updates_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return literal_table(spark, list(rows), UPDATES)


def make_lines_df(
    spark: SparkSession, lines: Iterable[str], file_name: str = "a.csv"
) -> DataFrame:
    return literal_table(spark, make_line_rows(lines, file_name), LINES)


def add_parquet_file(data_dir: Path, table: str, rows: list[dict]) -> None:
    """Append rows to a table in `data_dir` as a new Parquet part file."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table])), path)


def run_sql(data_dir: str | Path, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in TABLES:
            if (path := Path(data_dir, f"{name}.parquet")).exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(query).to_arrow_table()


def read_reference_reports(data_dir: str | Path) -> pd.DataFrame:
    """Return the incidents in `data_dir`, with dates, addresses and codes parsed by the reference SQL."""
    return run_sql(data_dir, with_views("SELECT * FROM reports")).to_pandas(
        date_as_object=False
    )


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def read_output_lines(output_dir: Path) -> list[str]:
    """Return the lines of all Spark part files in `output_dir`."""
    return [
        line
        for part in sorted(output_dir.glob("part-*"))
        for line in part.read_text(encoding="utf-8").splitlines()
    ]


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    actual_table = actual.toArrow()
    assert (actual_table.schema.names, actual_table.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    actual_rows = _sorted_rows(actual_table)
    expected_rows = _sorted_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} should be {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


@contextmanager
def configured(spark: SparkSession, values: dict) -> Iterator[None]:
    """Temporarily override the session config, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def side_by_side(
    request: pytest.FixtureRequest, run: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit `run` for the ``name`` parameter of each selected test that uses the fixture, and yield the futures.

    The jobs run concurrently because a single small job leaves most cores idle.
    """
    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    pool = ThreadPoolExecutor(max_workers=6)
    try:
        yield {
            name: pool.submit(run, name)
            for name in dict.fromkeys(test.callspec.params["name"] for test in tests)
        }
    finally:
        pool.shutdown(cancel_futures=True)


def checkpoint_folders(spark: SparkSession) -> set[Path]:
    """Return the RDD checkpoint paths under the session's shared directory."""
    return set(Path(shared_folder(spark)).glob("*/rdd-*"))
