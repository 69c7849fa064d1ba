"""Readers for the tables in a data folder, each a file or folder named ``<table>.parquet``.

Incident reports and their exports may instead be CSV with a header row, named ``<table>.csv``.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from beatbook.schema import TABLES
from beatbook.sources import files
from beatbook.sources.csv_export import read_csv_incidents, read_lines
from beatbook.sources.outputs import current_path

EXPORT = "incident_lines"
BIG_EXPORT = "incident_lines_big"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a Parquet table."""
    return f"{data_dir}/{name}.parquet"


def table_or_csv_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the table's Parquet path, falling back to the CSV path if only that exists."""
    parquet_path = table_path(data_dir, name)
    csv_path = f"{data_dir}/{name}.csv"
    return (
        csv_path
        if not files.exists(spark, parquet_path) and files.exists(spark, csv_path)
        else parquet_path
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(TABLES[name]).parquet(
        current_path(spark, table_path(data_dir, name))
    )


def read_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the incident reports from Parquet or CSV."""
    path = table_or_csv_path(spark, data_dir, "incidents")
    return (
        read_csv_incidents(spark, path)
        if path.endswith(".csv")
        else read_table(spark, data_dir, "incidents")
    )


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change feed updates received so far."""
    return read_table(spark, data_dir, "incident_updates")


def read_export(spark: SparkSession, data_dir: str, name: str = EXPORT) -> DataFrame:
    """Read the raw lines of the regular export (`EXPORT`) or the later, larger one (`BIG_EXPORT`)."""
    return read_lines(spark, table_or_csv_path(spark, data_dir, name))


def literal_table(
    spark: SparkSession, rows: list[dict], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of settings or totals that is embedded in the query plan and needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )
