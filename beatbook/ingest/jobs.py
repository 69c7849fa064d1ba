"""Load and export jobs for a data directory. If `output` is omitted, a job writes to a new shared directory."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.ingest import by_header, compare, export, inference, load, normalize
from beatbook.sources.csv_export import read_csv_incidents
from beatbook.sources.tables import (
    BIG_EXPORT,
    read_export,
    read_incidents,
    table_or_csv_path,
)
from beatbook.sources.workspace import new_folder


def load_incident_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the big export into a typed table partitioned by year, quarantining invalid lines."""
    table = load.LoadedTable(spark, output or new_folder(spark, "loaded"))
    if (path := table_or_csv_path(spark, data_dir, BIG_EXPORT)).endswith(".csv"):
        table.load_files(path)
    else:
        table.load(read_export(spark, data_dir, BIG_EXPORT))
    return table.accepted().drop("year")


def load_csv_by_header(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load each export file using the column names in its own header, and report schema drift."""
    return by_header.load_by_header(
        read_export(spark, data_dir), output or new_folder(spark, "by-header")
    )


def load_csv_inferred_types(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the export with types inferred from all its values, and return the stored values unpivoted."""
    records_df = inference.load_inferred(
        read_export(spark, data_dir), output or new_folder(spark, "inferred")
    )
    return inference.unpivot_records(records_df)


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine the export's invalid lines and return them with their rejection reasons."""
    return load.quarantine(
        read_export(spark, data_dir), output or new_folder(spark, "quarantine")
    )


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each export column and report where casting would drop leading zeros."""
    return inference.infer_schema(read_export(spark, data_dir))


def compare_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incidents that the big export adds, removes or changes."""
    return compare.compare_exports(
        read_export(spark, data_dir), read_export(spark, data_dir, BIG_EXPORT)
    )


def normalize_incidents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the normalized nine-column table used by the trend analyses."""
    return normalize.store_normalized(
        read_incidents(spark, data_dir), output or new_folder(spark, "normalized")
    )


def export_incident_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the stored incidents as CSV files with headers."""
    incidents_df = read_incidents(spark, data_dir)
    export.export_csv(incidents_df, output or new_folder(spark, "export"))
    return export.csv_lines(incidents_df)


def reconcile_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the incidents to CSV, read the files back, and report the incidents that fail to round-trip."""
    incidents_df = read_incidents(spark, data_dir)
    export_dir = export.export_csv(incidents_df, output or new_folder(spark, "export"))
    return export.reconcile(incidents_df, read_csv_incidents(spark, export_dir))
