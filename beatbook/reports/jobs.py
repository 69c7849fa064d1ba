"""Report jobs that read the exports in a data directory. `output` defaults to a new shared folder."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.reports import legacy, rankings, runner, seasonal, victims
from beatbook.reports.report import Report
from beatbook.sources.tables import BIG_EXPORT, EXPORT, read_export, table_or_csv_path
from beatbook.sources.workspace import new_folder


def _export_paths(spark: SparkSession, data_dir: str) -> dict[str, str]:
    return {
        source: table_or_csv_path(spark, data_dir, source)
        for source in (EXPORT, BIG_EXPORT)
    }


def _run_report(
    report: Report, spark: SparkSession, data_dir: str, output: str | None
) -> DataFrame:
    return report.run(
        spark, _export_paths(spark, data_dir), output or new_folder(spark, report.name)
    )


def seasonal_trends_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the eleven chart tables on crime types, weapons, times and victims."""
    return _run_report(seasonal.SEASONAL_TRENDS, spark, data_dir, output)


def victim_summary_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a text summary of victim statistics and the top ten report dates by incident count."""
    return _run_report(victims.VICTIM_SUMMARY, spark, data_dir, output)


def safest_areas_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the ten area codes with the fewest incidents as text and as a chart table."""
    return _run_report(rankings.SAFEST_AREAS, spark, data_dir, output)


def weapon_rankings_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the top weapon descriptions from the big export and the top weapon codes from the regular export."""
    return _run_report(rankings.WEAPON_RANKINGS, spark, data_dir, output)


def mo_code_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the ranking of all modus operandi codes, with a preview of the top rows."""
    return _run_report(rankings.MO_CODES, spark, data_dir, output)


def run_all_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the five reports, skipping those that are up to date, and return a manifest of input line counts."""
    return runner.run_reports(
        spark, _export_paths(spark, data_dir), output or new_folder(spark, "reports")
    )


def safest_areas_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the legacy area ranking, which counts header lines as data."""
    return legacy.safest_areas_legacy(read_export(spark, data_dir))


def weapon_rankings_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the legacy weapon rankings, including blank values and misaligned fields."""
    return legacy.weapon_rankings_legacy(
        read_export(spark, data_dir, BIG_EXPORT), read_export(spark, data_dir)
    )
