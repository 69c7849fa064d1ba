"""Streaming jobs over a data directory, each of which processes all available input and then stops.

Rerunning a job with the same `output` processes only the files added since the last run. Without
an `output`, the job starts from scratch in a new shared directory.
"""

from pyspark.sql import DataFrame, SparkSession

from beatbook.sources.tables import BIG_EXPORT, read_incidents, read_table
from beatbook.sources.workspace import new_folder
from beatbook.streaming.bursts import AddressBursts
from beatbook.streaming.clearances import QuickClearances
from beatbook.streaming.counts import (
    ArmedSlidingCounts,
    DailyAreaCounts,
    WeeklyMoGroupCounts,
)
from beatbook.streaming.csv_load import NormalizedLoad
from beatbook.streaming.current import CurrentReports, TopCrimeTypes
from beatbook.streaming.live import read_stream


def _read_update_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stream(spark, data_dir, "incident_updates")


def stream_csv_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append incoming CSV export lines to the normalised table with exactly-once semantics."""
    table = NormalizedLoad(spark, output or new_folder(spark, "live-load"))
    return table.catch_up(read_stream(spark, data_dir, BIG_EXPORT))


def stream_current_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the latest version of each report in the change feed."""
    return CurrentReports(spark, output or new_folder(spark, "live-reports")).catch_up(
        _read_update_stream(spark, data_dir)
    )


def stream_top_crime_types(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the top ten crime types as reports are filed, reclassified and withdrawn."""
    table = TopCrimeTypes(
        read_incidents(spark, data_dir), output or new_folder(spark, "live-ranking")
    )
    return table.catch_up(_read_update_stream(spark, data_dir))


def stream_daily_area_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain daily counts per area of filed reports and of those involving a weapon."""
    return DailyAreaCounts(spark, output or new_folder(spark, "live-daily")).catch_up(
        _read_update_stream(spark, data_dir)
    )


def stream_armed_sliding_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain weapon-use counts per area over a 24-hour window that slides every 6 hours."""
    return ArmedSlidingCounts(
        spark, output or new_folder(spark, "live-armed")
    ).catch_up(_read_update_stream(spark, data_dir))


def stream_mo_group_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain weekly counts of the modus operandi groups in new reports."""
    table = WeeklyMoGroupCounts(
        read_table(spark, data_dir, "mo_codes"),
        output or new_folder(spark, "live-mo-groups"),
    )
    return table.catch_up(_read_update_stream(spark, data_dir))


def stream_address_bursts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect bursts of three or more reports filed for the same address."""
    return AddressBursts(spark, output or new_folder(spark, "live-bursts")).catch_up(
        _read_update_stream(spark, data_dir)
    )


def stream_quick_clearances(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track whether each newly filed open case is cleared within seven days."""
    return QuickClearances(
        spark, output or new_folder(spark, "live-clearances")
    ).catch_up(_read_update_stream(spark, data_dir))
