"""Deduplication by report number and detection of duplicates across report numbers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from beatbook.functions.dates import parse_day
from beatbook.operators.counting import count_by_keys
from beatbook.operators.once import filter_with_address, filter_with_day
from beatbook.operators.ordered import MinBefore, OrderedWindow
from beatbook.operators.skew import Lookup, find_heavy_keys
from beatbook.schema import COLUMNS

# Columns that must match for two reports to be treated as the same incident.
INCIDENT_MATCH_KEYS = ("day", "address", "time_occ", "crm_cd", "vict_age", "vict_sex")


def deduplicate_reports(incidents: DataFrame) -> DataFrame:
    """Return one unmodified row per report number, with its total (``n_rows``) and distinct (``n_versions``) row counts.

    The row with the latest parseable report date is kept; ties go to the greatest row, column by column.
    Duplicate keys are found first so that only their rows are compared. If there are too many to broadcast,
    the rows are shuffled once, except for skewed keys, which are partially aggregated map-side.
    """
    duplicate_keys = Lookup(
        count_by_keys(incidents, "dr_no").where("n > 1").select("dr_no"), ["dr_no"]
    )
    if duplicate_keys.is_small():
        unique_reports = duplicate_keys.join(incidents, "left_anti").selectExpr(
            "*", "1L AS n_rows", "1L AS n_versions"
        )
        return unique_reports.union(
            latest_versions(duplicate_keys.join(incidents, "left_semi"))
        )
    heavy_keys = find_heavy_keys(incidents, ["dr_no"])
    if heavy_keys is None:
        return latest_versions(incidents.repartition("dr_no"))
    return latest_versions(heavy_keys.without(incidents).repartition("dr_no")).union(
        latest_versions(heavy_keys.only(incidents))
    )


def latest_versions(incidents: DataFrame) -> DataFrame:
    """Compute the same result as `deduplicate_reports` by comparing all rows. Suits tables with many duplicates."""
    value_columns = ", ".join(name for name in COLUMNS if name != "dr_no")
    return (
        incidents.groupBy(*COLUMNS)
        .count()
        .withColumn("reported", parse_day("date_rptd"))
        .groupBy("dr_no")
        .agg(
            expr(f"max(struct(reported, {value_columns})) AS kept"),
            expr("sum(count) AS n_rows"),
            expr("count(*) AS n_versions"),
        )
        .select("dr_no", "kept.*", "n_rows", "n_versions")
        .drop("reported")
    )


def probable_duplicate_reports(incidents: DataFrame) -> DataFrame:
    """Return each report number that matches a smaller one on `INCIDENT_MATCH_KEYS`, with its smallest match.

    Victim age and sex are compared null-safely; the other keys must be non-null. The result has
    one row per duplicate in a group rather than one per pair.
    """
    window = OrderedWindow.per_key(
        incidents, INCIDENT_MATCH_KEYS, ["dr_no"], prepare=_select_match_keys
    )
    duplicates = window.add(first_dr_no=MinBefore("dr_no")).where(
        "first_dr_no IS NOT NULL"
    )
    return duplicates.rows().select("dr_no", "first_dr_no").distinct()


def _select_match_keys(incidents: DataFrame) -> DataFrame:
    candidates = filter_with_address(
        filter_with_day(incidents.where("time_occ IS NOT NULL AND crm_cd IS NOT NULL"))
    )
    return candidates.select(*INCIDENT_MATCH_KEYS, "dr_no")
