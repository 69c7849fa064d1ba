"""Merge the stored reports and the change feed into one cleaned, enriched row per current report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from beatbook.feed.versions import IS_WITHDRAWAL, latest_updates
from beatbook.functions.cases import has_known_sex, is_armed
from beatbook.functions.dates import hour_of, is_valid_hhmm, parse_day
from beatbook.functions.places import has_valid_coordinates
from beatbook.quality.duplicates import deduplicate_reports
from beatbook.schema import COLUMNS
from beatbook.sources.outputs import VersionedOutput, write_metrics, write_table
from beatbook.sources.workspace import with_observation


def curate(
    incidents: DataFrame,
    updates: DataFrame,
    crime_codes: DataFrame,
    districts: DataFrame,
    output: str,
) -> DataFrame:
    """Publish the curated table, replacing any previous version. Invalid values are set to null.

    Each report uses its latest update and is dropped if that update is a withdrawal. A report without
    updates uses its most recently reported stored row. The lookup tables override area and crime type.
    The ``_account.json`` sidecar file reconciles the input rows and counts the nulled values per column.
    """
    latest_changes, feed_observation = with_observation(
        latest_updates(updates), n_withdrawn=f"count_if({IS_WITHDRAWAL})"
    )
    unchanged = deduplicate_reports(incidents).join(
        updates.select("dr_no").distinct(), "dr_no", "left_anti"
    )
    current = unchanged.select(*COLUMNS).union(
        latest_changes.where(f"NOT {IS_WITHDRAWAL}").select(*COLUMNS)
    )

    cleaning_rules = _cleaned_values()
    cleaned, cleaning_observation = with_observation(
        current.withColumns(
            {f"clean_{name}": expr for name, (_, expr) in cleaning_rules.items()}
        ),
        n_kept="count(*)",
        **{
            name: f"count({source}) - count(clean_{name})"
            for name, (source, _) in cleaning_rules.items()
        },
    )
    enriched = (
        cleaned.join(
            districts.selectExpr("rpt_dist_no", "area AS listed_area"),
            "rpt_dist_no",
            "left",
        )
        .join(
            crime_codes.withColumnRenamed("crm_cd_desc", "listed_type"),
            "crm_cd",
            "left",
        )
        .withColumns({name: col(f"clean_{name}") for name in cleaning_rules})
        .withColumn("area", coalesce("listed_area", "area"))
        .withColumn("crime_type", coalesce("listed_type", "crm_cd_desc"))
    )
    columns = "dr_no reported_on occurred_on hour area crime_type category age sex weapon lat lon".split()
    with VersionedOutput(incidents.sparkSession, output).publish() as folder:
        stored = write_table(enriched.select(*columns), folder)
        row_counts = {
            "kept": cleaning_observation.get["n_kept"],
            "withdrawn": feed_observation.get["n_withdrawn"],
        }
        row_counts["superseded"] = (
            incidents.count() + updates.count() - sum(row_counts.values())
        )
        metrics = {
            "input_rows": row_counts,
            "blanked": {
                name: cleaning_observation.get[name] for name in cleaning_rules
            },
        }
        write_metrics(incidents.sparkSession, f"{folder}/_account.json", metrics)
    return stored


def _cleaned_values() -> dict[str, tuple[str, Column]]:
    """Map each cleaned column to its source column and an expression that nulls invalid values."""
    return {
        "reported_on": ("date_rptd", parse_day("date_rptd")),
        "occurred_on": ("date_occ", parse_day("date_occ")),
        "hour": ("time_occ", when(is_valid_hhmm(), hour_of())),
        "age": ("vict_age", F.expr("IF(vict_age BETWEEN 1 AND 110, vict_age, NULL)")),
        "sex": ("vict_sex", when(has_known_sex(), col("vict_sex"))),
        "weapon": ("weapon_desc", when(is_armed(), col("weapon_desc"))),
        "lat": ("lat", when(has_valid_coordinates(), col("lat"))),
        "lon": ("lon", when(has_valid_coordinates(), col("lon"))),
    }
