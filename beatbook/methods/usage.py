"""MO code usage statistics, overall and by crime type."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, lit, posexplode, row_number

from beatbook.functions.codes import code_list, split_codes
from beatbook.operators.counting import count_by_keys, total_over_keys
from beatbook.operators.once import filter_with_mo_codes
from beatbook.operators.ordered import rank_all
from beatbook.operators.skew import explode_after_shuffle


def incident_mo_codes(incidents: DataFrame) -> DataFrame:
    """Explode reports to one row per code, with a 1-based ``position``. An extra space yields the code ``''``."""
    exploded = incidents.select(
        "dr_no", posexplode(split_codes()).alias("index", "mo_code")
    )
    return exploded.selectExpr("dr_no", "index + 1 AS position", "mo_code")


def mo_code_counts(incidents: DataFrame) -> DataFrame:
    """Rank codes by occurrence count, including duplicates within a report. An extra space counts as ``''``."""
    counts = count_by_keys(
        incidents.select(explode(split_codes()).alias("mo_code")), "mo_code"
    )
    return rank_all(counts, "mo_code").selectExpr("int(rank) AS rank", "mo_code", "n")


def mo_code_usage(incidents: DataFrame, mo_codes: DataFrame) -> DataFrame:
    """Return the description, occurrence count and distinct report count of every used or ``listed`` code."""
    usage = (
        explode_after_shuffle(
            incidents.where("mocodes IS NOT NULL"), ["dr_no"], _occurrences_per_report
        )
        .groupBy("mo_code")
        .agg(expr("sum(count) AS n_occurrences"), expr("count(dr_no) AS n_reports"))
    )
    return usage.join(
        mo_codes.withColumn("listed", lit(True)), "mo_code", "full"
    ).selectExpr(
        "mo_code",
        "listed IS NOT NULL AS listed",
        "mo_desc",
        "mo_group",
        "coalesce(n_occurrences, 0) AS n_occurrences",
        "coalesce(n_reports, 0) AS n_reports",
    )


def _occurrences_per_report(incidents: DataFrame) -> DataFrame:
    return (
        incidents.select("dr_no", explode(code_list()).alias("mo_code"))
        .groupBy("dr_no", "mo_code")
        .count()
    )


def mo_signatures_by_type(
    incidents: DataFrame, k: int = 5, min_count: int = 5
) -> DataFrame:
    """Return each crime type's top `k` codes by specificity, among codes in at least `min_count` of its reports.

    ``specificity`` is the fraction of reports with the code that belong to the type. ``coverage`` is the
    fraction of the type's reports that contain the code, excluding reports with no codes.
    """
    # Each report has exactly one code at index 0, so counting those gives the reports per type in the same pass.
    counts = (
        filter_with_mo_codes(incidents.where("crm_cd_desc IS NOT NULL"))
        .selectExpr(
            "crm_cd_desc AS crime_type", "posexplode(codes) AS (index, mo_code)"
        )
        .groupBy("crime_type", "mo_code")
        .agg(expr("count(*) AS n"), expr("count_if(index = 0) AS n_first"))
    )
    type_window = Window.partitionBy("crime_type")
    return (
        counts.withColumn("specificity", col("n") / total_over_keys("mo_code"))
        .withColumn("coverage", col("n") / F.sum("n_first").over(type_window))
        .where(f"n >= {min_count}")
        .withColumn(
            "rank",
            row_number().over(
                type_window.orderBy(desc("specificity"), desc("n"), "mo_code")
            ),
        )
        .where(f"rank <= {k}")
        .select("crime_type", "rank", "mo_code", "n", "specificity", "coverage")
    )
