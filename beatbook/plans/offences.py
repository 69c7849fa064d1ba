"""Offence and weapon usage statistics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from beatbook.functions.cases import is_armed
from beatbook.functions.dates import month_number, month_number_label
from beatbook.operators.counting import (
    count_by_keys,
    count_by_non_null_keys,
    most_frequent,
    scalar_aggregate,
    total_over_keys,
)
from beatbook.operators.once import filter_with_day

OFFENCE_COLUMNS = ("crm_cd", "crm_cd_1", "crm_cd_2", "crm_cd_3", "crm_cd_4")


def offence_counts_all_codes(incidents: DataFrame, crime_codes: DataFrame) -> DataFrame:
    """Count reports per code across all offence columns, with the share missed by counting only the primary code."""
    offences = count_by_keys(incidents, *OFFENCE_COLUMNS).selectExpr(
        "crm_cd",
        "n",
        f"explode(array_distinct(array({', '.join(OFFENCE_COLUMNS)}))) AS code",
    )
    return (
        offences.where("code IS NOT NULL")
        .groupBy("code")
        .agg(expr("sum(n) AS n_any"), expr("sum(IF(code = crm_cd, n, 0)) AS n_main"))
        .join(
            crime_codes.selectExpr("crm_cd AS code", "crm_cd_desc AS description"),
            "code",
            "left",
        )
        .selectExpr(
            "code",
            "description",
            "n_any",
            "n_main",
            "(n_any - n_main) / n_any AS hidden_share",
        )
    )


def armed_share_by_month(incidents: DataFrame) -> DataFrame:
    """Return the share of armed incidents and the most frequent weapon, per area and month."""
    counts = count_by_keys(
        filter_with_day(incidents.where("area IS NOT NULL")),
        "area",
        month_number().alias("month"),
        when(is_armed(), col("weapon_desc")).alias("weapon"),
    )
    return (
        counts.groupBy("area", month_number_label().alias("year_month"))
        .agg(
            expr("sum(n) AS n"),
            expr("sum(IF(weapon IS NULL, 0, n)) AS n_armed"),
            most_frequent("weapon").alias("top_weapon"),
        )
        .selectExpr(
            "area",
            "year_month",
            "n",
            "n_armed",
            "n_armed / n AS armed_share",
            "top_weapon",
        )
    )


def weapon_premise_association(incidents: DataFrame) -> DataFrame:
    """Compare armed incident counts per weapon and premise type with the counts ``expected`` under independence."""
    counts = count_by_non_null_keys(
        incidents.where(is_armed()),
        expr("weapon_desc AS weapon"),
        expr("premis_desc AS premise"),
    )
    expected = (
        total_over_keys("weapon").cast("double")
        * total_over_keys("premise")
        / scalar_aggregate(counts)
    )
    return counts.withColumn("expected", expected).selectExpr(
        "*", "n / expected AS lift"
    )
