"""Top-k rankings. Each has a 1-based ``rank``, with ties broken in ascending lexicographic order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from beatbook.functions.cases import is_armed
from beatbook.functions.dates import date_token
from beatbook.operators.counting import count_by_non_null_keys, top_k
from beatbook.operators.once import block_filter_pushdown


def top_values(
    df: DataFrame, column: str, k: int = 10, fewest: bool = False
) -> DataFrame:
    """Return the k most frequent non-null values of a column, or the least frequent if `fewest` is set."""
    return top_k(count_by_non_null_keys(df, column), column, k, fewest)


def top_crime_types(normalized: DataFrame, k: int = 10) -> DataFrame:
    """Return the k most frequent crime types across all years."""
    return top_values(normalized, "crime_type", k)


def top_weapons(normalized: DataFrame, k: int = 10) -> DataFrame:
    """Return the k most frequently used weapons across all years."""
    return top_values(normalized.where(is_armed("weapon")), "weapon", k)


def safest_areas(incidents: DataFrame, k: int = 10) -> DataFrame:
    """Return the k area codes with the fewest incidents. Codes are not validated, so ``7`` and ``07`` differ."""
    return top_values(incidents, "area", k, fewest=True)


def busiest_report_dates(incidents: DataFrame, k: int = 10) -> DataFrame:
    """Return the top k report dates by all incidents (``basis`` all) and by those with a weapon code (armed).

    The date is the substring before the first space and is not validated.
    """
    counts = block_filter_pushdown(
        incidents.where("date_rptd IS NOT NULL")
        .groupBy(date_token("date_rptd").alias("report_date"))
        .agg(expr("count(*) AS n_all"), expr("count(weapon_used_cd) AS n_armed"))
    )
    top_overall, top_armed = (
        top_k(
            counts.selectExpr("report_date", f"n_{basis} AS n").where("n > 0"),
            "report_date",
            k,
        ).selectExpr(f"'{basis}' AS basis", "*")
        for basis in ("all", "armed")
    )
    return top_overall.union(top_armed)
