"""Victim demographics. A report counts as having a victim if ``vict_sex`` is exactly ``F`` or ``M``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from beatbook.functions.cases import age_band, has_known_sex
from beatbook.operators.counting import (
    count_by_keys,
    scalar_aggregate,
    quantiles,
    total_over_keys,
)


def victim_statistics(incidents: DataFrame) -> DataFrame:
    """Compute one row of victim counts, integer percentages and mean ages in a single pass.

    Every division truncates toward zero and returns null for a zero divisor. The means include ages
    of 0 and below. ``mean_age_legacy`` reproduces the legacy metric, which sums ages over all
    rows but divides by the number of female and male victims only.
    """
    totals = incidents.selectExpr(
        "vict_age AS age", "vict_sex = 'F' AS female", "vict_sex = 'M' AS male"
    ).selectExpr(
        "count(*) AS total",
        "count_if(female) AS females",
        "count_if(male) AS males",
        "sum(age) AS all_ages",
        f"{_truncated_mean_age('female OR male')} AS mean_age",
        f"{_truncated_mean_age('female')} AS mean_age_female",
        f"{_truncated_mean_age('male')} AS mean_age_male",
    )
    pct_with_victim = "100 * (females + males) DIV nullif(total, 0)"
    return totals.selectExpr(
        "total",
        "females",
        "males",
        f"{pct_with_victim} AS pct_with_victim",
        f"100 - {pct_with_victim} AS pct_without_victim",
        "mean_age",
        "all_ages DIV nullif(females + males, 0) AS mean_age_legacy",
        "mean_age_female",
        "mean_age_male",
    )


def victim_profile_by_type(incidents: DataFrame) -> DataFrame:
    """Compute each sex and age band's ``share`` of a crime type's victims, and its ratio to their overall share."""
    counts = count_by_keys(
        _filter_known_victims(incidents),
        "crime_type",
        "sex",
        age_band("age").alias("age_band"),
    )
    return counts.withColumns(
        {
            "n_type": total_over_keys("crime_type"),
            "n_group": total_over_keys("sex", "age_band"),
            "n_all": scalar_aggregate(counts),
        }
    ).selectExpr(
        *counts.columns,
        "n / n_type AS share",
        "(n / n_type) / (n_group / n_all) AS relative_share",
    )


def age_quantiles(incidents: DataFrame) -> DataFrame:
    """Compute the 10th, 50th and 90th percentiles of victim age per crime type and sex.

    Age has low cardinality, so a histogram is smaller than a quantile sketch and gives exact results.
    """
    histogram = count_by_keys(
        _filter_known_victims(incidents), "crime_type", "sex", "age"
    )
    return quantiles(
        histogram,
        ["crime_type", "sex"],
        "age",
        expr("sum(n) AS n"),
        p10=10,
        p50=50,
        p90=90,
    )


def _truncated_mean_age(condition: str) -> str:
    age = f"IF({condition}, age, NULL)"
    return f"sum({age}) DIV nullif(count({age}), 0)"


def _filter_known_victims(incidents: DataFrame) -> DataFrame:
    """Return victims whose sex, age and crime type are all known."""
    return (
        incidents.where(has_known_sex())
        .where("vict_age > 0 AND crm_cd_desc IS NOT NULL")
        .selectExpr("crm_cd_desc AS crime_type", "vict_sex AS sex", "vict_age AS age")
    )
