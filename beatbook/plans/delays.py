"""Delays between an offence and its report. Reports missing either date are excluded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, expr

from beatbook.functions.dates import month_number, month_number_label, parse_day
from beatbook.operators.counting import (
    count_by_keys,
    count_by_non_null_keys,
    quantiles,
    total_over_keys,
)
from beatbook.operators.once import with_expensive_columns


def reporting_delay_by_type(incidents: DataFrame) -> DataFrame:
    """Compute the exact mean and percentiles of the reporting delay in days, per crime type.

    Reports dated before their offence are counted in ``n_negative`` and excluded from the other statistics.
    """
    delay = datediff(parse_day("date_rptd"), parse_day("date_occ"))
    histogram = count_by_non_null_keys(
        incidents, expr("crm_cd_desc AS crime_type"), delay.alias("delay")
    ).selectExpr(
        "crime_type",
        "delay",
        "IF(delay >= 0, n, 0) AS n",
        "IF(delay < 0, n, 0) AS n_negative",
    )
    agg_exprs = (
        "sum(n) AS n",
        "sum(n_negative) AS n_negative",
        "try_divide(sum(delay * n), sum(n)) AS mean_days",
    )
    return quantiles(
        histogram,
        ["crime_type"],
        "delay",
        *map(expr, agg_exprs),
        p50=50,
        p90=90,
        p99=99
    )


def reporting_completeness(incidents: DataFrame) -> DataFrame:
    """Compute cumulative report counts per month of occurrence, by reporting lag in calendar months.

    Recent months are always undercounted because of late-arriving reports; this shows by how much.
    """
    reports = with_expensive_columns(
        incidents, occurred=parse_day("date_occ"), reported=parse_day("date_rptd")
    )
    counts = count_by_keys(
        reports.where("reported >= occurred"),
        month_number("occurred").alias("month"),
        (month_number("reported") - month_number("occurred")).alias("lag_months"),
    )
    return counts.withColumns(
        {
            "year_month": month_number_label(),
            "n_known": F.sum("n").over(
                Window.partitionBy("month").orderBy("lag_months")
            ),
            "n_month": total_over_keys("month"),
        }
    ).selectExpr(
        "year_month", "lag_months", "n", "n_known", "n_known / n_month AS known_share"
    )
