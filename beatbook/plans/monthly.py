"""Monthly time series comparisons.

Each series runs from January of `first_year` to the month of the table's latest occurrence date.
Months without reports count as 0.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, lag, lead, lit

from beatbook.functions.dates import month_number, month_number_label
from beatbook.operators.counting import count_by_keys, fill_gaps, scalar_aggregate
from beatbook.operators.once import filter_with_day

FIRST_YEAR = 2020


def year_over_year_by_type(
    incidents: DataFrame, first_year: int = FIRST_YEAR
) -> DataFrame:
    """Compare each crime type's monthly and year-to-date counts with the prior year."""
    first_month = 12 * first_year
    # Bucket everything before the first comparison year into one month, so types seen only then still appear.
    counts, last_month = _monthly_counts(
        incidents, "crm_cd_desc", earliest=first_month - 13
    )
    month_window = Window.partitionBy("crm_cd_desc").orderBy("month")
    ytd_window = Window.partitionBy("crm_cd_desc", expr("month DIV 12")).orderBy(
        "month"
    )
    return (
        fill_gaps(counts, "crm_cd_desc", "month", lit(first_month - 13), last_month)
        .withColumn("ytd", F.sum("n").over(ytd_window))
        .withColumns(
            {
                "n_prior": lag("n", 12).over(month_window),
                "ytd_prior": lag("ytd", 12).over(month_window),
            }
        )
        .where(f"month >= {first_month}")
        .withColumn("year_month", month_number_label())
        .selectExpr(
            "crm_cd_desc AS crime_type",
            "year_month",
            "n",
            "n_prior",
            "ytd",
            "ytd_prior",
            "try_divide(n, n_prior) AS ratio",
        )
    )


def seasonal_index_by_type(
    incidents: DataFrame, first_year: int = FIRST_YEAR
) -> DataFrame:
    """Average the ratio of each count to its centred 12-month moving average, per crime type and calendar month."""
    first_month = 12 * first_year
    counts, last_month = _monthly_counts(
        incidents, "crm_cd_desc", earliest=first_month - 1
    )
    month_window = Window.partitionBy("crm_cd_desc").orderBy("month")
    # Null unless there are six months on either side.
    endpoint_sum = lag("n", 6).over(month_window) + lead("n", 6).over(month_window)
    return (
        fill_gaps(
            counts.where(f"month >= {first_month}"),
            "crm_cd_desc",
            "month",
            lit(first_month),
            last_month,
        )
        .withColumn(
            "trend",
            (F.sum("n").over(month_window.rowsBetween(-5, 5)) + endpoint_sum / 2) / 12,
        )
        .where("trend > 0")
        .groupBy(expr("crm_cd_desc AS crime_type"), expr("month % 12 + 1 AS month"))
        .agg(expr("int(count(*)) AS n_years"), expr("avg(n / trend) AS seasonal_index"))
    )


def district_trends(incidents: DataFrame, first_year: int = FIRST_YEAR) -> DataFrame:
    """Compute the least-squares ``slope`` and Kendall's S of each reporting district's monthly counts.

    S is the number of increasing month pairs minus the decreasing ones. Neither statistic needs gap filling:
    a non-zero month forms an increasing pair with each earlier zero month and a decreasing pair with each later one.
    """
    first_month = 12 * first_year
    counts, last_month = _monthly_counts(
        incidents, "rpt_dist_no", earliest=first_month - 1
    )
    district_stats = (
        counts.where(f"month >= {first_month}")
        .selectExpr("rpt_dist_no", f"month - {first_month} AS t", "n")
        .groupBy("rpt_dist_no")
        .agg(
            expr("sum(n) AS n"),
            expr("sum(t * n) AS sum_tn"),
            expr("sum(t) AS sum_t"),
            expr("sort_array(collect_list(struct(t, n))).n AS series"),
        )
        .withColumn("months", (last_month - first_month + 1).cast("bigint"))
    )
    nonzero_months_term = """aggregate(
        transform(series, (later, i) ->
            aggregate(slice(series, 1, i), 0L, (s, earlier) -> s + bigint(sign(later - earlier)))),
        0L, (s, rises) -> s + rises)"""
    zero_months_term = "2 * sum_t - size(series) * (months - 1)"
    return district_stats.selectExpr(
        "rpt_dist_no",
        "n",
        "round(try_divide(12 * sum_tn - 6 * (months - 1) * n, months * (months * months - 1)), 6) AS slope",
        f"{nonzero_months_term} + {zero_months_term} AS kendall_s",
    )


def _monthly_counts(
    incidents: DataFrame, key: str, earliest: int
) -> tuple[DataFrame, Column]:
    """Return counts per non-null key and month number (clamped up to `earliest`), and the table's latest month."""
    counts = count_by_keys(
        filter_with_day(incidents),
        key,
        greatest(month_number(), lit(earliest)).alias("month"),
    )
    return counts.where(f"{key} IS NOT NULL"), scalar_aggregate(counts, "max(month)")
