"""Daily time series per area. Window functions run over daily aggregates, never over individual reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, expr, lit

from beatbook.operators.counting import (
    roll_up_counts,
    count_by_non_null_keys,
    fill_gaps,
)
from beatbook.operators.once import filter_with_day

BASELINE_DAYS = 28


def daily_area_counts(incidents: DataFrame) -> DataFrame:
    """Count reports per area and ``day_no``, the occurrence date in Unix epoch days. Empty days are omitted."""
    # Aggregate by the raw date string first, so dates are parsed once per group rather than once per report.
    return roll_up_counts(
        filter_with_day(count_by_non_null_keys(incidents, "area", "date_occ")),
        "area",
        expr("unix_date(day) AS day_no"),
    )


def rolling_daily_counts(incidents: DataFrame) -> DataFrame:
    """Return gap-filled daily counts over each area's date range, with rolling 7-day, 28-day and prior 28-day sums."""
    return fill_gaps(daily_area_counts(incidents), "area", "day_no").select(
        "area",
        expr("date_from_unix_date(day_no) AS day"),
        "n",
        _rolling_sum("n", -6, 0).alias("n_7"),
        _rolling_sum("n", -27, 0).alias("n_28"),
        _rolling_sum("n", -55, -28).alias("n_prior_28"),
    )


def daily_spike_alerts(
    incidents: DataFrame, z_threshold: int = 3, min_count: int = 5
) -> DataFrame:
    """Return days whose count is more than `z_threshold` standard deviations above the mean of the previous 28 days.

    The comparison is scaled by 28 and squared to use exact integers, so rounding cannot turn a tie into an alert.
    """
    daily_counts = daily_area_counts(incidents).withColumn(
        "wide_n", expr("CAST(n AS DECIMAL(18))")
    )
    baseline_sums = daily_counts.withColumns(
        {
            "total": _rolling_sum("wide_n", -BASELINE_DAYS, -1),
            "squares": _rolling_sum("wide_n * wide_n", -BASELINE_DAYS, -1),
        }
    )
    return (
        baseline_sums.selectExpr(
            "*",
            f"{BASELINE_DAYS} * n - total AS excess",
            f"{BASELINE_DAYS} * squares - total * total AS spread",
        )
        .where(
            f"n >= {min_count} AND excess > 0 AND excess * excess > {z_threshold**2} * spread"
        )
        .selectExpr(
            "area",
            "date_from_unix_date(day_no) AS day",
            "n",
            f"double(total) / {BASELINE_DAYS} AS baseline_mean",
            f"sqrt(spread) / {BASELINE_DAYS} AS baseline_sd",
        )
    )


def _rolling_sum(value_expr: str, start_offset: int, end_offset: int) -> Column:
    window = (
        Window.partitionBy("area")
        .orderBy("day_no")
        .rangeBetween(start_offset, end_offset)
    )
    return coalesce(expr(f"sum({value_expr})").over(window), lit(0))
