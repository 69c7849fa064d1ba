"""Incident history by address. One address may hold a large share of all reports, so skewed ones are split across tasks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from beatbook.functions.places import address, has_valid_coordinates
from beatbook.operators.counting import count_by_keys
from beatbook.operators.once import filter_with_address, filter_with_day
from beatbook.operators.ordered import OrderedWindow, Previous, rank_all
from beatbook.operators.skew import Lookup
from beatbook.sources.workspace import checkpoint, checkpoint_and_measure


def repeat_addresses(incidents: DataFrame) -> DataFrame:
    """Rank addresses with multiple reports by descending count, with their cumulative share of reports with an address."""
    address_counts = (
        filter_with_address(incidents)
        .groupBy("address")
        .agg(
            expr("count(*) AS n"),
            expr("count(DISTINCT dr_no) AS n_reports"),
            expr("count(DISTINCT crm_cd) AS n_codes"),
        )
    )
    address_counts, n_total = checkpoint_and_measure(
        address_counts, "coalesce(sum(n), 0)"
    )
    ranked = rank_all(address_counts.where("n > 1"), "address")
    return ranked.selectExpr(
        "rank",
        *address_counts.columns,
        f"try_divide(n_through, {n_total}) AS cumulative_share",
    )


def crime_concentration(incidents: DataFrame) -> DataFrame:
    """Measure report concentration per area and year, across addresses with at least one report.

    ``n_for_half`` is the fewest addresses that account for half of the reports. ``gini`` is the Gini coefficient,
    from 0 (uniform) towards 1. Both come from a histogram of per-address counts, which avoids sorting addresses.
    """
    valid_df = filter_with_address(filter_with_day(incidents.where("area IS NOT NULL")))
    address_counts = count_by_keys(
        valid_df, "area", expr("year(day) AS year"), "address"
    )
    histogram = count_by_keys(
        address_counts, "area", "year", expr("n AS each")
    ).withColumn("reports", expr("n * each"))
    area_year_window = Window.partitionBy("area", "year")
    preceding_reports = F.sum("reports").over(
        area_year_window.orderBy(desc("each"))
    ) - col("reports")
    return (
        histogram.withColumns(
            {
                "at_busier": preceding_reports,
                "total": F.sum("reports").over(area_year_window),
            }
        )
        .groupBy("area", "year")
        .agg(
            expr("sum(reports) AS n"),
            expr("sum(n) AS n_addresses"),
            expr(
                "sum(least(n, greatest(ceil((total / 2 - at_busier) / each), 0))) AS n_for_half"
            ),
            expr("sum(n * ((2 * at_busier + reports) / total)) / sum(n) - 1 AS gini"),
        )
    )


def repeat_incident_gaps(incidents: DataFrame, lookback_days: int = 365) -> DataFrame:
    """For each distinct address, day and report number, return that address's previous report and rolling count.

    Reports on the same day are ordered by report number and have a gap of 0. ``n_past_year`` counts the
    address's reports 1 to `lookback_days` days earlier.
    """
    # Checkpoint so that heavy-key sampling and the skewed and unskewed branches share one scan and one parse.
    events = checkpoint(
        filter_with_address(filter_with_day(incidents)).selectExpr(
            "address", "unix_date(day) AS day_no", "dr_no"
        )
    )
    return (
        OrderedWindow.per_key(events, ["address"], ["day_no", "dr_no"])
        .add_recent_count("n_past_year", lookback_days)
        .add(previous=Previous("struct(day_no, dr_no)"))
        .rows()
        .selectExpr(
            "address",
            "date_from_unix_date(day_no) AS day",
            "dr_no",
            "previous.dr_no AS previous_dr_no",
            "day_no - previous.day_no AS gap_days",
            "n_past_year",
        )
    )


def fill_missing_coordinates(incidents: DataFrame) -> DataFrame:
    """For each report without valid coordinates, impute the most frequent point for its address and cross street.

    ``n_support`` counts the reports at that point; ties go to the smaller lat, then lon.
    If there is no match, the coordinates are null.
    """
    # A struct join key is null-safe, so it also matches when both cross streets are null.
    join_key = expr("struct(address, cross_street) AS corner")
    most_frequent_points = (
        count_by_keys(
            filter_with_address(incidents.where(has_valid_coordinates())),
            "address",
            "cross_street",
            "lat",
            "lon",
        )
        .groupBy("address", "cross_street")
        .agg(expr("min(struct(-n AS rarity, lat, lon)) AS usual"))
        .select(join_key, "usual.lat", "usual.lon", expr("-usual.rarity AS n_support"))
    )
    unlocated = (
        incidents.where(~has_valid_coordinates())
        .withColumn("address", address())
        .select("dr_no", "address", join_key)
    )
    return (
        Lookup(most_frequent_points, ["corner"])
        .join(unlocated)
        .selectExpr(
            "dr_no", "address", "lat", "lon", "coalesce(n_support, 0) AS n_support"
        )
    )
