"""Police area comparisons. Reports are aggregated first, so lookup joins and windows run only on the counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, desc, expr, row_number, year

from beatbook.functions.cases import is_armed, is_cleared, coalesce_unknown
from beatbook.functions.dates import has_valid_hour, hour_of, iso_weekday, parse_day
from beatbook.operators.counting import (
    roll_up_counts,
    count_by_keys,
    count_by_non_null_keys,
    most_frequent,
    scalar_aggregate,
    total_over_keys,
)
from beatbook.operators.once import filter_with_day
from beatbook.operators.ordered import Next, OrderedWindow, Previous, SumBefore, Total

WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")


def area_ranking(incidents: DataFrame) -> DataFrame:
    """Return each area code with its most frequent name, share of incidents, and ascending and descending ranks."""
    area_counts = (
        count_by_keys(incidents.where("area IS NOT NULL"), "area", "area_name")
        .groupBy("area")
        .agg(most_frequent("area_name").alias("area_name"), expr("sum(n) AS n"))
    )
    ascending_window = (
        OrderedWindow.globally(area_counts, ["n", "area"])
        .add(
            ahead=SumBefore("1"),
            n_areas=Total("1"),
            n_all=Total("n"),
            below=Previous("n"),
            above=Next("n"),
        )
        .add(
            fewer=Previous("IF(n < above, ahead + 1, NULL)"),
            at_most=Next("IF(n > below, ahead, NULL)"),
        )
    )
    # Both ranks break ties by ascending area code. Counting busier areas and preceding ties avoids a second sort.
    n_busier = "coalesce(n_areas - at_most, 0)"
    n_preceding_ties = "ahead - coalesce(fewer, 0)"
    return ascending_window.rows().selectExpr(
        *area_counts.columns,
        "n / n_all AS share",
        "int(ahead + 1) AS rank_fewest",
        f"int({n_busier} + {n_preceding_ties} + 1) AS rank_most",
    )


def area_rates_per_resident(incidents: DataFrame, districts: DataFrame) -> DataFrame:
    """Compute each area's yearly incidents per 1,000 residents.

    Reports are mapped to areas by reporting district, as residents are, so their own area column
    is ignored. Reports with no matching district are grouped under ``UNKNOWN``.
    """
    district_counts = count_by_keys(
        filter_with_day(incidents), "rpt_dist_no", expr("year(day) AS year")
    )
    counts_with_area = district_counts.join(
        districts.select("rpt_dist_no", "area"), "rpt_dist_no", "left"
    )
    residents = districts.groupBy("area").agg(expr("sum(residents) AS residents"))
    return (
        roll_up_counts(counts_with_area, coalesce_unknown("area").alias("area"), "year")
        .join(residents, "area", "left")
        .selectExpr("*", "IF(residents > 0, 1000 * n / residents, NULL) AS per_1000")
    )


def leading_types_per_area(incidents: DataFrame, k: int = 5) -> DataFrame:
    """Return the top k crime types per area. A ``location_quotient`` above 1 means over-represented in that area."""
    counts = count_by_non_null_keys(
        incidents, "area", expr("crm_cd_desc AS crime_type")
    )
    return (
        counts.withColumn("n_type", total_over_keys("crime_type"))
        .withColumn(
            "rank",
            row_number().over(
                Window.partitionBy("area").orderBy(desc("n"), "crime_type")
            ),
        )
        .withColumns(
            {"n_area": total_over_keys("area"), "n_all": scalar_aggregate(counts)}
        )
        .where(f"rank <= {k}")
        .selectExpr(
            "area",
            "rank",
            "crime_type",
            "n",
            "n / n_area AS share",
            "(n / n_area) / (n_type / n_all) AS location_quotient",
        )
    )


def clearance_rates(incidents: DataFrame, crime_codes: DataFrame) -> DataFrame:
    """Compute the clearance rate per area and offence category, excluding unfounded reports from the denominator."""
    counts = count_by_keys(
        incidents.where("area IS NOT NULL"), "area", "crm_cd", "status"
    )
    return (
        counts.join(crime_codes.select("crm_cd", "category"), "crm_cd", "left")
        .withColumn("cleared", is_cleared())
        .groupBy("area", coalesce_unknown("category").alias("category"))
        .agg(
            expr("sum(n) AS n"),
            expr("sum(IF(cleared, n, 0)) AS n_cleared"),
            expr("sum(IF(status = 'CA', n, 0)) AS n_arrest"),
            expr("sum(IF(status = 'UF', n, 0)) AS n_unfounded"),
        )
        .selectExpr("*", "try_divide(n_cleared, n - n_unfounded) AS clearance_rate")
    )


def hour_weekday_matrix(incidents: DataFrame) -> DataFrame:
    """Pivot each area's counts into 24 hourly rows with a column per weekday, filling missing counts with 0."""
    hourly_counts = hour_of_week_counts(incidents, "area")
    return (
        hourly_counts.selectExpr("area", "week", "explode(sequence(0, 23)) AS hour")
        .selectExpr(
            "area",
            "hour",
            *(
                f"week[{24 * day} + hour] AS {name}"
                for day, name in enumerate(WEEKDAYS)
            ),
        )
        .selectExpr("*", f"{' + '.join(WEEKDAYS)} AS total")
    )


def hour_of_week_counts(incidents: DataFrame, key: str) -> DataFrame:
    """Return a ``week`` array per key with counts for the 168 hours of the week, starting Monday 00:00."""
    valid_incidents = filter_with_day(
        incidents.where(f"{key} IS NOT NULL").where(has_valid_hour())
    )
    counts = count_by_keys(
        valid_incidents, key, ((iso_weekday() - 1) * 24 + hour_of()).alias("slot")
    )
    return (
        counts.groupBy(key)
        .agg(expr("map_from_entries(collect_list(struct(slot, n))) AS slots"))
        .selectExpr(
            key, "transform(sequence(0, 167), slot -> coalesce(slots[slot], 0)) AS week"
        )
    )


def area_type_year_totals(incidents: DataFrame) -> DataFrame:
    """Build a cube of counts by area, crime type and year, with all subtotals.

    ``level`` is the grouping ID bitmask (4 if area is rolled up, 2 for crime type, 1 for year), which
    distinguishes subtotals from null values. Nearly every report number falls in a single cube cell, so its
    count is additive. Only those spanning multiple cells need a distinct count over the eight grouping sets.
    """
    projected = incidents.select(
        "dr_no",
        "area",
        expr("crm_cd_desc AS crime_type"),
        year(parse_day()).alias("year"),
        is_armed().alias("armed"),
    )
    dimensions = ["area", "crime_type", "year"]
    report_counts = projected.groupBy("dr_no", *dimensions).agg(
        expr("count(*) AS n"), expr("count_if(armed) AS n_armed")
    )
    pre_aggregated = (
        report_counts.withColumn(
            "n_cells", count("*").over(Window.partitionBy("dr_no"))
        )
        .groupBy(expr("IF(n_cells > 1, dr_no, NULL) AS spanning"), *dimensions)
        .agg(
            expr("sum(n) AS n"),
            expr("sum(n_armed) AS n_armed"),
            expr("count_if(n_cells = 1) AS n_confined"),
        )
    )
    return (
        pre_aggregated.cube(*dimensions)
        .agg(
            expr("int(grouping_id()) AS level"),
            expr("sum(n) AS n"),
            expr("sum(n_confined) + count(DISTINCT spanning) AS n_reports"),
            expr("sum(n_armed) AS n_armed"),
        )
        .selectExpr("level", *dimensions, "n", "n_reports", "n_armed")
    )
