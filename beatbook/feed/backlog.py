"""Daily open-case backlog per area, reconstructed from the change feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, lag, struct

from beatbook.feed.versions import IS_WITHDRAWAL
from beatbook.operators.counting import scalar_aggregate
from beatbook.operators.once import block_filter_pushdown


def open_case_backlog(incidents: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the end-of-day open case count, inflow and outflow for each area and day of the feed.

    An open case is a report number with status ``OP``. Only end-of-day state is used, so a case that
    opens and closes on the same day is not counted. Areas that never have an open case are omitted.
    """
    initial_cases = block_filter_pushdown(
        incidents.where("status = 'OP' AND area IS NOT NULL")
        .select("dr_no", "area")
        .distinct()
    )
    daily_flows = block_filter_pushdown(
        _backlog_deltas(initial_cases, updates)
        .union(initial_cases.selectExpr("area", "date(NULL) AS day", "1L AS change"))
        .groupBy("area", "day")
        .agg(
            expr("count_if(change > 0) AS n_entered"),
            expr("count_if(change < 0) AS n_left"),
        )
    )
    all_days = scalar_aggregate(
        updates, "sequence(date(min(changed_at)), date(max(changed_at)))"
    )
    date_spine = daily_flows.select("area").distinct().withColumn("days", all_days)
    # The initial backlog has a null day, so it sorts first and seeds the running total.
    cumulative_window = Window.partitionBy("area").orderBy("day")
    return (
        daily_flows.union(
            date_spine.selectExpr(
                "area", "explode(days) AS day", "0L AS n_entered", "0L AS n_left"
            )
        )
        .groupBy("area", "day")
        .agg(expr("sum(n_entered) AS n_entered"), expr("sum(n_left) AS n_left"))
        .select(
            "area",
            "day",
            expr("sum(n_entered - n_left)").over(cumulative_window).alias("n_open"),
            "n_entered",
            "n_left",
        )
        .where("day IS NOT NULL")
    )


def _backlog_deltas(initial_cases: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the backlog ``change`` per case, area and day with an update: 1 entered, -1 left, 0 unchanged."""
    open_area_sql = f"IF(status = 'OP' AND NOT {IS_WITHDRAWAL}, area, NULL)"
    # Reduce to one row per report and day, however often the report is updated.
    end_of_day_states = block_filter_pushdown(
        updates.groupBy("dr_no", expr("date(changed_at) AS day"))
        .agg(expr(f"max_by({open_area_sql}, (changed_at, update_id)) AS area"))
        .withColumn(
            "before",
            lag(struct("area")).over(Window.partitionBy("dr_no").orderBy("day")),
        )
    )
    first_updates = end_of_day_states.where("before IS NULL").select("dr_no", "day")
    return (
        end_of_day_states.selectExpr(
            "dr_no", "day", "stack(2, area, 1, before.area, -1) AS (area, change)"
        )
        .union(
            initial_cases.join(first_updates, "dr_no").selectExpr(
                "dr_no", "day", "area", "-1 AS change"
            )
        )
        .where("area IS NOT NULL")
        .groupBy("dr_no", "area", "day")
        .agg(expr("sum(change) AS change"))
        .drop("dr_no")
    )
