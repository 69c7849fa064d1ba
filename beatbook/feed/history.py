"""Case status history and time-to-clearance analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, product, struct, when

from beatbook.feed.versions import IS_WITHDRAWAL
from beatbook.functions.cases import is_cleared
from beatbook.operators.counting import scalar_aggregate, total_over_keys
from beatbook.operators.ordered import Next, OrderedWindow, Previous, SumBefore, Total


def status_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each report's ``state``: a status, null or ``WITHDRAWN``.

    Consecutive updates with the same state form one ``version``. A version is valid from its first update
    until the next version starts, so there are no gaps or overlaps. The latest version is open-ended.
    """
    state_sql = f"IF({IS_WITHDRAWAL}, change_type, status) AS state"
    states = updates.selectExpr("dr_no", "changed_at", "update_id", state_sql)
    transitions = (
        OrderedWindow.per_key(states, ["dr_no"], ["changed_at", "update_id"])
        .add(
            before=Previous("struct(state)"), position=SumBefore("1"), n_all=Total("1")
        )
        .where("before IS NULL OR before.state IS DISTINCT FROM state")
    )
    versions = transitions.add(
        earlier_runs=SumBefore("1"), following=Next("struct(changed_at, position)")
    )
    return versions.rows().selectExpr(
        "dr_no",
        "int(earlier_runs + 1) AS version",
        "state",
        "changed_at AS valid_from",
        "following.changed_at AS valid_to",
        "coalesce(following.position, n_all) - position AS n_updates",
    )


def time_to_clearance(updates: DataFrame) -> DataFrame:
    """Return the Kaplan-Meier estimate of the cumulative clearance rate by area and whole days since filing.

    A raw clearance rate penalises areas for recently filed cases. Here an uncleared case is right-censored
    when it is withdrawn or marked unfounded, or when the feed ends. Each case is attributed to the area of
    its first filing. Only days with at least one clearance are returned.
    """
    cleared = coalesce(is_cleared(), lit(False)) & ~expr(IS_WITHDRAWAL)
    is_terminal = cleared | expr(f"{IS_WITHDRAWAL} OR status = 'UF'")
    cases = updates.groupBy("dr_no").agg(
        expr(
            "min(IF(change_type = 'NEW', struct(changed_at, update_id, area), NULL)) AS filing"
        ),
        F.min(
            when(
                is_terminal, struct("changed_at", "update_id", cleared.alias("cleared"))
            )
        ).alias("ending"),
    )
    duration_counts = (
        cases.where("filing.area IS NOT NULL")
        .withColumn(
            "followed_until",
            coalesce("ending.changed_at", scalar_aggregate(updates, "max(changed_at)")),
        )
        .withColumn(
            "days",
            expr(
                "int(greatest((followed_until - filing.changed_at) DIV INTERVAL 1 DAY, 0))"
            ),
        )
        .groupBy("filing.area", "days")
        .agg(expr("count(*) AS n"), expr("count_if(ending.cleared) AS n_cleared"))
    )
    cumulative_window = Window.partitionBy("area").orderBy("days")
    return (
        duration_counts.withColumn(
            "n_open",
            total_over_keys("area") - F.sum("n").over(cumulative_window) + col("n"),
        )
        .withColumn(
            "cleared_share",
            1 - product(expr("1 - n_cleared / n_open")).over(cumulative_window),
        )
        .where("n_cleared > 0")
        .select("area", "days", "n_open", "n_cleared", "cleared_share")
    )
