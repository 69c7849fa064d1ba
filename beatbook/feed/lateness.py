"""Late-arrival and duplicate-delivery metrics for the change feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from beatbook.operators.counting import count_by_keys
from beatbook.operators.ordered import MaxBefore, OrderedWindow


def feed_lateness(updates: DataFrame) -> DataFrame:
    """Count updates, redeliveries, and updates over an hour and over a day late, per event date.

    Update IDs increase in send order. Lateness is the number of seconds an update lags the maximum
    event time sent before it, which is the watermark delay needed to include it.
    """
    ordered_updates = OrderedWindow.globally(
        count_by_keys(updates, "update_id", "changed_at"), ["update_id"]
    )
    return (
        ordered_updates.add(latest=MaxBefore("changed_at"))
        .rows()
        .withColumn(
            "late", expr("greatest((latest - changed_at) DIV INTERVAL 1 SECOND, 0)")
        )
        .groupBy(expr("date(changed_at) AS day"))
        .agg(
            expr("count(*) AS n_updates"),
            expr("sum(n - 1) AS n_redelivered"),
            expr("count_if(late > 3600) AS n_over_hour"),
            expr("count_if(late > 86400) AS n_over_day"),
            expr("max(late) AS max_late_seconds"),
        )
    )
