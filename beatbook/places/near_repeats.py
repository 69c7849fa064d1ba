"""Near-repeat analysis: recurrences of an offence within a given radius and time window."""

from pyspark.sql import DataFrame

from beatbook.functions.places import has_valid_coordinates
from beatbook.operators.counting import count_by_keys
from beatbook.operators.neighbours import count_later_neighbours
from beatbook.operators.once import filter_with_day
from beatbook.operators.skew import Lookup
from beatbook.sources.workspace import checkpoint


def near_repeat_counts(
    incidents: DataFrame, radius_metres: float = 200, max_days: int = 14
) -> DataFrame:
    """For each event, count events with the same offence code within `radius_metres` and 1 to `max_days` days later.

    An event is a distinct combination of report number, offence code, day and coordinates. ``n_same_point``
    counts the later events at identical coordinates. Events that differ only in report number are
    aggregated before the neighbour search.
    """
    valid_incidents = filter_with_day(
        incidents.where("crm_cd IS NOT NULL").where(has_valid_coordinates())
    )
    events = checkpoint(
        valid_incidents.selectExpr(
            "dr_no", "crm_cd AS kind", "unix_date(day) AS day", "lat", "lon"
        ).distinct()
    )
    join_keys = ["kind", "day", "lat", "lon"]
    event_counts = checkpoint(count_by_keys(events, *join_keys))
    return (
        Lookup(count_later_neighbours(event_counts, radius_metres, max_days), join_keys)
        .join(events)
        .selectExpr(
            "dr_no",
            "kind AS crm_cd",
            "date_from_unix_date(day) AS day",
            "lat",
            "lon",
            "coalesce(n_near, 0) AS n_near",
            "coalesce(n_same_point, 0) AS n_same_point",
        )
    )
