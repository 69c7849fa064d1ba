"""Estimate staffing load per district and hour of the week using iterative proportional fitting.

A district's 168 hourly counts are too sparse to be reliable. The fit preserves each district's weekday
and hour marginals, and takes the weekday-hour interaction from the citywide counts.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from beatbook.plans.areas import hour_of_week_counts
from beatbook.sources.workspace import checkpoint

_WEEK_SHAPE = (7, 24)


def expected_hourly_load(incidents: DataFrame, iterations: int = 10) -> DataFrame:
    """Return the observed (``n``) and smoothed (``expected``) counts per district, weekday (Monday is 1) and hour.

    Estimates start at 1, and each iteration rescales them to the district-weekday, district-hour and
    weekday-hour marginals. Only the last step aggregates across districts, using 168 partial sums per batch.
    """
    districts = checkpoint(hour_of_week_counts(incidents, "rpt_dist_no"))
    city_factors: list[np.ndarray] = []
    for _ in range(iterations):
        partial_sums = _fit_districts(
            districts, [*city_factors, np.ones(_WEEK_SHAPE)], add_up=True
        )
        by_slot = partial_sums.selectExpr(
            "week", "posexplode(expected) AS (slot, expected)"
        ).groupBy("slot")
        observed, expected = np.zeros((2, *_WEEK_SHAPE))
        for slot, *sums in by_slot.agg(
            expr("sum(week[slot])"), expr("sum(expected)")
        ).collect():
            observed.flat[slot], expected.flat[slot] = sums
        city_factors.append(
            np.divide(observed, expected, out=np.zeros(_WEEK_SHAPE), where=expected > 0)
        )
    return (
        _fit_districts(districts, city_factors, add_up=False)
        .selectExpr("rpt_dist_no", "week", "posexplode(expected) AS (slot, expected)")
        .withColumns(
            {"weekday": expr("int(slot DIV 24) + 1"), "hour": expr("slot % 24")}
        )
        .selectExpr("rpt_dist_no", "weekday", "hour", "week[slot] AS n", "expected")
    )


def _fit_districts(
    districts: DataFrame, city_factors: list[np.ndarray], add_up: bool
) -> DataFrame:
    """Fit each district's ``expected`` hourly counts, running one iteration per city factor.

    If `add_up` is set, return one row of sums per Arrow batch instead of one row per district.
    """

    # Nested so that it is pickled by value and executors need not have this package installed.
    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            district_ids, counts = batch["rpt_dist_no"], batch[
                "week"
            ].flatten().to_numpy().reshape(-1, *_WEEK_SHAPE)
            expected = np.ones(counts.shape)
            for city_factor in city_factors:
                for axis in (2, 1):
                    target = counts.sum(axis, keepdims=True)
                    fitted = expected.sum(axis, keepdims=True)
                    expected *= np.divide(
                        target, fitted, out=np.zeros_like(fitted), where=fitted > 0
                    )
                expected *= city_factor
            if add_up:
                district_ids, counts, expected = (
                    pa.nulls(1, pa.string()),
                    counts.sum(axis=0),
                    expected.sum(axis=0),
                )
            offsets = np.arange(len(district_ids) + 1) * np.prod(_WEEK_SHAPE)
            weeks = [
                pa.ListArray.from_arrays(offsets, values.ravel())
                for values in (counts, expected)
            ]
            yield pa.record_batch(
                [district_ids, *weeks], names=["rpt_dist_no", "week", "expected"]
            )

    return districts.mapInArrow(
        fit_partition, "rpt_dist_no string, week array<bigint>, expected array<double>"
    )
