"""Tests that compare ascending and descending area ranks with a pure Python sort."""

import random

import pytest

from beatbook.plans.areas import area_ranking
from beatbook.sources.tables import literal_table
from tests.helpers import checkpoint_folders, configured, collect_tuples


@pytest.mark.parametrize("in_one_slice", ["true", "false"])
def test_breaks_ties_by_lowest_area_code_in_both_rankings(spark, in_one_slice):
    rng = random.Random(1)
    counts = {f"{code:02d}": rng.choice([1, 2, 2, 2, 5]) for code in range(60)} | {
        "alone": 3,
        "busiest": 9,
    }
    rows = [{"area": area} for area, count in counts.items() for _ in range(count)]
    checkpoints_before = checkpoint_folders(spark)
    with configured(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": in_one_slice}
    ):
        ranking_df = area_ranking(
            literal_table(spark, rows, "area string, area_name string")
        )
        actual = sorted(
            collect_tuples(
                ranking_df.select("area", "share", "rank_fewest", "rank_most")
            )
        )
    ascending, descending = (
        sorted(counts, key=lambda area: (sign * counts[area], area)) for sign in (1, -1)
    )
    assert actual == [
        (
            area,
            counts[area] / len(rows),
            ascending.index(area) + 1,
            descending.index(area) + 1,
        )
        for area in counts
    ]
    assert len(checkpoint_folders(spark) - checkpoints_before) == 1
