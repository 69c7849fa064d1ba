"""Find investigative leads by linking MO code sets with a Jaccard similarity of at least 0.75."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, split

from beatbook.operators.components import connected_components
from beatbook.operators.counting import count_by_keys
from beatbook.operators.once import (
    filter_with_mo_codes,
    filter_with_day,
    with_expensive_columns,
)
from beatbook.operators.similar_sets import similarity, spanning_links
from beatbook.operators.skew import GrowingLookup, ensure_parallelism
from beatbook.sources.workspace import checkpoint


def link_crime_series(
    incidents: DataFrame, min_codes: int = 4, max_days: int = 14
) -> DataFrame:
    """Return reports that belong to a likely series, with the series id (its smallest report number) and size.

    Two reports are linked if they have the same offence code and district, similar MOs, and dates at
    most `max_days` apart. A series is a connected component of these links, with no limit on path length.
    """
    eligible_reports = filter_with_day(
        filter_with_mo_codes(
            incidents.where("crm_cd IS NOT NULL AND rpt_dist_no IS NOT NULL"), min_codes
        )
    )
    code_sets = eligible_reports.selectExpr(
        "dr_no AS node",
        "(crm_cd, rpt_dist_no) AS block",
        "unix_date(day) AS day",
        "codes",
    )
    components = connected_components(
        spanning_links(
            ensure_parallelism(checkpoint(code_sets.distinct())), min_codes, max_days
        )
    )
    component_sizes = GrowingLookup(
        count_by_keys(components, "component"), ["component"]
    )
    return component_sizes.join(components, "inner").selectExpr(
        "node AS dr_no", "component AS series_id", "n AS series_size"
    )


def similar_mo_patterns(incidents: DataFrame, min_codes: int = 5) -> DataFrame:
    """Match each distinct set of at least `min_codes` codes to one similar set, omitting those with no match.

    Every pattern with a match anywhere in the data is returned, but not necessarily with its closest match.
    """
    patterns = checkpoint(
        count_by_keys(
            filter_with_mo_codes(incidents, min_codes),
            expr("concat_ws(' ', codes) AS pattern"),
        )
    )
    code_sets = ensure_parallelism(patterns).selectExpr(
        "pattern AS node", "0 AS block", "0 AS day"
    )
    code_sets = with_expensive_columns(code_sets, codes=split("node", " "))
    matches = (
        spanning_links(code_sets, min_codes, max_gap=0)
        .selectExpr("*", "split(a, ' ') AS codes_a", "split(b, ' ') AS codes_b")
        .selectExpr(
            f"{similarity('codes_a', 'codes_b')} AS similarity",
            "stack(2, a, b, b, a) AS (pattern, partner)",
        )
        .groupBy("pattern")
        .agg(expr("max(struct(similarity, partner)) AS best"))
    )
    return patterns.join(matches.hint("merge"), "pattern").selectExpr(
        "pattern", "n", "best.partner AS similar_pattern", "best.similarity"
    )
