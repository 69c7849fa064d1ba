"""Legacy ranking logic, kept for reconciliation with previously published results.

The legacy reports split each line on every comma. As a result, headers are counted, quoted commas shift
later fields, quotes are not stripped and empty strings count as values. Each ranking lists eleven values.
"""

from pyspark.sql import DataFrame

from beatbook.functions.csv_fields import raw_field_at
from beatbook.plans.rankings import safest_areas
from beatbook.reports.rankings import weapon_rankings
from beatbook.schema import COLUMNS

RANKING_SIZE = 11


def safest_areas_legacy(lines: DataFrame) -> DataFrame:
    """Rank the least frequent values at the area code's field position."""
    return safest_areas(_extract_column(lines, "area"), RANKING_SIZE)


def weapon_rankings_legacy(
    description_lines: DataFrame, code_lines: DataFrame
) -> DataFrame:
    """Rank the most frequent values at the weapon description and weapon code positions of the respective exports."""
    return weapon_rankings(
        _extract_column(description_lines, "weapon_desc"),
        _extract_column(code_lines, "weapon_used_cd"),
        RANKING_SIZE,
    )


def _extract_column(lines: DataFrame, column: str) -> DataFrame:
    return lines.select(raw_field_at("raw_line", COLUMNS.index(column)).alias(column))
