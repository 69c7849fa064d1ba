"""Predicate pushdown barriers that prevent repeated computation.

Catalyst pushes a filter below the step that defines its column by inlining the definition into the
filter. That parses a date twice per row, and it gives each use of an aggregate a separate scan.
Filters on a generator's output are not pushed below it, so a one-to-one generator prevents both.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct

from beatbook.functions.codes import code_set
from beatbook.functions.dates import parse_day
from beatbook.functions.places import address


def with_expensive_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns that downstream filters will not recompute. Filters on other columns still push down."""
    values = struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", inline(array(values)))


def block_filter_pushdown(aggregated_df: DataFrame) -> DataFrame:
    """Block filter pushdown into an aggregate so that all its uses in a query share one scan and one shuffle."""
    return aggregated_df.selectExpr("inline(array(struct(*)))")


def filter_with_day(incidents: DataFrame) -> DataFrame:
    """Keep reports with a parseable occurrence date, adding it as ``day``."""
    return with_expensive_columns(incidents, day=parse_day()).where("day IS NOT NULL")


def filter_with_address(incidents: DataFrame) -> DataFrame:
    """Keep reports with a location, adding its normalised form as ``address``."""
    return with_expensive_columns(incidents, address=address()).where(
        "address IS NOT NULL"
    )


def filter_with_mo_codes(incidents: DataFrame, min_codes: int = 1) -> DataFrame:
    """Keep reports with at least `min_codes` distinct modus operandi codes, adding them sorted as ``codes``."""
    return with_expensive_columns(
        incidents.where("mocodes IS NOT NULL"), codes=code_set()
    ).where(f"size(codes) >= {min_codes}")
