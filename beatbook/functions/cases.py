"""Column expressions for a report's victim, weapon and case status fields."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit

NO_WEAPON = "None"
UNKNOWN_SEX = "X"
UNKNOWN_GROUP = "UNKNOWN"

# Victim age bands as (label, inclusive lower bound).
AGE_BANDS = (("<18", 1), ("18-25", 18), ("25-40", 25), ("40-60", 40), (">=60", 60))


def age_band(column: str = "vict_age") -> Column:
    """Return the age band label, or null for ages of zero and below, which mean unknown or no person."""
    when_clauses = " ".join(
        f"WHEN {column} >= {min_age} THEN '{label}'"
        for label, min_age in reversed(AGE_BANDS)
    )
    return expr(f"CASE {when_clauses} END")


def has_known_sex(column: str = "vict_sex") -> Column:
    """Return whether the sex is exactly ``F`` or ``M``. Also used to identify reports that have a victim."""
    return expr(f"{column} IN ('F', 'M')")


def is_armed(column: str = "weapon_desc") -> Column:
    """Return whether a weapon is recorded. Null input yields null, which filters and counts treat as false."""
    return expr(f"{column} <> '{NO_WEAPON}'")


def is_cleared() -> Column:
    """Return whether the case was cleared, by arrest or otherwise."""
    return expr("status IN ('CA', 'CO')")


def coalesce_unknown(column: str) -> Column:
    """Return the group from a code lookup, defaulting to ``UNKNOWN`` if it is null."""
    return coalesce(column, lit(UNKNOWN_GROUP))
