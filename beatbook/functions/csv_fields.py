"""Strict RFC 4180 field parsing.

Spark's CSV reader silently repairs stray quotes and pads short lines. The load jobs need to
distinguish malformed lines from valid records, so they parse lines with these expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_CONTENT = '(?:[^"]++|"")*+'
_FIELD_AND_COMMA = f'"?+((?<="){_QUOTED_CONTENT}|[^,"]*+)"?+,'
_VALID_QUOTING = rf'\A(?:[^"]*+(?<![^,])"{_QUOTED_CONTENT}"(?![^,]))*+[^"]*+\z'

_INTEGER = r"\A-?[0-9]{1,9}\z"
_DECIMAL = r"\A-?[0-9]{1,9}(?:\.[0-9]+)?\z"


def split_fields(line: str) -> Column:
    """Split a line into fields and strip their enclosing quotes; null if a quote is unbalanced or misplaced."""
    return expr(
        f"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',')
                 WHEN {line} RLIKE r'{_VALID_QUOTING}'
                 THEN regexp_extract_all(concat({line}, ','), r'{_FIELD_AND_COMMA}') END"""
    )


def field_value(fields: str, position: int | str) -> Column:
    """Return one field from `split_fields`, unescaped but not trimmed; null if it is empty or missing."""
    return expr(f"""nullif(replace(get({fields}, {position}), '""', '"'), '')""")


def to_integer(column: str) -> Column:
    """Parse an optional minus sign and up to nine digits as an int; null for any other text."""
    return expr(f"IF({column} RLIKE r'{_INTEGER}', TRY_CAST({column} AS INT), NULL)")


def to_wide_integer(column: str) -> Column:
    """Parse an optional minus sign and digits that fit in 64 bits. Returns a decimal so that sums do not overflow."""
    return expr(
        rf"IF({column} RLIKE r'\A-?[0-9]+\z', CAST(TRY_CAST({column} AS BIGINT) AS DECIMAL(28)), NULL)"
    )


def to_decimal(column: str) -> Column:
    """Parse an integer with an optional fractional part as a double; null for any other text."""
    return expr(f"IF({column} RLIKE r'{_DECIMAL}', TRY_CAST({column} AS DOUBLE), NULL)")


def raw_field_at(line: str, position: int) -> Column:
    """Return the comma-delimited field at a zero-based position, ignoring quoting; null if the line is too short."""
    return expr(f"get(split({line}, ',', {position + 2}), {position})")
