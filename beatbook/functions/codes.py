"""Column expressions for parsing space-delimited modus operandi (MO) codes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    sort_array,
    split,
)


def split_codes(column: str = "mocodes") -> Column:
    """Split the field on every space. Extra spaces yield empty tokens, so the original text can be reconstructed."""
    return split(column, " ")


def code_list(column: str = "mocodes") -> Column:
    """Return the codes in their original order, including duplicates."""
    return array_remove(split_codes(column), "")


def code_set(column: str = "mocodes") -> Column:
    """Return the distinct codes, sorted so that equal sets compare equal. Null input yields an empty array."""
    return coalesce(sort_array(array_distinct(code_list(column))), array())
