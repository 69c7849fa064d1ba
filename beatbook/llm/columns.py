"""Text column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_replace,
    split,
    transform,
)


def text_of(name: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit(""))


def split_words(text: Column) -> Column:
    """Split text into non-empty words on ASCII whitespace."""
    # Splitting on a single character uses Java's fast path, avoiding a regex match per word.
    return array_remove(split(regexp_replace(text, r"[\t-\r]", " "), " "), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating `value` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound: body(bound))[0]
