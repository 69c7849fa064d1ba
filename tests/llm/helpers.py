"""Test helpers for building small corpora and the edge-case rows that every operator must handle."""

import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import strategies
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from beatbook.sources.tables import literal_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "It's  ÉTÉ, they'RE İ̇ ΟΔΟΣ we'll've 'r 'l\n\n x  ",
    "漢字 😀😀 \x00 \x1c\x85 é J̌　 end",
    "a<|endoftext|> <|endoftext|><|startoftext|>b <|endoftext| 12,345.6",
    "a" * 5000,
    "=" * 3000 + " " * 700 + "ab" * 900,
    " ".join(f"word{i % 4001}." for i in range(50_000)),
]

# Generates texts that combine the characters tokenizers split on or treat specially.
EDGE_CASE_TEXT_STRATEGY = strategies.lists(
    strategies.sampled_from(
        [*" \n\t'stredlvmA.,!?<>|=07é×̸́\xa0 \x85漢😀", "<|endoftext|>", " the", "  "]
    )
    | strategies.characters(codec="utf-8"),
    max_size=40,
).map("".join)

_INTERNAL_NAMES = (
    "doc row key identity fingerprint component_id count overlap words score kept n_words rate copies size col "
    "host path best flags turns segment n offset secrets n_tokens held_out ids tie copy with.dot"
).split()


def table(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return literal_table(
        spark, [dict(zip(schema.names, row)) for row in rows], schema
    ).coalesce(3)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return with_clashing_columns(table(spark, rows, "doc_id long, text string"))


def make_edge_case_rows(*texts: str) -> list[tuple]:
    """Return (id, text) rows for `texts` and the edge cases, plus a duplicate row, a duplicate id and a null id."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (0, "another text under the same id"),
        (None, "a text without an id"),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in _INTERNAL_NAMES))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def read_sample_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "benchmark", "conversations"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
