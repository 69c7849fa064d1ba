"""Infer a schema from a full scan of an export, and load the export with that schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from beatbook.ingest.load import store_records
from beatbook.operators.counting import count_by_keys
from beatbook.operators.once import block_filter_pushdown
from beatbook.schema import COLUMNS
from beatbook.sources.csv_export import parse_lines
from beatbook.sources.outputs import VersionedOutput
from beatbook.sources.tables import literal_table

# Value types, from narrowest to widest. A column takes the widest type among its values.
_NULL, _INT, _BIGINT, _HUGE_INTEGER, _DECIMAL, _TEXT = range(6)


def infer_schema(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column, and count the values of each type.

    ``n_zero_padded`` counts values, such as the code ``07``, that would lose leading zeros in a numeric cast.
    """
    width_sql = rf"""CASE WHEN value = '' THEN {_NULL}
                      WHEN value NOT RLIKE r'\A-?[0-9]++(?:\.[0-9]++)?\z' THEN {_TEXT}
                      WHEN contains(value, '.') THEN {_DECIMAL}
                      WHEN TRY_CAST(value AS BIGINT) BETWEEN {-(2**31)} AND {2**31 - 1} THEN {_INT}
                      WHEN TRY_CAST(value AS BIGINT) IS NOT NULL THEN {_BIGINT}
                      ELSE {_HUGE_INTEGER} END"""
    values = (
        parse_lines(lines)
        .where("kind = 'record'")
        .selectExpr("posexplode(fields) AS (position, value)")
    )
    counts = count_by_keys(
        values,
        "position",
        expr(f"{width_sql} AS width"),
        expr("startswith(value, '0') AND value <> '0' AS padded"),
    )
    columns = literal_table(
        lines.sparkSession,
        [
            {"position": position, "column_name": name}
            for position, name in enumerate(COLUMNS)
        ],
        "position int, column_name string",
    )
    is_integer = f"width BETWEEN {_INT} AND {_HUGE_INTEGER}"
    count_conditions = {
        "n_null": f"width = {_NULL}",
        "n_integer": is_integer,
        "n_decimal": f"width = {_DECIMAL}",
        "n_text": f"width = {_TEXT}",
        "n_zero_padded": f"{is_integer} AND padded",
    }
    inferred_type_sql = f"""CASE WHEN max(width) = {_INT} THEN 'int'
                             WHEN max(width) = {_BIGINT} THEN 'bigint'
                             WHEN max(width) IN ({_HUGE_INTEGER}, {_DECIMAL}) THEN 'double'
                             ELSE 'string' END"""
    return (
        columns.unionByName(counts, allowMissingColumns=True)
        .groupBy("position")
        .agg(
            expr("max(column_name) AS column_name"),
            expr(f"{inferred_type_sql} AS inferred_type"),
            *(
                expr(f"sum(IF({condition}, n, 0)) AS {name}")
                for name, condition in count_conditions.items()
            ),
        )
    )


def load_inferred(lines: DataFrame, output: str) -> DataFrame:
    """Cast records to the types from `infer_schema` and publish them with `store_records`. No value is cast to null."""
    column_types = infer_schema(lines).select("column_name", "inferred_type").collect()
    parsed_lines = block_filter_pushdown(parse_lines(lines, COLUMNS).drop("fields"))
    with VersionedOutput(lines.sparkSession, output).publish() as version_dir:
        return store_records(
            parsed_lines.withColumns(
                {name: col(name).try_cast(dtype) for name, dtype in column_types}
            ),
            version_dir,
        )


def unpivot_records(records: DataFrame) -> DataFrame:
    """Unpivot records to one row per non-null value with its ``stored_type``, in a schema independent of the types."""

    def build_stack_args(name: str, dtype: str) -> str:
        target_type = "bigint" if dtype == "int" else dtype
        value_exprs = (
            f"{value_type}({name if value_type == target_type else 'NULL'})"
            for value_type in ("bigint", "double", "string")
        )
        return f"'{name}', '{dtype}', {', '.join(value_exprs)}"

    stack_args = ", ".join(
        build_stack_args(name, dtype) for name, dtype in records.select(*COLUMNS).dtypes
    )
    value_columns = ["integer_value", "double_value", "text_value"]
    stack_sql = f"stack({len(COLUMNS)}, {stack_args}) AS (column_name, stored_type, {', '.join(value_columns)})"
    return records.selectExpr("file_name", "line_no", stack_sql).dropna(
        how="all", subset=value_columns
    )
