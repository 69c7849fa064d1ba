"""Column-level data profiling."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from beatbook.operators.counting import count_by_keys
from beatbook.sources.tables import literal_table


def column_profile(df: DataFrame) -> DataFrame:
    """Compute the null count and exact distinct count of each string or numeric column in a single scan.

    String columns also get a blank count and maximum length; numeric columns get a min and max, ignoring NaN.
    """
    column_metadata = [
        {"position": position, "column_name": name, "is_text": dtype == "string"}
        for position, (name, dtype) in enumerate(df.dtypes)
    ]
    stack_args = ", ".join(
        (
            f"{position}, {name}, NULL"
            if dtype == "string"
            else f"{position}, NULL, double({name})"
        )
        for position, (name, dtype) in enumerate(df.dtypes)
    )
    stacked = df.selectExpr(
        f"stack({len(column_metadata)}, {stack_args}) AS (position, text, number)"
    )
    column_stats = (
        count_by_keys(stacked, *stacked.columns)
        .groupBy("position")
        .agg(
            expr("sum(IF(text IS NULL AND number IS NULL, n, 0)) AS n_null"),
            expr("count(text) + count(number) AS n_distinct"),
            expr("sum(IF(trim(text) = '', n, 0)) AS n_blank"),
            expr("max(length(text)) AS max_length"),
            expr("min(nanvl(number, NULL)) AS min_value"),
            expr("max(nanvl(number, NULL)) AS max_value"),
        )
    )
    return (
        literal_table(
            df.sparkSession,
            column_metadata,
            "position int, column_name string, is_text boolean",
        )
        .join(broadcast(column_stats), "position", "left")
        .selectExpr(
            "column_name",
            "coalesce(n_null, 0) AS n_null",
            "coalesce(n_distinct, 0) AS n_distinct",
            "IF(is_text, coalesce(n_blank, 0), NULL) AS n_blank",
            "max_length",
            "min_value",
            "max_value",
        )
    )
