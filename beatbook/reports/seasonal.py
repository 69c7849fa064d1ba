"""The seasonal trends report: eleven charts on crime types, weapons, times and victims, from one aggregation."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, desc, expr, when

from beatbook.functions.cases import age_band, has_known_sex, is_armed
from beatbook.functions.csv_fields import to_wide_integer
from beatbook.functions.dates import iso_weekday, month_label
from beatbook.ingest.normalize import SOURCE_COLUMNS, normalize
from beatbook.operators.counting import count_by_keys
from beatbook.plans.trends import BEFORE_YEAR
from beatbook.reports.charts import Chart, write_charts
from beatbook.reports.report import PREVIEW_ROWS, ParsedExport, Report
from beatbook.sources.csv_export import parse_text_records, cast_numeric_columns
from beatbook.sources.outputs import write_csv
from beatbook.sources.tables import EXPORT, literal_table
from beatbook.sources.workspace import checkpoint

# Chart definitions, with the axis labels that report consumers expect. Names refer to the
# dimensions plotted, as either "<x>" or "<series>_<x>".
CHARTS = (
    Chart("type", "Leading crime types", "Type", mark="bar"),
    Chart("weapon", "Leading weapons", "Weapon", mark="bar"),
    Chart("hour", "Crimes by hour of day", "Hour"),
    Chart("weekday", "Crimes by weekday, Monday being 1", "Day"),
    Chart("month", "Crimes by month", "Month"),
    Chart("type_hour", "Leading crime types by hour of day", "Hour", "Type"),
    Chart("type_month", "Leading crime types by month", "Date", "Type"),
    Chart(
        "weapon_hour", "Leading weapons by hour of day", "Hour", "Weapon", y_scale="log"
    ),
    Chart("weapon_month", "Leading weapons by month", "Date", "Weapon", y_scale="log"),
    Chart("age_month", "Victims by age band and month", "Month", "Age"),
    Chart("sex_month", "Victims by sex and month", "Month", "Gender"),
)

# Dimensions limited to their top-k values.
_RANKED_DIMENSIONS = ("type", "weapon")


def chart_points(
    normalized: DataFrame, k: int = 10, before_year: int = BEFORE_YEAR
) -> DataFrame:
    """Compute the points of all `CHARTS` as ``chart, x, series, n``. Single-series charts use the series ``''``.

    Types and weapons are limited to the top k over all years. Monthly charts only cover years before `before_year`.
    """
    dimensions = normalized.select(
        expr("crime_type AS type"),
        when(is_armed("weapon"), col("weapon")).alias("weapon"),
        expr("string(hour) AS hour"),
        iso_weekday("make_date(year, month, day)").cast("string").alias("weekday"),
        when(expr(f"year < {before_year}"), month_label()).alias("month"),
        age_band("age").alias("age"),
        when(has_known_sex("sex"), col("sex")).alias("sex"),
    )
    stack_args = ", ".join(_chart_key_sql(chart.name) for chart in CHARTS)
    stacked = dimensions.selectExpr(
        f"stack({len(CHARTS)}, {stack_args}) AS (chart, x, series)"
    )
    filtered_points = points = count_by_keys(stacked.dropna(), *stacked.columns)
    for dimension in _RANKED_DIMENSIONS:
        filtered_points = filtered_points.where(_is_top_k_or_null(points, dimension, k))
    return filtered_points


def _chart_key_sql(name: str) -> str:
    series, _, x = name.rpartition("_")
    return f"'{name}', {x}, " + (series or "''")


def _is_top_k_or_null(points: DataFrame, dimension: str, k: int) -> Column:
    top_k = (
        points.where(f"chart = '{dimension}'")
        .orderBy(desc("n"), "x")
        .limit(k)
        .selectExpr("collect_list(x)")
    )
    value = expr(
        f"CASE WHEN chart = '{dimension}' THEN x WHEN startswith(chart, '{dimension}_') THEN series END"
    )
    return value.isNull() | array_contains(top_k.scalar(), value)


def _write_seasonal_trends(
    exports: Mapping[str, ParsedExport], folder: str
) -> DataFrame:
    export = exports[EXPORT]
    write_csv(_preview_records(export.lines), f"{folder}/preview")
    points = checkpoint(
        chart_points(normalize(cast_numeric_columns(export.records, to_wide_integer)))
    )
    # Sort rankings by descending count, weekdays by ascending count, and the rest chronologically.
    sort_key = f"""CASE WHEN chart IN {_RANKED_DIMENSIONS} THEN -n
                        WHEN chart = 'weekday' THEN n
                        WHEN endswith(chart, 'hour') THEN bigint(x) END"""
    write_charts(points, CHARTS, folder, order=[expr(sort_key), "x", "series"])
    return points


def _preview_records(lines: DataFrame) -> DataFrame:
    """Return the first `PREVIEW_ROWS` records with all columns, using ``take`` to avoid a full scan."""
    records = parse_text_records(lines)
    rows = [row.asDict() for row in records.take(PREVIEW_ROWS)]
    return literal_table(lines.sparkSession, rows, records.schema).coalesce(1)


SEASONAL_TRENDS = Report(
    "seasonal_trends_report", {EXPORT: SOURCE_COLUMNS}, _write_seasonal_trends
)
