"""The victim summary: a text report of victim counts, percentages and ages, and the top report dates."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from beatbook.functions.csv_fields import to_wide_integer
from beatbook.functions.dates import date_token
from beatbook.plans.rankings import top_values
from beatbook.plans.victims import victim_statistics
from beatbook.reports.report import ParsedExport, Report
from beatbook.sources.csv_export import cast_numeric_columns
from beatbook.sources.outputs import write_text
from beatbook.sources.tables import EXPORT
from beatbook.sources.workspace import checkpoint

# Format string and argument columns for each summary line. Downstream consumers parse this text.
_SUMMARY_TEMPLATES = (
    ("Total Crimes: %s, Females: %s, Males: %s", "total", "females", "males"),
    (
        "Crimes that had victims: %s%%, Without: %s%%",
        "pct_with_victim",
        "pct_without_victim",
    ),
    (
        "Average victim age of Females: %s, Males: %s",
        "mean_age_female",
        "mean_age_male",
    ),
    ("",),
    ("Most Dangerous Dates",),
)


def summary_lines(incidents: DataFrame, k: int = 10) -> DataFrame:
    """Render the report as ``line_no, line``: the summary, then ``(date,count)`` for the top k report dates by count.

    Undefined statistics are rendered as ``null``.
    """
    line_exprs = ", ".join(
        f"format_string({', '.join([repr(template), *columns])})"
        for template, *columns in _SUMMARY_TEMPLATES
    )
    summary = victim_statistics(incidents).selectExpr(
        f"posexplode(array({line_exprs})) AS (position, line)"
    )
    top_dates = top_values(
        incidents.select(date_token("date_rptd").alias("report_date")), "report_date", k
    )
    return summary.selectExpr("position + 1 AS line_no", "line").union(
        top_dates.selectExpr(
            f"rank + {len(_SUMMARY_TEMPLATES)}",
            "format_string('(%s,%s)', report_date, n)",
        )
    )


def _write_victim_summary(
    exports: Mapping[str, ParsedExport], folder: str
) -> DataFrame:
    lines = checkpoint(
        summary_lines(cast_numeric_columns(exports[EXPORT].records, to_wide_integer))
    )
    write_text(lines, f"{folder}/text", order=["line_no"])
    return lines


VICTIM_SUMMARY = Report(
    "victim_summary_report",
    {EXPORT: ("date_rptd", "vict_age", "vict_sex")},
    _write_victim_summary,
)
