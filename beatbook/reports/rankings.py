"""The three ranking reports: safest areas, weapons and modus operandi codes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import format_string

from beatbook.methods.usage import mo_code_counts
from beatbook.plans.rankings import safest_areas, top_values
from beatbook.reports.charts import Chart, write_ranking_chart
from beatbook.reports.report import PREVIEW_ROWS, ParsedExport, Report
from beatbook.sources.outputs import write_csv, write_table, write_text
from beatbook.sources.tables import BIG_EXPORT, EXPORT, literal_table
from beatbook.sources.workspace import checkpoint

_AREA_CHART = Chart(
    "area", "Areas with the fewest incidents", "Code", y_label="Count", mark="bar"
)
_WEAPON_CHART = Chart(
    "description",
    "Weapons most often involved",
    "Description",
    y_label="Count",
    mark="bar",
)


def weapon_rankings(
    descriptions: DataFrame, codes: DataFrame, k: int = 10
) -> DataFrame:
    """Return the k most frequent values in each of two single-column DataFrames, as ``ranking, rank, weapon, n``."""
    top_descriptions, top_codes = (
        top_values(df.toDF("weapon"), "weapon", k).selectExpr(
            f"'{name}' AS ranking", "*"
        )
        for name, df in (("description", descriptions), ("code", codes))
    )
    return top_descriptions.union(top_codes)


def _with_formatted_line(ranking: DataFrame, key: str) -> DataFrame:
    return ranking.withColumn("line", format_string("%s, %s", key, "n"))


def _write_safest_areas(exports: Mapping[str, ParsedExport], folder: str) -> DataFrame:
    ranking = checkpoint(
        _with_formatted_line(safest_areas(exports[EXPORT].records), "area")
    )
    write_text(ranking, f"{folder}/text", order=["rank"])
    write_ranking_chart(ranking, "area", _AREA_CHART, folder)
    return ranking


def _write_weapon_rankings(
    exports: Mapping[str, ParsedExport], folder: str
) -> DataFrame:
    descriptions = exports[BIG_EXPORT].records.select("weapon_desc")
    codes = exports[EXPORT].records.select("weapon_used_cd")
    rankings = checkpoint(
        _with_formatted_line(weapon_rankings(descriptions, codes), "weapon")
    )

    sections = rankings.selectExpr(
        "IF(ranking = 'description', 1, 3) AS section", "rank", "line"
    )
    separator = literal_table(
        rankings.sparkSession,
        [{"section": 2, "line": ""}],
        "section int, rank int, line string",
    )
    write_text(sections.union(separator), f"{folder}/text", order=["section", "rank"])
    write_ranking_chart(
        rankings.where("ranking = 'description'"), "weapon", _WEAPON_CHART, folder
    )
    return rankings


def _write_mo_codes(exports: Mapping[str, ParsedExport], folder: str) -> DataFrame:
    ranking = write_table(mo_code_counts(exports[EXPORT].records), f"{folder}/ranking")
    write_csv(ranking.orderBy("rank").limit(PREVIEW_ROWS), f"{folder}/preview")
    return ranking


SAFEST_AREAS = Report("safest_areas_report", {EXPORT: ("area",)}, _write_safest_areas)
WEAPON_RANKINGS = Report(
    "weapon_rankings_report",
    {EXPORT: ("weapon_used_cd",), BIG_EXPORT: ("weapon_desc",)},
    _write_weapon_rankings,
)
MO_CODES = Report("mo_code_report", {EXPORT: ("mocodes",)}, _write_mo_codes)
