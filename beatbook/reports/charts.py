"""Chart tables: data points in plot order, with the metadata a plotting tool needs to label them."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, fields

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, lit

from beatbook.sources.outputs import write_csv


@dataclass(frozen=True)
class Chart:
    """Display settings for a chart."""

    name: str
    title: str
    x_label: str
    series_label: str = ""
    y_label: str = "Crimes Committed"
    mark: str = "line"
    y_scale: str = "linear"


def write_charts(
    points: DataFrame,
    charts: Sequence[Chart],
    folder: str,
    order: Sequence[Column | str],
) -> None:
    """Write the points (``chart, x, series, n``) as one CSV file per chart, under ``charts/chart=<name>``."""
    label_schema = ", ".join(
        f"{field.name}: string" for field in fields(Chart) if field.name != "name"
    )
    charts_json = json.dumps({chart.name: asdict(chart) for chart in charts})
    labels = from_json(lit(charts_json), f"map<string, struct<{label_schema}>>")[
        col("chart")
    ]
    sorted_points = points.repartition("chart").sortWithinPartitions("chart", *order)
    labelled = sorted_points.withColumn("labels", labels).select(
        "chart", "x", "series", "n", "labels.*"
    )
    write_csv(labelled, f"{folder}/charts", partition_by=["chart"])


def write_ranking_chart(
    ranking: DataFrame, x_column: str, chart: Chart, folder: str
) -> None:
    """Write a ranking as a single-series chart, in rank order."""
    points = ranking.selectExpr(
        f"'{chart.name}' AS chart", f"{x_column} AS x", "'' AS series", "n", "rank"
    )
    write_charts(points, [chart], folder, ["rank"])
