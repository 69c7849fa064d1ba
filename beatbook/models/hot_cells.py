"""Forecast the grid cells with the most incidents.

A cell's risk is proportional to its exponentially decayed report count. The decay half-life is
selected by backtesting on the last training period.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from beatbook.functions.places import has_valid_coordinates, grid_cell
from beatbook.operators.counting import count_by_keys
from beatbook.operators.once import filter_with_day
from beatbook.operators.ordered import OrderedWindow, SumBefore
from beatbook.sources.outputs import VersionedOutput, write_metrics, write_table
from beatbook.sources.workspace import (
    checkpoint,
    checkpoint_and_measure,
    with_observation,
)

HALF_LIVES = (1460, 730, 365, 180, 90)


def forecast_hot_cells(
    incidents: DataFrame, output: str, horizon: int = 90, one_in: int = 20
) -> DataFrame:
    """Return each cell's forecast ``risk`` and ``actual`` count for a holdout of the latest `horizon` days.

    Only cells seen before the holdout are included, and the top 1 / `one_in` by risk are ``flagged``.
    Publishes ``cells`` and ``quality.json``, which holds the share of holdout reports in flagged cells.
    """
    cells, observation = with_observation(
        _cell_histories(incidents.where(has_valid_coordinates()), horizon),
        n_cells="count_if(known)",
        n_held_out="sum(actual)",
        n_recent="sum(recent)",
        **{f"faded_{days}": f"sum(faded_{days})" for days in HALF_LIVES},
        **{
            f"fit_{days}": _bhattacharyya_coefficient("recent", f"trial_{days}")
            for days in HALF_LIVES
        },
    )
    cells = checkpoint(cells.where("known"))
    metrics = {name: value or 0 for name, value in observation.get.items()}
    half_life = max(HALF_LIVES, key=lambda days: metrics[f"fit_{days}"])

    # Assume the next period has as many reports as the previous one.
    scale = max(metrics["n_recent"], 1) / (metrics[f"faded_{half_life}"] or 1)
    risks = cells.select(
        "cell_y", "cell_x", "actual", (col(f"faded_{half_life}") * scale).alias("risk")
    )
    flagged, quality = with_observation(
        _flag_riskiest(risks, math.ceil(metrics["n_cells"] / one_in)),
        share_in_flagged_cells=f"try_divide(sum(IF(flagged, actual, 0)), {metrics['n_held_out']})",
    )
    with VersionedOutput(incidents.sparkSession, output).publish() as folder:
        published = write_table(flagged, f"{folder}/cells")
        write_metrics(
            incidents.sparkSession,
            f"{folder}/quality.json",
            {"half_life_days": half_life, **quality.get},
        )
    return published


def _bhattacharyya_coefficient(actual: str, forecast: str) -> str:
    """Build SQL for the Bhattacharyya coefficient, up to a constant factor.

    Unlike squared error, it is not dominated by a single high-count cell.
    """
    return (
        f"try_divide(sum(sqrt(double({actual}) * {forecast})), sqrt(sum({forecast})))"
    )


def _flag_riskiest(risks: DataFrame, n_flagged: int) -> DataFrame:
    by_risk = OrderedWindow.globally(
        risks.withColumn("safety", -col("risk")), ["safety", "cell_y", "cell_x"]
    )
    return (
        by_risk.add(ahead=SumBefore("1"))
        .rows()
        .selectExpr(*risks.columns, f"ahead < {n_flagged} AS flagged")
    )


def _cell_histories(geocoded: DataFrame, horizon: int) -> DataFrame:
    """Count each cell's reports in the holdout period (``actual``) and the preceding validation period (``recent``).

    For each half-life, ``faded`` is the decayed count before the holdout period and ``trial`` is the
    decayed count before the validation period.
    """
    counts = count_by_keys(
        filter_with_day(geocoded), *grid_cell(), expr("unix_date(day) AS day_no")
    )
    counts, last_day = checkpoint_and_measure(counts, "coalesce(max(day_no), 0)")
    # Integer weights make the sums order-independent, so identical histories tie exactly.
    weights = {
        days: f"n * ceil(1e6 * pow(2, -greatest(age, 0) / {days}))"
        for days in HALF_LIVES
    }
    return (
        counts.withColumn("age", expr(f"{last_day - horizon} - day_no"))
        .groupBy("cell_y", "cell_x")
        .agg(
            expr("bool_or(age >= 0) AS known"),
            expr("sum(IF(age < 0, n, 0)) AS actual"),
            expr(f"sum(IF(age BETWEEN 0 AND {horizon - 1}, n, 0)) AS recent"),
            *(
                expr(f"sum(IF(age >= 0, {weight}, 0)) AS faded_{days}")
                for days, weight in weights.items()
            ),
            *(
                expr(f"sum(IF(age >= {horizon}, {weight}, 0)) AS trial_{days}")
                for days, weight in weights.items()
            ),
        )
    )
