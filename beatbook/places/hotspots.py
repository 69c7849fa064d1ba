"""Hotspot detection on a grid of 256 cells per degree. The grid does not wrap at the antimeridian."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from beatbook.functions.places import CELLS_PER_DEGREE, has_valid_coordinates, grid_cell
from beatbook.operators.components import connected_components
from beatbook.operators.counting import count_by_keys, scalar_aggregate
from beatbook.operators.skew import Lookup
from beatbook.sources.workspace import checkpoint

# Cell IDs are row-major. The row width exceeds the longitude range, so adjacency never wraps between rows.
_ROW_WIDTH = 512 * CELLS_PER_DEGREE


def cell_counts(incidents: DataFrame) -> DataFrame:
    """Count reports with valid coordinates per grid cell."""
    return count_by_keys(incidents.where(has_valid_coordinates()), *grid_cell())


def hotspot_scores(incidents: DataFrame) -> DataFrame:
    """Compute each cell's Getis-Ord score ``z``: how many standard deviations its 3 x 3 block is above the mean.

    Only cells with reports are included, so water and open country do not lower the mean.
    """
    cells = cell_counts(incidents)
    # Explode each cell into the nine blocks that contain it to avoid a self-join.
    blocks = (
        cells.selectExpr("*", "explode(array(-1, 0, 1)) AS up")
        .selectExpr("*", "explode(array(-1, 0, 1)) AS across")
        .groupBy(expr("cell_y + up AS cell_y"), expr("cell_x + across AS cell_x"))
        .agg(
            expr("max(IF(up = 0 AND across = 0, n, NULL)) AS n"),
            expr("int(count(*)) AS block_cells"),
            expr("sum(n) AS block_n"),
        )
        .where("n IS NOT NULL")
    )
    block_stddev = "whole.sd * sqrt(try_divide(block_cells * (whole.cells - block_cells), whole.cells - 1))"
    return blocks.withColumn(
        "whole",
        scalar_aggregate(
            cells, "struct(count(*) AS cells, avg(n) AS mean, stddev_pop(n) AS sd)"
        ),
    ).selectExpr(
        *blocks.columns,
        f"try_divide(block_n - block_cells * whole.mean, {block_stddev}) AS z",
    )


def hotspot_zones(incidents: DataFrame, mean_multiplier: float = 2) -> DataFrame:
    """Cluster cells with at least `mean_multiplier` times the mean count into zones connected by sides or corners.

    Each zone is identified by its first cell in ``cell_y``, ``cell_x`` order and includes its cell and report counts.
    """
    cells = cell_counts(incidents)
    dense_cells = cells.where(
        col("n")
        >= scalar_aggregate(cells, f"try_divide({mean_multiplier} * sum(n), count(*))")
    )
    dense_cells = checkpoint(
        dense_cells.selectExpr("*", f"bigint(cell_y) * {_ROW_WIDTH} + cell_x AS node")
    )

    # Offset 0 adds a self-loop so an isolated cell forms a zone. Edges are undirected, so forward offsets suffice.
    forward_offsets = (0, 1, _ROW_WIDTH - 1, _ROW_WIDTH, _ROW_WIDTH + 1)
    edges = (
        dense_cells.selectExpr("node AS a", f"explode(array{forward_offsets}) AS step")
        .selectExpr("a", "a + step AS b")
        .join(dense_cells.selectExpr("node AS b"), "b", "left_semi")
    )
    labelled_cells = dense_cells.join(connected_components(edges), "node")
    zones = labelled_cells.groupBy("component").agg(
        expr("min_by(cell_y, node) AS zone_y"),
        expr("min_by(cell_x, node) AS zone_x"),
        expr("count(*) AS zone_cells"),
        expr("sum(n) AS zone_n"),
    )
    return (
        Lookup(zones, ["component"])
        .join(labelled_cells, "inner")
        .drop("component", "node")
    )
