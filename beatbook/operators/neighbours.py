"""Spatio-temporal neighbour counts that avoid pairwise comparisons in dense regions.

Space is bucketed into cubes and time into periods, and each source point probes the cells that its
search range overlaps. Sparse cells are compared pairwise. Dense cells are tested by bounding box: a box
fully within range is counted in aggregate, and otherwise the cell is subdivided for the sources whose
range partially overlaps it. A probe is therefore never compared with more than `DENSE_CELL_ROWS` points.

Adjacent cells form a block, which one task processes. A source is shuffled once per block that its
range overlaps; its probes and geocentric coordinates are computed after the shuffle.
"""

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, floor

from beatbook.functions.places import EARTH_RADIUS_METRES, geocentric_coordinates
from beatbook.operators.skew import Lookup
from beatbook.settings import DENSE_CELL_ROWS
from beatbook.sources.workspace import checkpoint, checkpoint_and_measure

_AXES = ("x", "y", "z")
_INDICES = ("period", "cube_x", "cube_y", "cube_z")
_BLOCK_INDICES = tuple(f"block_{index}" for index in _INDICES)
_CELL = ("kind", *_INDICES)
_BLOCK = ("kind", *_BLOCK_INDICES)
_SOURCE = ("kind", "day", "lat", "lon")

# Side lengths stay powers of two so that rounding cannot place a point outside its parent cube.
_SUBDIVISIONS = 4


def count_later_neighbours(points: DataFrame, metres: float, days: int) -> DataFrame:
    """For each point, sum the weights of points of the same kind within `metres` and 1 to `days` days later.

    The sum is returned as ``n_near``; ``n_same_point`` is the portion at identical coordinates.

    `points` has one row per ``kind``, integer ``day``, ``lat`` and ``lon``, with its weight ``n``. It is
    read several times. Points with no later neighbours are omitted from the result.
    """
    counts = functools.reduce(
        DataFrame.union, _NeighbourSearch(metres, days).contributions(points)
    )
    return counts.groupBy(*_SOURCE).agg(
        expr("sum(n) AS n_near"), expr("sum(n_same_point) AS n_same_point")
    )


def _sum_of_squares(difference: str) -> str:
    return " + ".join(
        f"({difference}) * ({difference})".format(axis=axis) for axis in _AXES
    )


@dataclass(frozen=True)
class _Grid:
    """A grid of `side`-metre cubes and `days`-day periods, for searching within `metres` and up to `days` ahead.

    A block spans `_SUBDIVISIONS` cubes on every axis and `block_periods` periods.
    """

    metres: float
    days: int
    side: float
    block_periods: int = _SUBDIVISIONS

    def divided(self) -> "_Grid":
        """Return a finer grid whose blocks are the cells of this one."""
        return replace(self, side=self.side / _SUBDIVISIONS, block_periods=1)

    def with_cell(self, points: DataFrame) -> DataFrame:
        """Add geocentric coordinates and cell indices to each point."""
        cubes = {f"cube_{axis}": expr(self._cube(axis)) for axis in _AXES}
        period = expr(f"floor(day / {self.days})")
        return points.withColumns(geocentric_coordinates()).withColumns(
            {"period": period, **cubes}
        )

    def with_block(self, cells: DataFrame) -> DataFrame:
        """Add block indices derived from each row's cell indices."""
        return cells.withColumns(
            {
                f"block_{index}": floor(col(index) / self._width(index))
                for index in _INDICES
            }
        )

    def visits(self, sources: DataFrame) -> DataFrame:
        """Explode each source into one row per block that its search range overlaps."""
        source_blocks = sources.withColumns(geocentric_coordinates())
        for index, bounds in self._reach().items():
            first, last = (
                f"floor(({bound}) / {self._width(index)})" for bound in bounds
            )
            source_blocks = source_blocks.withColumn(
                f"block_{index}", expr(f"explode(sequence({first}, {last}))")
            )
        return source_blocks.select(*_SOURCE, *_BLOCK_INDICES)

    def probes(self, source_blocks: DataFrame) -> DataFrame:
        """Explode each source-block pair into one row per cell of that block within the source's search range."""
        probes = source_blocks.withColumns(geocentric_coordinates())
        for index, (first, last) in self._reach().items():
            start = f"greatest({first}, block_{index} * {self._width(index)})"
            end = f"least({last}, (block_{index} + 1) * {self._width(index)} - 1)"
            probes = probes.withColumn(
                index, expr(f"explode(sequence({start}, {end}))")
            )
        return probes.drop(*_BLOCK_INDICES)

    def in_own_cube(self, probes: DataFrame) -> DataFrame:
        """Keep only the probes of the cube that contains their source."""
        return probes.where(
            " AND ".join(f"cube_{axis} = {self._cube(axis)}" for axis in _AXES)
        )

    def _reach(self) -> dict[str, tuple[str, str]]:
        """Return SQL for the inclusive bounds of a source's search range on each cell index."""
        bounds = {
            "period": (
                f"floor((day + 1) / {self.days})",
                f"floor(day / {self.days}) + 1",
            )
        }
        for axis in _AXES:
            bounds[f"cube_{axis}"] = (
                self._cube(f"{axis} - {self.metres}"),
                self._cube(f"{axis} + {self.metres}"),
            )
        return bounds

    def _cube(self, position: str) -> str:
        return f"floor(({position}) / {self.side!r}D)"

    def _width(self, index: str) -> int:
        return self.block_periods if index == "period" else _SUBDIVISIONS


@dataclass(frozen=True)
class _NeighbourSearch:
    metres: float
    days: int

    @property
    def reach(self) -> str:
        """SQL literal for the squared chord length of a great-circle distance of `metres`."""
        return f"{(2 * EARTH_RADIUS_METRES * math.sin(self.metres / (2 * EARTH_RADIUS_METRES))) ** 2!r}D"

    @property
    def follows(self) -> str:
        """SQL predicate that checks whether ``to_day`` is 1 to `days` days after ``day``."""
        return f"to_day > day AND to_day <= day + {self.days}"

    def contributions(self, points: DataFrame) -> Iterator[DataFrame]:
        """Yield partial counts ``n`` and ``n_same_point`` by source, which together count each neighbour once."""
        grid = _Grid(
            self.metres, self.days, side=2.0 ** math.ceil(math.log2(4 * self.metres))
        )
        targets = points
        source_blocks = grid.visits(points)
        while True:
            targets = grid.with_cell(targets)
            sizes = targets.groupBy(*_CELL).count()
            dense_cells = Lookup(
                sizes.where(f"count > {DENSE_CELL_ROWS.of(points.sparkSession)}").drop(
                    "count"
                ),
                _CELL,
            )
            if dense_cells.is_empty():
                yield self._one_by_one(grid, source_blocks, targets)
                return
            yield self._one_by_one(
                grid, source_blocks, dense_cells.join(targets, "left_anti")
            )

            targets = checkpoint(dense_cells.join(targets, "left_semi"))
            probes = grid.probes(source_blocks)
            in_range, n_partial = checkpoint_and_measure(
                self._boxes_in_reach(probes, targets), "count_if(NOT covered)"
            )
            covered = in_range.where("covered")
            yield covered.selectExpr(*_SOURCE, "n", "0 AS n_same_point")
            yield self._at_same_point(grid.in_own_cube(covered), targets)
            if not n_partial:
                return
            grid = grid.divided()
            cell_as_block = (f"{index} AS block_{index}" for index in _INDICES)
            source_blocks = in_range.where("NOT covered").selectExpr(
                *_SOURCE, *cell_as_block
            )

    def _one_by_one(
        self, grid: _Grid, source_blocks: DataFrame, targets: DataFrame
    ) -> DataFrame:
        def prepare_targets(points: DataFrame) -> DataFrame:
            indexed = grid.with_cell(points).drop(*_BLOCK_INDICES)
            return indexed.withColumnsRenamed(
                {name: f"to_{name}" for name in ("day", "lat", "lon", *_AXES)}
            )

        return (
            Lookup(
                grid.with_block(targets).select(*_SOURCE, "n", *_BLOCK_INDICES), _BLOCK
            )
            .join_finer(source_blocks, _CELL, grid.probes, prepare_targets)
            .where(self.follows)
            .where(f"{_sum_of_squares('to_{axis} - {axis}')} <= {self.reach}")
            .selectExpr(
                *_SOURCE, "n", "IF(to_lat = lat AND to_lon = lon, n, 0) AS n_same_point"
            )
        )

    def _at_same_point(self, probes: DataFrame, targets: DataFrame) -> DataFrame:
        """Return the weights at a source's exact coordinates in fully covered cells (at most one match per day)."""
        join_keys = ("kind", "period", "lat", "lon")
        return (
            Lookup(probes.select(*join_keys, "day"), join_keys)
            .join(
                targets.selectExpr(*join_keys, "day AS to_day", "n AS n_same_point"),
                "inner",
            )
            .where(self.follows)
            .selectExpr(*_SOURCE, "0 AS n", "n_same_point")
        )

    def _boxes_in_reach(self, probes: DataFrame, targets: DataFrame) -> DataFrame:
        """Return probes in range of their cell's bounding box, with the time window's weight ``n`` and a ``covered`` flag."""
        running_totals = (
            f"sum(IF(pmod(day, {self.days}) < {offset}, n, 0))"
            for offset in range(self.days + 1)
        )
        bounding_boxes = targets.groupBy(*_CELL).agg(
            expr(f"array({', '.join(running_totals)}) AS before"),
            *(expr(f"min({axis}) AS low_{axis}") for axis in _AXES),
            *(expr(f"max({axis}) AS high_{axis}") for axis in _AXES),
        )
        start, end = (
            f"before[int(greatest(0, least({self.days}, day + {days_ahead} - period * {self.days})))]"
            for days_ahead in (1, self.days + 1)
        )
        min_distance_sq = _sum_of_squares(
            "greatest(low_{axis} - {axis}, {axis} - high_{axis}, 0)"
        )
        max_distance_sq = _sum_of_squares(
            "greatest(high_{axis} - {axis}, {axis} - low_{axis})"
        )
        return (
            Lookup(bounding_boxes, _CELL)
            .join(probes, "inner")
            .selectExpr(
                "*",
                f"{end} - {start} AS n",
                f"{max_distance_sq} <= {self.reach} AS covered",
            )
            .where(f"n > 0 AND {min_distance_sq} <= {self.reach}")
            .drop("before")
        )
