"""Place patrol bases using k-medians, which minimises Manhattan (street grid) distance."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from beatbook.functions.places import has_valid_coordinates
from beatbook.operators.counting import roll_up_counts, count_by_keys, quantiles
from beatbook.operators.skew import Lookup, ensure_parallelism
from beatbook.sources.workspace import (
    checkpoint,
    checkpoint_and_measure,
    with_observation,
)

UNITS_PER_DEGREE = 10_000
CENTRES_PER_BLOCK = 256


def patrol_centres(
    incidents: DataFrame, iterations: int = 10, block_size: int = CENTRES_PER_BLOCK
) -> DataFrame:
    """Return one centre per area, with its position, assigned report count and total Manhattan distance.

    Each centre is initialised at the median of its area's reports and keeps the area's name. Each
    iteration assigns every report to the nearest centre, breaking ties by smallest name, and moves each
    centre to the median of its reports. Positions and distances are in ten-thousandths of a degree.
    Centres stay in a DataFrame and are joined to the points in blocks of about `block_size`, which
    does not affect the result.
    """
    grid = (
        f"int(round({degrees} * {UNITS_PER_DEGREE})) AS {axis}"
        for degrees, axis in (("lat", "y"), ("lon", "x"))
    )
    geocoded = (
        incidents.where("area IS NOT NULL")
        .where(has_valid_coordinates())
        .selectExpr("area AS centre", *grid)
    )
    points = checkpoint(
        ensure_parallelism(checkpoint(count_by_keys(geocoded, "centre", "y", "x")))
    )
    centres, n_centres = checkpoint_and_measure(_median_positions(points), "count(*)")
    n_blocks = max(1, math.ceil(n_centres / block_size))
    lookup = _build_centre_lookup(centres, n_blocks)
    for _ in range(iterations):
        medians = _median_positions(
            _assign_nearest_centre(points, lookup, n_blocks)
        ).withColumnRenamed("place", "median")
        merged = centres.unionByName(medians, allowMissingColumns=True).groupBy(
            "centre"
        )
        merged = merged.agg(expr("max(place) AS place"), expr("max(median) AS median"))
        merged, observation = with_observation(
            merged, n_moved="count_if(median <> place)"
        )
        lookup = _build_centre_lookup(
            merged.withColumn("place", coalesce("median", "place")), n_blocks
        )
        centres = lookup.table.selectExpr("inline(centres)").selectExpr(
            "centre", "(y, x) AS place"
        )
        if lookup.is_empty() or not observation.get["n_moved"]:
            break

    loads = _assign_nearest_centre(points, lookup, n_blocks).groupBy("centre")
    loads = loads.agg(expr("sum(n) AS n"), expr("sum(n * distance) AS total_distance"))
    return centres.select("centre", "place.*").join(loads, "centre", "left").fillna(0)


def _build_centre_lookup(centres: DataFrame, n_blocks: int) -> Lookup:
    blocks = centres.groupBy(expr(f"pmod(hash(centre), {n_blocks}) AS block"))
    return Lookup(
        blocks.agg(expr("collect_list((centre, place.y, place.x)) AS centres")),
        ["block"],
    )


def _assign_nearest_centre(
    points: DataFrame, lookup: Lookup, n_blocks: int
) -> DataFrame:
    """Return each point with its nearest ``centre`` and the ``distance`` to it, breaking ties by smallest name."""
    candidates = "transform(centres, c -> struct(abs(c.y - point.y) + abs(c.x - point.x) AS distance, c.centre AS centre))"
    replicated_points = points.selectExpr(
        "struct(*) AS point", f"explode(sequence(0, {n_blocks - 1})) AS block"
    )
    nearest = lookup.join(replicated_points, "inner").selectExpr(
        "point", f"array_min({candidates}) AS nearest"
    )
    if n_blocks > 1:
        nearest = nearest.groupBy("point").agg(expr("min(nearest) AS nearest"))
    return nearest.selectExpr("point.y", "point.x", "point.n", "inline(array(nearest))")


def _median_positions(points: DataFrame) -> DataFrame:
    """Compute each centre's ``place`` as the lower median on each axis, from counts per coordinate."""
    coordinates = points.selectExpr(
        "centre", "n", "stack(2, 'y', y, 'x', x) AS (axis, value)"
    )
    histogram = roll_up_counts(coordinates, "centre", "axis", "value").repartition(
        "centre"
    )
    medians = quantiles(histogram, ["centre", "axis"], "value", median=50)
    axis_fields = ", ".join(
        f"max(IF(axis = '{axis}', median, NULL)) AS {axis}" for axis in "yx"
    )
    return medians.groupBy("centre").agg(expr(f"struct({axis_fields}) AS place"))
