"""Point-in-polygon join of reports to districts, using a multi-resolution grid index.

Each district is indexed at a resolution suited to its size, so a very large polygon neither explodes into
many fine cells nor forces a coarse grid on the others. Each report looks up its cell at every resolution
in use and is tested in place against the few polygons there: reports are neither exploded nor grouped.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from beatbook.functions.places import has_valid_coordinates
from beatbook.operators.skew import Lookup, ensure_parallelism
from beatbook.sources.workspace import with_observation

# The number of cells per degree is a power of four. Polygons ranging from the whole globe down to
# `_MIN_EXTENT` degrees need at most fifteen resolutions.
_MAX_CELLS_ACROSS = 8
_MIN_EXTENT = 1e-6

# The even-odd rule: a point is inside if a ray cast east from it crosses an odd number of edges.
_CROSSES_RAY = "(edge.lat > lat) <> (edge.next_lat > lat) AND lon < edge.lon + (lat - edge.lat) * edge.lon_per_lat"
_CONTAINS_POINT = f"size(filter(outline.edges, edge -> {_CROSSES_RAY})) % 2 = 1"


def assign_districts(incidents: DataFrame, districts: DataFrame) -> DataFrame:
    """Find the district containing each located report; ``agrees`` flags whether it matches the recorded district.

    Boundaries are closed polygons in the flat lon-lat plane and may be concave. Where they overlap, the smallest
    district code is used. Polygons with fewer than three vertices or a null or non-finite coordinate are ignored.
    """
    cells, observation = with_observation(
        _outlines_by_cell(districts), scales="collect_set(scale)"
    )
    grid_index = Lookup(cells, ["scale", "row", "column"])
    located = ensure_parallelism(
        incidents.where(has_valid_coordinates()).select(
            "dr_no", "rpt_dist_no", "lat", "lon"
        )
    )
    reports = located.withColumn("found", expr("string(NULL)"))
    for scale in sorted(observation.get["scales"]):
        indexed = reports.selectExpr(
            "*",
            f"{scale!r}D AS scale",
            f"floor(lat * {scale!r}D) AS row",
            f"floor(lon * {scale!r}D) AS column",
        )
        district_sql = (
            f"array_min(filter(outlines, outline -> {_CONTAINS_POINT}).district)"
        )
        reports = (
            grid_index.join(indexed)
            .withColumn("found", expr(f"least(found, {district_sql})"))
            .select(reports.columns)
        )
    agrees = "(rpt_dist_no = found) IS TRUE AS agrees"
    return reports.selectExpr("dr_no", "rpt_dist_no", "found AS found_district", agrees)


def _outlines_by_cell(districts: DataFrame) -> DataFrame:
    """For each grid cell, collect the districts whose bounding box intersects it, keeping only edges at its latitudes."""
    is_finite = (
        "(abs(corner.lat) < double('inf') AND abs(corner.lon) < double('inf')) IS TRUE"
    )
    next_vertices = "concat(slice(boundary, 2, size(boundary)), slice(boundary, 1, 1))"
    edges = f"""zip_with(boundary, {next_vertices}, (a, b) -> struct(
        a.lat AS lat, a.lon AS lon, b.lat AS next_lat, try_divide(b.lon - a.lon, b.lat - a.lat) AS lon_per_lat))"""
    extent = f"greatest(north - south, east - west, {_MIN_EXTENT})"
    spans_row = "greatest(edge.lat, edge.next_lat) * scale >= row AND least(edge.lat, edge.next_lat) * scale < row + 1"
    return (
        districts.where(
            f"size(boundary) >= 3 AND forall(boundary, corner -> {is_finite})"
        )
        .selectExpr(
            "rpt_dist_no AS district",
            f"{edges} AS edges",
            "greatest(array_min(boundary.lat), -90) AS south",
            "least(array_max(boundary.lat), 90) AS north",
            "greatest(array_min(boundary.lon), -180) AS west",
            "least(array_max(boundary.lon), 180) AS east",
        )
        .where("south <= north AND west <= east")
        .selectExpr(
            "*", f"pow(4, floor(log(4, {_MAX_CELLS_ACROSS} / {extent}))) AS scale"
        )
        .selectExpr(
            "*", "explode(sequence(floor(south * scale), floor(north * scale))) AS row"
        )
        .withColumn("edges", expr(f"filter(edges, edge -> {spans_row})"))
        .selectExpr(
            "*", "explode(sequence(floor(west * scale), floor(east * scale))) AS column"
        )
        .groupBy("scale", "row", "column")
        .agg(expr("collect_list(struct(district, edges)) AS outlines"))
    )
