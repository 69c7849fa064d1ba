"""Column expressions for addresses, coordinates and the spatial grid."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

CELLS_PER_DEGREE = 256
EARTH_RADIUS_METRES = 6_371_000


def address(column: str = "location") -> Column:
    """Normalise an address by trimming, upper-casing and collapsing repeated spaces; null if it is blank."""
    # Few locations are padded, and checking for a double space is much cheaper than regexp_replace.
    collapsed_sql = (
        f"IF(contains({column}, '  '), regexp_replace({column}, '  +', ' '), {column})"
    )
    return expr(f"IF(trim({column}) <> '', upper(trim({collapsed_sql})), NULL)")


def has_valid_coordinates() -> Column:
    """Return whether lat and lon are in range and not (0, 0), the sentinel for an unknown location. Never null."""
    return expr(
        "(lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND (lat <> 0 OR lon <> 0)) IS TRUE"
    )


def grid_cell() -> list[Column]:
    """Return the grid indices ``cell_y`` and ``cell_x`` for a row's coordinates. A cell is about 430 metres tall."""
    return [
        expr(f"TRY_CAST(floor(lat * {CELLS_PER_DEGREE}) AS INT) AS cell_y"),
        expr(f"TRY_CAST(floor(lon * {CELLS_PER_DEGREE}) AS INT) AS cell_x"),
    ]


def geocentric_coordinates() -> dict[str, Column]:
    """Return geocentric ``x``, ``y`` and ``z`` in metres, which avoid edge cases at the poles and the antimeridian."""
    return {
        "x": expr(f"{EARTH_RADIUS_METRES} * cos(radians(lat)) * cos(radians(lon))"),
        "y": expr(f"{EARTH_RADIUS_METRES} * cos(radians(lat)) * sin(radians(lon))"),
        "z": expr(f"{EARTH_RADIUS_METRES} * sin(radians(lat))"),
    }
