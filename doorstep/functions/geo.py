"""Validation, distance and grid indexing for coordinates in degrees."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from doorstep.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_M = 6_371_000
METRES_PER_DEGREE = math.radians(EARTH_RADIUS_M)
CELLS_PER_DEGREE = 256


def is_valid_position(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> Column:
    """Check whether coordinates are in range. Null and NaN do not pass; (0, 0) does."""
    return as_column(lat).between(-90, 90) & as_column(lon).between(-180, 180)


def is_zero_position(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> Column:
    """Check whether a position is (0, 0), which trackers send when they have no GPS fix."""
    return (as_column(lat) == 0) & (as_column(lon) == 0)


def distance_m(
    from_lat: ColumnOrName,
    from_lon: ColumnOrName,
    to_lat: ColumnOrName,
    to_lon: ColumnOrName,
) -> Column:
    """Return the haversine distance in metres, or null if any coordinate is null."""
    lat_term = F.pow(F.sin(F.radians(as_column(to_lat) - as_column(from_lat)) * 0.5), 2)
    lon_term = F.pow(F.sin(F.radians(as_column(to_lon) - as_column(from_lon)) * 0.5), 2)
    haversine = (
        lat_term + F.cos(F.radians(from_lat)) * F.cos(F.radians(to_lat)) * lon_term
    )
    # For antipodal points, rounding error can push the argument just outside the domain of asin.
    return 2 * EARTH_RADIUS_M * F.nanvl(F.asin(F.sqrt(haversine)), F.lit(math.pi / 2))


def approx_distance_m(
    from_lat: ColumnOrName,
    from_lon: ColumnOrName,
    to_lat: ColumnOrName,
    to_lon: ColumnOrName,
) -> Column:
    """Approximate the distance in metres using an equirectangular projection.

    Much cheaper than :func:`distance_m`, with comparable accuracy at city scale.
    """
    delta_lat = as_column(to_lat) - as_column(from_lat)
    delta_lon = 180 - F.abs(F.abs(as_column(to_lon) - as_column(from_lon)) - 180)
    degrees = F.sqrt(
        F.pow(delta_lat, 2) + F.pow(delta_lon * F.cos(F.radians(to_lat)), 2)
    )
    return degrees * METRES_PER_DEGREE


def grid_cell(
    degrees: ColumnOrName, cells_per_degree: int = CELLS_PER_DEGREE
) -> Column:
    """Return the grid row or column index of a coordinate, rounding down."""
    return F.floor(as_column(degrees) * cells_per_degree).cast("int")


def cell_key(row: ColumnOrName, column: ColumnOrName) -> Column:
    """Pack grid indices into a single bigint key that sorts by row, then column."""
    return as_column(row).cast("bigint") * 2**32 + (
        as_column(column).cast("bigint") + 2**31
    )


def cell_row(key: ColumnOrName) -> Column:
    return F.shiftright(key, 32).cast("int")


def cell_column(key: ColumnOrName) -> Column:
    return (F.pmod(key, F.lit(2**32)) - 2**31).cast("int")
