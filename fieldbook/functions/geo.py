"""Coordinates and distances on a spherical Earth. Angles are in degrees, lengths in kilometres."""

import math
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldbook.functions import ColumnOrName, as_column
from fieldbook.kernels.sphere import EARTH_RADIUS_KM

AXES = ["x", "y", "z"]


def in_range(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> Column:
    """Return whether the coordinates are valid. Null or NaN input gives false, never null."""
    return F.coalesce((F.abs(lat) <= 90) & (F.abs(lon) <= 180), F.lit(False))


def distance_km(
    lat_a: ColumnOrName, lon_a: ColumnOrName, lat_b: ColumnOrName, lon_b: ColumnOrName
) -> Column:
    """Compute the great-circle distance between two points using the haversine formula."""
    sin_half_dlat = F.sin(F.radians(as_column(lat_b) - as_column(lat_a)) / 2)
    sin_half_dlon = F.sin(F.radians(as_column(lon_b) - as_column(lon_a)) / 2)
    haversine = (
        sin_half_dlat**2
        + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * sin_half_dlon**2
    )
    return (
        2 * EARTH_RADIUS_KM * F.atan2(F.sqrt(haversine), F.sqrt(F.abs(1 - haversine)))
    )


def bearing(
    lat_a: ColumnOrName, lon_a: ColumnOrName, lat_b: ColumnOrName, lon_b: ColumnOrName
) -> Column:
    """Compute the initial bearing from the first point to the second, between -180 and 180."""
    start_lat = F.radians(lat_a)
    end_lat = F.radians(lat_b)
    dlon = F.radians(lon_b) - F.radians(lon_a)
    north = F.cos(start_lat) * F.sin(end_lat) - F.sin(start_lat) * F.cos(
        end_lat
    ) * F.cos(dlon)
    return F.degrees(F.atan2(F.sin(dlon) * F.cos(end_lat), north))


def to_cartesian(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> Column:
    """Convert latitude and longitude to an Earth-centred Cartesian struct of x, y and z.

    Euclidean distances between these points have the same ordering as great-circle distances, and
    a grid over them needs no special handling at the poles or the antimeridian.
    """
    axis_distance = EARTH_RADIUS_KM * F.cos(F.radians(lat))
    return F.struct(
        (axis_distance * F.cos(F.radians(lon))).alias("x"),
        (axis_distance * F.sin(F.radians(lon))).alias("y"),
        (EARTH_RADIUS_KM * F.sin(F.radians(lat))).alias("z"),
    )


def chord_km(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Compute the Euclidean distance between two Cartesian points."""
    a, b = as_column(a), as_column(b)
    return F.sqrt(sum((a[axis] - b[axis]) ** 2 for axis in AXES))


def arc_to_chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to its chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(arc_km / (2 * EARTH_RADIUS_KM))


def grid_cell(point: ColumnOrName, cell_size_km: float) -> Column:
    """Return the cubic grid cell containing a Cartesian point, as an array of three indexes."""
    point = as_column(point)
    return F.array(*[F.floor(point[axis] / cell_size_km) for axis in AXES])


def neighbouring_cells(point: ColumnOrName, cell_size_km: float) -> Column:
    """Return the eight grid cells that cover everything within half a cell width of a point."""
    point = as_column(point)
    min_indexes = [F.floor(point[axis] / cell_size_km - 0.5) for axis in AXES]
    return F.array(
        *[F.array(*cell) for cell in product(*[(i, i + 1) for i in min_indexes])]
    )


def z_order(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> Column:
    """Compute the Z-order (Morton) code, or null for invalid coordinates.

    Nearby points usually get similar codes. Parsing a binary number as base 4 spreads its bits, so
    the two coordinates can be interleaved.
    """
    lat_bits, lon_bits = (
        F.conv(F.bin(F.floor((as_column(angle) + 180) * 1000)), 4, 10).cast("bigint")
        for angle in (lat, lon)
    )
    return F.when(in_range(lat, lon), 2 * lat_bits + lon_bits)
