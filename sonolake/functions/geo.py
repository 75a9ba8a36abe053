"""WGS84 points and distances on a spherical Earth."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from sonolake.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_M = 6_371_000.0

# Default coordinates (Seoul City Hall) for a new station until its position is known.
PLACEHOLDER_LON = 126.978
PLACEHOLDER_LAT = 37.5665


def point(lon: ColumnOrName, lat: ColumnOrName) -> Column:
    return F.struct(as_column(lon).alias("lon"), as_column(lat).alias("lat"))


def placeholder_point() -> Column:
    return point(F.lit(PLACEHOLDER_LON), F.lit(PLACEHOLDER_LAT))


def is_on_earth(lon: ColumnOrName, lat: ColumnOrName) -> Column:
    """Check whether both coordinates are in range. Null and NaN never pass."""
    return as_column(lon).between(-180, 180) & as_column(lat).between(-90, 90)


def is_placeholder(lon: ColumnOrName, lat: ColumnOrName) -> Column:
    return (as_column(lon) == PLACEHOLDER_LON) & (as_column(lat) == PLACEHOLDER_LAT)


def distance_m(
    lon_a: ColumnOrName, lat_a: ColumnOrName, lon_b: ColumnOrName, lat_b: ColumnOrName
) -> Column:
    """Compute the great-circle distance in metres using the haversine formula."""
    sin_half_dlon = F.sin(F.radians(as_column(lon_b) - as_column(lon_a)) / 2)
    sin_half_dlat = F.sin(F.radians(as_column(lat_b) - as_column(lat_a)) / 2)
    haversine = sin_half_dlat * sin_half_dlat + F.cos(F.radians(lat_a)) * F.cos(
        F.radians(lat_b)
    ) * (sin_half_dlon * sin_half_dlon)
    return F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine))) * (
        2 * EARTH_RADIUS_M
    )


def cartesian(lon: ColumnOrName, lat: ColumnOrName) -> dict[str, Column]:
    """Return geocentric ``x``, ``y`` and ``z`` in metres, avoiding special cases at the poles and antimeridian."""
    axis_distance = F.cos(F.radians(lat)) * EARTH_RADIUS_M
    return {
        "x": axis_distance * F.cos(F.radians(lon)),
        "y": axis_distance * F.sin(F.radians(lon)),
        "z": F.sin(F.radians(lat)) * EARTH_RADIUS_M,
    }


def chord_m(arc_m: float) -> float:
    """Return the straight-line distance between two points that are ``arc_m`` metres apart on the surface."""
    return 2 * EARTH_RADIUS_M * math.sin(min(arc_m / (2 * EARTH_RADIUS_M), math.pi / 2))
