"""Coordinates and distances on a spherical Earth."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, least, lit, radians, sin

from wattpanel.functions.text import as_column

EARTH_RADIUS_M = 6_371_000.0


def is_position(longitude: Column | str, latitude: Column | str) -> Column:
    """Check that coordinates in degrees are in range and not the common placeholder (0, 0)."""
    longitude = as_column(longitude)
    latitude = as_column(latitude)
    in_range = longitude.between(-180, 180) & latitude.between(-90, 90)
    return in_range & ((longitude != 0) | (latitude != 0))


def to_cartesian(longitude: Column | str, latitude: Column | str) -> list[Column]:
    """Convert to Earth-centred x, y, z in metres, avoiding antimeridian and pole edge cases."""
    longitude = radians(longitude)
    latitude = radians(latitude)
    xy_radius = cos(latitude) * EARTH_RADIUS_M
    return [
        xy_radius * cos(longitude),
        xy_radius * sin(longitude),
        sin(latitude) * EARTH_RADIUS_M,
    ]


def arc_length(chord: Column) -> Column:
    """Convert a straight-line `chord` length in metres to a great-circle distance."""
    diameter = 2 * EARTH_RADIUS_M
    return asin(least(chord / diameter, lit(1.0))) * diameter
