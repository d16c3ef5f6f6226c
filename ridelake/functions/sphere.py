"""Coordinate and distance calculations on a spherical Earth."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000
KM_PER_DEGREE = 111.195


def has_valid_coordinates(lat: Column, lon: Column) -> Column:
    """Check that both coordinates are in range and non-zero. Source APIs send 0 for a missing coordinate."""
    return F.coalesce(
        (F.abs(lat) <= 90) & (F.abs(lon) <= 180) & (lat != 0) & (lon != 0), F.lit(False)
    )


def great_circle_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Return the haversine distance in metres between two points given in degrees."""

    def haversine(degrees: Column) -> Column:
        return F.sin(F.radians(degrees) / 2) ** 2

    hav_angle = haversine(lat2 - lat1) + F.cos(F.radians(lat1)) * F.cos(
        F.radians(lat2)
    ) * haversine(lon2 - lon1)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(F.abs(hav_angle), F.lit(1.0))))


def unit_vector(lat: Column, lon: Column) -> Column:
    """Convert coordinates to a ``struct<x, y, z>`` unit vector, avoiding edge cases at the poles and antimeridian."""
    lat_rad, lon_rad = F.radians(lat), F.radians(lon)
    return F.struct(
        (F.cos(lat_rad) * F.cos(lon_rad)).alias("x"),
        (F.cos(lat_rad) * F.sin(lon_rad)).alias("y"),
        F.sin(lat_rad).alias("z"),
    )


def metres_to_chord(metres: float) -> float:
    """Convert a great-circle distance in metres to a chord length on the unit sphere."""
    return 2 * math.sin(metres / (2 * EARTH_RADIUS_M))
