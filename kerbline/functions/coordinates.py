"""Validation and distance expressions for longitude and latitude, given as doubles in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from kerbline.functions.text import quoted

EARTH_RADIUS_M = 6_371_000
KM_PER_DEGREE = 111.195


def has_coordinates(longitude: str = "longitude", latitude: str = "latitude") -> Column:
    """Return false if either coordinate is 0, the feeds' sentinel for a missing value."""
    return expr(f"{quoted(longitude)} != 0 AND {quoted(latitude)} != 0")


def has_valid_coordinates(
    longitude: str = "longitude", latitude: str = "latitude"
) -> Column:
    """Return true if both coordinates are present and within the valid range."""
    in_range = expr(
        f"abs({quoted(longitude)}) <= 180 AND abs({quoted(latitude)}) <= 90"
    )
    return has_coordinates(longitude, latitude) & in_range


def haversine_distance_m(lon_a: str, lat_a: str, lon_b: str, lat_b: str) -> Column:
    """Return the haversine distance between two points, in metres."""
    lon_a, lat_a, lon_b, lat_b = map(quoted, (lon_a, lat_a, lon_b, lat_b))
    haversine = f"""
        pow(sin(radians({lat_b} - {lat_a}) / 2), 2)
        + cos(radians({lat_a})) * cos(radians({lat_b}))
          * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"""
    return expr(
        f"2D * {EARTH_RADIUS_M} * asin(sqrt(if({haversine} > 1, 1D, {haversine})))"
    )
