"""Geospatial helpers for a spherical Earth. Columns are passed by name; angles are in degrees, distances in km."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_KM = 6371


def has_valid_coordinates() -> Column:
    """Check whether ``latitude`` and ``longitude`` are in range. Null, NaN and sentinels like -999 are invalid."""
    return expr("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")


def great_circle_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Compute the haversine distance between two points whose coordinates are double columns."""
    haversine = (
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2)"
        f" + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"
    )
    return expr(f"2 * {EARTH_RADIUS_KM} * asin(sqrt(least({haversine}, 1D)))")


def to_cartesian() -> dict[str, Column]:
    """Convert ``latitude`` and ``longitude`` to Earth-centred ``x``, ``y`` and ``z`` coordinates."""
    return {
        "x": expr(
            f"{EARTH_RADIUS_KM} * cos(radians(latitude)) * cos(radians(longitude))"
        ),
        "y": expr(
            f"{EARTH_RADIUS_KM} * cos(radians(latitude)) * sin(radians(longitude))"
        ),
        "z": expr(f"{EARTH_RADIUS_KM} * sin(radians(latitude))"),
    }


def arc_degrees(distance_km: float) -> float:
    """Convert a great-circle distance to its central angle."""
    return math.degrees(distance_km / EARTH_RADIUS_KM)


def chord_km(distance_km: float) -> float:
    """Convert a great-circle distance to its straight-line chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(distance_km / EARTH_RADIUS_KM / 2)


def distance_weighted_mean(value_col: str, distance_col: str = "distance_km") -> Column:
    """Aggregate a mean weighted by inverse squared distance, clamping distances to at least 1 km."""
    weight = f"pow(greatest({distance_col}, 1D), -2)"
    return expr(f"sum({value_col} * {weight}) / sum({weight})")
