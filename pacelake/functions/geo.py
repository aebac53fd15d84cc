"""Geospatial expressions for GPS coordinates."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, floor, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0
DEGREES_PER_SEMICIRCLE = 180.0 / 2**31

# Coordinates in degrees never exceed this, so a file with a larger value must use semicircles.
MAX_DEGREE_VALUE = 200


def semicircles_to_degrees(coordinate: Column) -> Column:
    return coordinate * DEGREES_PER_SEMICIRCLE


def normalize_to_degrees(coordinate: Column, file_max: Column) -> Column:
    """Convert a coordinate of unknown unit to degrees if the maximum value in its file indicates semicircles.

    The unit of an all-negative column cannot be detected this way, so it is left unconverted. If the unit is known, use
    `semicircles_to_degrees`.
    """
    is_semicircles = file_max > MAX_DEGREE_VALUE
    return when(is_semicircles, semicircles_to_degrees(coordinate)).otherwise(
        coordinate.cast("double")
    )


def is_valid_position(latitude: Column, longitude: Column) -> Column:
    """Check whether both coordinates are in range. NaN is out of range."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def is_gps_fix(latitude: Column, longitude: Column) -> Column:
    """Check whether a position is valid and not (0, 0), which receivers report when they have no fix."""
    return is_valid_position(latitude, longitude) & ((latitude != 0) | (longitude != 0))


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Return the haversine distance between two positions given in degrees, or null if either is missing."""
    sin_half_dlat = sin(radians(lat2 - lat1) / 2)
    sin_half_dlon = sin(radians(lon2 - lon1) / 2)
    haversine = (
        sin_half_dlat**2 + cos(radians(lat1)) * cos(radians(lat2)) * sin_half_dlon**2
    )
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )


def map_cell(degrees: Column, cells_per_degree: int) -> Column:
    """Return a coordinate's row or column index in the map grid."""
    return floor(degrees * cells_per_degree).cast("int")
