"""Distance calculations on a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, cos, radians, sin, sqrt, struct

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def great_circle_km(
    lat: Column, lon: Column, other_lat: Column, other_lon: Column
) -> Column:
    """Return the haversine distance in kilometres between two points given in degrees."""
    lat_term = sin(radians(other_lat - lat) / 2)
    lon_term = sin(radians(other_lon - lon) / 2)
    haversine = (
        lat_term * lat_term
        + cos(radians(lat)) * cos(radians(other_lat)) * lon_term * lon_term
    )
    # Floating-point error can push the haversine slightly outside [0, 1].
    return (
        2 * EARTH_RADIUS_KM * atan2(sqrt(F.abs(haversine)), sqrt(F.abs(1 - haversine)))
    )


def unit_vector(lat: Column, lon: Column) -> Column:
    """Convert a point to a ``struct<x, y, z>`` unit vector, avoiding edge cases at the poles and the date line."""
    lat_rad, lon_rad = radians(lat), radians(lon)
    return struct(
        (cos(lat_rad) * cos(lon_rad)).alias("x"),
        (cos(lat_rad) * sin(lon_rad)).alias("y"),
        sin(lat_rad).alias("z"),
    )


def chord_distance(point: Column, other: Column) -> Column:
    """Return the Euclidean distance between two unit vectors, which increases with great-circle distance."""
    dx, dy, dz = (point[axis] - other[axis] for axis in AXES)
    return sqrt(dx * dx + dy * dy + dz * dz)
