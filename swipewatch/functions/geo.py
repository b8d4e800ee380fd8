"""Geospatial distance expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0


def has_valid_coordinates(location: Column) -> Column:
    """Check that a struct's `latitude` and `longitude`, in degrees, are within valid ranges."""
    return location["latitude"].between(-90, 90) & location["longitude"].between(
        -180, 180
    )


def great_circle_km(origin: Column, destination: Column) -> Column:
    """Compute the haversine distance in kilometres between two latitude/longitude structs."""

    def haversine(coordinate: str) -> Column:
        return F.pow(sin(radians(origin[coordinate] - destination[coordinate]) / 2), 2)

    cos_lat_product = cos(radians(origin["latitude"])) * cos(
        radians(destination["latitude"])
    )
    hav_angle = haversine("latitude") + cos_lat_product * haversine("longitude")
    # Clamp the value: floating-point error can push it just above 1 for antipodal points.
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(hav_angle > 1, 1.0).otherwise(hav_angle)))
    )
