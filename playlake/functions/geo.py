"""Geospatial expressions for validating coordinates and computing distances."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def is_valid_position(lat: str, lon: str) -> Column:
    """Check whether both coordinates are in range; false for null and NaN."""
    return F.coalesce(
        F.col(lat).between(-90, 90) & F.col(lon).between(-180, 180), F.lit(False)
    )


def great_circle_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Return the haversine distance in km between two valid positions given in degrees."""
    sin_half_dlat = F.sin(F.radians(F.col(lat_b) - F.col(lat_a)) / 2)
    sin_half_dlon = F.sin(F.radians(F.col(lon_b) - F.col(lon_a)) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(lat_a))
        * F.cos(F.radians(lat_b))
        * sin_half_dlon
        * sin_half_dlon
    )
    # Clamp to 1: for antipodal points, floating-point error can push the haversine slightly above it.
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )
