"""Column expressions for GPS coordinates reported by the field app."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, col, cos, least, lit, radians, sin, sqrt, when

_EARTH_RADIUS_KM = 6371


def has_gps_fix() -> Column:
    """Check whether `latitude` and `longitude` are valid coordinates. The app sends (0, 0) when it has no GPS fix."""
    latitude = col("latitude")
    longitude = col("longitude")
    return (
        latitude.between(-90, 90)
        & longitude.between(-180, 180)
        & ((latitude != 0) | (longitude != 0))
    )


def haversine_km(start: Column, end: Column) -> Column:
    """Return the haversine distance in km between two `latitude`/`longitude` structs, or null if either is null."""
    lat_1, lon_1, lat_2, lon_2 = (
        radians(point[field].cast("double"))
        for point in (start, end)
        for field in ("latitude", "longitude")
    )
    haversine = (
        sin((lat_2 - lat_1) / 2) ** 2
        + cos(lat_1) * cos(lat_2) * sin((lon_2 - lon_1) / 2) ** 2
    )
    # Clamp to 1, since floating-point error can push the value just above it for antipodal points.
    central_angle = 2 * asin(sqrt(least(haversine, lit(1.0))))
    return when(start.isNotNull() & end.isNotNull(), _EARTH_RADIUS_KM * central_angle)
