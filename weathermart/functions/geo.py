"""Geospatial expressions for coordinates in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from weathermart.config import BoundingBox
from weathermart.functions import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0


def haversine_km(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Return the great-circle distance between two points, or null if any coordinate is null."""
    lat1_rad = F.radians(lat1)
    lat2_rad = F.radians(lat2)
    delta_lon = F.radians(lon2) - F.radians(lon1)
    hav = _haversine(lat2_rad - lat1_rad) + F.cos(lat1_rad) * F.cos(
        lat2_rad
    ) * _haversine(delta_lon)
    # Rounding error can push the haversine just outside [0, 1], where sqrt or asin returns NaN.
    clamped = F.when(hav.isNotNull(), F.greatest(F.least(hav, F.lit(1.0)), F.lit(0.0)))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(clamped))


def in_bounding_box(lat: ColumnOrName, lon: ColumnOrName, box: BoundingBox) -> Column:
    """Return whether a point is within the bounding box.

    32-bit coordinates are cast to double without rounding, so 49.8 is compared as 49.79999924.
    """
    latitude = as_column(lat).cast("double")
    longitude = as_column(lon).cast("double")
    return latitude.between(box.south, box.north) & longitude.between(
        box.west, box.east
    )


def unit_vector(lat: ColumnOrName, lon: ColumnOrName) -> tuple[Column, Column, Column]:
    """Convert a point to an (x, y, z) unit vector, avoiding pole and antimeridian edge cases."""
    lat_rad, lon_rad = F.radians(lat), F.radians(lon)
    cos_lat = F.cos(lat_rad)
    return cos_lat * F.cos(lon_rad), cos_lat * F.sin(lon_rad), F.sin(lat_rad)


def _haversine(angle: Column) -> Column:
    return F.pow(F.sin(angle / 2), 2)
