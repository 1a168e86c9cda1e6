"""Geospatial helpers for postcodes, coordinates and distances."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from perkmill.functions.flags import finite_or_null

EARTH_RADIUS_KM = 6371.0
_POSTAL_CODE_PATTERN = r"(?s)^.*(?<![0-9])([0-9]{5})(?![0-9])"


def postcode_of(address: Column) -> Column:
    """Extract the last sequence of exactly five digits from an address; null if there is none."""
    return F.nullif(F.regexp_extract(address, _POSTAL_CODE_PATTERN, 1), F.lit(""))


def position() -> Column:
    """Return `latitude` and `longitude` as a struct in radians; null unless both are finite."""
    latitude = finite_or_null(F.col("latitude"))
    longitude = finite_or_null(F.col("longitude"))
    return F.when(
        latitude.isNotNull() & longitude.isNotNull(),
        F.struct(F.radians(latitude).alias("lat"), F.radians(longitude).alias("lon")),
    )


def great_circle_km(start: Column, end: Column) -> Column:
    """Compute the haversine distance in km between two positions; null if either is null."""
    sin_half_dlat = F.sin((end["lat"] - start["lat"]) / 2)
    sin_half_dlon = F.sin((end["lon"] - start["lon"]) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(start["lat"]) * F.cos(end["lat"]) * sin_half_dlon * sin_half_dlon
    )
    central_angle = 2 * F.asin(
        F.sqrt(F.greatest(F.least(haversine, F.lit(1.0)), F.lit(0.0)))
    )
    return F.when(start.isNotNull() & end.isNotNull(), EARTH_RADIUS_KM * central_angle)
