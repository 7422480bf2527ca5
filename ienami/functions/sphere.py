"""Coordinate checks, distances and bounding boxes on a spherical Earth."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6371008.8
METRES_PER_DEGREE = EARTH_RADIUS_M * math.pi / 180


def is_in_japan(lat: Column, lng: Column) -> Column:
    """Check whether a point is in Japan's bounding box (inclusive). Null coordinates follow SQL null semantics."""
    return lat.between(20, 46) & lng.between(122, 154)


def has_valid_coordinates() -> Column:
    """Apply `is_in_japan` to the `lat` and `lng` columns."""
    return is_in_japan(F.col("lat"), F.col("lng"))


def distance_m(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Compute the great-circle distance in metres using the haversine formula."""
    lat_term = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2)
    lng_term = F.pow(F.sin(F.radians(lng2 - lng1) / 2), 2)
    haversine = lat_term + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * lng_term
    return (
        2
        * EARTH_RADIUS_M
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def arc_to_chord_m(arc_m: float) -> float:
    """Convert a great-circle distance to its chord length, in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(min(arc_m / (2 * EARTH_RADIUS_M), math.pi / 2))


def bounding_box_around(lat: Column, lng: Column, radius_m: float) -> dict[str, Column]:
    """Return the bounding box, in degrees, of all points within `radius_m`.

    Near a pole or the antimeridian, the box spans all longitudes.
    """
    angular_radius = radius_m / EARTH_RADIUS_M
    half_height = math.degrees(angular_radius)
    lng_delta = F.degrees(
        F.asin(F.try_divide(F.lit(math.sin(angular_radius)), F.cos(F.radians(lat))))
    )
    half_width = F.when(
        (F.abs(lat) + half_height < 89) & (F.abs(lng) + lng_delta < 180), lng_delta
    ).otherwise(360.0)
    return {
        "min_lng": F.greatest(lng - half_width, F.lit(-180.0)),
        "min_lat": F.greatest(lat - half_height, F.lit(-90.0)),
        "max_lng": F.least(lng + half_width, F.lit(180.0)),
        "max_lat": F.least(lat + half_height, F.lit(90.0)),
    }
