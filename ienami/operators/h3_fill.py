"""Standard H3 polyfill, implemented as a point-in-polygon join on the cell centres near each polygon's rings."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ienami.functions import h3, rings
from ienami.operators.frames import union_all
from ienami.operators.polygon_joins import PolygonIndex
from ienami.sources.folders import materialize

# Angular distance in radians from the centre of an icosahedron face to its vertices, rounded up.
_FACE_RADIUS = 0.66
_ROW_HEIGHT = 3**0.5 / 2


class _FaceVector(NamedTuple):
    """A position as a unit vector in the local coordinate frame of a face centre."""

    up: Column
    north: Column
    east: Column


def fill_with_h3_cells(
    polygons: DataFrame, keys: list[str], resolutions: Iterable[int]
) -> DataFrame:
    """Return each polygon's `keys` with the `resolution` and `h3_id` of every cell whose centre lies inside it.

    This matches the containment rule of external tools, so a polygon narrower than a cell may produce no rows. Polygons
    must have well-formed `rings` and unique keys. The cells of a very large polygon are distributed across tasks.
    """
    resolutions = list(resolutions)
    centres = _get_cell_centres(
        _generate_lattice_points(_get_bounding_circles(polygons), resolutions)
    )
    matches = materialize(
        PolygonIndex(polygons, keys[0], keys[1:]).containing(
            centres, ["resolution", "centre"]
        )
    )

    def compute_cell_ids(resolution: int) -> DataFrame:
        cell_id = h3.h3_cell(F.col("centre.lat"), F.col("centre.lng"), resolution)
        return matches.filter(F.col("resolution") == resolution).select(
            *keys, "resolution", cell_id.alias("h3_id")
        )

    # Deduplicate, since a centre on the edge between two faces is generated by both.
    return union_all(map(compute_cell_ids, resolutions)).distinct()


def _to_face_vector(lat0: Column, lng0: Column) -> _FaceVector:
    """Convert the `lat` and `lng` columns to a unit vector relative to `lat0`, `lng0`. All angles are in radians."""
    lat, delta_lng = F.col("lat"), F.col("lng") - lng0
    x = F.cos(lat) * F.cos(delta_lng)
    up = F.sin(lat0) * F.sin(lat) + F.cos(lat0) * x
    north = F.cos(lat0) * F.sin(lat) - F.sin(lat0) * x
    return _FaceVector(up, north, F.cos(lat) * F.sin(delta_lng))


def _is_near_face(angle: Column) -> Column:
    """Check if `lat`, `lng` is within `angle` of the face centred at `lat0`, `lng0`. May return false positives."""
    max_up = F.greatest(
        *(
            _to_face_vector(F.lit(lat0), F.lit(lng0)).up
            for lat0, lng0, _ in h3.FACES.values()
        )
    )
    return _to_face_vector(F.col("lat0"), F.col("lng0")).up >= max_up - 2 * angle


def _get_bounding_circles(polygons: DataFrame) -> DataFrame:
    """Return the `lat`, `lng` and `radius` of each ring's bounding circle, in radians."""
    bbox = {
        bound: F.radians(degrees)
        for bound, degrees in rings.bounding_box(F.array("ring")).items()
    }
    midpoints = (
        ((bbox[f"min_{axis}"] + bbox[f"max_{axis}"]) / 2).alias(axis)
        for axis in ("lat", "lng")
    )
    radius = (
        F.hypot(
            bbox["max_lat"] - bbox["min_lat"],
            (bbox["max_lng"] - bbox["min_lng"]) * F.cos(bbox["min_lat"]),
        )
        / 2
    )
    return polygons.select(F.explode("rings").alias("ring")).select(
        *midpoints, radius.alias("radius")
    )


def _generate_lattice_points(circles: DataFrame, resolutions: list[int]) -> DataFrame:
    """Return the distinct candidate cell centres for the circles, as `row` and `step` in each face's lattice."""
    lattice_cols = ("resolution", "lat0", "lng0", "real", "imag")
    lattices = [
        F.struct(
            *map(
                Column.alias,
                map(F.lit, (resolution, lat0, lng0, factor.real, factor.imag)),
                lattice_cols,
            )
        )
        for resolution in resolutions
        for lat0, lng0, axis in h3.FACES.values()
        for factor in [h3.lattice_factor(axis, resolution)]
    ]
    real, imag, radius, row, projected_radius = map(
        F.col, ("real", "imag", "radius", "row", "reach")
    )
    up, north, east = _to_face_vector(F.col("lat0"), F.col("lng0"))
    projected_cols = {
        "x": (real * north + imag * east) / up,
        "y": (imag * north - real * east) / up,
        # Projection distortion is greatest at the far edge of a circle that overlaps a vertex of the face.
        "reach": radius * F.hypot(real, imag) / F.cos(_FACE_RADIUS + radius) ** 2,
    }

    def explode_integer_range(midpoint: Column, half_width: Column) -> Column:
        first = F.ceil(midpoint - half_width)
        last = F.floor(midpoint + half_width)
        return F.explode(F.when(first <= last, F.sequence(first, last)))

    return (
        circles.select("*", F.inline(F.array(*lattices)))
        .filter(_is_near_face(radius) & (up >= F.cos(_FACE_RADIUS + radius)))
        .withColumns(projected_cols)
        .select(
            *lattice_cols,
            "x",
            "reach",
            explode_integer_range(
                F.col("y") / _ROW_HEIGHT, projected_radius / _ROW_HEIGHT
            ).alias("row"),
        )
        .distinct()
        .select(
            *lattice_cols,
            "row",
            explode_integer_range(F.col("x") + row / 2, projected_radius).alias("step"),
        )
        .distinct()
    )


def _get_cell_centres(points: DataFrame) -> DataFrame:
    """Return `resolution` and coordinates in degrees (`lat`, `lng`, `centre`) for lattice points on their own face."""
    real, imag, lat0, lng0 = map(F.col, ("real", "imag", "lat0", "lng0"))
    x = F.col("step") - F.col("row") / 2
    y = F.col("row") * _ROW_HEIGHT
    scale = real**2 + imag**2
    north = (real * x + imag * y) / scale
    east = (imag * x - real * y) / scale
    lat = F.asin((F.sin(lat0) + north * F.cos(lat0)) / F.sqrt(1 + north**2 + east**2))
    return (
        points.withColumns(
            {"lat": lat, "lng": lng0 + F.atan2(east, F.cos(lat0) - north * F.sin(lat0))}
        )
        .filter(_is_near_face(F.lit(1e-12)))
        .select(
            "resolution", F.degrees("lat").alias("lat"), F.degrees("lng").alias("lng")
        )
        .withColumn("centre", F.struct("lat", "lng"))
    )
