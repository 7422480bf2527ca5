"""Inverse projection from Japan's plane rectangular coordinate zones (transverse Mercator on GRS80) to degrees.

Uses Krüger's series in the third flattening, as given in Karney, "Transverse Mercator with an accuracy of a few
nanometers" (2011). Four terms keep the error well below a millimetre.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ienami.functions.arrays import let
from ienami.functions.text import extract_first_match

# The GRS80 ellipsoid.
SEMI_MAJOR_AXIS_M = 6378137.0
INVERSE_FLATTENING = 298.257222101

_N = 1 / (2 * INVERSE_FLATTENING - 1)
_RECTIFYING_RADIUS_M = SEMI_MAJOR_AXIS_M / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)
_GEODETIC_TO_RECTIFYING = (
    -3 * _N / 2 + 9 * _N**3 / 16,
    15 * _N**2 / 16 - 15 * _N**4 / 32,
    -35 * _N**3 / 48,
    315 * _N**4 / 512,
)
_PLANE_TO_CONFORMAL = (
    _N / 2 - 2 * _N**2 / 3 + 37 * _N**3 / 96 - _N**4 / 360,
    _N**2 / 48 + _N**3 / 15 - 437 * _N**4 / 1440,
    17 * _N**3 / 480 - 37 * _N**4 / 840,
    4397 * _N**4 / 161280,
)
_CONFORMAL_TO_GEODETIC = (
    2 * _N - 2 * _N**2 / 3 - 2 * _N**3 + 116 * _N**4 / 45,
    7 * _N**2 / 3 - 8 * _N**3 / 5 - 227 * _N**4 / 45,
    56 * _N**3 / 15 - 136 * _N**4 / 35,
    4279 * _N**4 / 630,
)


def _sine_series(angle: Column, coefficients: tuple[float, ...]) -> Column:
    return sum((c * F.sin(2 * j * angle) for j, c in enumerate(coefficients, 1)), angle)


def parse_epsg_code(prj: Column) -> Column:
    """Extract the EPSG code of the top-level CRS, which is the last AUTHORITY entry in the .prj WKT."""
    codes = F.regexp_extract_all(
        prj, F.lit(r'AUTHORITY\s*\[\s*"[^"]*"\s*,\s*"?([0-9]+)'), 1
    )
    return F.try_element_at(codes, F.lit(-1)).try_cast("int")


def parse_projection_params(prj: Column) -> Column:
    """Parse the origin, scale and false easting/northing from .prj WKT; null if it is not transverse Mercator."""

    def get_param(name: str, default: float) -> Column:
        value = extract_first_match(
            prj, rf'(?i)PARAMETER\s*\[\s*"{name}"\s*,\s*([-+0-9.eE]+)'
        ).try_cast("double")
        return F.coalesce(value, F.lit(default))

    params = F.struct(
        _sine_series(
            F.radians(get_param("latitude_of_origin", 0.0)), _GEODETIC_TO_RECTIFYING
        ).alias("origin"),
        get_param("central_meridian", 0.0).alias("meridian"),
        (get_param("scale_factor", 1.0) * _RECTIFYING_RADIUS_M).alias("radius"),
        get_param("false_easting", 0.0).alias("false_easting"),
        get_param("false_northing", 0.0).alias("false_northing"),
    )
    return F.when(prj.rlike("(?i)Transverse[_ ]Mercator|Gauss[_ ]Kruger"), params)


def _unproject(vertex: Column, params: Column) -> Column:
    def to_conformal_sphere(plane: Column) -> Column:
        xi, eta = plane["xi"], plane["eta"]
        terms = list(enumerate(_PLANE_TO_CONFORMAL, 1))
        return F.struct(
            (
                xi - sum(c * F.sin(2 * j * xi) * F.cosh(2 * j * eta) for j, c in terms)
            ).alias("xi"),
            (
                eta - sum(c * F.cos(2 * j * xi) * F.sinh(2 * j * eta) for j, c in terms)
            ).alias("eta"),
        )

    def to_geodetic(sphere: Column) -> Column:
        xi, eta = sphere["xi"], sphere["eta"]
        lat = let(
            F.asin(F.sin(xi) / F.cosh(eta)),
            lambda conformal: _sine_series(conformal, _CONFORMAL_TO_GEODETIC),
        )
        lng = params["meridian"] + F.degrees(F.atan2(F.sinh(eta), F.cos(xi)))
        return F.struct(lng.alias("lng"), F.degrees(lat).alias("lat"))

    plane = F.struct(
        (
            F.try_divide(vertex["y"] - params["false_northing"], params["radius"])
            + params["origin"]
        ).alias("xi"),
        F.try_divide(vertex["x"] - params["false_easting"], params["radius"]).alias(
            "eta"
        ),
    )
    return let(let(plane, to_conformal_sphere), to_geodetic)


def unproject_rings(rings: Column, prj: Column) -> Column:
    """Convert rings of `struct<x, y>` in the CRS defined by `prj` to rings of `struct<lng, lat>`.

    Geographic coordinates pass through unchanged, since JGD2011 and WGS84 agree to within centimetres. Projections
    other than transverse Mercator yield null coordinates, which polygon validation then rejects.
    """

    def map_vertices(convert) -> Column:
        return F.transform(
            rings, lambda ring: F.transform(ring, lambda vertex: convert(vertex))
        )

    projected = let(
        parse_projection_params(prj),
        lambda params: map_vertices(lambda vertex: _unproject(vertex, params)),
    )
    geographic = map_vertices(
        lambda vertex: F.struct(vertex["x"].alias("lng"), vertex["y"].alias("lat"))
    )
    return F.when(prj.contains("PROJCS"), projected).otherwise(geographic)
