"""Measurements and predicates for polygons stored as closed rings in `array<array<struct<lng, lat>>>`.

Containment uses the even-odd rule across all rings, so it needs no hole flags and is independent of winding
order. Edges are straight lines in longitude/latitude space.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ienami.functions import hexgrid
from ienami.functions.arrays import let, positions, total
from ienami.functions.hexgrid import METRES_PER_DEGREE_EAST
from ienami.functions.sphere import METRES_PER_DEGREE, is_in_japan

_ROW_EPSILON = 1e-9


def is_well_formed(rings: Column) -> Column:
    """Check for at least one ring, each closed, with four or more vertices and entirely within Japan. Never null."""
    lats, lngs = (F.flatten(rings)[axis] for axis in ("lat", "lng"))
    # array_contains returns null instead of false if the array has a null, and unlike a lambda it supports codegen.
    has_no_nulls = ~F.array_contains(F.concat(lats, lngs), 0.0)
    in_japan = is_in_japan(F.array_min(lats), F.array_min(lngs)) & is_in_japan(
        F.array_max(lats), F.array_max(lngs)
    )
    is_closed = F.forall(
        rings,
        lambda ring: (F.size(ring) >= 4)
        & (F.get(ring, 0) == F.get(ring, F.size(ring) - 1)),
    )
    return F.coalesce(has_no_nulls & in_japan & is_closed, F.lit(False))


def vertex_count(rings: Column) -> Column:
    """Count all vertices, including the closing vertex of each ring."""
    return F.size(F.flatten(rings))


def bounding_box(
    rings: Column, x_field: str = "lng", y_field: str = "lat"
) -> dict[str, Column]:
    """Return the bounding box as `min_<axis>` and `max_<axis>` columns, which are null if there are no vertices."""
    vertices = F.flatten(rings)
    return {
        f"{prefix}_{axis}": aggregate(vertices[axis])
        for prefix, aggregate in (("min", F.array_min), ("max", F.array_max))
        for axis in (x_field, y_field)
    }


def _sum_over_edges(ring: Column, term: Callable[[Column, Column], Column]) -> Column:
    return total(
        F.zip_with(
            ring,
            F.slice(ring, 2, F.size(ring)),
            lambda a, b: F.coalesce(term(a, b), F.lit(0.0)),
        )
    )


def _signed_area_m2(ring: Column) -> Column:
    trapezoid_sum = let(
        2 * ring[0]["lat"],
        lambda base: _sum_over_edges(
            ring, lambda a, b: (a["lng"] - b["lng"]) * ((a["lat"] - base) + b["lat"])
        ),
    )
    return trapezoid_sum * (METRES_PER_DEGREE_EAST * METRES_PER_DEGREE / 2)


def area_m2(rings: Column) -> Column:
    """Compute the area in the grid's projection. Holes are subtracted because they wind opposite to outer rings."""
    return F.abs(total(F.transform(rings, _signed_area_m2)))


def perimeter_m(rings: Column) -> Column:
    """Compute the total length of all rings in the grid's projection."""

    def edge_length(a: Column, b: Column) -> Column:
        dx = (b["lng"] - a["lng"]) * METRES_PER_DEGREE_EAST
        dy = (b["lat"] - a["lat"]) * METRES_PER_DEGREE
        return F.sqrt(F.pow(dx, 2) + F.pow(dy, 2))

    return total(F.transform(rings, lambda ring: _sum_over_edges(ring, edge_length)))


def scanline_intervals(rings: Column, lat: Column) -> Column:
    """Return the interior intervals at `lat` as `struct<west, east>`, sorted west to east; `west` is inclusive."""

    def intersect_edge(a: Column, b: Column) -> Column:
        lng = a["lng"] + (b["lng"] - a["lng"]) * (
            (lat - a["lat"]) / (b["lat"] - a["lat"])
        )
        return F.when((a["lat"] <= lat) != (b["lat"] <= lat), lng)

    crossings = F.flatten(
        F.transform(
            rings,
            lambda ring: F.zip_with(
                ring, F.slice(ring, 2, F.size(ring)), intersect_edge
            ),
        )
    )
    return let(
        F.sort_array(F.array_compact(crossings)),
        lambda xs: F.transform(
            positions(F.size(xs) / 2),
            lambda i: F.struct(xs[2 * i].alias("west"), xs[2 * i + 1].alias("east")),
        ),
    )


def polygon_to_cell_runs(rings: Column, level: int) -> Column:
    """Return the cells whose centres are inside the polygon, as contiguous runs `struct<cell_r, first_q, last_q>`.

    The number of runs scales with polygon height rather than area, so even a very large polygon fits in one record.
    """

    def compute_row_runs(r: Column) -> Column:
        return F.transform(
            let(
                hexgrid.centre_lat(r, level), lambda lat: scanline_intervals(rings, lat)
            ),
            lambda interval: F.struct(
                r.alias("cell_r"),
                F.ceil(hexgrid.fractional_q(interval["west"], r, level)).alias(
                    "first_q"
                ),
                (F.ceil(hexgrid.fractional_q(interval["east"], r, level)) - 1).alias(
                    "last_q"
                ),
            ),
        )

    bbox = bounding_box(rings)
    first_row = F.ceil(hexgrid.fractional_r(bbox["min_lat"], level) - _ROW_EPSILON)
    last_row = F.floor(hexgrid.fractional_r(bbox["max_lat"], level) + _ROW_EPSILON)
    grid_rows = F.slice(
        F.sequence(first_row - 1, last_row), 2, (last_row - first_row + 1).cast("int")
    )
    return F.filter(
        F.flatten(F.transform(grid_rows, compute_row_runs)),
        lambda run: run["first_q"] <= run["last_q"],
    )


def interior_point(rings: Column) -> Column:
    """Return a guaranteed interior point as a struct with `lat` and `lng`, or null if the polygon has no interior.

    A centroid can fall in a concavity, in a hole or between parts. Instead, use the midpoint of the widest interior
    interval on the first scanline that has one. Try each ring's mid-latitude by descending area, then every vertex
    latitude. Each scanline is shifted midway between two vertex latitudes so that it cannot coincide with an edge.
    """

    def get_area_and_mid_lat(ring: Column) -> Column:
        lat = (F.array_min(ring["lat"]) + F.array_max(ring["lat"])) / 2
        return F.struct(F.abs(_signed_area_m2(ring)).alias("area"), lat.alias("lat"))

    def shift_between_vertices(lat: Column) -> Column:
        lats = F.flatten(rings)["lat"]
        return (
            F.array_max(F.filter(lats, lambda y: y <= lat))
            + F.array_min(F.filter(lats, lambda y: y > lat))
        ) / 2

    def get_interval_midpoints(lat: Column) -> Column:
        return F.transform(
            scanline_intervals(rings, lat),
            lambda interval: F.struct(
                (interval["east"] - interval["west"]).alias("width"),
                lat.alias("lat"),
                ((interval["west"] + interval["east"]) / 2).alias("lng"),
            ),
        )

    def try_scanline(acc: Column, lat: Column) -> Column:
        candidates = let(shift_between_vertices(lat), get_interval_midpoints)
        return F.coalesce(
            acc,
            F.array_max(F.filter(candidates, lambda candidate: candidate["width"] > 0)),
        )

    scanlines = F.concat(
        F.sort_array(F.transform(rings, get_area_and_mid_lat), asc=False)["lat"],
        F.flatten(rings)["lat"],
    )
    return F.aggregate(
        scanlines,
        F.lit(None).cast("struct<width: double, lat: double, lng: double>"),
        try_scanline,
    )
