"""The hexagon grid that maps, joins and masks share.

Degrees are projected onto one flat plane around 35°N 139°E. A cell is a pair of axial coordinates
(`cell_q`, `cell_r`), so finding cells, centres and neighbours is plain arithmetic inside generated code.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ienami.functions.sphere import METRES_PER_DEGREE

# Grid levels and the edge length of their hexagons in metres.
WIDE, MEDIUM, FINE = 6, 8, 9
EDGE_M = {WIDE: 3700.0, MEDIUM: 531.0, FINE: 201.0}

CELL_COLUMNS = ["cell_q", "cell_r"]

ORIGIN_LAT, ORIGIN_LNG = 35.0, 139.0
METRES_PER_DEGREE_EAST = METRES_PER_DEGREE * math.cos(math.radians(ORIGIN_LAT))


def plane_x(lng: Column) -> Column:
    """Metres east of the origin."""
    return (lng - ORIGIN_LNG) * METRES_PER_DEGREE_EAST


def plane_y(lat: Column) -> Column:
    """Metres north of the origin."""
    return (lat - ORIGIN_LAT) * METRES_PER_DEGREE


def fractional_r(lat: Column, level: int) -> Column:
    """The fractional `cell_r` of a latitude."""
    return plane_y(lat) / (1.5 * EDGE_M[level])


def fractional_q(lng: Column, r: Column, level: int) -> Column:
    """The fractional `cell_q` of a longitude in row `r`."""
    return plane_x(lng) / (math.sqrt(3) * EDGE_M[level]) - r / 2


def centre_lat(r: Column, level: int) -> Column:
    """The latitude of the centres in row `r`."""
    return r * (1.5 * EDGE_M[level]) / METRES_PER_DEGREE + ORIGIN_LAT


def centre_lng(q: Column, r: Column, level: int) -> Column:
    """The longitude of a cell's centre."""
    return (q + r / 2) * (
        math.sqrt(3) * EDGE_M[level]
    ) / METRES_PER_DEGREE_EAST + ORIGIN_LNG


def point_to_cell(lat: Column, lng: Column, level: int) -> Column:
    """The cell with the nearest centre, as a struct with `cell_q` and `cell_r`; ties go to the smaller of each.

    The nearest centre always lies in one of the two rows that enclose the point.
    """
    row = fractional_r(lat, level)

    def nearest_in(r: Column) -> Column:
        column = fractional_q(lng, r, level)
        q = F.ceil(column - 0.5)
        squared_edges = 3 * F.pow(column - q, 2) + 2.25 * F.pow(row - r, 2)
        return F.struct(
            squared_edges.alias("squared_edges"), q.alias("cell_q"), r.alias("cell_r")
        )

    return F.least(nearest_in(F.floor(row)), nearest_in(F.floor(row) + 1))


def with_cell(
    rows: DataFrame, level: int, lat: str = "lat", lng: str = "lng"
) -> DataFrame:
    """Add `cell_q` and `cell_r` of each row's position."""
    located = rows.withColumn("_cell", point_to_cell(F.col(lat), F.col(lng), level))
    return located.withColumns(
        {axis: F.col("_cell")[axis] for axis in CELL_COLUMNS}
    ).drop("_cell")


def with_centre(
    cells: DataFrame, level: int, lat: str = "centre_lat", lng: str = "centre_lng"
) -> DataFrame:
    """Add the centre of each row's cell in degrees."""
    q, r = F.col("cell_q"), F.col("cell_r")
    return cells.withColumns({lat: centre_lat(r, level), lng: centre_lng(q, r, level)})


def ring_distance(dq: Column, dr: Column) -> Column:
    """The number of steps between two cells whose coordinates differ by `dq` and `dr`."""
    return F.greatest(F.abs(dq), F.abs(dr), F.abs(dq + dr))


def explode_grid_disk(cells: DataFrame, radius: int) -> DataFrame:
    """Repeat each row in every cell within `radius` steps of its own.

    `cell_q` and `cell_r` then name the cell reached, `from_q` and `from_r` the row's own, and `ring` the steps.
    """
    dq, dr = F.col("_dq"), F.col("_dr")
    low, high = F.lit(-radius), F.lit(radius)
    return (
        cells.withColumnsRenamed({"cell_q": "from_q", "cell_r": "from_r"})
        .withColumn("_dq", F.explode(F.sequence(low, high)))
        .withColumn(
            "_dr",
            F.explode(F.sequence(F.greatest(low, low - dq), F.least(high, high - dq))),
        )
        .withColumns(
            {
                "cell_q": F.col("from_q") + dq,
                "cell_r": F.col("from_r") + dr,
                "ring": ring_distance(dq, dr),
            }
        )
        .drop("_dq", "_dr")
    )
