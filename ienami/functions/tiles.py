"""Hierarchical square tiles that turn spatial predicates into equi-join keys.

Level 0 is a single tile covering the globe, and each subsequent level halves the side length. Unlike hexagons, squares
nest exactly, so a join can pick the level that suits each geometry or neighbourhood.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROOT_DEGREES = 512.0
FINEST_LEVEL = 26  # Tiles at this level are less than a metre wide.

BBOX_COLUMNS = ["min_lng", "min_lat", "max_lng", "max_lat"]


def level_for_extent(extent: Column) -> Column:
    """Return the finest level whose tiles are at least `extent` degrees wide."""
    side_length = F.least(
        F.greatest(extent, F.lit(ROOT_DEGREES / 2**FINEST_LEVEL)), F.lit(ROOT_DEGREES)
    )
    return F.floor(F.log2(ROOT_DEGREES / side_length)).cast("int")


def _tile_index(degrees: Column, level: Column) -> Column:
    finest_index = F.floor((degrees + 180) * (2**FINEST_LEVEL / ROOT_DEGREES))
    return F.call_function("shiftright", finest_index, FINEST_LEVEL - level)


def _key(level: Column, x: Column, y: Column) -> Column:
    return (
        F.shiftleft(level.cast("bigint"), 2 * FINEST_LEVEL)
        + F.shiftleft(x, FINEST_LEVEL)
        + y
    )


def point_to_tile(lat: Column, lng: Column, level: Column) -> Column:
    """Return the key of the tile containing a point. Keys are unique across levels."""
    return _key(level, _tile_index(lng, level), _tile_index(lat, level))


def with_point_tiles(points: DataFrame, levels: Iterable[int]) -> DataFrame:
    """Explode each point into one row per `level`, adding the `tile` that contains its `lat` and `lng`."""
    exploded = points.withColumn(
        "level", F.explode(F.lit(list(levels)).cast("array<int>"))
    )
    return exploded.withColumn(
        "tile", point_to_tile(F.col("lat"), F.col("lng"), F.col("level"))
    )


def with_covering_tiles(boxes: DataFrame) -> DataFrame:
    """Explode each bounding box into one row per `tile` that it intersects at its `level`."""
    level = F.col("level")

    def explode_tile_range(min_col: str, max_col: str) -> Column:
        return F.explode(
            F.sequence(
                _tile_index(F.col(min_col), level), _tile_index(F.col(max_col), level)
            )
        )

    return (
        boxes.withColumn("_column", explode_tile_range("min_lng", "max_lng"))
        .withColumn("_row", explode_tile_range("min_lat", "max_lat"))
        .withColumn("tile", _key(level, F.col("_column"), F.col("_row")))
        .drop("_column", "_row")
    )
