"""Exact point-in-polygon and polygon-polygon spatial joins, implemented as equi-joins on tiles.

Indexing by hexagon centres misses polygons thinner than a cell, and any single cell size is too coarse downtown
or too fine for a municipality. Instead, rings are split into short edge chains, and each chain is indexed in every
tile its bounding box intersects, at a level suited to its size. No matches are missed, candidates stay proportional
to matches at any density, and a point is tested only against nearby chains, even if a polygon has thousands of vertices.

Where many polygons overlap, the match count itself grows as points times polygons. For callers that only need the
first polygon containing each point, that polygon is selected within each task and the other matches are never emitted.
"""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ienami.functions import tiles
from ienami.functions.tiles import BBOX_COLUMNS
from ienami.operators.blocks import apply_to_blocks
from ienami.operators.frames import prefix_columns, union_all
from ienami.operators.joins import skew_aware_join
from ienami.session import register_pickle_by_value
from ienami.sources.folders import materialize

register_pickle_by_value(__name__)

EDGES_PER_CHAIN = 48
_MAX_TILES_ALONG = 8
_REGION_LEVEL = 14  # tiles are about 3 km per side
_CROSSINGS_PER_BATCH = 100_000

_JoinStrategy = Callable[[DataFrame, DataFrame, Sequence[str], Column], DataFrame]


class _Edge(NamedTuple):
    """The coordinate columns of an edge's two endpoints."""

    x1: Column
    y1: Column
    x2: Column
    y2: Column

    def side(self, x: Column, y: Column) -> Column:
        """Return the point's orientation: 1 if left of the edge's line, -1 if right and 0 if collinear."""
        return F.signum(
            (self.x2 - self.x1) * (y - self.y1) - (self.y2 - self.y1) * (x - self.x1)
        )

    def box(self) -> list[Column]:
        """Return the bounding box as [west, south, east, north]."""
        return [
            bound_fn(*coords)
            for bound_fn in (F.least, F.greatest)
            for coords in (self[0::2], self[1::2])
        ]

    def passes_east_of(self, x: Column, y: Column) -> Column:
        """Return whether a ray cast east from the point crosses this edge.

        The edge is evaluated south to north, so polygons agree on a shared boundary regardless of winding order.
        """
        reversed_edge = _Edge(self.x2, self.y2, self.x1, self.y1)
        is_northward = self.y1 <= y
        return (is_northward != (self.y2 <= y)) & (
            F.when(is_northward, self.side(x, y)).otherwise(reversed_edge.side(x, y))
            > 0
        )

    def separates(self, other: "_Edge") -> Column:
        """Return whether `other` touches or crosses the line through this edge."""
        return self.side(other.x1, other.y1) * self.side(other.x2, other.y2) <= 0


def _explode_edges(chains_df: DataFrame, prefix: str = "") -> tuple[DataFrame, _Edge]:
    """Explode each chain into one row per edge, returning the rows and their endpoint columns."""
    xs, ys, edge_idx = (F.col(prefix + name) for name in ("xs", "ys", "place"))
    edges_df = chains_df.withColumn(
        prefix + "place", F.explode(F.sequence(F.lit(0), F.size(xs) - 2))
    )
    return edges_df, _Edge(
        xs[edge_idx], ys[edge_idx], xs[edge_idx + 1], ys[edge_idx + 1]
    )


def _bboxes_intersect(first: Sequence[Column], second: Sequence[Column]) -> Column:
    return (
        (first[0] <= second[2])
        & (second[0] <= first[2])
        & (first[1] <= second[3])
        & (second[1] <= first[3])
    )


class PolygonIndex:
    """A spatial index for polygon joins. Polygons must have well-formed `rings` and be unique by id and attributes."""

    def __init__(
        self, polygons_df: DataFrame, id_column: str, attributes: Sequence[str] = ()
    ):
        self.id_column = id_column
        self.columns = [id_column, *attributes]
        self._chains = materialize(_chains(polygons_df, self.columns))
        self._levels = sorted(self._chains.agg(F.collect_set("level")).first()[0])

    def containing(
        self, points_df: DataFrame, point_columns: Sequence[str]
    ) -> DataFrame:
        """Join each point (`lat`, `lng`) to every polygon that contains it.

        The result has `point_columns`, which must uniquely identify a point, and the polygon's id and attributes.

        A point is inside if a ray cast east crosses an odd number of edges over all rings (the even-odd rule). Edges
        include only their southern endpoint, and an edge through the point does not count as a crossing, so a point
        on a shared boundary belongs to only one of the two adjacent polygons.
        """
        return self._around(points_df, point_columns, "", _join_on_tile)

    def leading(
        self,
        points_df: DataFrame,
        point_columns: Sequence[str],
        group_column: str,
        order_by: Sequence[str],
    ) -> DataFrame:
        """Return the `containing` rows that may rank first per point and `group_column`.

        Rows are ranked by `order_by`, ascending with nulls first. There is normally one row per point and group, but
        a region whose chains are split into several blocks can return up to one per block.
        """
        lat = F.col("lat")
        lng = F.col("lng")
        region_level = F.lit(_REGION_LEVEL)
        region_points_df = materialize(
            points_df.select(
                *point_columns,
                lat,
                lng,
                tiles.point_to_tile(lat, lng, region_level).alias("region"),
            )
        )
        extent = {
            "lng": F.min(lng),
            "lat": F.min(lat),
            "east": F.max(lng),
            "north": F.max(lat),
        }
        regions_df = region_points_df.groupBy("region").agg(
            *(bound.alias(name) for name, bound in extent.items())
        )
        levels = sorted({min(level, _REGION_LEVEL) for level in self._levels})
        probes_df = materialize(
            tiles.with_point_tiles(regions_df, levels).drop("level")
        )
        chain_tiles_df = tiles.with_covering_tiles(
            self._chains.withColumns(
                {"min_lng": F.col("ring_west"), "level": F.least("level", region_level)}
            )
        )
        overlaps_region = _bboxes_intersect(
            [*map(F.col, BBOX_COLUMNS)], [*map(F.col, extent)]
        )
        candidates_df = _join_on_tile(
            chain_tiles_df, probes_df, [self.id_column, "start"], overlaps_region
        )
        return apply_to_blocks(
            region_points_df,
            candidates_df.select("region", *self.columns, *BBOX_COLUMNS, "xs", "ys"),
            ["region"],
            _make_first_match_solver(
                point_columns,
                self.columns,
                list(dict.fromkeys([group_column, *order_by, *self.columns])),
            ),
            StructType(
                [
                    *region_points_df.select(*point_columns).schema,
                    *self._chains.select(*self.columns).schema,
                ]
            ),
            together=self.columns,
        )

    def intersecting(self, other: "PolygonIndex") -> DataFrame:
        """Return one row per intersecting polygon pair, with `left_` columns from this index and `right_` from `other`."""
        match_dfs = [
            self._meeting(other, "left_", "right_", _join_on_tile, F.lit(True)),
            other._meeting(
                self,
                "right_",
                "left_",
                _join_on_tile,
                F.col("right_level") > F.col("level"),
            ),
            self._lying_in(other, "left_", "right_", _join_on_tile),
            other._lying_in(self, "right_", "left_", _join_on_tile),
        ]
        return union_all(match_dfs).distinct()

    def touching(self, differing_in: str | None = None) -> DataFrame:
        """Self-join to find intersecting polygon pairs (`left_`, `right_`), each returned in at least one order.

        Polygons with the same value of the `differing_in` attribute never become candidate pairs.
        """
        join_fn = (
            partial(_join_on_tile_across_groups, differing_in)
            if differing_in
            else _join_on_tile
        )
        left = F.col(f"left_{self.id_column}")
        right = F.col(f"right_{self.id_column}")
        dedup_condition = F.when(
            F.col("left_level") == F.col("level"), left < right
        ).otherwise(left != right)
        match_dfs = [
            self._meeting(self, "left_", "right_", join_fn, dedup_condition),
            self._lying_in(self, "left_", "right_", join_fn),
        ]
        return union_all(match_dfs).filter(left != right).distinct()

    def hubs(self, threshold: int) -> DataFrame:
        """For each tile with more than `threshold` chains, return the polygon id of the chain with the largest bounding box."""
        west, south, east, north = map(F.col, BBOX_COLUMNS)
        hub_id = F.max_by(
            self.id_column, F.struct((east - west) * (north - south), self.id_column)
        )
        by_tile = tiles.with_covering_tiles(self._chains).groupBy("tile")
        tile_stats_df = by_tile.agg(
            F.count("*").alias("n_chains"), hub_id.alias(self.id_column)
        )
        return tile_stats_df.filter(F.col("n_chains") > threshold).select(
            self.id_column
        )

    def _around(
        self,
        points_df: DataFrame,
        point_columns: Sequence[str],
        prefix: str,
        join_fn: _JoinStrategy,
    ) -> DataFrame:
        lat, lng = F.col("lat"), F.col("lng")
        probes_df = tiles.with_point_tiles(
            points_df.select(*point_columns, lat, lng), self._levels
        ).drop("level")
        # Extend each chain's bounding box to its ring's western bound. Rays from further west cross the ring an even
        # number of times, so they can be ignored.
        chain_tiles_df = tiles.with_covering_tiles(
            self._chains.withColumn("min_lng", F.col("ring_west"))
        )
        in_bbox = _bboxes_intersect(
            [lng, lat, lng, lat], [F.col(prefix + bound) for bound in BBOX_COLUMNS]
        )
        candidates_df, edge = _explode_edges(
            join_fn(
                probes_df,
                prefix_columns(chain_tiles_df, prefix, keep=["tile"]),
                point_columns,
                in_bbox,
            ),
            prefix,
        )
        return (
            candidates_df.filter(edge.passes_east_of(lng, lat))
            .groupBy(*point_columns, *(prefix + name for name in self.columns))
            .count()
            .filter(F.col("count") % 2 == 1)
            .drop("count")
        )

    def _lying_in(
        self,
        other: "PolygonIndex",
        prefix: str,
        other_prefix: str,
        join_fn: _JoinStrategy,
    ) -> DataFrame:
        """Join each ring to the polygons in `other` that contain its first vertex.

        A ring that intersects none of a polygon's edges is entirely inside or outside it, so one vertex is enough.
        """
        ring_key = [*(prefix + name for name in self.columns), prefix + "ring_no"]
        first_chains_df = prefix_columns(
            self._chains.filter(F.col("start") == 0), prefix
        )
        vertices_df = first_chains_df.withColumns(
            {"lat": F.col(prefix + "ys")[0], "lng": F.col(prefix + "xs")[0]}
        )
        return other._around(vertices_df, ring_key, other_prefix, join_fn).drop(
            prefix + "ring_no"
        )

    def _meeting(
        self,
        other: "PolygonIndex",
        prefix: str,
        other_prefix: str,
        join_fn: _JoinStrategy,
        condition: Column,
    ) -> DataFrame:
        """Return polygon pairs with intersecting edges. Each chain probes `other` at the same or coarser tile levels."""
        probes_df = (
            self._chains.select(
                *BBOX_COLUMNS,
                *(F.col(name).alias(prefix + name) for name in self._chains.columns),
            )
            .withColumn("level", F.explode(F.lit(other._levels).cast("array<int>")))
            .filter(F.col("level") <= F.col(prefix + "level"))
        )
        other_tiles_df = prefix_columns(
            tiles.with_covering_tiles(other._chains), other_prefix, keep=["tile"]
        )
        bbox, other_bbox = (
            [F.col(column_prefix + bound) for bound in BBOX_COLUMNS]
            for column_prefix in (prefix, other_prefix)
        )
        # Two chains can share several tiles. To avoid duplicates, test them only in the tile that contains the
        # southwest corner of their bounding box intersection.
        reference_tile = tiles.point_to_tile(
            F.greatest(bbox[1], other_bbox[1]),
            F.greatest(bbox[0], other_bbox[0]),
            F.col("level"),
        )
        is_candidate = (
            condition
            & _bboxes_intersect(bbox, other_bbox)
            & (reference_tile == F.col("tile"))
        )
        chain_id = [prefix + self.id_column, prefix + "start"]
        pairs_df, a = _explode_edges(
            join_fn(
                tiles.with_covering_tiles(probes_df).drop(*BBOX_COLUMNS),
                other_tiles_df,
                chain_id,
                is_candidate,
            ),
            prefix,
        )
        pairs_df, b = _explode_edges(
            pairs_df.filter(_bboxes_intersect(a.box(), other_bbox)), other_prefix
        )
        matches_df = pairs_df.filter(
            _bboxes_intersect(a.box(), b.box()) & a.separates(b) & b.separates(a)
        )
        return matches_df.select(
            *(prefix + name for name in self.columns),
            *(other_prefix + name for name in other.columns),
        )


def _join_on_tile(
    left: DataFrame, right: DataFrame, left_id: Sequence[str], where: Column
) -> DataFrame:
    return skew_aware_join(left, right, ["tile"], spread_by=left_id, where=where)


def _join_on_tile_across_groups(
    attribute: str,
    left: DataFrame,
    right: DataFrame,
    left_id: Sequence[str],
    where: Column,
) -> DataFrame:
    """Join each left row to the other groups in its tile, then to their rows, to avoid generating same-group pairs."""
    join_keys = ["tile", f"right_{attribute}"]
    is_other_group = F.col(f"left_{attribute}") != F.col(f"right_{attribute}")
    left_with_groups_df = _join_on_tile(
        left, right.select(*join_keys).distinct(), left_id, is_other_group
    )
    return skew_aware_join(
        left_with_groups_df, right, join_keys, spread_by=left_id, where=where
    )


def _make_first_match_solver(
    point_columns: Sequence[str],
    polygon_columns: Sequence[str],
    order_by: Sequence[str],
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build a function that matches each point to its first containing polygon in each group.

    Polygons are sorted by `order_by`, whose first column is the group key. Each polygon is tested only against the
    points still unmatched in its group.
    """

    def find_first_matches(points: pa.Table, chains: pa.Table) -> pa.Table:
        points = points.sort_by("lat")
        chains = chains.sort_by(
            [(name, "ascending") for name in order_by], null_placement="at_start"
        )
        x = points["lng"].to_numpy()
        y = points["lat"].to_numpy()
        xs, ys = (
            chains[axis].combine_chunks().flatten().to_numpy() for axis in ("xs", "ys")
        )
        offsets = np.append(
            0, chains["xs"].combine_chunks().value_lengths().to_numpy().cumsum()
        )
        is_edge_start = np.ones(len(xs), bool)
        is_edge_start[offsets[1:] - 1] = False

        codes = [
            chains[name].combine_chunks().dictionary_encode("encode").indices.to_numpy()
            for name in order_by
        ]
        key_changed = np.diff(codes, prepend=-1) != 0
        polygon_starts = np.flatnonzero(key_changed.any(axis=0))
        west, south = (
            np.minimum.reduceat(chains[bound].to_numpy(), polygon_starts)
            for bound in BBOX_COLUMNS[:2]
        )
        east, north = (
            np.maximum.reduceat(chains[bound].to_numpy(), polygon_starts)
            for bound in BBOX_COLUMNS[2:]
        )
        search_bounds = zip(
            west, east, np.searchsorted(y, south), np.searchsorted(y, north)
        )
        vertex_ranges = pairwise([*offsets[polygon_starts], len(xs)])

        matches = [np.empty((2, 0), np.int64)]
        unmatched = np.ones(len(x), bool)
        for first_chain, (min_x, max_x, low, high), (start, stop) in zip(
            polygon_starts, search_bounds, vertex_ranges
        ):
            if key_changed[0, first_chain]:
                unmatched[:] = True
            candidates = low + np.flatnonzero(
                unmatched[low:high] & (min_x <= x[low:high]) & (x[low:high] <= max_x)
            )
            if len(candidates):
                inside = candidates[
                    _is_inside(
                        x[candidates],
                        y[candidates],
                        xs,
                        ys,
                        start + np.flatnonzero(is_edge_start[start:stop]),
                    )
                ]
                unmatched[inside] = False
                matches.append(np.stack([inside, np.full(len(inside), first_chain)]))
        point_idx, chain_idx = np.hstack(matches)
        result_arrays = [
            *points.select(point_columns).take(point_idx).columns,
            *chains.select(polygon_columns).take(chain_idx).columns,
        ]
        return pa.table(result_arrays, [*point_columns, *polygon_columns])

    return find_first_matches


def _is_inside(
    x: np.ndarray,
    y: np.ndarray,
    xs: np.ndarray,
    ys: np.ndarray,
    edge_starts: np.ndarray,
) -> np.ndarray:
    """Return a mask of the points inside the polygon, using the same ray casting rule as `containing`.

    Points must be sorted by ascending `y`. `edge_starts` holds the index of each edge's first vertex.
    """
    is_southward = ys[edge_starts] > ys[edge_starts + 1]
    lower = edge_starts + is_southward
    upper = edge_starts + ~is_southward
    first_point_idx = np.searchsorted(y, ys[lower])
    point_counts = np.searchsorted(y, ys[upper]) - first_point_idx
    crossings = np.zeros(len(x), np.int64)
    batch_size = _CROSSINGS_PER_BATCH // point_counts.max(initial=1) + 1
    for batch in (
        slice(start, start + batch_size)
        for start in range(0, len(edge_starts), batch_size)
    ):
        counts = point_counts[batch]
        point_idx = np.arange(counts.sum()) + np.repeat(
            first_point_idx[batch] + counts - counts.cumsum(), counts
        )
        x1, y1, x2, y2 = (
            axis[endpoint[batch]].repeat(counts)
            for endpoint in (lower, upper)
            for axis in (xs, ys)
        )
        crosses_ray = (x2 - x1) * (y[point_idx] - y1) - (y2 - y1) * (
            x[point_idx] - x1
        ) > 0
        crossings += np.bincount(point_idx[crosses_ray], minlength=len(x))
    return crossings % 2 == 1


def _chains(polygons_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    start = F.col("start")
    width = F.col("max_lng") - F.col("ring_west")
    height = F.col("max_lat") - F.col("min_lat")
    tile_size = F.greatest(
        F.sqrt(width * height), F.greatest(width, height) / _MAX_TILES_ALONG
    )
    return (
        polygons_df.select(*columns, F.posexplode("rings").alias("ring_no", "ring"))
        .withColumn("ring_west", F.array_min("ring.lng"))
        .withColumn(
            "start",
            F.explode(F.sequence(F.lit(0), F.size("ring") - 2, F.lit(EDGES_PER_CHAIN))),
        )
        .withColumn("chain", F.slice("ring", start + 1, EDGES_PER_CHAIN + 1))
        .select(
            *columns,
            "ring_no",
            "ring_west",
            start,
            F.col("chain.lng").alias("xs"),
            F.col("chain.lat").alias("ys"),
        )
        .withColumns(
            dict(
                zip(
                    BBOX_COLUMNS,
                    (
                        bound_fn(axis)
                        for bound_fn in (F.array_min, F.array_max)
                        for axis in ("xs", "ys")
                    ),
                )
            )
        )
        # Round down to an even level, since each distinct level adds one probe per point.
        .withColumn("level", tiles.level_for_extent(tile_size).bitwiseAND(-2))
    )
