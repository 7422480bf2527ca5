"""Exact nearest-neighbour and radius joins between points and sites. Both inputs need valid `lat` and `lng`.

A small site table is broadcast, which avoids shuffling the points. Otherwise both sides are partitioned by region,
and each region gets the candidate sites for its points. Regions that are large on both sides are subdivided and
their candidates pruned per subregion, which avoids a full cross join in dense urban areas.

Each task applies the same approach to arrays: bisect the points, prune the candidate sites for each half, and use
brute force once few pairs remain. Pruning there uses chord distances, which have the same ordering as great-circle
distances. Returned distances are great-circle metres.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ienami.functions import sphere, tiles
from ienami.functions.sphere import EARTH_RADIUS_M
from ienami.operators.blocks import ROWS_PER_BLOCK, apply_to_blocks, count_blocks
from ienami.operators.frames import union_all
from ienami.operators.joins import skew_aware_join
from ienami.operators.ranking import top_n_per_group
from ienami.session import register_pickle_by_value
from ienami.sources.folders import materialize

register_pickle_by_value(__name__)

# A site row holds coordinates and a few short columns, so this limit amounts to tens of megabytes.
MAX_BROADCAST_SITES = 500_000

_MAX_DISTANCE_M = math.pi * EARTH_RADIUS_M
_TOLERANCE_M = 1e-6
_PAIRS_PER_BATCH = 30_000
_MIN_REGION_M = 10_000
_LEVELS_PER_PASS = 2

_Solver = Callable[[pa.Table, pa.Table], pa.Table]


def join_nearest(
    points: DataFrame,
    sites: DataFrame,
    point_id_cols: Sequence[str],
    ties: Sequence[str],
    k: int = 1,
    within_m: float = _MAX_DISTANCE_M,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Left-join each point to its `k` nearest sites at most `within_m` away, using `ties` as tie-breaker columns.

    Adds the site's non-coordinate columns, `distance_m` and the 1-based rank `nearness`, all null for unmatched
    points. If integer `scope` columns are given, they act as additional equi-join keys. Scoped sites are repeated
    per scope and are never broadcast.
    """
    point_cols = points.columns
    site_cols = [name for name in sites.columns if name not in ("lat", "lng", *scope)]
    region = [*scope, "tile"]
    schema = _build_schema(
        points.dtypes,
        sites.select(*site_cols).dtypes,
        [("distance_m", "double"), ("nearness", "int")],
    )
    max_chord_m = sphere.arc_to_chord_m(within_m)

    def sort_and_solve(point_block: pa.Table, site_block: pa.Table) -> pa.Table:
        return solve(point_block, _sort_sites(site_block, ties))

    def solve(point_block: pa.Table, site_block: pa.Table) -> pa.Table:
        point_idx, site_idx = _find_nearest_pairs(
            *_to_cartesian(point_block, site_block, scope), k, max_chord_m
        )
        distances = _haversine_m(
            point_block.select(["lat", "lng"]).take(point_idx),
            site_block.select(["lat", "lng"]).take(site_idx),
        )
        order = np.lexsort((site_idx, distances, point_idx))
        point_idx = point_idx[order]
        site_idx = site_idx[order]
        distances = distances[order]
        ranks = np.arange(len(point_idx)) - np.searchsorted(point_idx, point_idx) + 1
        match_idx = np.flatnonzero((ranks <= k) & (distances <= within_m))
        unmatched_point_idx = np.setdiff1d(
            np.arange(point_block.num_rows), point_idx[match_idx]
        )
        right_idx = pa.concat_arrays(
            [pa.array(match_idx), pa.nulls(len(unmatched_point_idx), pa.int64())]
        )
        left = point_block.select(point_cols).take(
            np.concatenate([point_idx[match_idx], unmatched_point_idx])
        )
        right = [
            *site_block.select(site_cols).take(site_idx).columns,
            pa.array(distances),
            pa.array(ranks, pa.int32()),
        ]
        return pa.table(
            [*left.columns, *(column.take(right_idx) for column in right)], schema.names
        )

    def reduce_sites(candidates: DataFrame) -> DataFrame:
        nearest = top_n_per_group(candidates, region, ["_to_centre"], k)
        search_radii = nearest.groupBy(*region).agg(
            F.max(F.col("_to_centre") + 2 * F.col("_radius")).alias("_enough")
        )
        is_candidate = F.col("_to_centre") <= F.col("_enough")
        return skew_aware_join(
            candidates,
            search_radii,
            region,
            spread_by=["lat", "lng"],
            where=is_candidate,
        )

    # Among sites with identical coordinates, only the first k can appear in any result.
    sites = top_n_per_group(sites, [*scope, "lat", "lng"], ties, k)
    if (
        not scope
        and (
            broadcast_result := _try_broadcast_solve(points, sites, solve, schema, ties)
        )
        is not None
    ):
        return broadcast_result
    per_block = apply_to_blocks(
        *_partition_by_region(points, sites, within_m, region, reduce_sites),
        region,
        sort_and_solve,
        schema,
    )
    top_k = top_n_per_group(
        per_block, point_id_cols, [F.asc_nulls_last("distance_m"), *ties], k, "nearness"
    )
    is_match = F.col("distance_m").isNotNull()
    rank = F.col("nearness")
    return top_k.filter(is_match | (rank == 1)).withColumn(
        "nearness", F.when(is_match, rank)
    )


def sum_within_radius(
    points: DataFrame, sites: DataFrame, amount_cols: Sequence[str], within_m: float
) -> DataFrame:
    """Add the sums of the integer `amount_cols` over sites at most `within_m` away. Points must be distinct."""
    point_cols = points.columns
    max_chord_m = sphere.arc_to_chord_m(within_m)
    schema = _build_schema(points.dtypes, [(name, "bigint") for name in amount_cols])
    sum_exprs = [F.sum(name).alias(name) for name in amount_cols]

    def solve(point_block: pa.Table, site_block: pa.Table) -> pa.Table:
        values = np.column_stack([site_block[name].to_numpy() for name in amount_cols])
        totals = _sum_nearby_values(
            *_to_cartesian(point_block, site_block, ()), values, max_chord_m
        )
        return pa.table(
            [*point_block.select(point_cols).columns, *map(pa.array, totals.T)],
            schema.names,
        )

    def reduce_sites(candidates: DataFrame) -> DataFrame:
        """Pre-aggregate the sites in range of every point in a region into a single site at its centre."""
        in_range_of_all = F.col("_to_centre") + F.col("_radius") < within_m
        coords = (
            F.when(in_range_of_all, F.col(f"_{axis}"))
            .otherwise(F.col(axis))
            .alias(axis)
            for axis in ("lat", "lng")
        )
        return candidates.groupBy("tile", *coords).agg(*sum_exprs)

    sites = sites.groupBy("lat", "lng").agg(*sum_exprs)
    if (
        broadcast_result := _try_broadcast_solve(points, sites, solve, schema)
    ) is not None:
        # Materialize so that a downstream search does not keep a second worker, with its own sites, alive per core.
        return materialize(broadcast_result)
    per_block = apply_to_blocks(
        *_partition_by_region(points, sites, within_m, ["tile"], reduce_sites),
        ["tile"],
        solve,
        schema,
    )
    return per_block.groupBy(*point_cols).agg(*sum_exprs)


def _build_schema(*dtype_lists: Sequence[tuple[str, str]]) -> StructType:
    return StructType.fromDDL(
        ", ".join(f"{name} {dtype}" for dtypes in dtype_lists for name, dtype in dtypes)
    )


def _sort_sites(sites: pa.Table, sort_cols: Sequence[str]) -> pa.Table:
    return (
        sites.sort_by([(name, "ascending") for name in sort_cols])
        if sort_cols
        else sites
    ).combine_chunks()


def _try_broadcast_solve(
    points: DataFrame,
    sites: DataFrame,
    solve: _Solver,
    schema: StructType,
    sort_cols: Sequence[str] = (),
) -> DataFrame | None:
    """Sort the sites once, broadcast them and run `solve` without shuffling points. Return None if too many sites."""
    collected_sites = sites.limit(MAX_BROADCAST_SITES + 1).toArrow()
    if collected_sites.num_rows > MAX_BROADCAST_SITES:
        return None
    broadcast_sites = points.sparkSession.sparkContext.broadcast(
        _sort_sites(collected_sites, sort_cols)
    )

    def solve_in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = []
        for batch in batches:
            block.append(batch)
            if sum(map(len, block)) >= ROWS_PER_BLOCK:
                yield from solve(
                    pa.Table.from_batches(block), broadcast_sites.value
                ).to_batches()
                block = []
                pa.default_memory_pool().release_unused()
        if block:
            yield from solve(
                pa.Table.from_batches(block), broadcast_sites.value
            ).to_batches()

    return points.mapInArrow(solve_in_blocks, schema)


def _partition_by_region(
    points: DataFrame,
    sites: DataFrame,
    within_m: float,
    region: list[str],
    reduce_sites: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Assign each point to one `tile`, and replicate each site to every tile where it may match a point.

    `reduce_sites` shrinks the candidate sites of each subregion after a split. Its input includes the bounding
    circle of the subregion's points (`_lat`, `_lng`, `_radius`) and each site's distance `_to_centre`.
    """
    lat, lng = F.col("lat"), F.col("lng")
    tiles_per_side = (
        tiles.ROOT_DEGREES * sphere.METRES_PER_DEGREE / max(8 * within_m, _MIN_REGION_M)
    )
    level = max(int(math.log2(tiles_per_side)), 0)
    points = materialize(
        points.withColumn("tile", tiles.point_to_tile(lat, lng, F.lit(level)))
    )
    site_bounds = sites.withColumns(
        {
            **sphere.bounding_box_around(lat, lng, within_m + _TOLERANCE_M),
            "level": F.lit(level),
        }
    )
    sites = materialize(
        tiles.with_covering_tiles(site_bounds).select(*sites.columns, "tile")
    )

    leaf_points, leaf_sites = [], []
    while level + _LEVELS_PER_PASS <= tiles.FINEST_LEVEL:
        dense_regions = count_blocks(points, sites, region).filter(
            F.least("left_blocks", "right_blocks") > 1
        )
        if dense_regions.isEmpty():
            break
        leaf_points.append(
            skew_aware_join(
                points, dense_regions, region, "left_anti", spread_by=points.columns
            )
        )
        leaf_sites.append(
            skew_aware_join(
                sites, dense_regions, region, "left_anti", spread_by=["lat", "lng"]
            )
        )

        level += _LEVELS_PER_PASS
        dense_points = skew_aware_join(
            points, dense_regions, region, "left_semi", spread_by=points.columns
        )
        subdivided = materialize(
            dense_points.withColumn(
                "_part", tiles.point_to_tile(lat, lng, F.lit(level))
            )
        )
        candidates = (
            skew_aware_join(
                sites,
                materialize(_get_bounding_circles(subdivided, [*region, "_part"])),
                region,
                spread_by=["lat", "lng"],
            )
            .withColumn(
                "_to_centre", sphere.distance_m(lat, lng, F.col("_lat"), F.col("_lng"))
            )
            .filter(F.col("_to_centre") <= within_m + F.col("_radius"))
            .withColumn("tile", F.col("_part"))
        )
        points = subdivided.withColumn("tile", F.col("_part")).drop("_part")
        sites = materialize(reduce_sites(candidates).select(*sites.columns))
    return union_all([*leaf_points, points]), union_all([*leaf_sites, sites])


def _get_bounding_circles(points: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    south = F.min("lat")
    north = F.max("lat")
    west = F.min("lng")
    east = F.max("lng")
    lat, lng = (south + north) / 2, (west + east) / 2
    corner_distance = F.greatest(
        *(
            sphere.distance_m(lat, lng, corner_lat, west)
            for corner_lat in (south, north)
        )
    )
    radius = F.when(east - west <= 180, corner_distance + _TOLERANCE_M).otherwise(
        _MAX_DISTANCE_M
    )
    return points.groupBy(*group_cols).agg(
        lat.alias("_lat"), lng.alias("_lng"), radius.alias("_radius")
    )


def _haversine_m(left: pa.Table, right: pa.Table) -> np.ndarray:
    lat1, lng1, lat2, lng2 = (
        table[axis].to_numpy() for table in (left, right) for axis in ("lat", "lng")
    )
    lat_term = np.sin(np.radians(lat2 - lat1) / 2) ** 2
    lng_term = np.sin(np.radians(lng2 - lng1) / 2) ** 2
    haversine = (
        lat_term + np.cos(np.radians(lat1)) * np.cos(np.radians(lat2)) * lng_term
    )
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(haversine, 1)))


def _to_cartesian(
    points: pa.Table, sites: pa.Table, scope: Sequence[str]
) -> list[np.ndarray]:
    """Convert both sides to Earth-centred metres, one row per axis. Large offsets on a fourth axis separate scopes."""
    lat, lng, *scopes = (
        np.concatenate([points[name].to_numpy(), sites[name].to_numpy()])
        for name in ("lat", "lng", *scope)
    )
    lat, lng = np.radians(lat), np.radians(lng)
    axes = [np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)]
    if scopes:
        order = np.lexsort(scopes)
        is_new_scope = np.diff(np.stack(scopes)[:, order], prepend=0).any(axis=0)
        axes.append(3.0 * np.cumsum(is_new_scope)[np.argsort(order)])
    return [
        EARTH_RADIUS_M * coords
        for coords in np.hsplit(np.stack(axes), [points.num_rows])
    ]


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(
        sum(np.subtract.outer(a, b) ** 2 for a, b in zip(left, right, strict=True))
    )


def _iter_candidate_batches(
    points: np.ndarray,
    sites: np.ndarray,
    prune_sites: Callable[[np.ndarray, np.ndarray, np.ndarray, float], np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the point indices, candidate site indices and pairwise distances for each batch of nearby points."""
    pending = (
        [(np.arange(points.shape[1]), np.arange(sites.shape[1]))]
        if points.size and sites.size
        else []
    )
    while pending:
        point_idx, site_idx = pending.pop()
        coords = points.take(point_idx, axis=1)
        low, high = coords.min(axis=1), coords.max(axis=1)
        radius = math.dist(low, high) / 2 * (1 + 1e-9) + _TOLERANCE_M
        site_idx = site_idx[
            prune_sites(
                point_idx,
                site_idx,
                _pairwise_distances((low + high) / 2, sites.take(site_idx, axis=1)),
                radius,
            )
        ]
        if len(point_idx) > 1 and len(point_idx) * len(site_idx) > _PAIRS_PER_BATCH:
            mid = len(point_idx) // 2
            partitioned_idx = point_idx[
                np.argpartition(coords[np.argmax(high - low)], mid)
            ]
            pending += [
                (partitioned_idx[:mid], site_idx),
                (partitioned_idx[mid:], site_idx),
            ]
        elif len(site_idx):
            yield point_idx, site_idx, _pairwise_distances(
                coords, sites.take(site_idx, axis=1)
            )


def _find_nearest_pairs(
    points: np.ndarray, sites: np.ndarray, k: int, max_chord_m: float
) -> np.ndarray:
    """Return (point, site) index pairs for each point's `k` nearest sites within `max_chord_m`, plus near-ties."""

    def kth_smallest(distances: np.ndarray) -> np.ndarray:
        kth_idx = min(k, distances.shape[-1]) - 1
        return np.partition(distances, kth_idx)[..., [kth_idx]]

    def prune_sites(
        point_idx: np.ndarray,
        site_idx: np.ndarray,
        centre_distances: np.ndarray,
        radius: float,
    ) -> np.ndarray:
        return (
            centre_distances
            <= np.minimum(kth_smallest(centre_distances) + radius, max_chord_m) + radius
        )

    pairs = [np.empty((2, 0), dtype=np.int64)]
    for point_idx, site_idx, distances in _iter_candidate_batches(
        points, sites, prune_sites
    ):
        row_idx, col_idx = np.nonzero(
            distances <= np.minimum(kth_smallest(distances), max_chord_m) + _TOLERANCE_M
        )
        pairs.append(np.stack([point_idx[row_idx], site_idx[col_idx]]))
    return np.hstack(pairs)


def _sum_nearby_values(
    points: np.ndarray, sites: np.ndarray, values: np.ndarray, max_chord_m: float
) -> np.ndarray:
    totals = np.zeros((points.shape[1], values.shape[1]), dtype=np.int64)

    def sum_and_prune(
        point_idx: np.ndarray,
        site_idx: np.ndarray,
        centre_distances: np.ndarray,
        radius: float,
    ) -> np.ndarray:
        in_range_of_all = centre_distances + radius < max_chord_m
        if in_range_of_all.any():
            totals[point_idx] += values[site_idx[in_range_of_all]].sum(axis=0)
        return ~in_range_of_all & (centre_distances <= max_chord_m + radius)

    for point_idx, site_idx, distances in _iter_candidate_batches(
        points, sites, sum_and_prune
    ):
        totals[point_idx] += (distances <= max_chord_m) @ values[site_idx]
    return totals
