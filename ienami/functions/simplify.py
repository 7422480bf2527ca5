"""Polygon simplification using the Douglas-Peucker algorithm."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ienami.functions.hexgrid import METRES_PER_DEGREE_EAST
from ienami.functions.sphere import METRES_PER_DEGREE
from ienami.session import register_pickle_by_value

register_pickle_by_value(__name__)

_MIN_VERTICES = 4


def simplified_vertex_indices(rings: Column, tolerance_m: float) -> Column:
    """Return the sorted indices of the vertices to retain in each ring of a well-formed polygon.

    Every dropped vertex lies within the tolerance of the segment that replaces it. Both endpoints and at least four
    vertices are retained, so rings stay closed and never collapse.
    """

    def simplify_batch(polygons: pa.Array) -> pa.Array:
        all_rings = polygons.flatten()
        lng, lat = (axis.to_numpy() for axis in all_rings.flatten().flatten())
        ring_offsets = _lengths_to_offsets(all_rings.value_lengths().to_numpy())
        retained_indices = np.flatnonzero(
            _douglas_peucker_mask(
                lng * METRES_PER_DEGREE_EAST + 1j * lat * METRES_PER_DEGREE,
                ring_offsets,
                tolerance_m,
            )
        )
        retained_offsets = np.searchsorted(retained_indices, ring_offsets).astype(
            np.int32
        )
        local_indices = (
            retained_indices - np.repeat(ring_offsets[:-1], np.diff(retained_offsets))
        ).astype(np.int32)
        indices_per_ring = pa.ListArray.from_arrays(retained_offsets, local_indices)
        return pa.ListArray.from_arrays(
            _lengths_to_offsets(polygons.value_lengths().to_numpy()), indices_per_ring
        )

    return F.arrow_udf(simplify_batch, "array<array<int>>")(rings)


def select_vertices(rings: Column, vertex_indices: Column) -> Column:
    """Select the vertices of each ring at the indices returned by `simplified_vertex_indices`."""
    return F.zip_with(
        rings,
        vertex_indices,
        lambda ring, indices: F.transform(indices, lambda index: ring[index]),
    )


def _lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)


def _douglas_peucker_mask(
    vertices: np.ndarray, ring_offsets: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of the vertices (complex numbers, in metres) to retain. Each pass is vectorised over all rings."""
    keep_mask = np.zeros(len(vertices), dtype=bool)
    keep_mask[ring_offsets[:-1]] = keep_mask[ring_offsets[1:] - 1] = True
    ring_ids = np.repeat(np.arange(len(ring_offsets) - 1), np.diff(ring_offsets))
    pending = np.flatnonzero(~keep_mask)
    while len(pending):
        retained = np.flatnonzero(keep_mask)
        segment_ids = np.searchsorted(retained, pending)
        distances = _point_to_segment_distance(
            vertices[pending],
            vertices[retained[segment_ids - 1]],
            vertices[retained[segment_ids]],
        )
        # A ring below the minimum vertex count retains its single farthest vertex, regardless of the tolerance.
        too_short = (np.bincount(ring_ids[retained]) < _MIN_VERTICES)[ring_ids[pending]]
        group_ids = np.where(too_short, -1 - ring_ids[pending], segment_ids)
        group_starts = np.flatnonzero(
            np.concatenate([[True], group_ids[1:] != group_ids[:-1]])
        )
        group_sizes = np.diff(group_starts, append=len(group_ids))
        max_distances = np.maximum.reduceat(distances, group_starts)
        max_indices = np.flatnonzero(distances == np.repeat(max_distances, group_sizes))
        farthest_indices = max_indices[np.searchsorted(max_indices, group_starts)]
        should_split = (max_distances > tolerance) | too_short[group_starts]
        keep_mask[pending[farthest_indices[should_split]]] = True
        pending = pending[np.repeat(should_split, group_sizes) & ~keep_mask[pending]]
    return keep_mask


def _point_to_segment_distance(
    points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    direction, offset = ends - starts, points - starts
    fraction = np.divide(
        offset, direction, out=np.zeros_like(offset), where=direction != 0
    ).real
    return np.abs(offset - np.clip(fraction, 0, 1) * direction)
