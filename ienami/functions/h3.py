"""Standard H3 cell ids for coordinates in Japan, for interoperability with external GIS tools.

H3 defines a hexagonal lattice on each face of an icosahedron. In the complex plane, each resolution's lattice
is its parent lattice divided by a fixed factor, and a cell id encodes the step from each ancestor to the next.
Only the faces and base cells covering Japan are implemented; other coordinates yield null.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ienami.functions.sphere import is_in_japan
from ienami.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Constants from the H3 standard. Face -> (centre latitude, centre longitude, i-axis azimuth).
FACES = {
    0: (0.803582649718989942, 1.248397419617396099, 5.619958268523939882),
    1: (1.307747883455638156, 2.536945009877921159, 5.760339081714187279),
    5: (0.172745327415618701, 1.678146885280433686, 2.692877706530642877),
    6: (0.605929321571350690, 2.953923329812411617, 2.982963003477243874),
    10: (0.079066118549212831, 2.408163140208925497, 5.930472956509811562),
}
# Lattice point (face, i, j) -> (base cell, number of 60-degree rotations into the base cell's orientation).
_BASE_CELLS = {
    (0, -2, -2): (24, 0),
    (1, -1, 1): (23, 3),
    (1, 0, 1): (10, 0),
    (1, 0, 2): (24, 1),
    (5, 0, 2): (24, 3),
    (6, -2, -2): (24, 3),
    (6, -2, -1): (10, 3),
    (6, -1, -2): (37, 3),
    (6, -1, -1): (23, 0),
    (6, -1, 0): (11, 3),
    (6, 0, -1): (39, 0),
    (6, 0, 0): (25, 0),
    (10, 0, -1): (39, 3),
    (10, 1, -1): (23, 3),
    (10, 1, 0): (37, 0),
    (10, 2, 0): (24, 0),
}
_BASE_CELL_SPACING = 0.381966011250105
# H3 index digit for each direction, anticlockwise from the i axis.
_DIGITS = (4, 6, 2, 3, 1, 5)
# The only pentagon near Japan has no direction 1. On these faces, rotate clockwise to skip the missing direction.
_PENTAGON = 24
_GAP = _DIGITS.index(1)
_CLOCKWISE_FACES = (0, 1)

_J = np.exp(2j * np.pi / 3)


def h3_cell(lat: Column, lng: Column, resolution: int) -> Column:
    """Return the H3 cell id as a hexadecimal string, at a resolution from 1 to 15."""

    def to_cell_ids(lats: pa.Array, lngs: pa.Array) -> pa.Array:
        return pa.array(
            _compute_cell_ids(
                np.radians(lats.to_numpy()), np.radians(lngs.to_numpy()), resolution
            )
        )

    in_japan = is_in_japan(lat, lng)
    safe_coords = F.when(in_japan, lat).otherwise(35.0), F.when(
        in_japan, lng
    ).otherwise(139.0)
    return F.when(
        in_japan, F.lower(F.hex(F.arrow_udf(to_cell_ids, LongType())(*safe_coords)))
    )


def lattice_factor(azimuth: float, resolution: int) -> complex:
    """Return the factor from gnomonic (north - 1j * east) to lattice coordinates, given a face's i-axis azimuth."""
    return complex(
        np.exp(1j * azimuth)
        / _BASE_CELL_SPACING
        * np.prod(list(_refinement_factors(resolution).values()))
    )


def _refinement_factors(resolution: int) -> dict[int, complex]:
    return {
        level: 2 - _J if level % 2 else 3 + _J for level in range(resolution, 0, -1)
    }


def _project_to_nearest_face(
    lat: np.ndarray, lng: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest face and its gnomonic projection onto that face, in base cell units."""
    lat0, lng0, azimuth = np.array(list(FACES.values())).T[:, :, None]
    up = np.sin(lat0) * np.sin(lat) + np.cos(lat0) * np.cos(lat) * np.cos(lng - lng0)
    north = np.cos(lat0) * np.sin(lat) - np.sin(lat0) * np.cos(lat) * np.cos(lng - lng0)
    east = np.cos(lat) * np.sin(lng - lng0)
    nearest = up.argmax(axis=0)
    projected = np.exp(1j * azimuth) * (north - 1j * east) / up / _BASE_CELL_SPACING
    return np.array(list(FACES))[nearest], projected[nearest, np.arange(len(lat))]


def _nearest_lattice_point(z: np.ndarray) -> np.ndarray:
    row = np.floor(z.imag / _J.imag)
    below, above = (np.round((z - j * _J).real) + j * _J for j in (row, row + 1))
    return np.where(np.abs(z - below) <= np.abs(z - above), below, above)


def _compute_cell_ids(lat: np.ndarray, lng: np.ndarray, resolution: int) -> np.ndarray:
    face, projected = _project_to_nearest_face(lat, lng)
    factors = _refinement_factors(resolution)
    cell = _nearest_lattice_point(projected * np.prod(list(factors.values())))
    directions = {}
    leading_direction = np.full(len(lat), -1)
    for level, factor in factors.items():
        parent = _nearest_lattice_point(cell / factor)
        step, cell = cell - parent * factor, parent
        directions[level] = np.where(
            np.abs(step) < 0.5,
            -1,
            np.round(np.angle(step, deg=True) / 60).astype(int) % 6,
        )
        leading_direction = np.where(
            directions[level] < 0, leading_direction, directions[level]
        )

    base_cells, base_rotations = np.zeros((2, len(lat)), dtype=np.int64)
    for (face_id, i, j), (base_cell, num_rotations) in _BASE_CELLS.items():
        mask = (face == face_id) & (np.abs(cell - (i + j * _J)) < 0.5)
        base_cells[mask], base_rotations[mask] = base_cell, num_rotations

    rotations = ((base_cells == _PENTAGON) & (leading_direction == _GAP)) * np.where(
        np.isin(face, _CLOCKWISE_FACES), -1, 1
    )
    for rotation_index in range(base_rotations.max(initial=0)):
        rotations += rotation_index < base_rotations
        rotations += (base_cells == _PENTAGON) & (
            (leading_direction + rotations) % 6 == _GAP
        )

    cell_ids = (
        (1 << 59)
        | (resolution << 52)
        | (base_cells << 45)
        | ((1 << 3 * (15 - resolution)) - 1)
    )
    for level, direction in directions.items():
        cell_ids |= np.where(
            direction < 0, 0, np.array(_DIGITS)[(direction + rotations) % 6]
        ) << 3 * (15 - level)
    return cell_ids
