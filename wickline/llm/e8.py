"""Locality-sensitive hashing with the E8 lattice (Jégou et al., 2008).

E8 consists of the points whose eight coordinates are all integers or all half-integers and have an even sum. Its
Voronoi cells are more spherical than cubes, so at the same cell volume they separate fewer close pairs.
"""

import math
from dataclasses import dataclass, replace
from itertools import product

import numpy as np

from wickline.llm.blocks import mix64

CELL_STRANGERS = 0.1

# Per-coordinate variance of a point distributed uniformly in an E8 cell.
_CELL_VARIANCE = 929 / 12_960
# Each block has about 46% recall at the distance threshold. Scaling the table count by this factor compensates.
_TABLES_PER_BLOCK = 2.3
_MAX_BLOCKS = 7
_BATCH_ROWS = 64
_VECTOR_STEPS = 2.0**20
_PROJECTION_STEPS = 2.0**12


def _generate_root_vectors() -> np.ndarray:
    points = np.array([*product((-1, 0, 1), repeat=8), *product((-0.5, 0.5), repeat=8)])
    return points[(np.square(points).sum(axis=1) == 2) & (points.sum(axis=1) % 2 == 0)]


NEIGHBOURS = _generate_root_vectors()


def _nearest_d8_point(points: np.ndarray) -> np.ndarray:
    """Return the nearest integer points with an even sum.

    If rounding gives an odd sum, the coordinate with the largest error is rounded the other way.
    """
    rounded = np.rint(points)
    errors = points - rounded
    is_max_error = np.arange(8) == np.abs(errors).argmax(axis=-1, keepdims=True)
    return rounded + is_max_error * (
        rounded.sum(axis=-1, keepdims=True) % 2
    ) * np.where(errors < 0, -1, 1)


def nearest_e8_point(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point along the last axis, using the decoder of Conway and Sloane (1982)."""
    integer = _nearest_d8_point(points)
    half_integer = _nearest_d8_point(points - 0.5) + 0.5
    integer_error, half_error = (
        np.square(points - p).sum(axis=-1, keepdims=True)
        for p in (integer, half_integer)
    )
    return np.where(integer_error <= half_error, integer, half_integer)


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH: each table randomly projects a unit vector to ``blocks`` 8-D points and decodes them to E8.

    ``cell_width`` is the lattice scale, as a multiple of the distance threshold. With the defaults, the collision
    probability is about 99% for a pair at that distance and about 0.03% for an unrelated pair. More blocks lower both
    probabilities; more tables, more probes or wider cells raise them.
    """

    tables: int = 14
    blocks: int = 3
    probes: int = 2
    cell_width: float = 6.7
    seed: int = 0

    @classmethod
    def sized_for(cls, n_vectors: int, radius: float) -> "LatticeHash":
        """Size a hash for ``n_vectors``, targeting at most ``CELL_STRANGERS`` unrelated vectors per cell.

        Recall is at least the default's. With a fixed block count, false positives would grow quadratically with the
        vector count. At a cosine of 0.93, each extra block supports 70 times as many vectors for 2.3 times the keys.
        No block is added if it would cost more than it saves.
        """
        hashing = cls()
        # Probability that two orthogonal unit vectors collide in one block, using a normal approximation.
        collision_prob = (
            4 * math.pi * ((hashing.cell_width * radius) ** -2 + _CELL_VARIANCE)
        ) ** -4
        reduces_cost = collision_prob * _TABLES_PER_BLOCK**2 < 1
        while (
            reduces_cost
            and hashing.blocks < _MAX_BLOCKS
            and n_vectors * collision_prob**hashing.blocks > CELL_STRANGERS
        ):
            hashing = replace(
                hashing,
                blocks=hashing.blocks + 1,
                tables=math.ceil(hashing.tables * _TABLES_PER_BLOCK),
            )
        return hashing

    def cells(
        self, unit_vectors: np.ndarray, radius: float, tables: int | None = None
    ) -> np.ndarray:
        """Return cell keys indexed by vector, table and probe: the primary cell first, then the nearest neighbours.

        Operands are quantized so that products are exact and keys are reproducible across machines.
        If ``tables`` is given, only the first ``tables`` hash tables are computed.
        """
        rng = np.random.RandomState(self.seed)
        full_shape = (self.tables, self.blocks, 8)
        tables = tables or self.tables
        shape = (tables, self.blocks, 8)
        projection = rng.standard_normal((unit_vectors.shape[1], np.prod(full_shape)))[
            :, : np.prod(shape)
        ]
        projection = (
            np.rint(projection / (self.cell_width * radius) * _PROJECTION_STEPS)
            / _PROJECTION_STEPS
        )
        shifts = (
            rng.randint(0, int(2 * _VECTOR_STEPS), full_shape)[:tables] / _VECTOR_STEPS
        )
        multipliers = rng.randint(0, 2**64, full_shape, np.uint64)[:tables]
        salts = mix64(multipliers[:, 0, 0])
        # Keys are linear in the lattice point, so each neighbour's key differs by a constant.
        key_deltas = (multipliers @ _to_integer_coordinates(NEIGHBOURS).T).reshape(
            tables, -1
        )

        keys = np.empty((len(unit_vectors), tables, 1 + self.probes), np.uint64)
        for start in range(0, len(unit_vectors), _BATCH_ROWS):
            rows = slice(start, start + _BATCH_ROWS)
            points = (
                np.rint(unit_vectors[rows] * _VECTOR_STEPS) / _VECTOR_STEPS @ projection
            ).reshape(-1, *shape) + shifts
            lattice_points = nearest_e8_point(points)
            keys[rows, :, 0] = (
                _to_integer_coordinates(lattice_points) * multipliers
            ).sum(axis=(2, 3)) + salts
            probe_scores = (
                (points - lattice_points).reshape(-1, 8) @ NEIGHBOURS.T
            ).reshape(len(points), tables, -1)
            for probe in range(1, 1 + self.probes):
                nearest = probe_scores.argmax(axis=2)
                keys[rows, :, probe] = (
                    keys[rows, :, 0] + key_deltas[np.arange(tables), nearest]
                )
                np.put_along_axis(probe_scores, nearest[..., None], -np.inf, axis=2)
        return keys.view(np.int64)


def _to_integer_coordinates(points: np.ndarray) -> np.ndarray:
    return (2 * points).astype(np.int64).view(np.uint64)


def find_first_shared_cells(
    cells: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the first cell in which each pair of rows of ``cells`` collides, or 0 if there is none.

    A pair collides when one row's primary cell is the other's primary cell or one of its probes.
    """
    shared_cells = np.zeros(len(left), np.int64)
    pending = np.arange(len(left))
    for table in range(cells.shape[1]):
        for probe in range(cells.shape[2]):
            for primary_rows, probe_rows in ((left, right), (right, left)):
                primary_cells = cells[primary_rows[pending], table, 0]
                collides = primary_cells == cells[probe_rows[pending], table, probe]
                shared_cells[pending[collides]] = primary_cells[collides]
                pending = pending[~collides]
        if not len(pending):
            break
    return shared_cells
