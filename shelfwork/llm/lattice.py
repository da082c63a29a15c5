"""Locality-sensitive hashing (LSH) with the E8 lattice, the best known lattice quantizer in eight dimensions."""

from dataclasses import dataclass
from itertools import accumulate, product
from math import acos, ceil, comb, log, pi, sqrt

import numpy as np

# The 240 shortest lattice vectors: the offsets from a Voronoi cell to the cells that share a face with it.
ROOTS = np.array(
    [root for root in product((-1, 0, 1), repeat=8) if root.count(0) == 6]
    + [root for root in product((-0.5, 0.5), repeat=8) if sum(root) % 2 == 0],
    np.float32,
)

# Each probe adds a row to the shuffle. For a given recall, probing one neighbour per table shuffles the fewest rows.
N_PROBES = 2

# Ratio of cell width to search radius. At this ratio, each extra block needs less than 50% more tables.
WIDTH_PER_DISTANCE = 14

# Unrelated embeddings are rarely orthogonal, so hash length is chosen assuming they have this cosine similarity.
UNRELATED_COSINE = 0.35

_N_TRIALS = 10_000


def nearest_points(points: np.ndarray) -> np.ndarray:
    """Quantize each 8-vector to E8 by taking the closer of its D8 and D8 + 1/2 points (Conway and Sloane, 1982)."""
    integer = _nearest_with_even_sum(points)
    half_integer = _nearest_with_even_sum(points - 0.5) + 0.5
    is_integer_closer = (
        np.einsum(
            "...c,...c->...",
            half_integer - integer,
            2 * points - integer - half_integer,
        )
        <= 0
    )
    return np.where(is_integer_closer[..., None], integer, half_integer)


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH. Each table randomly projects a unit vector to ``8 * n_blocks`` coordinates in ``width`` units.

    Two vectors *collide* in a table if either probes the cell that contains the other.
    """

    n_tables: int
    n_blocks: int
    width: float

    @classmethod
    def finding(
        cls, threshold: float, miss_rate: float, n_blocks: int
    ) -> "LatticeHash":
        """Create a hash with enough tables for a false negative rate of ``miss_rate`` at a cosine of ``threshold``."""
        left_keys, right_keys = _simulate_cells(n_blocks, 1 / WIDTH_PER_DISTANCE)
        n_tables = log(miss_rate) / log(
            1 - _smoothed_rate(cells_collide(left_keys, right_keys))
        )
        return cls(ceil(n_tables), n_blocks, _cell_width(threshold))

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return keys indexed by (vector, table, probe): the containing cell first, then its nearest neighbours."""
        keys = np.empty((len(unit_vectors), self.n_tables, N_PROBES), np.int64)
        for table in range(self.n_tables):
            rng = np.random.default_rng([table, unit_vectors.shape[1]])
            n_coordinates = 8 * self.n_blocks
            points = unit_vectors.astype(np.float32) @ rng.standard_normal(
                (unit_vectors.shape[1], n_coordinates), np.float32
            )
            keys[:, table] = _probed_cells(
                points / self.width + 2 * rng.random(n_coordinates, np.float32)
            )
        return keys


def collision_reduction_per_block(threshold: float) -> float:
    """Estimate the factor by which each block reduces collisions of unrelated vectors (about 16 at cosine 0.98)."""
    left_keys, right_keys = _simulate_cells(
        1, _cosine_to_euclidean(UNRELATED_COSINE) / _cell_width(threshold)
    )
    return 1 / _smoothed_rate(left_keys[:, 0] == right_keys[:, 0])


def cells_collide(left_keys: np.ndarray, right_keys: np.ndarray) -> np.ndarray:
    """Return whether two vectors collide, given their cell keys with probes along the last axis."""
    return (
        (left_keys[..., :1] == right_keys) | (left_keys == right_keys[..., :1])
    ).any(axis=-1)


def simhash_signatures(unit_vectors: np.ndarray) -> np.ndarray:
    """Return a 64-bit SimHash signature for each vector, with one bit per random hyperplane."""
    hyperplanes = np.random.default_rng(unit_vectors.shape[1]).standard_normal(
        (unit_vectors.shape[1], 64)
    )
    return np.packbits(unit_vectors @ hyperplanes > 0).view(np.int64)


def max_hamming_distance(threshold: float, miss_rate: float) -> int:
    """Return the Hamming distance exceeded by at most ``miss_rate`` of the pairs at a cosine of ``threshold``."""
    flip_prob = acos(threshold) / pi
    cdf = accumulate(
        comb(64, n_bits) * flip_prob**n_bits * (1 - flip_prob) ** (64 - n_bits)
        for n_bits in range(64)
    )
    return sum(prob < 1 - miss_rate for prob in cdf)


def _probed_cells(coordinates: np.ndarray) -> np.ndarray:
    points = coordinates.reshape(len(coordinates), -1, 8)
    centres = nearest_points(points)
    probe_scores = ((points - centres).reshape(-1, 8) @ ROOTS.T).reshape(
        len(points), -1
    )
    # Keys are linear in the coordinates, so each neighbour's key differs by a fixed delta.
    multipliers = np.random.default_rng(0).integers(1 << 62, size=points.shape[1:])
    key_deltas = (multipliers @ (2 * ROOTS.T).astype(np.int64)).ravel()
    keys = [
        (2 * centres).astype(np.int64).reshape(len(points), -1) @ multipliers.ravel()
    ]
    for _ in range(N_PROBES - 1):
        neighbours = probe_scores.argmax(axis=1)
        probe_scores[np.arange(len(points)), neighbours] = -np.inf
        keys.append(keys[0] + key_deltas[neighbours])
    return np.column_stack(keys)


def _simulate_cells(n_blocks: int, distance: float) -> tuple[np.ndarray, np.ndarray]:
    """Simulate the cell keys of two vectors ``distance`` cell widths apart over many random projections."""
    rng = np.random.default_rng(0)
    shape = (_N_TRIALS, 8 * n_blocks)
    points = 2 * rng.random(shape, np.float32)
    return _probed_cells(points), _probed_cells(
        points + distance * rng.standard_normal(shape, np.float32)
    )


def _smoothed_rate(outcomes: np.ndarray) -> float:
    return float(outcomes.sum() + 1) / (len(outcomes) + 2)


def _cell_width(threshold: float) -> float:
    return WIDTH_PER_DISTANCE * max(_cosine_to_euclidean(threshold), 1e-3)


def _cosine_to_euclidean(cosine: float) -> float:
    return sqrt(2 - 2 * cosine)


def _nearest_with_even_sum(points: np.ndarray) -> np.ndarray:
    """Quantize to D8: round, and if the sum is odd, round the coordinate with the largest error the other way."""
    rounded = np.rint(points)
    errors = points - rounded
    is_max_error = np.arange(8) == np.abs(errors).argmax(axis=-1)[..., None]
    return rounded + is_max_error * np.copysign(
        np.einsum("...c->...", rounded)[..., None] % 2, errors
    )
