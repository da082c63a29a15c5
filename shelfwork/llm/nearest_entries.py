"""Incremental nearest-centroid assignment using norm-of-sum bounds (Newling and Fleuret, 2016).

Each point has an upper bound on the distance to its assigned centroid and a lower bound on the distance to any other.
A bound is stored with the iteration in which it was exact and is never loosened in place. Instead, it is adjusted on
demand by the centroids' net displacement since that iteration. A centroid that moves away and returns therefore adds
no slack, whereas a sum of per-iteration moves would keep growing. Distances are recomputed only for points whose
adjusted bounds overlap.

Points and centroids are integer-valued, so distances and ties are exact.
"""

import numpy as np

# Per-point state carried between iterations.
BOUNDS_DTYPE = np.dtype(
    [
        ("code", "u1"),
        ("upper_round", "u1"),
        ("lower_round", "u1"),
        ("upper", "<f4"),
        ("lower", "<f4"),
    ]
)

# Relative margin applied to stored bounds and displacements, large enough to absorb floating-point rounding error.
_MARGIN = 1e-6


def init_bounds(shape: tuple[int, ...]) -> np.ndarray:
    """Return initial bounds that do not prune any centroid."""
    bounds = np.zeros(shape, BOUNDS_DTYPE)
    bounds["upper"] = np.inf
    return bounds


def reassign(points: np.ndarray, bounds: np.ndarray, history: np.ndarray) -> int:
    """Assign each point to its nearest centroid in the latest codebook, updating ``bounds`` in place.

    Ties go to the lowest centroid index. ``history`` holds the codebooks, indexed by iteration, centroid and
    dimension. Returns the number of distances computed.
    """
    iteration = len(history) - 1
    centroids = history[-1]
    displacements = np.sqrt(squared_distances(history, centroids)) * (1 + _MARGIN)
    upper = bounds["upper"] + displacements[bounds["upper_round"], bounds["code"]]
    lower = (
        bounds["lower"]
        - _max_other_displacement(displacements)[bounds["lower_round"], bounds["code"]]
    )

    candidate_idx = np.flatnonzero(upper >= lower)
    assigned_sq_dist = squared_distances(
        points[candidate_idx], centroids[bounds["code"][candidate_idx]]
    )
    bounds["upper"][candidate_idx], bounds["upper_round"][candidate_idx] = (
        np.sqrt(assigned_sq_dist) * (1 + _MARGIN),
        iteration,
    )

    recompute_idx = candidate_idx[
        bounds["upper"][candidate_idx] >= lower[candidate_idx]
    ]
    bounds[recompute_idx] = _compute_exact_bounds(
        points[recompute_idx], centroids, iteration
    )
    return len(candidate_idx) + len(recompute_idx) * len(centroids)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances along the last axis, broadcasting ``points`` against ``centroids``."""
    differences = points - centroids
    return np.einsum("...c,...c->...", differences, differences)


def _compute_exact_bounds(
    points: np.ndarray, centroids: np.ndarray, iteration: int
) -> np.ndarray:
    """Compute exact bounds from each point's distances to all centroids."""
    distances = np.stack(
        [squared_distances(points, centroid) for centroid in centroids], axis=1
    )
    nearest_two = np.sqrt(np.sort(distances, axis=1)[:, :2])
    bounds = np.empty(len(points), BOUNDS_DTYPE)
    bounds["code"], bounds["upper_round"], bounds["lower_round"] = (
        distances.argmin(axis=1),
        iteration,
        iteration,
    )
    bounds["upper"] = nearest_two[:, 0] * (1 + _MARGIN)
    bounds["lower"] = nearest_two[:, 1:].min(axis=1, initial=np.inf) * (1 - _MARGIN)
    return bounds


def _max_other_displacement(displacements: np.ndarray) -> np.ndarray:
    """Return, for each iteration and centroid, the largest displacement of any other centroid."""
    second_largest, largest = np.sort(np.pad(displacements, ((0, 0), (1, 0))), axis=1)[
        :, -2:
    ].T[:, :, None]
    return np.where(displacements == largest, second_largest, largest)
