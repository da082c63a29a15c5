"""Plan sequence packing from a length histogram using non-negative least squares (Krell et al., 2021).

Runtime and plan size depend on the sequence capacity, not on the number of chunks.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass
from operator import attrgetter

import numpy as np

# Maximum number of chunks per pattern, and the number of buckets that chunk lengths are quantized into.
PATTERN_DEPTH = 3
LENGTH_STEPS = 256


@dataclass(frozen=True)
class Layout:
    """A group of ``count`` sequences, each with the same ordered ``(length, repeats)`` runs and ``room`` free tokens."""

    count: int
    room: int
    runs: tuple[tuple[int, int], ...] = ()

    def fill(
        self, length: int, repeats: int, remaining: np.ndarray
    ) -> tuple["Layout", "Layout"]:
        """Add a run to as many sequences as possible, consuming ``remaining``; return (extended, unchanged) layouts."""
        n_filled = min(self.count, int(remaining[length]) // repeats)
        remaining[length] -= n_filled * repeats
        filled = Layout(
            n_filled, self.room - length * repeats, (*self.runs, (length, repeats))
        )
        return filled, Layout(self.count - n_filled, self.room, self.runs)


def plan_layouts(
    histogram: np.ndarray, depth: int = PATTERN_DEPTH, steps: int = LENGTH_STEPS
) -> list[Layout]:
    """Return layouts holding exactly ``histogram[n]`` chunks of each length n; the last index is the capacity."""
    remaining = histogram.copy()
    return pack_best_fit(fit_layouts(remaining, depth, steps), remaining)


def fit_layouts(
    remaining: np.ndarray, depth: int = PATTERN_DEPTH, steps: int = LENGTH_STEPS
) -> list[Layout]:
    """Solve for each pattern's repeat count, round down, and fill the resulting layouts by consuming ``remaining``."""
    capacity = len(remaining) - 1
    steps = min(steps, capacity)
    length_to_bucket = np.maximum(
        np.rint(np.arange(capacity + 1) * steps / capacity).astype(int), 1
    )
    bucket_max_length = (
        np.searchsorted(length_to_bucket, np.arange(steps + 1), "right") - 1
    )
    patterns = np.array(
        [
            (*parts, *[0] * (depth - len(parts)))
            for parts in _integer_partitions(steps, depth, steps)
        ]
    )
    matrix = (patterns[None] == np.arange(1, steps + 1)[:, None, None]).sum(
        axis=2, dtype=float
    )
    # Weight residuals by length, since long leftover chunks are harder to place than short ones.
    weights = np.arange(1, steps + 1) / steps
    repeats = non_negative_least_squares(
        matrix * weights[:, None],
        np.bincount(length_to_bucket, remaining)[1:] * weights,
    )
    repeats = np.floor(repeats + 1e-6).astype(np.int64)
    return [
        layout
        for pattern, count in zip(patterns[repeats > 0], repeats[repeats > 0].tolist())
        for layout in _fill_layout(
            Layout(count, capacity),
            [*bucket_max_length[pattern[pattern > 0][:-1]], capacity],
            remaining,
        )
    ]


def pack_best_fit(layouts: list[Layout], remaining: np.ndarray) -> list[Layout]:
    """Pack the ``remaining`` chunks using best-fit decreasing, opening new sequences as needed."""
    by_room = attrgetter("room")
    layouts = sorted(layouts, key=by_room)
    for length in np.flatnonzero(remaining)[::-1].tolist():
        while n_remaining := int(remaining[length]):
            index = bisect_left(layouts, length, key=by_room)
            best_fit = (
                layouts.pop(index)
                if index < len(layouts)
                else Layout(n_remaining, len(remaining) - 1)
            )
            for layout in best_fit.fill(
                length, min(best_fit.room // length, n_remaining), remaining
            ):
                if layout.count and layout.runs:
                    insort(layouts, layout, key=by_room)
    return layouts


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Find the x >= 0 that minimizes ``||matrix @ x - target||`` using the Lawson-Hanson active-set method.

    The solution has at most as many positive entries as the matrix has rows.
    """
    solution = np.zeros(matrix.shape[1])
    passive_set = np.zeros(0, int)
    norms = np.linalg.norm(matrix, axis=0)
    tolerance = 1e-8 * np.linalg.norm(target)
    for _ in range(10 * len(matrix)):
        neg_gradient = (
            (target - matrix[:, passive_set] @ solution[passive_set]) @ matrix / norms
        )
        neg_gradient[passive_set] = 0
        if neg_gradient.max() <= tolerance:
            break
        passive_set = np.append(passive_set, neg_gradient.argmax())
        while ((trial := _least_squares(matrix[:, passive_set], target)) < 0).any():
            step_sizes = np.divide(
                solution[passive_set],
                solution[passive_set] - trial,
                out=np.ones(len(passive_set)),
                where=trial < 0,
            )
            solution[passive_set] += step_sizes.min() * (trial - solution[passive_set])
            solution[passive_set[step_sizes.argmin()]] = 0
            passive_set = np.delete(passive_set, step_sizes.argmin())
        solution[passive_set] = trial
    return solution


def _least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    return np.linalg.solve(
        matrix.T @ matrix + 1e-14 * np.eye(matrix.shape[1]), matrix.T @ target
    )


def _integer_partitions(
    total: int, max_parts: int, max_value: int
) -> Iterator[tuple[int, ...]]:
    """Yield all partitions of ``total`` into at most ``max_parts`` non-increasing parts, none above ``max_value``."""
    if total == 0:
        yield ()
    elif max_parts:
        for first in range(min(total, max_value), (total - 1) // max_parts, -1):
            yield from (
                (first, *rest)
                for rest in _integer_partitions(total - first, max_parts - 1, first)
            )


def _fill_layout(
    initial: Layout, max_lengths: list[int], remaining: np.ndarray
) -> list[Layout]:
    """For each limit in ``max_lengths``, add to every sequence the longest remaining chunk that is within it and fits.

    Sequences that are not filled exactly are discarded, and their chunks are returned to ``remaining``.
    """
    layouts = [initial]
    for max_length in max_lengths:
        extended = []
        for pending in layouts:
            while pending.count and len(
                candidates := np.flatnonzero(
                    remaining[: min(max_length, pending.room) + 1]
                )
            ):
                filled, pending = pending.fill(int(candidates[-1]), 1, remaining)
                extended.append(filled)
            if pending.count:
                extended.append(pending)
        layouts = extended
    for layout in layouts:
        for length, _ in layout.runs if layout.room else ():
            remaining[length] += layout.count
    return [layout for layout in layouts if not layout.room]
