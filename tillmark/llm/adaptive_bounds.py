"""Nearest-centroid search across codebook updates, using adaptive bounds (Drake and Hamerly, 2012).

Distance bounds are integers rounded outward, and cases they cannot resolve fall back to exact
squared distances. Assignments therefore always match an exhaustive search, including ties.
"""

from typing import NamedTuple

import numpy as np


class Bounds(NamedTuple):
    """Distance bounds with one row per point, each tracking ``b`` runner-up centroids.

    ``entries`` holds the assigned centroid followed by the ``b`` next nearest, and ``upper`` bounds
    the distance to the assigned one. ``lower`` is non-decreasing: column ``j`` bounds the distance
    to every centroid except the first ``j + 1``, so there is one column per runner-up and a final
    one for all untracked centroids.
    """

    entries: np.ndarray
    upper: np.ndarray
    lower: np.ndarray


def compute_exact_bounds(
    points: np.ndarray, codebook: np.ndarray, rivals: int
) -> Bounds:
    """Compute tight bounds from the distances to all centroids."""
    sq_distances = (
        _squared_norms(points)[:, None]
        - 2 * points @ codebook.T
        + _squared_norms(codebook)
    )
    order = np.argsort(sq_distances, axis=1, kind="stable")
    order = order[:, np.minimum(np.arange(rivals + 2), len(codebook) - 1)]
    nearest_sq = np.take_along_axis(sq_distances, order, axis=1)
    return Bounds(
        order[:, :-1], _ceil_sqrt(nearest_sq[:, 0]), _floor_sqrt(nearest_sq[:, 1:])
    )


def update_bounds(
    points: np.ndarray,
    bounds: Bounds,
    old_codebook: np.ndarray,
    new_codebook: np.ndarray,
    rivals: int,
) -> tuple[Bounds, np.ndarray]:
    """Return bounds for the new codebook with ``rivals`` runners-up, and each point's search depth.

    The depth is the number of lower bounds that failed to prune. At 0 the point keeps its centroid,
    up to ``b`` it is compared with that many runners-up, and beyond that with the whole codebook.
    """
    entries, upper, lower = _loosen_bounds(
        bounds, _ceil_sqrt(_squared_norms(new_codebook - old_codebook))
    )
    unresolved = np.flatnonzero(upper >= lower[:, 0])
    upper[unresolved] = _ceil_sqrt(
        squared_errors(points[unresolved], new_codebook, entries[unresolved, 0])
    )
    depths = (lower <= upper[:, None]).sum(axis=1)
    num_tracked = entries.shape[1]
    for depth in range(1, num_tracked):
        rows = np.flatnonzero(depths == depth)
        candidates = np.sort(entries[rows, : depth + 1], axis=1)
        sq_distances = _squared_norms(points[rows, None] - new_codebook[candidates])
        order = np.argsort(sq_distances, axis=1, kind="stable")
        nearest_sq = np.take_along_axis(sq_distances, order, axis=1)
        entries[rows, : depth + 1] = np.take_along_axis(candidates, order, axis=1)
        upper[rows] = _ceil_sqrt(nearest_sq[:, 0])
        lower[rows, :depth] = np.minimum(
            _floor_sqrt(nearest_sq[:, 1:]), lower[rows, depth, None]
        )

    # Truncating is safe because any lower bound can serve as the final one. Added columns repeat
    # the last column until they are recomputed.
    column_indices = np.minimum(np.arange(rivals + 1), num_tracked - 1)
    resized = Bounds(entries[:, column_indices], upper, lower[:, column_indices])
    needs_full_search = depths == num_tracked
    for field, exact_values in zip(
        resized, compute_exact_bounds(points[needs_full_search], new_codebook, rivals)
    ):
        field[needs_full_search] = exact_values
    return resized, depths


def initial_bound_count(codebook_size: int) -> int:
    """Return the initial number of runner-up centroids to track."""
    return max(1, codebook_size // 4)


def adapt_bound_count(depth_counts: np.ndarray, codebook_size: int) -> int:
    """Choose how many runners-up to track next, given point counts for depths 0 to ``b + 1``.

    Each bound costs about one distance computation per point, and lets the points it prunes skip
    the remaining centroids. Picks the count with the highest net savings, or adds a bound if even
    the last one saves more than twice its cost.
    """
    depths = np.arange(1, len(depth_counts) - 1)
    savings = (
        depth_counts[depths] / max(depth_counts.sum(), 1) * (codebook_size - 1 - depths)
    )
    best_count = (
        depths[-1] + 1 if savings[-1] > 2 else depths[np.argmax(np.cumsum(savings - 1))]
    )
    return int(max(1, codebook_size // 8, min(best_count, codebook_size // 2)))


def squared_errors(
    points: np.ndarray, codebook: np.ndarray, chosen: np.ndarray
) -> np.ndarray:
    """Return the exact squared distance from each point to its assigned centroid."""
    return _squared_norms(points - codebook[chosen])


def _loosen_bounds(bounds: Bounds, drift: np.ndarray) -> Bounds:
    """Widen the bounds by each centroid's maximum drift, keeping lower bounds non-decreasing."""
    shifts = np.column_stack(
        [drift[bounds.entries[:, 1:]], np.full(len(bounds.upper), drift.max())]
    )
    lower = np.minimum.accumulate((bounds.lower - shifts)[:, ::-1], axis=1)[:, ::-1]
    upper = bounds.upper + drift[bounds.entries[:, 0]]
    return Bounds(bounds.entries.copy(), upper, np.maximum(lower, 0))


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)


def _floor_sqrt(squares: np.ndarray) -> np.ndarray:
    roots = np.sqrt(squares).astype(np.int64)
    roots -= roots * roots > squares
    return roots + ((roots + 1) * (roots + 1) <= squares)


def _ceil_sqrt(squares: np.ndarray) -> np.ndarray:
    roots = _floor_sqrt(squares)
    return roots + (roots * roots < squares)
