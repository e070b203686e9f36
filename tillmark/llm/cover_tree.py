"""Cover tree construction and dual-tree traversal over bounded blocks of unit vectors."""

from math import ceil, log2, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillmark.llm.buffers import concat_ranges

# A node covers ``points[start:stop]``, all within ``radius`` of its center, ``points[start]``.
# A single-point node is its own only child.
NODE_DTYPE = np.dtype(
    [
        ("start", "<i4"),
        ("stop", "<i4"),
        ("radius", "<f8"),
        ("first_child", "<i4"),
        ("children", "<i4"),
    ]
)
# Distances come from rounded cosines, so bounds are padded to avoid deciding borderline pairs.
DISTANCE_TOLERANCE = 1e-5

_LEAF_POINTS = 16


class CoverTree(NamedTuple):
    """The points in tree order and the nodes, root first."""

    points: np.ndarray
    nodes: np.ndarray


def cosine_to_distance(cosine: float | np.ndarray) -> float | np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def to_unit_vectors(column: pa.ChunkedArray) -> np.ndarray:
    """L2-normalize non-zero vectors of equal dimension and any magnitude into float64 rows."""
    vectors = column.combine_chunks().flatten().to_numpy().astype(np.float64)
    vectors = vectors.reshape(len(column), -1)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def build_tree(points: np.ndarray) -> tuple[CoverTree, np.ndarray]:
    """Build a cover tree and return it with the input index of each point in tree order.

    Each level has at most half the radius of the one above it. The children of a node cover it at
    that radius, their centers lie further apart than it, and the first shares its parent's center.
    """
    order = np.arange(len(points))
    spans = [(0, len(points))]
    nodes = []
    for index, (start, stop) in enumerate(spans):
        if stop - start == 1:
            nodes.append((start, stop, 0.0, index, 1))
            continue
        members = points[order[start:stop]]
        radius = float(cosine_to_distance((members @ members[0]).min()))
        if len(members) <= _LEAF_POINTS or radius < DISTANCE_TOLERANCE:
            sizes = np.ones(len(members), int)
        else:
            child_ids = assign_to_balls(
                members, 2.0 ** (ceil(log2(radius * (1 - DISTANCE_TOLERANCE))) - 1)
            )
            order[start:stop] = order[start:stop][np.argsort(child_ids, kind="stable")]
            sizes = (
                np.bincount(child_ids)
                if child_ids.any()
                else np.ones(len(members), int)
            )
        nodes.append((start, stop, radius, len(spans), len(sizes)))
        ends = start + np.cumsum(sizes)
        spans.extend(zip((ends - sizes).tolist(), ends.tolist()))
    return CoverTree(points[order], np.array(nodes, NODE_DTYPE)), order


def find_similar_pairs(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> np.ndarray:
    """Return an exact boolean matrix of point pairs with similarity of at least ``min_cosine``.

    A node pair is pruned when its distance lower bound exceeds the threshold, accepted in full when
    its upper bound is within the threshold, and otherwise expanded into its child pairs.
    """
    max_distance = sqrt(2 - 2 * min_cosine)
    adjacency = np.zeros((len(left.points), len(right.points)), bool)
    stack = [(left.nodes[:1], right.nodes[:1])]
    while stack:
        left_nodes, right_nodes = stack.pop()
        cosine = left.points[left_nodes["start"]] @ right.points[right_nodes["start"]].T
        left_is_point = _is_point(left_nodes)
        right_is_point = _is_point(right_nodes)
        rows, columns = np.nonzero(
            (cosine >= min_cosine) & left_is_point[:, None] & right_is_point
        )
        adjacency[left_nodes["start"][rows], right_nodes["start"][columns]] = True

        right_balls = right_nodes[~right_is_point]
        lower_bound = (
            cosine_to_distance(cosine[:, ~right_is_point][left_is_point])
            - right_balls["radius"]
        )
        if (is_candidate := lower_bound <= max_distance + DISTANCE_TOLERANCE).any():
            left_points = left_nodes[left_is_point][is_candidate.any(axis=1)]
            stack.append(
                (
                    left_points,
                    _get_children(right, right_balls[is_candidate.any(axis=0)]),
                )
            )

        for row in np.flatnonzero(~left_is_point):
            left_ball = left_nodes[row : row + 1]
            distance = cosine_to_distance(cosine[row])
            margin = left_ball["radius"] + right_nodes["radius"] + DISTANCE_TOLERANCE
            accepted = right_nodes[distance + margin <= max_distance]
            matched_indices = concat_ranges(
                accepted["start"], accepted["stop"] - accepted["start"]
            )
            adjacency[
                left_nodes["start"][row] : left_nodes["stop"][row], matched_indices
            ] = True
            if len(unresolved := right_nodes[abs(distance - max_distance) <= margin]):
                stack.append(
                    (_get_children(left, left_ball), _get_children(right, unresolved))
                )
    return adjacency


def assign_to_balls(points: np.ndarray, radius: float) -> np.ndarray:
    """Greedily assign each point to the first ball covering it, starting a new one if none does."""
    ball_ids, n_balls = np.full(len(points), -1), 0
    for center in range(len(points)):
        if ball_ids[center] < 0:
            tail = ball_ids[center:]
            tail[
                (tail < 0) & (points[center:] @ points[center] >= 1 - radius**2 / 2)
            ] = n_balls
            ball_ids[center], n_balls = n_balls, n_balls + 1
    return ball_ids


def _is_point(nodes: np.ndarray) -> np.ndarray:
    return nodes["stop"] - nodes["start"] == 1


def _get_children(tree: CoverTree, nodes: np.ndarray) -> np.ndarray:
    return tree.nodes[concat_ranges(nodes["first_child"], nodes["children"])]
