"""Cover trees over unit vectors, with a dual-tree traversal to find all pairs within a radius.

Based on Beygelzimer, Kakade and Langford (ICML 2006), with separation enforced between siblings and
the exact covering radius stored for each node. Nodes are compared in tiles so that distances can
be computed by matrix multiplication.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from kerbflow.llm.support import arrays

# Exceeds the floating-point error of a distance computed from a dot product.
DISTANCE_TOLERANCE = 1e-6

_DIAMETER = 2.0
_MIN_RADIUS = 1 / 64
_TILE_SIZE = 64


class _Level(NamedTuple):
    """One tree level. Node ``n`` covers the points ``offsets[n]:offsets[n + 1]`` in leaf order."""

    offsets: np.ndarray
    centres: np.ndarray
    radii: np.ndarray


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise squared distances between the rows of ``left`` and ``right``."""
    sq_distances = (-2 * left) @ right.T
    sq_distances += np.einsum("ij,ij->i", left, left)[:, None]
    sq_distances += np.einsum("ij,ij->i", right, right)
    return np.maximum(sq_distances, 0, out=sq_distances)


def assign_centres(points: np.ndarray, radius: float) -> np.ndarray:
    """Greedily assign each point to a centre within ``radius`` and return the centre indices.

    Centres are more than ``radius`` apart, and the first point is always a centre.
    """
    assignments = np.empty(len(points), np.int64)
    uncovered = np.arange(len(points))
    while len(uncovered):
        candidates = uncovered[:_TILE_SIZE]
        is_close = squared_distances(points[candidates], points[uncovered]) <= radius**2
        covers_later = np.triu(is_close[:, : len(candidates)], 1)
        is_centre = np.ones(len(candidates), bool)
        for position in np.flatnonzero(covers_later.any(axis=1)):
            if is_centre[position]:
                is_centre &= ~covers_later[position]
        coverage = is_close[is_centre]
        is_covered = coverage.any(axis=0)
        assignments[uncovered[is_covered]] = candidates[is_centre][
            coverage[:, is_covered].argmax(axis=0)
        ]
        uncovered = uncovered[~is_covered]
    return assignments


class CoverTree:
    """Cover tree whose radius halves per level until below ``search_radius``. Leaves are points."""

    def __init__(self, points: np.ndarray, search_radius: float) -> None:
        self.points = points
        self._order = np.arange(len(points))
        self.levels = [self._level(np.array([0, len(points)]))]
        radius = _DIAMETER
        while radius >= max(search_radius, _MIN_RADIUS):
            radius /= 2
            self.levels.append(self._split(self.levels[-1], radius))
        self.levels.append(self._level(np.arange(len(points) + 1)))

    def children(self, depth: int, nodes: np.ndarray) -> np.ndarray:
        """Return the indices of the children of ``nodes`` in the next level."""
        parent_offsets = self.levels[depth].offsets
        child_offsets = self.levels[depth + 1].offsets
        starts = child_offsets.searchsorted(parent_offsets[nodes])
        return arrays.concat_ranges(
            starts, child_offsets.searchsorted(parent_offsets[nodes + 1]) - starts
        )

    def _level(self, offsets: np.ndarray) -> _Level:
        """Build a level from node offsets, centring each node on its first point."""
        centres = self._order[offsets[:-1]]
        deltas = (
            self.points[self._order] - self.points[np.repeat(centres, np.diff(offsets))]
        )
        radii = np.maximum.reduceat(np.linalg.norm(deltas, axis=1), offsets[:-1])
        return _Level(offsets, centres, radii)

    def _split(self, level: _Level, radius: float) -> _Level:
        """Split each node into children of ``radius``. The first inherits its parent's centre."""
        boundaries = [level.offsets]
        for node in np.flatnonzero(level.radii > radius):
            start, end = level.offsets[node : node + 2]
            members = self._order[start:end]
            assignments = assign_centres(self.points[members], radius)
            child_order = np.lexsort(
                [assignments != np.arange(len(members)), assignments]
            )
            self._order[start:end] = members[child_order]
            boundaries.append(start + arrays.find_run_offsets(assignments[child_order]))
        return self._level(arrays.sorted_distinct(np.concatenate(boundaries)))


def find_pairs_within_radius(
    left: CoverTree, right: CoverTree, radius: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the indices and distances of all point pairs within ``radius + DISTANCE_TOLERANCE``.

    Traverses both trees together, pruning node pairs whose centres are farther apart than
    ``radius`` plus their covering radii. In a self-join (``left is right``), each pair occurs once.
    """

    def traverse(
        depth: int, left_nodes: np.ndarray, right_nodes: np.ndarray
    ) -> Iterator[tuple]:
        left_level = left.levels[depth]
        right_level = right.levels[depth]
        right_points = right.points[right_level.centres[right_nodes]]
        for start in range(0, len(left_nodes), _TILE_SIZE):
            tile = left_nodes[start : start + _TILE_SIZE]
            distances = np.sqrt(
                squared_distances(left.points[left_level.centres[tile]], right_points)
            )
            is_candidate = distances <= left_level.radii[tile, None] + (
                right_level.radii[right_nodes] + radius + DISTANCE_TOLERANCE
            )
            if left is right:
                is_candidate &= (
                    left_level.offsets[tile, None]
                    < right_level.offsets[right_nodes + 1] - 1
                )
            if depth == len(left.levels) - 1:
                rows, columns = is_candidate.nonzero()
                yield left_level.centres[tile[rows]], right_level.centres[
                    right_nodes[columns]
                ], distances[is_candidate]
            elif is_candidate.any():
                left_children = left.children(depth, tile[is_candidate.any(axis=1)])
                right_children = right.children(
                    depth, right_nodes[is_candidate.any(axis=0)]
                )
                yield from traverse(depth + 1, left_children, right_children)

    root = np.zeros(1, np.int64)
    return traverse(0, root, root)
