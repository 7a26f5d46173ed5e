"""Voronoi partitioning for the nearest-neighbour join: pivot selection, score bounds and query grouping.

Scaling a query does not change its best matches, and the angle between vectors is a metric. So
pivots are unit vectors, and scores are bounded per unit of query norm by the triangle inequality
on angles. A zero vector has no direction, and is treated as opposite to every pivot.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Widens every angular bound by far more than the rounding error of `arccos`.
_BOUND_TOLERANCE = 1e-5

_KMEANS_ITERATIONS = 5


class CellSummaries(NamedTuple):
    """Per-cell statistics: count and maximum angle to the pivot for rows and queries, and min/max row norm."""

    n_rows: np.ndarray
    radius: np.ndarray
    n_queries: np.ndarray
    query_radius: np.ndarray
    shortest: np.ndarray
    longest: np.ndarray


class CellRepresentatives(NamedTuple):
    """The few rows of each cell with the largest projection onto its pivot."""

    cell: np.ndarray
    angle: np.ndarray
    length: np.ndarray


def choose_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Return the sample's spherical k-means centroids as unit vectors. There is always at least one."""
    unit_vectors = _to_unit_vectors(sample)
    pivots = (
        unit_vectors[:n_pivots] if len(unit_vectors) else np.eye(1, sample.shape[1])
    )
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(pivots)
        np.add.at(sums, (unit_vectors @ pivots.T).argmax(axis=1), unit_vectors)
        pivots = _to_unit_vectors(sums) if sums.any() else pivots
    return pivots


def to_polar(vectors: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's norm and its angle to each pivot."""
    vectors = vectors.astype(np.float64)
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = np.where(
        norms > 0, vectors @ pivots.T / np.maximum(norms, np.finfo(float).tiny), -1
    )
    return norms[:, 0], np.arccos(cosines.clip(-1, 1))


@dataclass(frozen=True)
class QueryGroups:
    """The cells that contain queries, ordered by group, with a lower bound on each cell's top-k scores."""

    cells: np.ndarray
    group_starts: np.ndarray
    pivots: np.ndarray
    radii: np.ndarray
    floors: np.ndarray

    @classmethod
    def plan(
        cls,
        pivots: np.ndarray,
        summaries: CellSummaries,
        reps: CellRepresentatives,
        k: int,
        group_size: int,
    ) -> QueryGroups:
        """Group the query cells and compute their score lower bounds.

        A cell's bound is the score that k + 1 representatives are guaranteed to reach for any of its
        queries. The extra one is needed because a representative may be the query itself.
        """
        _, pivot_angles = to_polar(pivots, pivots)
        cells, group_starts = _group_nearby_cells(
            pivot_angles, summaries.n_queries, group_size
        )
        radii = summaries.query_radius[cells]
        lower_bounds = np.full(len(cells), -np.inf)
        if len(reps.cell) > k:
            for i, cell in enumerate(cells):
                max_angles = (
                    radii[i]
                    + pivot_angles[cell, reps.cell]
                    + reps.angle
                    + _BOUND_TOLERANCE
                )
                lower_bounds[i] = np.partition(
                    reps.length * np.cos(np.minimum(max_angles, np.pi)), -k - 1
                )[-k - 1]
        return cls(
            cells,
            group_starts,
            pivots[cells],
            radii,
            lower_bounds - np.abs(lower_bounds) * _BOUND_TOLERANCE,
        )

    def needing(self, vectors: np.ndarray) -> np.ndarray:
        """Return a (vector, group) mask of whether the vector could be a top-k match for a query in the group."""
        norms, angles = to_polar(vectors, self.pivots)
        return self._reach_floor(angles, norms, norms)

    def most_rows_needed(
        self, pivots: np.ndarray, summaries: CellSummaries
    ) -> np.ndarray:
        """Return an upper bound on each group's candidate row count, using only the cell summaries."""
        _, angles = to_polar(pivots, self.pivots)
        min_angles = angles - summaries.radius[:, None]
        return summaries.n_rows @ self._reach_floor(
            min_angles, summaries.shortest, summaries.longest
        )

    def _reach_floor(
        self, angles: np.ndarray, min_norms: np.ndarray, max_norms: np.ndarray
    ) -> np.ndarray:
        cosines = np.cos(np.maximum(angles - self.radii - _BOUND_TOLERANCE, 0))
        upper_bounds = cosines * np.where(
            cosines > 0, max_norms[:, None], min_norms[:, None]
        )
        return np.logical_or.reduceat(
            upper_bounds >= self.floors, self.group_starts, axis=1
        )


def _to_unit_vectors(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors[vectors.any(axis=1)].astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _group_nearby_cells(
    angles: np.ndarray, n_queries: np.ndarray, group_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily group nearby query cells, so that each group has one cell or at most `group_size` queries."""
    remaining = np.flatnonzero(n_queries)
    ordered_cells = []
    group_starts = []
    while len(remaining):
        remaining = remaining[
            np.argsort(angles[remaining[-1], remaining], kind="stable")
        ]
        n_cells = max(
            np.searchsorted(np.cumsum(n_queries[remaining]), group_size, side="right"),
            1,
        )
        group_starts.append(len(ordered_cells))
        ordered_cells.extend(remaining[:n_cells])
        remaining = remaining[n_cells:]
    return np.array(ordered_cells), np.array(group_starts)
