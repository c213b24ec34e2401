"""Executor-side NumPy helpers for the nearest-neighbour join: k-d partitioning and search within a cell."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

# Distances that agree to nine decimals count as tied.
TIE_SCALE = 1e9
_BITS_PER_CATEGORY = 8
_LEAF_POINTS = 64
_PAIRS_PER_BLOCK = 50_000


@dataclass(frozen=True)
class Points:
    """Numeric and hashed categorical features. Each category mismatch adds ``penalty`` to the squared distance."""

    numbers: np.ndarray
    categories: np.ndarray
    penalty: float

    def __len__(self) -> int:
        return len(self.numbers)

    @cached_property
    def axes(self) -> np.ndarray:
        """Coordinates on the candidate split axes: the numeric features, then the low bits of each category hash."""
        bits = (self.categories[:, :, None] >> np.arange(_BITS_PER_CATEGORY)) & 1
        n_bits = self.categories.shape[1] * _BITS_PER_CATEGORY
        return np.hstack(
            [self.numbers, bits.reshape(len(self), n_bits) * np.sqrt(self.penalty)]
        )

    def squared_distances(
        self, indices: np.ndarray, others: Points, among: np.ndarray
    ) -> np.ndarray:
        """Return squared distances from the points at ``indices`` (rows) to ``others`` at ``among`` (columns)."""
        squared = np.zeros((len(indices), len(among)))
        for left, right in zip(
            self.numbers[indices].T, others.numbers[among].T, strict=True
        ):
            squared += (left[:, None] - right) ** 2
        for left, right in zip(
            self.categories[indices].T, others.categories[among].T, strict=True
        ):
            squared += (left[:, None] != right) * self.penalty
        return squared

    def crossing(self, axis: int, offsets: np.ndarray) -> tuple[int, np.ndarray]:
        """Return the feature index for ``axis`` and the minimum it adds to squared distances across a split."""
        n_numeric = self.numbers.shape[1]
        if axis < n_numeric:
            return axis, offsets**2
        return n_numeric + (axis - n_numeric) // _BITS_PER_CATEGORY, np.full(
            len(offsets), self.penalty
        )


class Cells:
    """A k-d tree whose leaf cells each hold between ``least`` and roughly ``most`` of the given points."""

    def __init__(self, points: Points, least: int, most: int) -> None:
        self.cuts: dict[int, tuple[int, float, int]] = {}
        stack = [(0, points.axes)]
        while stack:
            node, coords = stack.pop()
            if len(coords) > most and (split := _find_best_split(coords, least)):
                axis, threshold = split
                child = 2 * len(self.cuts) + 1
                self.cuts[node] = (axis, threshold, child)
                goes_left = coords[:, axis] <= threshold
                stack += [(child, coords[goes_left]), (child + 1, coords[~goes_left])]

    def within_reach(
        self, points: Points, sq_radii: np.ndarray | None = None, slack: float = 0.0
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each cell with the indices of the points inside it or within their squared search radius of it.

        ``slack`` inflates the distance to numeric splits, since few points lie just beyond one. It does not apply
        to categorical splits, where every point on the other side may be exactly the penalty away.
        """
        sq_radii = np.full(len(points), -1.0) if sq_radii is None else sq_radii
        n_features = points.numbers.shape[1] + points.categories.shape[1]
        stack = [(0, np.arange(len(points)), np.zeros((len(points), n_features)))]
        while stack:
            node, indices, lower_bounds = stack.pop()
            if node not in self.cuts:
                yield node, indices
                continue
            axis, threshold, child = self.cuts[node]
            offsets = points.axes[indices, axis] - threshold
            feature, cost = points.crossing(axis, offsets * (1 + slack))
            far_bounds = lower_bounds.copy()
            far_bounds[:, feature] = np.maximum(lower_bounds[:, feature], cost)
            may_cross = far_bounds.sum(axis=1) <= sq_radii[indices]
            for side, inside in enumerate((offsets <= 0, offsets > 0)):
                if (mask := inside | may_cross).any():
                    stack.append(
                        (
                            child + side,
                            indices[mask],
                            np.where(inside[:, None], lower_bounds, far_bounds)[mask],
                        )
                    )


def _find_best_split(coords: np.ndarray, least: int) -> tuple[int, float] | None:
    """Return the axis and threshold that best combine an even split with a large median margin, or None."""
    sorted_coords = np.sort(coords, axis=0)
    n_left = np.arange(1, len(coords))
    smaller_side = np.where(
        sorted_coords[1:] > sorted_coords[:-1],
        np.minimum(n_left, len(coords) - n_left)[:, None],
        0,
    )
    best = smaller_side.argmax(axis=0)
    all_axes = np.arange(coords.shape[1])
    low = sorted_coords[best, all_axes]
    high = sorted_coords[best + 1, all_axes]
    balance = smaller_side[best, all_axes]
    thresholds = np.where((low + high) / 2 < high, (low + high) / 2, low)
    scores = np.where(
        balance >= least, balance * np.median(np.abs(coords - thresholds), axis=0), -1.0
    )
    axis = int(scores.argmax())
    return (axis, float(thresholds[axis])) if scores[axis] >= 0 else None


def find_k_nearest(
    references: Points, queries: Points, sq_radii: np.ndarray, count: int, slack: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each query's ``count`` nearest reference indices, their squared distances, and tightened ``sq_radii``.

    Ties are broken by the lowest reference index. Unfilled neighbour slots have an infinite distance.
    """
    tree = Cells(references, count, _LEAF_POINTS)
    leaf_members, sq_radii = dict(tree.within_reach(references)), sq_radii.copy()
    neighbours = np.zeros((len(queries), count), int)
    distances = np.full((len(queries), count), np.inf)

    def search_leaf(leaf: int, query_indices: np.ndarray) -> None:
        among = leaf_members[leaf]
        for block in np.array_split(
            query_indices, 1 + len(query_indices) * len(among) // _PAIRS_PER_BLOCK
        ):
            candidates = np.hstack(
                [neighbours[block], np.broadcast_to(among, (len(block), len(among)))]
            )
            squared = np.hstack(
                [distances[block], queries.squared_distances(block, references, among)]
            )
            top_k = np.lexsort((candidates, np.rint(squared * TIE_SCALE)))[:, :count]
            neighbours[block], distances[block] = (
                np.take_along_axis(arr, top_k, axis=1) for arr in (candidates, squared)
            )
            sq_radii[block] = np.minimum(
                sq_radii[block],
                distances[block, -1] * (1 + 1 / TIE_SCALE) + 2 / TIE_SCALE,
            )

    own_leaf = np.empty(len(queries), int)
    for leaf, query_indices in tree.within_reach(queries):
        own_leaf[query_indices] = leaf
        search_leaf(leaf, query_indices)
    for leaf, query_indices in tree.within_reach(queries, sq_radii, slack):
        search_leaf(leaf, query_indices[own_leaf[query_indices] != leaf])
    return neighbours, distances, sq_radii
