"""A vantage-point tree over distinct 64-bit fingerprints, with vectorised batch queries."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

ALL_BITS = 2**64 - 1
_VANTAGE_TRIALS = 8
_TRIAL_SAMPLE_SIZE = 256
_MIN_SPLIT_FRACTION = 0.2


class HammingMetric(NamedTuple):
    """Hamming distance over the bits in ``mask``. ``reach`` is the maximum such distance for a matching pair."""

    mask: int
    reach: int

    def distance(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.bitwise_count((left ^ right) & np.uint64(self.mask))


class _SplitNode(NamedTuple):
    """An internal node. Points within ``radius`` of ``vantage`` go ``inside``. Each child is a node or a leaf index."""

    metric: HammingMetric
    vantage: np.uint64
    radius: int
    inside: _SplitNode | int
    outside: _SplitNode | int


def _choose_vantage_point(
    points: np.ndarray, metric: HammingMetric
) -> tuple[np.uint64, int, np.ndarray]:
    """Return the candidate with the highest distance variance, the most balanced split radius, and the inside mask."""
    candidates = points[:: max(len(points) // _VANTAGE_TRIALS, 1)]
    variances = metric.distance(
        candidates[:, None], points[:: max(len(points) // _TRIAL_SAMPLE_SIZE, 1)]
    ).var(axis=1)
    vantage = candidates[variances.argmax()]
    distances = metric.distance(points, vantage)
    radius = int(np.abs(2 * np.cumsum(np.bincount(distances)) - len(points)).argmin())
    return vantage, radius, distances <= radius


class VantagePointTree:
    """A tree that recursively partitions points until each leaf holds at most ``leaf_size`` of them.

    Each node uses the first of ``metrics`` that gives a balanced split. The last metric must cover all bits, so that
    it can split any set of distinct points.
    """

    def __init__(
        self, points: np.ndarray, metrics: Sequence[HammingMetric], leaf_size: int
    ):
        self.leaves: list[np.ndarray] = []
        self._root = self._grow(points, metrics, leaf_size)

    def visits(
        self, queries: np.ndarray, at_home: bool
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each visited leaf's index, the queries that may match in it, and a mask of those stored in that leaf.

        By the triangle inequality, the distances of two matching points from a vantage point differ by at most
        ``reach``, so only queries that close to a boundary search both subtrees. Set ``at_home`` for a self-join,
        where the queries are points of this tree. Each pair then only needs to be found once, so a query leaves its
        own branch only from inside to outside.
        """
        stack = [(self._root, queries, np.full(len(queries), at_home))]
        while stack:
            node, queries, in_own_branch = stack.pop()
            if not len(queries):
                continue
            if not isinstance(node, _SplitNode):
                yield node, queries, in_own_branch
                continue
            margin = (
                node.metric.distance(queries, node.vantage).astype(np.int8)
                - node.radius
            )
            is_inside = margin <= 0
            go_inside = is_inside | (~in_own_branch & (margin <= node.metric.reach))
            go_outside = margin > -node.metric.reach
            stack.append((node.inside, queries[go_inside], in_own_branch[go_inside]))
            stack.append(
                (
                    node.outside,
                    queries[go_outside],
                    (in_own_branch & ~is_inside)[go_outside],
                )
            )

    def _grow(
        self, points: np.ndarray, metrics: Sequence[HammingMetric], leaf_size: int
    ) -> _SplitNode | int:
        if len(points) <= leaf_size:
            self.leaves.append(points)
            return len(self.leaves) - 1
        for metric in metrics:
            vantage, radius, is_inside = _choose_vantage_point(points, metric)
            if _MIN_SPLIT_FRACTION <= is_inside.mean() <= 1 - _MIN_SPLIT_FRACTION:
                break
        children = [
            self._grow(points[mask], metrics, leaf_size)
            for mask in (is_inside, ~is_inside)
        ]
        return _SplitNode(metric, vantage, radius, *children)
