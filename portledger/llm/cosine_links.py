"""Verify candidate links between unit vectors in double precision, retaining only link counts and components.

The input is a cell of vectors and its candidate neighbors. Angular distance satisfies the triangle inequality, so a
candidate's angle to the cell centroid is often enough to accept or reject all of its pairs with that cell. A dense
cluster of near-duplicates therefore takes linear time. Only ambiguous candidates are compared with every member.
"""

from __future__ import annotations

import numpy as np

from portledger.llm.components import union_sets

_PAIR_BATCH_SIZE = 2**20
# In radians, well above arccos rounding error. Pairs this close to the threshold are compared directly.
_COSINE_TOLERANCE = 1e-5


def classify_by_cosine_bounds(
    members: np.ndarray, candidates: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the candidates guaranteed to meet the threshold with all members, and of the ambiguous ones."""
    centroid = members.sum(axis=0)
    norm = np.linalg.norm(centroid)
    centroid = centroid / norm if norm > 0.5 else members[0]
    radius = np.arccos((members @ centroid).min().clip(-1, 1)) + _COSINE_TOLERANCE
    excess_angle = np.arccos((candidates @ centroid).clip(-1, 1)) - np.arccos(threshold)
    return excess_angle < -radius, np.abs(excess_angle) <= radius


class LinkCounter:
    """Counts the rows linked to each vector in ``linked``. ``copies`` is the number of rows each vector represents."""

    def __init__(
        self,
        vectors: np.ndarray,
        copies: np.ndarray,
        cells: np.ndarray,
        threshold: float,
    ):
        self.linked = np.zeros(len(vectors), np.int64)
        self._vectors = vectors
        self._copies = copies
        self._cells = cells
        self._threshold = threshold
        self._members = np.split(
            np.argsort(cells, kind="stable"), np.cumsum(np.bincount(cells))[:-1]
        )
        self._roots = np.arange(len(vectors))
        self._waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self._waiting_pairs = 0

    def verify(self, cell_pairs: np.ndarray) -> None:
        """Record the links found in ``cell_pairs``, which must be sorted and distinct. A cell may pair with itself."""
        cells, group_starts = np.unique(cell_pairs[:, 0], return_index=True)
        for cell, candidate_cells in zip(
            cells, np.split(cell_pairs[:, 1], group_starts[1:])
        ):
            members = self._members[cell]
            candidates = np.concatenate(
                [self._members[candidate_cell] for candidate_cell in candidate_cells]
            )
            if len(members) > 1:
                is_match, is_ambiguous = classify_by_cosine_bounds(
                    self._vectors[members], self._vectors[candidates], self._threshold
                )
                self._link_all(members, candidates[is_match])
                candidates = candidates[is_ambiguous]
            self._compare(members, candidates)

    def roots(self) -> np.ndarray:
        """Return the lowest index in each vector's connected component."""
        if self._waiting:
            union_sets(self._roots, *map(np.concatenate, zip(*self._waiting)))
            self._waiting, self._waiting_pairs = [], 0
        return self._roots

    def _link_all(self, members: np.ndarray, matches: np.ndarray) -> None:
        if len(matches):
            copies = self._copies[matches]
            in_same_cell = self._cells[matches] == self._cells[members[0]]
            self.linked[members] += copies.sum()
            # Subtract the self-links just counted for matches in the same cell.
            self.linked[matches] += np.where(
                in_same_cell, -copies, self._copies[members].sum()
            )
            all_indices = np.append(members, matches)
            self._connect(all_indices, np.full_like(all_indices, matches[0]))

    def _compare(self, members: np.ndarray, candidates: np.ndarray) -> None:
        vectors = self._vectors[candidates]
        in_other_cell = self._cells[candidates] != self._cells[members[0]]
        batch_size = _PAIR_BATCH_SIZE // (len(candidates) + 1) + 1
        for start in range(0, len(members), batch_size):
            batch = members[start : start + batch_size]
            is_match = (self._vectors[batch] @ vectors.T >= self._threshold) & (
                batch[:, None] != candidates
            )
            self.linked[batch] += np.einsum(
                "mp,p->m", is_match, self._copies[candidates]
            )
            self.linked[candidates] += (
                np.einsum("mp,m->p", is_match, self._copies[batch]) * in_other_cell
            )
            pairs_to_union = np.flatnonzero(
                is_match & (self._roots[batch, None] != self._roots[candidates])
            )
            if len(pairs_to_union):
                self._connect(
                    batch[pairs_to_union // len(candidates)],
                    candidates[pairs_to_union % len(candidates)],
                )

    def _connect(self, src: np.ndarray, dst: np.ndarray) -> None:
        """Buffer pairs until there are as many as vectors, since each union requires a pass over all vectors."""
        self._waiting.append((src, dst))
        self._waiting_pairs += len(src)
        if self._waiting_pairs >= len(self._roots):
            self.roots()
