"""A hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018) over the unit vectors of one shard.

Nodes arrive in random order, so each layer is a prefix of the nodes, and node 0 is the entry point. Insertions and
searches are vectorized over blocks.

A dense cluster of near-duplicates would saturate any beam that reaches it. A vector that already has several close
nodes in the graph therefore gets no links, and is assigned to the *cell* of the nearest one instead. A search returns
the whole cell if the query is close enough to that node for the cell to contain a match.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

LINKS_PER_INSERT = 16
MAX_LINKS = 2 * LINKS_PER_INSERT
BUILD_BEAM_WIDTH = 40
INITIAL_BEAM_WIDTH = 16
# A wider beam would cost more than a brute-force scan of the shard, so the search falls back to that.
MAX_BEAM_WIDTH = 512
_UPPER_LAYER_BEAM_WIDTH = 2
_DENSE_CELL_THRESHOLD = 8
_BLOCK_SIZE = 256
_NO_NODE = -1
# Allows for float32 rounding error, so that no pair at the threshold is dropped before verification.
_TOLERANCE = 1e-4


def layer_sizes(num_nodes: int) -> list[int]:
    """Return the number of nodes in each layer, from the bottom layer up."""
    sizes = [num_nodes]
    while sizes[-1] > LINKS_PER_INSERT:
        sizes.append(sizes[-1] // LINKS_PER_INSERT)
    return sizes


def _gather_columns(columns: np.ndarray, *matrices: np.ndarray) -> list[np.ndarray]:
    flat_indices = columns + np.arange(len(columns))[:, None] * matrices[0].shape[1]
    return [matrix.take(flat_indices) for matrix in matrices]


@dataclass
class HnswGraph:
    """HNSW index. ``layers`` holds adjacency lists, and ``cells`` each vector's representative node, usually itself."""

    vectors: np.ndarray
    layers: list[np.ndarray]
    cells: np.ndarray
    threshold: float

    @classmethod
    def build(cls, vectors: np.ndarray, threshold: float) -> HnswGraph:
        sizes = layer_sizes(len(vectors))
        layers = [np.full((size, MAX_LINKS), _NO_NODE, np.int32) for size in sizes]
        graph = cls(vectors, layers, np.arange(len(vectors), dtype=np.int32), threshold)
        start = 1
        for size in reversed(sizes):
            while start < size:
                stop = min(2 * start, start + _BLOCK_SIZE, size)
                graph._insert(np.arange(start, stop))
                start = stop
        return graph

    def near(
        self, queries: np.ndarray, beam_width: int, seeds: np.ndarray | None = None
    ) -> Iterator[np.ndarray]:
        """Yield batches of candidate (query, cell) pairs. If a beam is full of matches, retry with a wider one.

        ``seeds`` optionally gives each query a start node in addition to the entry point.
        """
        for start in range(0, len(queries), _BLOCK_SIZE):
            rows = np.arange(start, min(start + _BLOCK_SIZE, len(queries)))
            width = beam_width
            while len(rows) and width <= MAX_BEAM_WIDTH:
                nodes, cosines = self._search(
                    queries[rows], width, None if seeds is None else seeds[rows]
                )
                hits, positions = np.nonzero(cosines >= self._reach[nodes])
                yield np.column_stack([rows[hits], nodes[hits, positions]])
                rows = rows[cosines.min(axis=1) >= self.threshold]
                width = 2 * width
            if len(rows):
                hits, matches = np.nonzero(
                    queries[rows] @ self.vectors.T >= self.threshold - _TOLERANCE
                )
                yield np.column_stack([rows[hits], self.cells[matches]])

    def recall(self, queries: np.ndarray, beam_width: int) -> float:
        """Return the mean per-query recall against exact search, ignoring queries with no true matches."""
        found = np.zeros((len(queries), len(self.vectors)), bool)
        for hits in self.near(queries, beam_width):
            found[hits[:, 0], hits[:, 1]] = True
        ground_truth = queries @ self.vectors.T >= self.threshold
        has_match = ground_truth.any(axis=1)
        recalls = (ground_truth & found[:, self.cells])[has_match].sum(
            axis=1
        ) / ground_truth[has_match].sum(axis=1)
        return float(recalls.mean()) if has_match.any() else 1.0

    @cached_property
    def _reach(self) -> np.ndarray:
        """The minimum cosine similarity to each node at which a query can have a match in that node's cell."""
        min_cosines = np.ones(len(self.vectors))
        np.minimum.at(
            min_cosines,
            self.cells,
            np.einsum("nd,nd->n", self.vectors, self.vectors[self.cells]),
        )
        return (
            np.cos(
                np.minimum(
                    np.arccos(min_cosines.clip(-1, 1)) + np.arccos(self.threshold),
                    np.pi,
                )
            )
            - _TOLERANCE
        )

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        cosines = (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        cosines[nodes == _NO_NODE] = -np.inf
        return cosines

    def _search(
        self, queries: np.ndarray, beam_width: int, seeds: np.ndarray | None
    ) -> list[np.ndarray]:
        entries = np.zeros((len(queries), 1), np.int32)
        for links in reversed(self.layers[1:]):
            entries, _ = self._walk(links, queries, entries, _UPPER_LAYER_BEAM_WIDTH)
        if seeds is not None:
            entries = np.column_stack(
                [np.where(entries == seeds[:, None], _NO_NODE, entries), seeds]
            )
        return self._walk(self.layers[0], queries, entries, beam_width)

    def _walk(
        self,
        links: np.ndarray,
        queries: np.ndarray,
        entries: np.ndarray,
        beam_width: int,
    ) -> list[np.ndarray]:
        """Search one layer best-first. Return each query's ``beam_width`` nearest visited nodes and their cosines."""
        nodes = np.full((len(queries), beam_width), _NO_NODE, np.int32)
        cosines = np.full(nodes.shape, -np.inf, np.float32)
        frontier = cosines.copy()
        visited = np.zeros((len(queries), len(links) + 1), bool)
        active, candidates = np.arange(len(queries)), entries
        while len(active):
            candidates = np.where(
                visited[active[:, None], candidates], _NO_NODE, candidates
            )
            visited[active[:, None], candidates] = True
            candidate_cosines = self._cosines(queries[active], candidates)
            updates = (
                (nodes, candidates),
                (cosines, candidate_cosines),
                (frontier, candidate_cosines),
            )
            merged = [np.hstack([current[active], new]) for current, new in updates]
            top_k = np.argpartition(merged[1], -beam_width, axis=1)[:, -beam_width:]
            nodes[active], cosines[active], frontier[active] = _gather_columns(
                top_k, *merged
            )
            next_index = frontier[active].argmax(axis=1)
            has_next = frontier[active, next_index] > -np.inf
            active, next_index = active[has_next], next_index[has_next]
            frontier[active, next_index] = -np.inf
            candidates = links[nodes[active, next_index]]
        return [nodes, cosines]

    def _insert(self, new_nodes: np.ndarray) -> None:
        """Insert a block of nodes, choosing neighbours from the existing graph and from earlier nodes in the block."""
        queries = self.vectors[new_nodes]
        entries = np.zeros((len(new_nodes), 1), np.int32)
        candidates = []
        predecessors = np.where(new_nodes < new_nodes[:, None], new_nodes, _NO_NODE)
        block_cosines = np.where(predecessors == _NO_NODE, -np.inf, queries @ queries.T)
        for links in reversed(self.layers):
            in_layer = new_nodes[0] < len(links)
            entries, cosines = self._walk(
                links,
                queries,
                entries,
                BUILD_BEAM_WIDTH if in_layer else _UPPER_LAYER_BEAM_WIDTH,
            )
            if in_layer:
                candidates.append(
                    (
                        links,
                        np.hstack([entries, predecessors]),
                        np.hstack([cosines, block_cosines]),
                    )
                )
        self._join_crowds(new_nodes, *candidates[-1][1:])
        needs_links = self.cells[new_nodes] == new_nodes
        for links, nodes, cosines in candidates:
            cosines = np.where(self.cells[nodes] == nodes, cosines, -np.inf)
            neighbours = self._diverse(
                nodes[needs_links], cosines[needs_links], LINKS_PER_INSERT
            )
            links[new_nodes[needs_links], :LINKS_PER_INSERT] = neighbours
            self._link_back(
                links,
                np.repeat(new_nodes[needs_links], LINKS_PER_INSERT),
                neighbours.ravel(),
            )

    def _join_crowds(
        self, new_nodes: np.ndarray, nodes: np.ndarray, cosines: np.ndarray
    ) -> None:
        is_dense = (cosines >= self.threshold).sum(axis=1) >= _DENSE_CELL_THRESHOLD
        cosines = np.where(np.isin(nodes, new_nodes[is_dense]), -np.inf, cosines)
        nearest, similarity = (
            column[:, 0]
            for column in _gather_columns(
                cosines.argmax(axis=1)[:, None], nodes, cosines
            )
        )
        self.cells[new_nodes] = np.where(
            is_dense & (similarity >= self.threshold), nearest, new_nodes
        )

    def _diverse(
        self, nodes: np.ndarray, cosines: np.ndarray, count: int
    ) -> np.ndarray:
        """Select neighbours with the HNSW diversity heuristic, nearest first.

        A candidate closer to an already selected neighbour than to the base node is used only to fill remaining slots.
        """
        nodes, cosines = _gather_columns(
            np.argsort(-cosines, axis=1)[:, : count + MAX_LINKS], nodes, cosines
        )
        nodes[cosines == -np.inf] = _NO_NODE
        vectors = self.vectors[nodes]
        occludes = vectors @ vectors.transpose(0, 2, 1) > cosines[:, None, :]
        pruned = nodes == _NO_NODE
        for rank in range(nodes.shape[1] - 1):
            pruned[:, rank + 1 :] |= (
                occludes[:, rank, rank + 1 :] & ~pruned[:, rank, None]
            )
        return _gather_columns(
            np.argsort(pruned, axis=1, kind="stable")[:, :count], nodes
        )[0]

    def _link_back(
        self, links: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> None:
        """Add a reverse link from each target to its source, and prune neighbour lists that exceed ``MAX_LINKS``."""
        order = np.argsort(targets, kind="stable")[
            np.count_nonzero(targets == _NO_NODE) :
        ]
        nodes, group_starts, rows = np.unique(
            targets[order], return_index=True, return_inverse=True
        )
        positions = (
            (links[nodes] != _NO_NODE).sum(axis=1)[rows]
            + np.arange(len(rows))
            - group_starts[rows]
        )
        candidates = np.full(
            (len(nodes), positions.max(initial=MAX_LINKS) + 1), _NO_NODE, np.int32
        )
        candidates[:, :MAX_LINKS] = links[nodes]
        candidates[rows, positions] = sources[order]
        links[nodes] = candidates[:, :MAX_LINKS]
        overflow_rows = np.flatnonzero(candidates[:, MAX_LINKS] != _NO_NODE)
        for start in range(0, len(overflow_rows), _BLOCK_SIZE):
            block = overflow_rows[start : start + _BLOCK_SIZE]
            cosines = self._cosines(self.vectors[nodes[block]], candidates[block])
            links[nodes[block]] = self._diverse(candidates[block], cosines, MAX_LINKS)
