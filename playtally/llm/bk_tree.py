"""Array-backed forest of BK-trees over 64-bit values under Hamming distance (Burkhard and Keller, 1973).

Children are keyed by their distance to the parent. By the triangle inequality, a query at distance d from a node
only needs to follow edges from d - radius to d + radius. All trees are built and searched breadth-first.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from playtally.llm.arrays import ranges

_NUM_DISTANCES = 65
_QUERY_BATCH_SIZE = 512


def distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


class BKForest(NamedTuple):
    """BK-trees whose nodes are indices into ``values``.

    ``edges`` holds the sorted keys ``parent * 65 + distance``, and ``children`` holds the child node of each edge.
    """

    tree_ids: np.ndarray
    roots: np.ndarray
    values: np.ndarray
    edges: np.ndarray
    children: np.ndarray

    @classmethod
    def grow(cls, tree_ids: np.ndarray, values: np.ndarray) -> BKForest:
        """Build one tree per distinct id from the values with that id."""
        unique_ids, roots, tree_indices = np.unique(
            tree_ids, return_index=True, return_inverse=True
        )
        pending = np.setdiff1d(np.arange(len(values)), roots)
        parents = roots[tree_indices[pending]]
        incoming_edges = np.full(len(values), -1)
        while len(pending):
            candidate_edges = parents * _NUM_DISTANCES + distance(
                values[pending], values[parents]
            )
            edges, first_indices, edge_indices = np.unique(
                candidate_edges, return_index=True, return_inverse=True
            )
            incoming_edges[pending[first_indices]] = edges
            parents = pending[first_indices][edge_indices]
            pending, parents = pending[pending != parents], parents[pending != parents]
        children = np.argsort(incoming_edges)[len(roots) :]
        return cls(unique_ids, roots, values, incoming_edges[children], children)

    def search(
        self, tree_ids: np.ndarray, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, value) matches within ``radius`` in each query's tree. All tree ids must exist."""
        query_roots = self.roots[np.searchsorted(self.tree_ids, tree_ids)]
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            active_queries = queries[start : start + _QUERY_BATCH_SIZE]
            nodes = query_roots[start : start + _QUERY_BATCH_SIZE]
            while len(nodes):
                distances = distance(active_queries, self.values[nodes])
                yield active_queries[distances <= radius], self.values[
                    nodes[distances <= radius]
                ]
                low = np.searchsorted(
                    self.edges,
                    nodes * _NUM_DISTANCES + np.maximum(distances - radius, 0),
                )
                high = np.searchsorted(
                    self.edges,
                    nodes * _NUM_DISTANCES
                    + np.minimum(distances + radius + 1, _NUM_DISTANCES),
                )
                active_queries = np.repeat(active_queries, high - low)
                nodes = self.children[ranges(low, high - low)]
