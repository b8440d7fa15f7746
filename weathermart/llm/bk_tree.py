"""Vectorised BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973).

A node has at most one child per Hamming distance, and every value in that child's subtree is at
that distance from the node. By the triangle inequality, a query at distance d from a node only
needs to follow the edges from d - radius to d + radius.
"""

from collections.abc import Iterator

import numpy as np

from weathermart.llm.batches import (
    sizes_to_offsets,
    sizes_to_segment_ids,
    ranges,
    slice_by_weight,
)

FINGERPRINT_BITS = 64
# Maximum number of (query, node) pairs held in one search step.
_MAX_FRONTIER_SIZE = 1 << 20


def build_bk_trees(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build one tree per segment of ``values`` and return segment-relative parent indices.

    The first value of a segment is the root, with parent -1. Values are inserted level by level,
    and the first to reach an unused edge becomes the child on that edge.
    """
    roots = np.repeat(sizes_to_offsets(sizes)[:-1], sizes)
    parents = roots - 1
    pending = np.flatnonzero(roots != np.arange(len(values)))
    nodes = roots[pending]
    while len(pending):
        edges = _edge_key(nodes, _hamming_distance(values[pending], values[nodes]))
        _, first_indices, inverse = np.unique(
            edges, return_index=True, return_inverse=True
        )
        parents[pending[first_indices]] = nodes[first_indices]
        nodes = pending[first_indices][inverse]
        pending, nodes = pending[pending != nodes], nodes[pending != nodes]
    return parents - roots


class BKForest:
    """A search index over the trees built by ``build_bk_trees``."""

    def __init__(self, values: np.ndarray, parents: np.ndarray, sizes: np.ndarray):
        self._values = values
        self._sizes = sizes
        self._roots = sizes_to_offsets(sizes)[:-1]
        children = np.flatnonzero(parents >= 0)
        parent_nodes = (parents + self._roots[sizes_to_segment_ids(sizes)])[children]
        edges = _edge_key(
            parent_nodes, _hamming_distance(values[children], values[parent_nodes])
        )
        order = np.argsort(edges)
        self._edges = edges[order]
        self._children = children[order]

    def visits(
        self, queries: np.ndarray, tree_ids: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Search tree ``tree_ids[i]`` for ``queries[i]``, yielding (queries, values, distances).

        Every visited value is yielded, which is a superset of those within ``radius`` of a query.
        """
        for chunk in slice_by_weight(self._sizes[tree_ids], _MAX_FRONTIER_SIZE):
            query = queries[chunk]
            node = self._roots[tree_ids[chunk]]
            while len(node):
                distance = _hamming_distance(query, self._values[node])
                yield query, self._values[node], distance
                min_key = _edge_key(node, np.maximum(distance - radius, 0))
                max_key = _edge_key(
                    node, np.minimum(distance + radius, FINGERPRINT_BITS)
                )
                start = np.searchsorted(self._edges, min_key)
                count = np.searchsorted(self._edges, max_key, "right") - start
                query = np.repeat(query, count)
                node = self._children[ranges(start, count)]


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def _edge_key(node: np.ndarray, distance: np.ndarray) -> np.ndarray:
    return node * (FINGERPRINT_BITS + 1) + distance
