"""BK-trees over 64-bit fingerprints, stored in flat arrays so that a shard of trees serialises to a single row."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from sonolake.llm.batches import is_run_start, concat_ranges
from sonolake.shipping import register_module_by_value

register_module_by_value(__name__)

_BITS = 64
_LABELS = _BITS + 1


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


@dataclass(frozen=True)
class BKForest:
    """A forest with one BK-tree per key. Nodes are numbered breadth-first, so node ``i`` is the root for ``keys[i]``.

    ``edges[j]`` is the edge to node ``len(keys) + j``, encoded as ``parent * 65 + distance``. Edges are sorted,
    so a node's children within a distance range are contiguous. ``trees`` maps each node to its root.
    """

    keys: np.ndarray
    fingerprints: np.ndarray
    trees: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, fingerprints: np.ndarray) -> BKForest:
        """Build the trees level by level. Fingerprints at the same distance from a node form one child subtree."""
        tree_keys, roots, trees = np.unique(
            keys, return_index=True, return_inverse=True
        )
        pending = np.delete(np.arange(len(keys)), roots)
        inserted = roots
        edges = np.empty(0, np.int64)
        parents = trees[pending]
        while len(pending):
            edge_keys = parents * _LABELS + hamming_distance(
                fingerprints[pending], fingerprints[inserted[parents]]
            )
            sort_idx = np.argsort(edge_keys)
            pending = pending[sort_idx]
            edge_keys = edge_keys[sort_idx]
            is_child = is_run_start(edge_keys)
            parents = (len(inserted) + np.cumsum(is_child) - 1)[~is_child]
            inserted = np.append(inserted, pending[is_child])
            edges = np.append(edges, edge_keys[is_child])
            pending = pending[~is_child]
        return cls(tree_keys, fingerprints[inserted], trees[inserted], edges)

    def search(
        self, keys: np.ndarray, fingerprints: np.ndarray, radius: int
    ) -> np.ndarray:
        """Find all nodes within ``radius`` of each query fingerprint, in the tree for that query's key.

        Returns a ``(2, n_matches)`` array of query and node indices. By the triangle inequality, a query at
        distance ``d`` from a node only needs to follow the edges labelled ``d - radius`` to ``d + radius``.
        """
        nodes = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
        queries = np.flatnonzero(self.keys[nodes] == keys)
        nodes = nodes[queries]
        matches = [np.empty((2, 0), np.int64)]
        while len(queries):
            distance = hamming_distance(fingerprints[queries], self.fingerprints[nodes])
            matches.append(
                np.stack([queries[distance <= radius], nodes[distance <= radius]])
            )
            starts = np.searchsorted(
                self.edges, nodes * _LABELS + np.maximum(distance - radius, 0)
            )
            ends = np.searchsorted(
                self.edges,
                nodes * _LABELS + np.minimum(distance + radius, _BITS),
                "right",
            )
            queries = np.repeat(queries, ends - starts)
            nodes = concat_ranges(starts + len(self.keys), ends - starts)
        return np.hstack(matches)
