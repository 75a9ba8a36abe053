"""Connected components of a graph of any size and shape, by iterative contraction."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonolake.scratch import ScratchDir
from sonolake.shipping import register_module_by_value

register_module_by_value(__name__)


def _hash_ranks(nodes: np.ndarray, seed: int) -> np.ndarray:
    """Return a collision-free pseudo-random rank for each node (SplitMix64). Each seed gives a different order."""
    hashes = nodes.astype(np.uint64) + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes = (hashes ^ (hashes >> np.uint64(shift))) * np.uint64(factor)
    return hashes.astype(np.int64)


def _find_local_roots(
    seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Map each node in a batch of edges to the lowest-ranked node of its component within that batch."""
    for batch in batches:
        endpoints = np.concatenate([batch["a"].to_numpy(), batch["b"].to_numpy()])
        ranks, first_seen, indices = np.unique(
            _hash_ranks(endpoints, seed), return_index=True, return_inverse=True
        )
        a, b = np.split(indices, 2)
        root = np.arange(len(ranks))
        while not np.array_equal(root[a], root[b]):
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while not np.array_equal(root, root[root]):
                root = root[root]
        nodes = endpoints[first_seen]
        yield pa.record_batch({"node": nodes, "root": nodes[root], "rank": ranks[root]})


def connected_components(edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with its ``component``, identified by one of its member nodes.

    Each iteration contracts the nodes connected within a single batch of edges, then drops self-loops and
    duplicate edges. Ranking the nodes at random shrinks even a long chain by a constant factor per iteration,
    and no task ever needs all the edges of one node.
    """
    mappings: list[DataFrame] = []
    edges = scratch.keep(edges.select("a", "b"))
    while not mappings or not edges.isEmpty():
        roots = edges.mapInArrow(
            partial(_find_local_roots, len(mappings)),
            "node bigint, root bigint, rank bigint",
        )
        mapping = scratch.keep(
            roots.groupBy("node").agg(F.min_by("root", "rank").alias("component"))
        )
        mappings.append(mapping)
        relabelled = edges.join(mapping.toDF("a", "from_node"), "a").join(
            mapping.toDF("b", "to_node"), "b"
        )
        remaining_edges = relabelled.filter("from_node != to_node").selectExpr(
            "least(from_node, to_node) AS a", "greatest(from_node, to_node) AS b"
        )
        edges = scratch.keep(remaining_edges.distinct())
    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = mapping.join(labels.toDF("component", "final"), "component", "left")
        labels = joined.selectExpr("node", "coalesce(final, component) AS component")
    return labels
