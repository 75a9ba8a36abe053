"""Near-duplicate detection using SimHash fingerprints and sharded BK-trees.

Fingerprints within a small Hamming distance match exactly on some blocks of bits, so only those with matching blocks
need to share a tree. Trees are grouped into shards of bounded size. A large cluster of similar fingerprints spans
several shards, which are compared pairwise. Shards are shuffled between executors, never collected on one machine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonolake.llm.batches import to_struct_array, apply_text_kernel
from sonolake.llm.bktree import BKForest
from sonolake.llm.columns import join_by_row_key, row_key, unique_column_name
from sonolake.operators.components import connected_components
from sonolake.operators.joins import join_aggregate
from sonolake.scratch import ScratchDir
from sonolake.shipping import register_module_by_value

register_module_by_value(__name__)

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SHARD_SIZE = 4096
_SEED = 42
# Probes per search batch. This times the shard size bounds the number of pairs in memory.
_PROBE_BATCH_SIZE = 256
_FOREST_SCHEMA = "struct<keys: array<long>, fingerprints: array<long>, trees: array<long>, edges: array<long>>"


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def _fingerprint_slices(
    shingle_words: int, slices: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    for texts in slices:
        yield pa.array(
            [
                _compute_fingerprint(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ],
            pa.int64(),
        )


def block_masks(count: int, max_distance: int, tree_size: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``max_distance`` match under at least one.

    Of ``max_distance + m`` blocks, at least ``m`` match exactly. A larger ``m`` gives more masks and smaller trees
    with the same links. Uses the smallest ``m``, up to 4, that keeps trees within ``tree_size`` for ``count``
    unrelated fingerprints.
    """
    n_matching = next(
        (
            m
            for m in (1, 2, 3)
            if count <= tree_size * 2 ** (64 * m / (max_distance + m))
        ),
        4,
    )
    stride = max_distance + n_matching
    blocks = [
        sum(1 << bit for bit in range(offset, 64, stride)) for offset in range(stride)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(blocks, n_matching)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _build_shard(members: pa.Table) -> pa.Table:
    forest = BKForest.build(
        members["key"].to_numpy(), members["fingerprint"].to_numpy()
    )
    forest_struct = to_struct_array(
        **{name: pa.array([values]) for name, values in vars(forest).items()}
    )
    return members.select(["zone", "part", "parts"])[:1].append_column(
        "forest", forest_struct
    )


def _find_spanning_links(
    forest: BKForest, probe_forest: BKForest, max_distance: int
) -> pa.RecordBatch:
    """Search one shard's trees for another's fingerprints, returning only enough links to preserve connectivity."""
    keys = probe_forest.keys[probe_forest.trees]
    distinct, vertex_ids = np.unique(
        np.append(probe_forest.fingerprints, forest.fingerprints), return_inverse=True
    )
    root = np.arange(len(distinct))
    for start in range(0, len(keys), _PROBE_BATCH_SIZE):
        batch = slice(start, start + _PROBE_BATCH_SIZE)
        probes, nodes = forest.search(
            keys[batch], probe_forest.fingerprints[batch], max_distance
        )
        a = vertex_ids[start + probes]
        b = vertex_ids[len(keys) + nodes]
        while (roots_differ := root[a] != root[b]).any():
            a = root[a[roots_differ]]
            b = root[b[roots_differ]]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(root, root[root]):
                root = root[root]
    is_non_root = distinct != distinct[root]
    return pa.record_batch(
        {"a": distinct[is_non_root], "b": distinct[root[is_non_root]]}
    )


def _link_shards(
    max_distance: int, meetings: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in meetings:
        for pair in zip(batch["forest"], batch["probing"]):
            forest, probe_forest = (
                BKForest(**{name: row[name].values.to_numpy() for name in row})
                for row in pair
            )
            yield _find_spanning_links(forest, probe_forest, max_distance)


def link_fingerprints(
    distinct: DataFrame, scratch: ScratchDir, max_distance: int, shard_size: int
) -> DataFrame:
    """Return links ``(a, b)`` between distinct fingerprints.

    The links form the same connected components as all pairs within ``max_distance`` would. Keys are hashed into
    buckets (``zone``) averaging half the shard size. Oversized buckets are split by fingerprint.
    """
    count = distinct.count()
    masks = block_masks(count, max_distance, max(1, shard_size // 8))
    n_zones = max(1, math.ceil(2 * count * len(masks) / shard_size))
    keys = F.array(
        *(
            F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
            for mask in masks
        )
    )
    keyed = distinct.select("fingerprint", F.explode(keys).alias("key")).withColumn(
        "zone", F.pmod("key", F.lit(n_zones))
    )
    skewed_zones = (
        keyed.groupBy("zone")
        .agg(F.ceil(F.count("*") / shard_size).alias("parts"))
        .filter("parts > 1")
    )
    members = keyed.join(scratch.keep(skewed_zones), "zone", "left").fillna(
        {"parts": 1}
    )
    shards = scratch.keep(
        members.withColumn("part", F.pmod(F.xxhash64("fingerprint"), "parts"))
        .groupBy("zone", "part")
        .applyInArrow(
            _build_shard, f"zone long, part long, parts long, forest {_FOREST_SCHEMA}"
        )
    )
    index_df = shards.selectExpr(
        "zone", "part", "explode(sequence(part, parts - 1)) AS probing_part", "forest"
    )
    probe_df = shards.selectExpr(
        "zone", "part AS probing_part", "forest AS probing"
    ).withColumn("part", F.expr("explode(sequence(0L, probing_part))"))
    shard_pairs = (
        index_df.hint("merge")
        .join(probe_df, ["zone", "part", "probing_part"])
        .select("forest", "probing")
    )
    return shard_pairs.mapInArrow(partial(_link_shards, max_distance), "a long, b long")


def _fingerprint_documents(
    docs: DataFrame, scratch: ScratchDir, shingle_words: int
) -> DataFrame:
    fingerprint = apply_text_kernel(partial(_fingerprint_slices, shingle_words), "long")
    return scratch.keep(
        docs.select(
            "doc_id", row_key(docs).alias("row_key"), fingerprint.alias("fingerprint")
        )
    )


def _find_component_leaders(
    hashes: DataFrame, scratch: ScratchDir, max_distance: int, shard_size: int
) -> DataFrame:
    """Return the smallest row key for each fingerprint (``first``) and for its connected component (``leader``)."""
    distinct = scratch.keep(
        hashes.groupBy("fingerprint").agg(F.min("row_key").alias("first"))
    )
    labels = connected_components(
        link_fingerprints(distinct, scratch, max_distance, shard_size), scratch
    )
    linked = scratch.keep(
        distinct.join(labels.toDF("fingerprint", "component"), "fingerprint")
    )
    leaders = linked.groupBy("component").agg(F.min("first").alias("leader"))
    leader_lookup = join_aggregate(linked, leaders, "component").select(
        "fingerprint", "leader"
    )
    return distinct.join(leader_lookup, "fingerprint", "left").withColumn(
        "leader", F.coalesce("leader", "first")
    )


def simhash_components(
    docs: DataFrame,
    scratch: ScratchDir,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint`` and ``component_id`` (the smallest id in its component).

    A fingerprint bit is set if it is set in over half of the XXH64 hashes of the full text's shingles, after ASCII
    lowercasing. Text shorter than a shingle is treated as one shingle. Documents are linked if their fingerprints
    differ in at most ``max_distance`` bits. Fingerprints are deduplicated before comparison.

    Null and blank texts have fingerprint zero and are linked normally. Duplicate rows produce duplicate results.
    Rows with null ids are also linked; ``component_id`` is null if every id in the component is null. Empty input
    returns no rows.
    """
    hashes = _fingerprint_documents(docs, scratch, shingle_words)
    return join_aggregate(
        hashes,
        _find_component_leaders(hashes, scratch, max_distance, shard_size),
        "fingerprint",
    ).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(~F.col("leader.lacks_id"), F.col("leader.id")).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    scratch: ScratchDir,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Keep exactly one unchanged row per ``simhash_components`` component, even if the input has duplicate rows.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by row hash. Texts are shuffled
    once without sorting; only exact duplicate rows are shuffled again for deduplication.
    """
    hashes = _fingerprint_documents(docs, scratch, shingle_words)
    leaders = _find_component_leaders(hashes, scratch, max_distance, shard_size)
    leader_keys = scratch.keep(
        leaders.filter(F.col("first") == F.col("leader"))
        .select(F.col("leader").alias("row_key"))
        .join(hashes.groupBy("row_key").count(), "row_key")
    )
    key_col = unique_column_name(docs, "row_key")
    count_col = unique_column_name(docs, "copies")
    unique, duplicates = (
        join_by_row_key(docs, leader_keys.filter(cond), count_col, "inner")
        for cond in ("count = 1", "count > 1")
    )
    deduplicated = (
        duplicates.withColumn(key_col, row_key(docs))
        .dropDuplicates([key_col])
        .drop(key_col)
    )
    return unique.union(deduplicated).drop(count_col)
