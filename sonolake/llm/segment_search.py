"""Exact top-k inner product search, pruned using segment means and standard deviations at several resolutions.

Split two vectors into segments of ``l`` components. Their squared distance is at least
``l * sum((mean_q - mean_x)**2 + (std_q - std_x)**2)`` over the segments, and the bound tightens as the
segments get shorter (Hwang, Han and Ahn, 2012). Since ``2 q.x = |q|**2 + |x|**2 - distance**2``, a lower bound on
the distance gives an upper bound on the score.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sonolake.functions.columns import evaluate_once
from sonolake.llm.batches import is_run_start, concat_ranges
from sonolake.shipping import register_module_by_value

register_module_by_value(__name__)

# A task holds one query block and one candidate block, each with about this many components.
BLOCK_COMPONENTS = 1 << 20
# Pairs are evaluated in tiles, sized so that the unpruned pairs hold at most this many components per side.
_TILE_COMPONENTS = 1 << 21
# Tolerance relative to the sum of the two squared norms, well above a bound's rounding error.
_TOLERANCE = 1e-9
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def segment_statistics(vectors: np.ndarray) -> list[np.ndarray]:
    """Compute scaled segment means and standard deviations, from coarse to fine.

    The vector width must be a power of two. At every level, the distance between two rows is a lower bound on the
    distance between their vectors.
    """
    count, width = vectors.shape
    levels = []
    for power in reversed(range(1, width.bit_length(), 2)):
        segments = vectors.reshape(count, width >> power, 1 << power)
        levels.append(
            np.hstack([segments.mean(axis=2), segments.std(axis=2)])
            * math.sqrt(1 << power)
        )
    return levels


class Tile:
    """A small batch of integer vectors with their ids, squared norms and segment statistics."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        self.vectors = vectors
        self.norms = np.square(vectors, dtype=np.float64).sum(axis=1)
        self.levels = segment_statistics(vectors)


def prune_candidate_pairs(
    queries: Tile, candidates: Tile, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of pairs whose score upper bound meets the query's threshold at every level."""
    rows = np.arange(len(queries.ids))
    columns = np.arange(len(candidates.ids))
    pair_mask = np.ones((len(rows), len(columns)), bool)
    for query_stats, candidate_stats in zip(queries.levels, candidates.levels):
        norms = queries.norms[rows, None] + candidates.norms[columns]
        distance_bound = norms - 2 * query_stats[rows] @ candidate_stats[columns].T
        pair_mask &= (
            distance_bound <= norms * (1 + _TOLERANCE) - 2.0 * thresholds[rows, None]
        )
        row_mask = pair_mask.any(axis=1)
        column_mask = pair_mask.any(axis=0)
        rows = rows[row_mask]
        columns = columns[column_mask]
        pair_mask = pair_mask[row_mask][:, column_mask]
    row, column = np.nonzero(pair_mask)
    return rows[row], columns[column]


def _build_tiles(block: pa.Table, width: int) -> list[Tile]:
    """Split a block into tiles of zero-padded vectors, sorted and deduplicated by id."""
    block = block.sort_by([("vec_id", "ascending"), ("content", "ascending")])
    block = block.filter(is_run_start(block["vec_id"].to_numpy()))
    ids = block["vec_id"].to_numpy()
    lengths = pc.list_value_length(block["vector"]).to_numpy()
    vectors = np.zeros((len(ids), width), np.int64)
    vectors.ravel()[concat_ranges(np.arange(len(ids)) * width, lengths)] = (
        pc.list_flatten(block["vector"]).to_numpy()
    )
    tile_size = max(1, math.isqrt(_TILE_COMPONENTS // width))
    return [
        Tile(ids[i : i + tile_size], vectors[i : i + tile_size])
        for i in range(0, len(ids), tile_size)
    ]


def _find_top_k_matches(queries: Tile, tiles: list[Tile], k: int) -> pa.Table:
    """Find each query's top k matches, scanning candidates in id order and pruning by the current k-th best score."""
    thresholds = np.full(len(queries.ids), np.iinfo(np.int64).min)
    top_k = np.empty((3, 0), np.int64)
    for candidates in tiles:
        row, column = prune_candidate_pairs(queries, candidates, thresholds)
        score = np.einsum("ij,ij->i", queries.vectors[row], candidates.vectors[column])
        keep_mask = (score > thresholds[row]) & (
            queries.ids[row] != candidates.ids[column]
        )
        top_k = np.hstack(
            [top_k, np.stack([row, candidates.ids[column], score])[:, keep_mask]]
        )
        top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
        rank = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0])
        thresholds[top_k[0, rank == k - 1]] = top_k[2, rank == k - 1]
        top_k = top_k[:, rank < k]
    return pa.table([queries.ids[top_k[0]], top_k[1], top_k[2]], schema=_MATCH_SCHEMA)


def _search_blocks(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    if not queries.num_rows or not candidates.num_rows:
        return _MATCH_SCHEMA.empty_table()
    max_dim = max(
        pc.max(pc.list_value_length(block["vector"])).as_py()
        for block in (queries, candidates)
    )
    width = 1 << max(max_dim - 1, 1).bit_length()
    tiles = _build_tiles(candidates, width)
    return pa.concat_tables(
        _find_top_k_matches(tile, tiles, k) for tile in _build_tiles(queries, width)
    )


def _quantise_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """Quantise valid vectors to integers. The norm check also drops vectors with null, infinite or NaN components."""
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    norm_bound = F.aggregate(
        "scaled", F.lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) * (F.abs(x) + 1)
    )
    valid_df = vectors.select(
        F.col("vec_id").cast("long"), evaluate_once(scaled).alias("scaled")
    ).filter(F.col("vec_id").isNotNull() & (norm_bound < 2.0**63))
    return valid_df.select(
        "vec_id",
        F.transform("scaled", lambda x: F.floor(x)).alias("vector"),
        F.xxhash64("scaled").alias("content"),
    )


def _blocks_needed(vectors: DataFrame, block_components: int) -> int:
    count, max_dim = vectors.agg(
        F.count("embedding"), F.max(F.array_size("embedding"))
    ).first()
    return max(1, math.ceil(count * max(max_dim or 0, 2) / block_components))


def _assign_block(n_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int")


def _explode_block_ids(n_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    scale: int = 1024,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, one-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Components are quantised to
    ``floor(scale * x)``, so scores are exact integers. Every query block is cogrouped with every candidate block,
    and neither side is broadcast.

    A query never matches its own id, and ties go to the smaller id. Shorter vectors are zero-padded. Rows are
    deduplicated by id, using a hash of the vector as the tiebreaker. A row is excluded if its id or vector is null,
    a component is null or non-finite, or its squared norm would overflow a long. The result is empty if either
    input is empty.
    """
    n_query_blocks = _blocks_needed(queries, block_components)
    cores = queries.sparkSession.sparkContext.defaultParallelism
    n_candidate_blocks = max(
        _blocks_needed(candidates, block_components), math.ceil(cores / n_query_blocks)
    )
    keys = ["query_block", "candidate_block"]
    n_partitions = max(
        cores, int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )

    def group_by_block(
        vectors: DataFrame, query_block: Column, candidate_block: Column
    ):
        keyed = _quantise_vectors(vectors, scale).select(
            "*", query_block.alias(keys[0]), candidate_block.alias(keys[1])
        )
        return keyed.repartition(n_partitions, *keys).groupBy(*keys)

    query_groups = group_by_block(
        queries, _assign_block(n_query_blocks), _explode_block_ids(n_candidate_blocks)
    )
    candidate_groups = group_by_block(
        candidates,
        _explode_block_ids(n_query_blocks),
        _assign_block(n_candidate_blocks),
    )
    matches = query_groups.cogroup(candidate_groups).applyInArrow(
        lambda left, right: _search_blocks(left, right, k),
        "query_id long, vec_id long, score long",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
