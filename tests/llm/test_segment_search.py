import math

import numpy as np
import pytest

from sonolake.llm.segment_search import (
    Tile,
    segment_statistics,
    prune_candidate_pairs,
    top_inner_products,
)

SCHEMA = "vec_id long, embedding array<float>"


def brute_force(rows, query_ids, k):
    vectors = {
        vec_id: [math.floor(1024 * float(np.float32(x))) for x in vector]
        for vec_id, vector in rows
    }
    results = []
    for query_id in query_ids:
        scores = {
            n: sum(a * b for a, b in zip(vectors[query_id], other))
            for n, other in vectors.items()
            if n != query_id
        }
        top_k = sorted(scores, key=lambda n: (-scores[n], n))[:k]
        results += [(query_id, rank, n, scores[n]) for rank, n in enumerate(top_k, 1)]
    return sorted(results)


def search(spark, rows, query_filter="true", **options):
    vectors = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "'x' AS score", "1 AS vector", "2 AS query_block"
    )
    return sorted(
        map(
            tuple,
            top_inner_products(
                vectors.filter(query_filter), vectors, **options
            ).collect(),
        )
    )


@pytest.mark.parametrize("block_components", [2_000, 1 << 20])
def test_matches_brute_force_with_ties_across_block_sizes(spark, block_components):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1200, 20)) * rng.uniform(0.1, 3, (1200, 1)) + rng.normal(
        size=(1200, 1)
    )
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    actual = search(spark, rows, "vec_id % 10 = 0", block_components=block_components)
    assert actual == brute_force(rows, range(0, 1200, 10), 10)


def test_ignores_invalid_and_duplicate_rows(spark):
    valid_rows = [
        (0, [1.0, -0.3]),
        (1, [0.5]),
        (2, []),
        (-3, [-1.0, 2.0, 7.0]),
        (4, [2e6, 1e-9]),
    ]
    invalid_rows = [
        (5, None),
        (6, [None, 1.0]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (9, [1e30]),
        (None, [1.0]),
    ]
    assert search(spark, valid_rows + invalid_rows + valid_rows[:2]) == brute_force(
        valid_rows, [0, 1, 2, -3, 4], 10
    )


def test_returns_no_rows_for_fewer_than_two_vectors(spark):
    assert search(spark, []) == search(spark, [(0, [1.0])]) == []


def test_lower_bounds_tighten_from_coarse_to_fine_and_never_exceed_distance():
    pair = np.random.default_rng(2).integers(-1000, 1000, (2, 64))
    bounds = [
        np.square(level[0] - level[1]).sum() for level in segment_statistics(pair)
    ]
    assert (
        len(bounds) == 3
        and bounds == sorted(bounds)
        and bounds[-1] <= np.square(pair[0] - pair[1]).sum()
    )


def test_prunes_most_pairs_without_false_negatives():
    vectors = np.random.default_rng(3).integers(-100, 100, (500, 64)).cumsum(axis=1)
    scores = vectors[:20] @ vectors.T
    thresholds = np.sort(scores, axis=1)[:, -10]
    candidates = set(
        zip(
            *prune_candidate_pairs(
                Tile(np.arange(20), vectors[:20]),
                Tile(np.arange(500), vectors),
                thresholds,
            )
        )
    )
    assert set(zip(*np.nonzero(scores >= thresholds[:, None]))) <= candidates
    assert len(candidates) < scores.size / 10
