from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from sonolake.llm.bktree import BKForest, hamming_distance
from sonolake.llm.simhash import (
    block_masks,
    drop_near_duplicates,
    link_fingerprints,
    simhash_components,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_df,
    lower_ascii,
    make_numbered_df,
    generate_text,
    make_row,
    split_words,
)
from tests.physical import get_query_plan


def compute_fingerprint(text):
    tokens = split_words(lower_ascii(text))
    shingles = (
        [" ".join(tokens[i : i + 4]) for i in range(max(len(tokens) - 3, 1))]
        if tokens
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def groups(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicate_pairs(fingerprints):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= 4
    ]


def make_clustered_fingerprints(count):
    """Generate a dense cluster of fingerprints, a chain with neighbours 3 to 5 bits apart, and random ones."""
    rng = np.random.default_rng(4)

    def random_mask(n_bits):
        return np.bitwise_or.reduce(1 << rng.choice(64, n_bits, replace=False))

    cluster = [random_mask(rng.integers(1, 6)) for _ in range(count)]
    chain = np.bitwise_xor.accumulate(
        [random_mask(32), *(random_mask(rng.integers(3, 6)) for _ in range(count))]
    )
    return np.unique(
        np.concatenate([cluster, chain, rng.integers(-(2**63), 2**63 - 1, count)])
    )


def test_bk_tree_search_returns_exactly_the_pairs_within_radius():
    fingerprints = make_clustered_fingerprints(300)
    keys = fingerprints % 3
    forest = BKForest.build(keys[keys < 2], fingerprints[keys < 2])
    probes, nodes = forest.search(keys, fingerprints, 4)
    is_match = (
        (hamming_distance(fingerprints[:, None], fingerprints) <= 4)
        & (keys[:, None] == keys)
        & (keys < 2)
    )
    assert sorted(
        zip(probes, np.searchsorted(fingerprints, forest.fingerprints[nodes]))
    ) == list(zip(*np.nonzero(is_match)))


@pytest.mark.parametrize(
    ("count", "n_masks"), [(1, 5), (10**8, 15), (10**10, 35), (10**13, 70)]
)
def test_any_four_differing_bits_are_excluded_by_some_block_mask(count, n_masks):
    masks = block_masks(count, 4, 512)
    assert len(masks) == n_masks
    for bits in combinations(range(52, 64), 4):
        assert any(mask & sum(1 << bit for bit in bits) == 0 for mask in masks)


def test_sharding_dense_cluster_preserves_connected_components(spark, scratch):
    fingerprints = make_clustered_fingerprints(400).tolist()
    edges_df = link_fingerprints(
        spark.createDataFrame(zip(fingerprints), "fingerprint long"),
        scratch,
        4,
        shard_size=32,
    )
    assert groups(fingerprints, edges_df.collect()) == groups(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )


def test_components_match_brute_force_and_dedup_keeps_one_row_per_component(
    spark, scratch
):
    original = generate_text("original", 2000)
    variants = [
        original,
        original.upper(),
        original + " end",
        original.replace("\n", "  ", 50),
        "start " + original,
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *(make_row(10 - i, text) for i, text in enumerate(variants)),
    ]
    fingerprints = [compute_fingerprint(text) for _, text, *_ in rows]
    components = groups(fingerprints, find_near_duplicate_pairs(set(fingerprints)))

    def get_min_doc_id(fp):
        return min(
            (
                r[0]
                for r, other in zip(rows, fingerprints)
                if other in components[fp] and r[0] is not None
            ),
            default=None,
        )

    actual = simhash_components(make_df(spark, rows), scratch).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (r[0], f"{fp:016x}", get_min_doc_id(fp)) for r, fp in zip(rows, fingerprints)
    )
    assert {get_min_doc_id(fp) for fp in fingerprints[-5:]} == {6}

    deduped = drop_near_duplicates(make_df(spark, rows), scratch).collect()
    assert set(map(tuple, deduped)) <= set(rows)
    assert Counter(doc.doc_id for doc in deduped) == Counter(
        get_min_doc_id(min(component)) for component in set(components.values())
    )


def test_dedup_shuffles_text_column_once_without_sorting(spark, scratch, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs = scratch.keep(
        make_numbered_df(spark, [generate_text(i % 3, 90) for i in range(6)])
    )
    deduped_df = drop_near_duplicates(docs, scratch)
    assert sorted(doc.doc_id for doc in deduped_df.collect()) == [0, 1, 2]
    final_plan = get_query_plan(deduped_df, "simple").partition("Initial Plan")[0]
    assert (
        sum("FileScan" in line and "text#" in line for line in final_plan.splitlines())
        == 1
    )
    assert "Sort " not in final_plan
