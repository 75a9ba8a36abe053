import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from sonolake.llm.columns import uniform
from sonolake.llm.mixing import mix_sources, explode_copies
from tests.llm.corpus import EDGE_CASE_ROWS, make_df, make_row, split_words


def compute_expected_targets(sizes, weights, budget):
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            source: (budget - sum(capped.values())) * w / sum(uncapped.values())
            for source, w in uncapped.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in shares
            if shares[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def test_targets_and_samples_match_sort_based_reference(spark, scratch):
    rng = random.Random(3)
    sources = rng.choices(["a", "B", "é", "", "z", None], [20, 4, 1, 5, 8, 3], k=1500)
    rows = [
        make_row(doc_id, "w " * int(rng.paretovariate(1.3) * 9), source=source)
        for doc_id, source in enumerate(sources)
    ]
    docs = make_df(
        spark,
        [*rows, make_row(-1, None, source="silent"), make_row(-2, "", source="a")],
    )
    mixed_df = mix_sources(docs, scratch, (5, 2, 1), share=1.5)
    by_source = defaultdict(list)
    for doc in mixed_df.withColumn(
        "u", uniform(F.lit(0), F.col("doc_id"), F.col("text"))
    ).collect():
        by_source[doc.source].append(doc)

    sizes = {
        source: sum(len(split_words(doc.text)) for doc in source_docs)
        for source, source_docs in by_source.items()
    }
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_expected_targets(
        sizes, dict(zip(sorted_sources, [5, 2, 1] * 3)), 1.5 * sum(sizes.values())
    )
    for source, source_docs in by_source.items():
        assert all(
            doc.source_size == sizes[source]
            and doc.target == pytest.approx(targets[source])
            for doc in source_docs
        )
        assert all(
            doc.taken == doc.copies * len(split_words(doc.text)) and doc.copies <= 2
            for doc in source_docs
        )
        full_copies, remainder = divmod(targets[source], sizes[source] or 1)
        assert sum(doc.inclusion * doc.size for doc in source_docs) == pytest.approx(
            remainder
        )
        candidates = [doc for doc in source_docs if doc.inclusion]
        candidates.sort(
            key=lambda doc: doc.u / (1 - doc.u) * (1 - doc.inclusion) / doc.inclusion
        )
        errors = [
            abs(total - remainder)
            for total in accumulate((doc.size for doc in candidates), initial=0)
        ]
        assert {doc for doc in source_docs if doc.copies > full_copies} == set(
            candidates[: errors.index(min(errors))]
        )
    assert len({doc.inclusion for doc in by_source["a"]}) > 10

    remixed_df = mix_sources(docs.repartition(7), scratch, (5, 2, 1), share=1.5)
    copies = Counter(doc.doc_id for doc in explode_copies(remixed_df).collect())
    assert copies == Counter(
        {
            doc.doc_id: doc.copies
            for source_docs in by_source.values()
            for doc in source_docs
        }
    )


def test_long_document_is_always_sampled_and_others_share_remaining_budget(
    spark, scratch
):
    docs = make_df(
        spark,
        [
            make_row(doc_id, "w " * size)
            for doc_id, size in enumerate([100, *[10] * 10])
        ],
    )
    longest, *rest = sorted(mix_sources(docs, scratch, [1], share=1.75).collect())
    assert (longest.inclusion, longest.copies) == (1, 2)
    assert [doc.inclusion for doc in rest] == pytest.approx([0.5] * 10)
    assert sorted(doc.copies for doc in rest) == [1] * 5 + [2] * 5


def test_named_weights_with_budget_exceeding_all_caps(spark, scratch):
    docs = make_df(spark, [*EDGE_CASE_ROWS, make_row(1, "left out", source="unnamed")])
    mixed = mix_sources(
        docs, scratch, {"web": 1, None: 3}, share=10, max_copies=3
    ).collect()
    assert len(mixed) == len(EDGE_CASE_ROWS) + 1
    assert all(
        doc.copies == (3 if doc.size and doc.source != "unnamed" else 0)
        for doc in mixed
    )
