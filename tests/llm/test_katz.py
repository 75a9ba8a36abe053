import math
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sonolake.llm.grams import unpack_blocks, pack_blocks
from sonolake.llm.katz import fit_katz, score_texts
from sonolake.llm.katz_tables import good_turing_discounts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    lower_ascii,
    make_numbered_df,
    split_words,
)


def tokenize(text):
    return [*split_words(lower_ascii(text)), ""]


class ReferenceKatzModel:
    """In-memory reference implementation of the standard Katz backoff recursion."""

    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        for ngram in (ngram for text in texts for ngram in self.grams(text)):
            for start in range(order):
                self.after[ngram[start:-1]][ngram[-1]] += 1
        self.tally = Counter(
            (len(context), n)
            for context, counts in self.after.items()
            for n in counts.values()
        )
        self.seen, self.weight = cache(self._seen), cache(self._weight)

    def grams(self, text):
        padded = [""] * (self.order - 1) + tokenize(text)
        return zip(*(padded[start:] for start in range(self.order)))

    def discount(self, context_length, count):
        n_1, n_c, n_c_plus_1, n_6 = (
            self.tally[context_length, n] for n in (1, count, count + 1, 6)
        )
        if count > 5 or n_1 in (0, 6 * n_6):
            return 1
        factor = ((count + 1) * n_c_plus_1 / (count * n_c) - 6 * n_6 / n_1) / (
            1 - 6 * n_6 / n_1
        )
        return factor if 0 < factor < 1 else 1

    def _seen(self, context):
        counts = self.after.get(context, Counter())
        discounted_counts = {
            word: count * self.discount(len(context), count)
            for word, count in counts.items()
        }
        total = counts.total() + (discounted_counts == dict(counts))
        return {word: count / total for word, count in discounted_counts.items()}

    def _weight(self, context):
        lower_order_mass = (
            sum(self.probability(context[1:], word) for word in self.seen(context))
            if context
            else 0
        )
        return (1 - sum(self.seen(context).values())) / (1 - lower_order_mass)

    def probability(self, context, word):
        if word in self.seen(context):
            return self.seen(context)[word]
        return self.weight(context) * (
            self.probability(context[1:], word) if context else 1
        )

    def score(self, text):
        return sum(
            math.log10(self.probability(ngram[:-1], ngram[-1]))
            for ngram in self.grams(text)
        )


def generate_zipf_texts(seed, count):
    rng = random.Random(seed)
    vocabulary = [f"W{rank}" for rank in range(1500)]
    weights = [1 / (rank + 1) ** 1.2 for rank in range(1500)]
    return [
        " ".join(rng.choices(vocabulary, weights, k=rng.randint(0, 60)))
        for _ in range(count)
    ]


def test_good_turing_discounts_match_hand_computed_values():
    discounts = good_turing_discounts({1: 100, 2: 30, 3: 10}, reliable_above=2)
    assert discounts == pytest.approx([1, (0.6 - 0.3) / 0.7, (0.5 - 0.3) / 0.7, 1])
    assert 100 * (1 - discounts[1]) + 60 * (1 - discounts[2]) == pytest.approx(100)
    assert (
        good_turing_discounts({}, 5).tolist()
        == good_turing_discounts({2: 9}, 5).tolist()
        == [1] * 7
    )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 3), *[st.integers(-(2**63), 2**63 - 1)] * 2),
        max_size=30,
    )
)
def test_pack_and_unpack_blocks_round_trip(rows):
    table = np.array(rows, np.int64).reshape(-1, 3).T
    blocks = pack_blocks(table[1:], table[0])
    shards = np.repeat(blocks["shard"].to_numpy(), blocks["n_rows"].to_numpy())
    assert sorted(zip(shards, *unpack_blocks(blocks, 2))) == sorted(rows)


@pytest.mark.parametrize(("order", "head_size"), [(1, 0), (2, 1 << 19), (3, 20)])
def test_scores_match_reference_model(spark, scratch, order, head_size):
    train_texts = [*generate_zipf_texts(1, 200), *EDGE_CASE_TEXTS[:-1]]
    texts = [*train_texts[::4], *generate_zipf_texts(2, 40), *EDGE_CASE_TEXTS]
    model = fit_katz(
        make_numbered_df(spark, train_texts),
        scratch.new_path("model"),
        order,
        head_size=head_size,
    )
    reference = ReferenceKatzModel(train_texts, order)
    counts = Counter(token for text in train_texts for token in tokenize(text))
    total = counts.total() + 0.5 * (len(counts) + 1)
    scores_by_id = collect_by_id(
        score_texts(make_numbered_df(spark, texts), model, scratch)
    )
    for doc_id, text in enumerate(texts):
        actual, tokens = scores_by_id[doc_id], tokenize(text)
        assert actual[1:4] == (
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        assert actual.base_score == pytest.approx(
            sum(math.log10((counts[token] + 0.5) / total) for token in tokens)
        )
        assert actual.score == pytest.approx(reference.score(text), rel=1e-9)


def test_reference_probabilities_sum_to_one_for_each_context():
    reference = ReferenceKatzModel(generate_zipf_texts(1, 200), 3)
    for context in [
        ("", ""),
        ("w0", "w0"),
        ("w0", "w700"),
        ("unseen", "w1"),
        ("unseen", "unseen"),
    ]:
        assert sum(
            reference.probability(context, word)
            for word in [*reference.after[()], "unseen"]
        ) == pytest.approx(1)


def test_hot_token_does_not_skew_shards(spark, scratch):
    texts = [
        " ".join(f"hot w{doc_id}x{position}" for position in range(100))
        for doc_id in range(40)
    ]
    model = fit_katz(
        make_numbered_df(spark, texts), scratch.new_path("model"), shard_tokens=500
    )
    shard_sizes = [
        size
        for _, size in model.tables[1]
        .filter("NOT is_context")
        .groupBy("shard")
        .sum("n_rows")
        .collect()
    ]
    assert len(shard_sizes) >= 16 and max(shard_sizes) < 2 * min(shard_sizes)


def test_model_fit_on_empty_corpus_treats_all_tokens_as_unknown(spark, scratch):
    model = fit_katz(make_numbered_df(spark, []), scratch.new_path("model"))
    actual = score_texts(make_numbered_df(spark, ["two words"]), model, scratch).first()
    assert tuple(actual) == pytest.approx((0, 3, 0, 0, 0.0, 0.0))
