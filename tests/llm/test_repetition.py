import os
import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from sonolake.llm.repetition import (
    RepetitionLimits,
    evaluate_repetition,
    maximal_repeats,
    suffix_array,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_numbered_df,
    generate_text,
    split_words,
)

SEQUENCES = st.lists(st.integers(1, 3), max_size=40).map(lambda symbols: [*symbols, 0])


def find_repeated_positions(tokens, n):
    ngrams = [tuple(tokens[start : start + n]) for start in range(len(tokens) - n + 1)]
    counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(n)
    }


@settings(deadline=None)
@given(SEQUENCES)
def test_suffix_and_lcp_arrays_match_brute_force(symbols):
    order, lcp = suffix_array(np.array(symbols))
    assert order.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    prefix_lengths = [
        len(os.path.commonprefix([symbols[a:], symbols[b:]]))
        for a, b in zip(order, order[1:])
    ]
    assert lcp.tolist() == [0, *prefix_lengths]


@settings(deadline=None)
@given(SEQUENCES)
def test_maximal_repeats_cannot_be_extended(symbols):
    def is_repeated(start, end):
        return (
            start >= 0
            and sum(
                symbols[i : i + end - start] == symbols[start:end] for i in range(size)
            )
            > 1
        )

    size = len(symbols)
    spans = [
        (a, b) for a in range(size) for b in range(a + 1, size) if is_repeated(a, b)
    ]
    expected = [
        (a, b - a)
        for a, b in spans
        if not is_repeated(a - 1, b) and not is_repeated(a, b + 1)
    ]
    assert list(zip(*maximal_repeats(np.array(symbols)))) == expected


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    noisy = [
        "".join(rng.choices(["a ", "b ", "c#\n", "é|\t", "\n"], k=rng.randint(0, 300)))
        for _ in range(60)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *noisy,
        noisy[0],
        *(generate_text(seed, 49 + seed) for seed in range(3)),
    ]
    for doc_id, row in collect_by_id(
        evaluate_repetition(make_numbered_df(spark, texts))
    ).items():
        text, tokens = texts[doc_id] or "", split_words(texts[doc_id])
        lines = [line for line in text.split("\n") if split_words(line)]
        assert (row.n_words, row.word_chars) == (len(tokens), sum(map(len, tokens)))
        assert row.n_symbols == sum(character in "#*$%&|<>" for character in text)
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(find_repeated_positions(tokens, 3))
        assert row.base_failed == (
            len(tokens) < 50 or 2 * row.n_repeat_words > len(tokens)
        )
        span_positions = [
            span.start + offset
            for span in row.repeat_spans
            for offset in range(span.length)
        ]
        assert span_positions == sorted(find_repeated_positions(tokens, 8))
        assert not find_repeated_positions(tokens, row.longest_repeat + 1)
        assert row.longest_repeat == 0 or find_repeated_positions(
            tokens, row.longest_repeat
        )
        assert not (row.base_failed and row.kept)


def test_each_limit_is_enforced_independently(spark):
    def make_text_with_repeat(repeat_length, n_words):
        return " ".join(
            f"w{i}" for i in [*range(n_words - repeat_length), *range(repeat_length)]
        )

    texts = [
        make_text_with_repeat(10, 100),
        make_text_with_repeat(20, 100),
        make_text_with_repeat(31, 1000),
        make_text_with_repeat(30, 1000),
    ]
    results = collect_by_id(
        evaluate_repetition(
            make_numbered_df(spark, texts), RepetitionLimits(max_longest_repeat=30)
        )
    )
    assert [results[doc_id].kept for doc_id in range(4)] == [True, False, False, True]
    assert [results[doc_id].covered_fraction for doc_id in range(2)] == [0.2, 0.4]
    assert not any(row.base_failed for row in results.values())
