"""Quality rules that measure repetition within a text using a word-level suffix array."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonolake.functions.columns import let
from sonolake.llm.batches import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    is_run_start,
    apply_text_kernel,
    segment_sums,
    split_words,
)
from sonolake.llm.columns import WORD, text_or_empty, with_struct_fields
from sonolake.shipping import register_module_by_value

register_module_by_value(__name__)

_SYMBOL = r"[#*$%&|<>]"
_BASE_REPEAT_WORDS = 3
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_repeat_words long, longest_repeat long, covered_fraction double,"
    " repeat_spans array<struct<start: long, length: long>>"
)


@dataclass(frozen=True)
class RepetitionLimits:
    """Quality thresholds for a text. The first two define the base rules; lengths are in words."""

    min_words: int = 50
    max_repeat_word_percent: int = 50
    min_repeat: int = 8
    max_covered_fraction: float = 0.35
    max_longest_repeat: int = 200


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's longest common prefix (LCP) length with its predecessor.

    The last symbol must be a unique sentinel. Uses prefix doubling, re-sorting only the suffixes that are still
    tied. LCP lengths are then recovered from each step's ranks, from the most significant bit down.
    """
    size = len(symbols)
    order = np.arange(size)
    tied = np.arange(size)
    rank = np.zeros(size, np.int32)
    keys, steps = symbols, []
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = order[tied[key_order]]
        is_group_start = is_run_start(keys[key_order])
        rank = rank.copy()
        rank[order[tied]] = np.maximum.accumulate(tied * is_group_start)
        steps.append((rank, tied[~is_group_start].astype(np.int32)))
        tied = tied[~(is_group_start & np.roll(is_group_start, -1))]
        suffixes = order[tied]
        width = 1 << (len(steps) - 1)
        keys = rank[suffixes].astype(np.int64) * size + rank[suffixes + width]
    lcp = np.zeros(size, np.int64)
    for bit, (rank, indices) in reversed(list(enumerate(steps))):
        prefix_len = lcp[indices]
        lcp[indices] += (
            rank[order[indices] + prefix_len] == rank[order[indices - 1] + prefix_len]
        ) * (1 << bit)
    return order, lcp


def maximal_repeats(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of repeats that cannot be extended in either direction.

    A run of suffixes with a common prefix is an LCP interval: all occurrences of one right-maximal repeat. The depth
    of a suffix's innermost interval is the larger of its LCP lengths with its two neighbours. That occurrence can
    be extended left if and only if the suffix starting one position earlier lies in a deeper interval.
    """
    order, lcp = suffix_array(symbols)
    depth = np.empty_like(lcp)
    depth[order] = np.maximum(lcp, np.roll(lcp, -1))
    starts = np.flatnonzero((depth > 0) & (np.roll(depth, 1) <= depth))
    return starts, depth[starts]


def _merge_repeat_spans(
    starts: np.ndarray, lengths: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent repeats of at least ``min_length``. Repeats never nest, so ends are sorted."""
    starts, ends = (
        starts[lengths >= min_length],
        (starts + lengths)[lengths >= min_length],
    )
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] > ends[:-1]
    return (
        starts[is_span_start],
        ends[np.roll(is_span_start, -1)] - starts[is_span_start],
    )


def _compute_metrics(texts: pa.Array, min_repeat: int) -> pa.StructArray:
    """Compute metrics for a slice with a single suffix array, giving each text its own alphabet and sentinel."""
    words, n_words = split_words(texts)
    encoded = words.dictionary_encode()
    bounds = lengths_to_offsets(n_words + 1)
    doc_index = np.repeat(np.arange(len(texts)), n_words + 1)
    word_ids = np.insert(encoded.indices.to_numpy() + 1, np.cumsum(n_words), 0)
    starts, lengths = maximal_repeats(
        doc_index * (len(encoded.dictionary) + 1) + word_ids
    )
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, doc_index[starts], lengths)

    base_starts, base_lengths = _merge_repeat_spans(starts, lengths, _BASE_REPEAT_WORDS)
    span_starts, span_lengths = _merge_repeat_spans(starts, lengths, min_repeat)
    n_spans = np.diff(np.searchsorted(span_starts, bounds))
    return to_struct_array(
        n_words=n_words,
        word_chars=segment_sums(
            pc.utf8_length(encoded.dictionary).to_numpy()[encoded.indices], n_words
        ),
        n_repeat_words=segment_sums(
            base_lengths, np.diff(np.searchsorted(base_starts, bounds))
        ),
        longest_repeat=longest,
        covered_fraction=segment_sums(span_lengths, n_spans) / np.maximum(n_words, 1),
        repeat_spans=to_list_array(
            to_struct_array(
                start=span_starts - bounds[doc_index[span_starts]], length=span_lengths
            ),
            n_spans,
        ),
    )


def _compute_slice_metrics(
    min_repeat: int, slices: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    return (_compute_metrics(texts, min_repeat) for texts in slices)


def evaluate_repetition(
    docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()
) -> DataFrame:
    """Add repetition metrics and quality flags for each full text, without a shuffle.

    - ``n_words``, ``word_chars``, ``n_symbols`` and ``n_dup_lines`` (non-blank lines that duplicate an earlier line).
    - ``n_repeat_words``: words inside a repeat of at least three words. A repeat includes its first occurrence,
      and occurrences may overlap.
    - ``repeat_spans``: the union of repeats of at least ``min_repeat`` words, as zero-based word positions.
    - ``covered_fraction``: the fraction of words inside those spans.
    - ``longest_repeat``: the length of the longest repeat, regardless of ``min_repeat``.
    - ``base_failed``: whether the text is too short or has too many repeated words.
    - ``kept``: whether the text meets all limits.

    Null or empty text has zero for every metric and fails. Rows are evaluated independently, so null ids and duplicate
    rows are allowed. Empty input returns no rows. Worst-case memory is O(n log n) for a text of n words.
    """
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    metrics_df = with_struct_fields(
        docs,
        apply_text_kernel(
            partial(_compute_slice_metrics, limits.min_repeat), _METRICS_SCHEMA
        ),
    )
    n_words = F.col("n_words")
    base_failed = (n_words < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeat_word_percent * n_words
    )
    within_limits = (F.col("covered_fraction") <= limits.max_covered_fraction) & (
        F.col("longest_repeat") <= limits.max_longest_repeat
    )
    return metrics_df.withColumns(
        {
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)).cast("long"),
            "n_dup_lines": let(
                lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
            ).cast("long"),
            "base_failed": base_failed,
            "kept": ~base_failed & within_limits,
        }
    )
