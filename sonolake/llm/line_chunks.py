"""Corpus-wide deduplication of line sequences using content-defined chunking.

A chunk ends where the rolling hash of the last few lines is a local minimum. Boundaries depend only on nearby
lines, so a repeated passage is split the same way wherever it appears, except at its start and end.
An unwrapped paragraph puts a whole passage on one line, so each long line is also treated as its own chunk.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sonolake.functions.columns import let
from sonolake.llm.columns import (
    SPACE,
    WORD,
    join_by_row_key,
    row_key,
    unique_column_name,
)
from sonolake.operators.joins import join_aggregate
from sonolake.scratch import ScratchDir

LONG_LINE_WORDS = 50
SKEW_THRESHOLD_COPIES = 64


def _split_lines() -> Column:
    return F.split("text", "\n")


def _rolling_hashes(hashes: Column, window: int) -> Column:
    """Compute a cyclic polynomial hash (buzhash): the XOR of the window's line hashes, each rotated by its lag."""

    def rotate_hash(index: Column, lag: int) -> Column:
        lagged_hash = F.coalesce(F.get(hashes, index - lag), F.lit(0))
        return F.shiftleft(lagged_hash, lag).bitwiseOR(
            F.shiftrightunsigned(lagged_hash, 64 - lag)
        )

    return F.transform(
        hashes,
        lambda line_hash, i: reduce(
            lambda acc, lag: acc.bitwiseXOR(rotate_hash(i, lag)),
            range(1, window),
            line_hash,
        ),
    )


def _chunk_ends(hashes: Column, min_lines: int) -> Column:
    """Return chunk end indices: local minima at least ``min_lines`` from each other and the edges, plus the last line."""

    def get_end_index(current: Column, index: Column) -> Column:
        is_local_min = (index >= min_lines - 1) & (index < F.size(hashes) - min_lines)
        for offset in range(1, min_lines):
            is_local_min &= (current < F.get(hashes, index - offset)) & (
                current <= F.get(hashes, index + offset)
            )
        return F.when(
            is_local_min | (index == F.size(hashes) - 1) & (index >= min_lines - 1),
            index,
        )

    return F.array_compact(F.transform(hashes, get_end_index))


def chunk_spans(lines: Column, window: int, min_lines: int) -> Column:
    """Return each chunk's 0-based ``start`` line and ``length``. Lines without words do not affect boundaries."""

    def build_spans(nonblank_indices: Column, ends: Column) -> Column:
        def build_span(end: Column, chunk_index: Column) -> Column:
            start = nonblank_indices[
                F.coalesce(F.get(ends, chunk_index - 1) + 1, F.lit(0))
            ]
            return F.struct(
                start.alias("start"),
                (nonblank_indices[end] - start + 1).alias("length"),
            )

        return F.transform(ends, build_span)

    def split_into_chunks(nonblank_indices: Column) -> Column:
        line_hashes = F.transform(nonblank_indices, lambda i: F.xxhash64(lines[i]))
        rolling_hashes = let(
            line_hashes, lambda hashes: _rolling_hashes(hashes, window)
        )
        return let(
            let(rolling_hashes, lambda hashes: _chunk_ends(hashes, min_lines)),
            lambda ends: build_spans(nonblank_indices, ends),
        )

    return let(
        F.array_compact(
            F.transform(lines, lambda line, i: F.when(line.rlike(WORD), i))
        ),
        split_into_chunks,
    )


def _long_line_spans(lines: Column, word_threshold: int) -> Column:
    """Return a single-line span for each line with more than ``word_threshold`` words."""

    def build_span(line: Column, index: Column) -> Column:
        is_long = line.rlike(rf"\A(?>{SPACE}*{WORD}){{{word_threshold + 1}}}")
        return F.when(is_long, F.struct(index.alias("start"), F.lit(1).alias("length")))

    return F.array_compact(F.transform(lines, build_span))


def _with_content(lines: Column, spans: Column) -> Column:
    def build_chunk(span: Column) -> Column:
        content = F.array_join(
            F.slice(lines, span["start"] + 1, span["length"]), "\n"
        ).cast("binary")
        return F.struct(span.alias("span"), content.alias("content"))

    return F.transform(spans, build_chunk)


def _find_first_occurrences(chunks_df: DataFrame) -> DataFrame:
    """Return the ``first`` row key and span for each distinct ``content``.

    A skewed chunk may appear in every partition, so it is salted by partition id into sqrt(shuffle partitions)
    buckets, whose minima are merged in a second aggregation. Other chunks are resolved in the first aggregation,
    so their content is not shuffled again.
    """
    num_salts = math.isqrt(
        int(chunks_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    is_unsalted = F.col("lane").isNull()
    return (
        chunks_df.withColumn(
            "lane", F.when(F.col("span.is_crowded"), F.spark_partition_id() % num_salts)
        )
        .groupBy(F.xxhash64("content").alias("digest"), "content", "lane")
        .agg(F.min(F.struct("row_key", "span")).alias("first"))
        .groupBy(
            F.when(is_unsalted, F.col("first")), F.when(~is_unsalted, F.col("content"))
        )
        .agg(F.min("first").alias("first"))
        .select("first")
    )


def _duplicate_line_numbers(candidates: Column, originals: Column) -> Column:
    """Return the sorted line numbers covered by candidate spans that are not in ``originals``.

    Spans are packed into longs, which Spark's set functions can hash; structs would be compared pairwise.
    """

    def pack_span(span: Column) -> Column:
        return (
            F.shiftleft(span["start"].cast("long"), 32)
            + span["start"]
            + span["length"]
            - 1
        )

    def unpack_line_numbers(packed: Column) -> Column:
        return F.sequence(
            F.shiftright(packed, 32).cast("int"),
            packed.bitwiseAND(0xFFFFFFFF).cast("int"),
        )

    duplicates = F.array_except(
        F.transform(candidates, pack_span),
        F.coalesce(F.transform(originals, pack_span), F.array()),
    )
    return F.sort_array(
        F.array_distinct(F.flatten(F.transform(duplicates, unpack_line_numbers)))
    )


def _as_spans(line_numbers: Column) -> Column:
    """Collapse sorted line numbers into contiguous spans."""

    def find_boundaries(step: int) -> Column:
        return F.filter(
            line_numbers,
            lambda number, i: ~F.get(line_numbers, i + step).eqNullSafe(number + step),
        )

    return F.zip_with(
        find_boundaries(-1),
        find_boundaries(1),
        lambda first, last: F.struct(
            first.alias("start"), (last - first + 1).alias("length")
        ),
    )


def _remove_lines(lines: Column, line_numbers: Column) -> Column:
    """Drop the lines at ``line_numbers`` and join the rest back into text."""
    remaining_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
    )
    return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")


def remove_repeated_chunks(
    docs: DataFrame,
    scratch: ScratchDir,
    window: int = 2,
    min_lines: int = 2,
    long_line_words: int = LONG_LINE_WORDS,
    digest_bits: int = 64,
    crowded_copies: int = SKEW_THRESHOLD_COPIES,
) -> DataFrame:
    """Deduplicate chunks in ``text``, keeping the first occurrence, and add ``removed_spans`` and ``n_lines_removed``.

    Lines are split on ``\\n``. A chunk has at least ``min_lines`` non-blank lines, and about twice that on average.
    A line with more than ``long_line_words`` words is also its own chunk; shorter lines are only removed as part
    of a chunk. Candidates are found by ``digest_bits``-bit digests and then compared byte for byte, so hash
    collisions never remove text. Only candidate content is shuffled for the comparison, after map-side
    aggregation. Chunks with more than ``crowded_copies`` occurrences use a salted two-stage aggregation to avoid
    skew; this does not affect the result.

    The first occurrence is the earliest one in the document with the smallest id, with null ids last. Rows that
    are identical in every column count as one document and get the same result. All rows are returned: null texts
    stay null, texts with too few lines are unchanged, and fully duplicated texts become empty. Runtime is linear
    in text length. Empty input returns an empty DataFrame.
    """
    key = row_key(docs).alias("row_key")
    spans_col = unique_column_name(docs, "spans")
    digest = F.shiftrightunsigned(F.xxhash64("content"), 64 - digest_bits).alias(
        "digest"
    )

    def extract_chunks(lines: Column) -> Column:
        spans = F.concat(
            chunk_spans(lines, window, min_lines),
            _long_line_spans(lines, long_line_words),
        )
        return _with_content(lines, spans)

    chunks_df = scratch.keep(
        docs.select(key, let(_split_lines(), extract_chunks).alias("chunks"))
        .select("row_key", F.inline_outer("chunks"))
        .filter(F.col("span").isNotNull())
        .select("row_key", "span", digest)
    )
    repeated_df = join_aggregate(
        chunks_df, chunks_df.groupBy("digest").count().filter("count > 1"), "digest"
    )
    candidate_span = F.col("span").withField(
        "is_crowded", F.col("count") > crowded_copies
    )
    candidates_df = scratch.keep(
        repeated_df.groupBy("row_key").agg(
            F.collect_set(candidate_span).alias("suspects")
        )
    )

    candidate_chunks = let(
        _split_lines(), lambda lines: _with_content(lines, F.col(spans_col))
    )
    occurrences_df = (
        join_by_row_key(docs, candidates_df, spans_col, "inner")
        .select(key, candidate_chunks.alias("chunks"))
        .select("row_key", F.inline_outer("chunks"))
    )
    first_occurrences_df = _find_first_occurrences(occurrences_df)
    originals_df = first_occurrences_df.groupBy("first.row_key").agg(
        F.collect_list("first.span").alias("originals")
    )
    duplicate_lines = _duplicate_line_numbers(F.col("suspects"), F.col("originals"))
    duplicates_df = candidates_df.join(originals_df, "row_key", "left").select(
        "row_key", duplicate_lines
    )

    removed_lines = F.coalesce(F.col(spans_col), F.array())
    deduplicated_text = let(
        _split_lines(), lambda lines: _remove_lines(lines, removed_lines)
    )
    output_columns = {
        "text": F.when(F.size(removed_lines) > 0, deduplicated_text).otherwise(
            F.col("text")
        ),
        "removed_spans": _as_spans(removed_lines),
        "n_lines_removed": F.size(removed_lines).cast("long"),
    }
    return (
        join_by_row_key(docs, duplicates_df, spans_col, "left")
        .withColumns(output_columns)
        .drop(spans_col)
    )
