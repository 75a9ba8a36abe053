"""Executor-side helpers for word ids and n-gram batches, with a compact encoding for shuffles and storage.

A batch of rows is a columnar array of 64-bit integers with shape ``(n_columns, n_rows)``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from sonolake.llm.batches import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    is_run_start,
    split_words,
)
from sonolake.shipping import register_module_by_value

register_module_by_value(__name__)

PACKED_BLOCK_SCHEMA = "shard long, n_rows long, parcel binary"
_SIGN_BIT = np.uint64(1 << 63)


def hash_words(words: list[bytes] | np.ndarray) -> np.ndarray:
    """Return a 63-bit hash of each word, with the sign bit set so it never collides with a frequency rank."""
    return (
        np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
        | _SIGN_BIT
    ).view(np.int64)


def tokenise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct token hashes, each token's index into them, and the token count per text.

    Tokens are the ASCII-lowercased words, followed by an empty string as the end-of-text token.
    """
    words, n_words = split_words(pc.ascii_lower(texts))
    encoded = words.dictionary_encode()
    hashes = hash_words(
        [b"", *encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)]
    )
    return (
        hashes,
        np.insert(encoded.indices.to_numpy() + 1, np.cumsum(n_words), 0),
        n_words + 1,
    )


def ngrams(tokens: np.ndarray, n_tokens: np.ndarray, order: int) -> np.ndarray:
    """Return the n-gram ending at each token, left-padding each text with end-of-text tokens."""
    grams = np.stack([np.roll(tokens, lag) for lag in reversed(range(order))])
    for lag in range(2, order):
        positions = np.arange(len(tokens)) - np.repeat(
            lengths_to_offsets(n_tokens)[:-1], n_tokens
        )
        grams[-1 - lag, positions < lag] = tokens[-1]
    return grams


def hash_rows(rows: np.ndarray) -> np.ndarray:
    hashes = np.zeros(rows.shape[1], np.uint64)
    for column in rows:
        hashes += column.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
        for multiplier in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
            hashes *= np.uint64(multiplier)
            hashes ^= hashes >> np.uint64(31)
    return hashes


def find_sorted(sorted_values: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return each query's index in ``sorted_values``, or -1 if absent. Queries are sorted for cache locality."""
    sort_idx = np.argsort(queries)
    indices = np.full(len(queries), -1)
    if len(sorted_values):
        candidates = np.searchsorted(
            sorted_values, sorted_queries := queries[sort_idx]
        ).clip(max=len(sorted_values) - 1)
        indices[sort_idx] = np.where(
            sorted_values[candidates] == sorted_queries, candidates, -1
        )
    return indices


def find_rows(table: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return each row's index in ``table`` by hash, or -1 if absent. A hash-prefix bitmap filters out most misses."""
    table_hashes = hash_rows(table)
    query_hashes = hash_rows(rows)
    shift = np.uint64(61 - len(table_hashes).bit_length())
    sort_idx = np.argsort(table_hashes)
    bitmap = np.zeros(8 << len(table_hashes).bit_length(), bool)
    indices = np.full(len(query_hashes), -1)
    bitmap[(table_hashes >> shift).view(np.int64)] = True
    candidates = np.flatnonzero(bitmap[(query_hashes >> shift).view(np.int64)])
    indices[candidates] = np.append(sort_idx, -1)[
        find_sorted(table_hashes[sort_idx], query_hashes[candidates])
    ]
    return indices


def aggregate_by_key(
    keys: np.ndarray, counts: np.ndarray, *masses: np.ndarray
) -> np.ndarray:
    """Sum counts and masses by key into ``(*key, count, *masses)`` rows, with float sums bit-cast to int64."""
    hashes = keys[0] if len(keys) == 1 else hash_rows(keys)
    sort_idx = np.argsort(hashes)
    starts = np.flatnonzero(is_run_start(hashes[sort_idx]))
    count_sums, *mass_sums = (
        np.add.reduceat(values[sort_idx], starts) for values in (counts, *masses)
    )
    return np.vstack(
        [
            keys.take(sort_idx[starts], 1),
            count_sums.astype(np.int64),
            *(mass.view(np.int64) for mass in mass_sums),
        ]
    )


def encode_varints(values: np.ndarray, segment_lengths: np.ndarray) -> pa.BinaryArray:
    """Encode integer segments as LEB128 varints (7 bits per byte), so a frequent word takes one or two bytes."""
    remaining = values.view(np.uint64)
    byte_lengths = np.ones(len(values), np.uint8)
    for bits in range(7, 64, 7):
        byte_lengths += remaining >= np.uint64(1 << bits)
    offsets = lengths_to_offsets(byte_lengths)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(remaining):
        has_more = remaining > 0x7F
        data[positions] = remaining.astype(np.uint8) | has_more.view(np.uint8) << 7
        pending = np.flatnonzero(has_more)
        remaining = remaining[pending] >> np.uint64(7)
        positions = positions[pending] + 1
    return to_binary_array(data, offsets[lengths_to_offsets(segment_lengths)])


def decode_varints(encoded: pa.Array) -> np.ndarray:
    """Decode LEB128 varints into a flat integer array, reading each value backwards from its last byte."""
    data, _ = get_bytes_and_offsets(encoded)
    positions = np.flatnonzero(data < 0x80)
    values = data[positions].astype(np.int64)
    pending = np.flatnonzero(data[positions - 1] >= 0x80)
    positions = positions[pending] - 1
    while len(pending):
        values[pending] = values[pending] << 7 | data[positions] & 0x7F
        still_pending = np.flatnonzero(data[positions - 1] >= 0x80)
        pending = pending[still_pending]
        positions = positions[still_pending] - 1
    return values


def pack_blocks(rows: np.ndarray, shard_ids: np.ndarray) -> pa.Table:
    """Pack rows into one block (a single Spark row) per shard, sorting and delta-encoding the first column."""
    sort_idx = np.argsort(rows[0])
    sort_keys = np.sort(shard_ids[sort_idx] << 32 | np.arange(len(sort_idx)))
    rows = rows.T.take(sort_idx[sort_keys & 0xFFFFFFFF], 0)
    shard_ids = sort_keys >> 32
    starts = np.flatnonzero(is_run_start(shard_ids))
    n_rows = np.diff(starts, append=len(shard_ids))
    base_values = rows[starts, 0]
    rows[:, 0] = np.diff(rows[:, 0], prepend=0)
    rows[starts, 0] = base_values
    payloads = encode_varints(rows.ravel(), n_rows * rows.shape[1])
    return pa.table({"shard": shard_ids[starts], "n_rows": n_rows, "parcel": payloads})


def unpack_blocks(blocks: pa.Table | pa.RecordBatch, n_columns: int) -> np.ndarray:
    """Decode packed blocks into a single batch of rows."""
    if not blocks.num_rows:
        return np.empty((n_columns, 0), np.int64)
    n_rows = blocks["n_rows"].to_numpy()
    rows = (
        decode_varints(pa.chunked_array(blocks["parcel"]).combine_chunks())
        .reshape(-1, n_columns)
        .T
    )
    prefix_sums = lengths_to_offsets(rows[0])
    rows[0] = prefix_sums[1:] - np.repeat(
        prefix_sums[lengths_to_offsets(n_rows)[:-1]], n_rows
    )
    return rows
