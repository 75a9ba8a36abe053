"""SentencePiece encoding and decoding for byte-pair encoding (BPE) vocabularies.

Encoding starts with one symbol per character. A priority queue holds every adjacent symbol pair that forms a piece,
ordered by the piece's score, and the best pair is merged until none remain. The sentencepiece library is used only
to load the model file, normalise the text and validate the results.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from functools import partial
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from sonolake.llm.batches import (
    SLICE_BYTES,
    to_binary_array,
    to_list_array,
    to_struct_array,
    get_bytes_and_offsets,
    slice_by_size,
    lengths_to_offsets,
    is_run_start,
    apply_text_kernel,
    segment_sums,
)
from sonolake.llm.columns import with_struct_fields
from sonolake.shipping import register_module_by_value

register_module_by_value(__name__)

_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
_ID_DTYPE = np.dtype("<u4")
_ESCAPED_BYTE = re.compile(r"[\udc80-\udcff]")
# Per-task limits on the segment-to-ids cache: number of segments and total characters.
_CACHE_SEGMENTS = 500_000
_CACHE_CHARACTERS = 8_000_000


def merge_symbols(text: str, costs: Mapping[str, float]) -> list[str]:
    """Merge a text's characters into pieces, lowest-cost pair first, breaking ties by leftmost position.

    Symbols are indexed by start offset. ``ends`` holds each symbol's end offset, or 0 once it has been merged into
    its left neighbour. A heap entry is stale if the end offset of either of its symbols has changed.
    """
    size, get_cost = len(text), costs.get
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    heap = [
        (cost, i, i + 1, i + 2)
        for i in range(size - 1)
        if (cost := get_cost(text[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, middle, end = heappop(heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (cost := get_cost(text[prev_starts[start] : end])) is not None:
            heappush(heap, (cost, prev_starts[start], start, end))
        if end < size and (cost := get_cost(text[start : ends[end]])) is not None:
            heappush(heap, (cost, start, end, ends[end]))
    return [text[start:end] for start, end in enumerate(ends) if end]


class PieceCodec:
    """Batch encoder and decoder. Token ids are represented as one flat array plus a token count per text."""

    def __init__(self, model: bytes):
        self.library = processor = SentencePieceProcessor(model_proto=model)
        piece_ids = list(range(processor.get_piece_size()))
        pieces = processor.id_to_piece(piece_ids)
        is_byte = processor.is_byte(piece_ids)
        self.is_control = np.array(processor.is_control(piece_ids))
        self.ids: dict[str | int, bytes] = {}
        self.costs: dict[str, float] = {}
        surfaces = [b""] * len(pieces)
        for piece_id, (piece, score) in enumerate(
            zip(pieces, processor.get_score(piece_ids))
        ):
            if is_byte[piece_id]:
                surfaces[piece_id] = bytes.fromhex(piece[3:5])
                self.ids[surfaces[piece_id][0]] = piece_id.to_bytes(
                    _ID_DTYPE.itemsize, "little"
                )
            elif piece_id == processor.unk_id():
                surfaces[piece_id] = processor.decode([piece_id]).encode()
            elif not self.is_control[piece_id]:
                surfaces[piece_id] = piece.replace(_SPACE, " ").encode()
                self.ids[piece], self.costs[piece] = (
                    piece_id.to_bytes(_ID_DTYPE.itemsize, "little"),
                    -score,
                )
        self.unknown = processor.unk_id().to_bytes(_ID_DTYPE.itemsize, "little")

        # The second half of self.surfaces holds each piece's start-of-text form, without the dummy prefix space.
        adds_space = processor.normalize("a").startswith(_SPACE)
        initial = [
            text[1:] if adds_space and piece[0] == _SPACE else text
            for piece, text in zip(pieces, surfaces)
        ]
        self.surfaces = pa.array(surfaces + initial, pa.binary())

        pairs = np.array(
            [(ord(a), ord(b)) for piece in self.costs for a, b in pairwise(piece)], int
        ).reshape(-1, 2)
        code_points = np.unique(pairs)
        self.classes = np.zeros(0x110000, np.int32)
        self.classes[code_points] = np.arange(1, len(code_points) + 1)
        self.may_join = np.zeros((len(code_points) + 1,) * 2, bool)
        self.may_join[tuple(self.classes[pairs].T)] = True
        self.cache: dict[str, bytes] = {}
        self.cached_characters = 0

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into flat token ids and per-text token counts.

        Texts are split between characters that are never adjacent in a piece, since no merge can cross there.
        """
        normalised = self.library.normalize(texts)
        classes = self.classes[
            np.frombuffer("".join(normalised).encode("utf-32-le"), "<u4")
        ]
        data, text_offsets = get_bytes_and_offsets(pa.array(normalised, pa.string()))
        is_split = np.zeros(len(data) + 1, bool)
        is_split[np.flatnonzero(data & 0xC0 != 0x80)[1:]] = ~self.may_join[
            classes[:-1], classes[1:]
        ]
        is_split[text_offsets] = True
        splits = np.flatnonzero(is_split)
        segments = to_binary_array(data, splits).view(pa.string()).dictionary_encode()

        if (
            len(self.cache) > _CACHE_SEGMENTS
            or self.cached_characters > _CACHE_CHARACTERS
        ):
            self.cache, self.cached_characters = {}, 0
        get_cached = self.cache.get
        distinct = segments.dictionary.to_numpy(zero_copy_only=False)
        encoded = pa.array(
            [
                get_cached(segment) or self._encode_segment(segment)
                for segment in distinct
            ],
            pa.binary(),
        )
        packed, offsets = get_bytes_and_offsets(encoded.take(segments.indices))
        return self._framed(
            packed.view(_ID_DTYPE),
            offsets[np.searchsorted(splits, text_offsets)] // _ID_DTYPE.itemsize,
        )

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """Decode token ids, mapping out-of-vocabulary ids to the unknown piece and invalid UTF-8 bytes to U+FFFD."""
        vocab_size = len(self.is_control)
        bounds = lengths_to_offsets(counts)
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self.library.unk_id())
        non_control_indices = np.append(np.flatnonzero(~self.is_control[ids]), len(ids))
        first_indices = non_control_indices[
            np.searchsorted(non_control_indices, bounds[:-1])
        ]
        ids[first_indices[first_indices < bounds[1:]]] += vocab_size
        data, offsets = get_bytes_and_offsets(self.surfaces.take(ids))
        return [
            self._text_of(raw_bytes)
            for raw_bytes in to_binary_array(data, offsets[bounds]).to_pylist()
        ]

    def check(self, texts: list[str], ids: list[list[int]], decoded: list[str]) -> None:
        """Raise if the results differ from sentencepiece's, as happens with unigram models or user-defined symbols."""
        expected = self.library.encode(texts, add_bos=True, add_eos=True, num_threads=1)
        if ids != expected or decoded != self.library.decode(expected, num_threads=1):
            raise ValueError(
                "The sentencepiece library gives other results; the model is not a plain merge model."
            )

    def _encode_segment(self, segment: str) -> bytes:
        get_id = self.ids.get
        ids = b"".join(
            [
                get_id(symbol) or self._spell_out(symbol)
                for symbol in merge_symbols(segment, self.costs)
            ]
        )
        self.cache[segment] = ids
        self.cached_characters += len(segment)
        return ids

    def _spell_out(self, character: str) -> bytes:
        return b"".join(
            [self.ids.get(byte, self.unknown) for byte in character.encode()]
        )

    def _framed(
        self, ids: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Add BOS and EOS ids to each text and collapse consecutive unknown ids into one."""
        bos_eos_ids = np.tile(
            [self.library.bos_id(), self.library.eos_id()], len(bounds) - 1
        )
        ids = np.insert(ids, np.repeat(bounds, 2)[1:-1], bos_eos_ids)
        keep_mask = (ids != self.library.unk_id()) | is_run_start(ids)
        return ids[keep_mask], segment_sums(keep_mask, np.diff(bounds) + 2)

    @staticmethod
    def _text_of(raw_bytes: bytes) -> str:
        try:
            return raw_bytes.decode()
        except UnicodeDecodeError:
            return _ESCAPED_BYTE.sub(
                "\N{REPLACEMENT CHARACTER}", raw_bytes.decode(errors="surrogateescape")
            )


def _encode_slices(
    model: Broadcast, fields: list[str], check_every: int, slices: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    codec = None
    for texts in (texts.to_pylist() for texts in slices):
        codec = codec or PieceCodec(model.value)
        ids, counts = codec.encode(texts)
        id_lists, decoded = to_list_array(ids.astype(np.int32), counts), codec.decode(
            ids, counts
        )
        sampled_ids = [
            row.values.to_numpy().tolist() for row in id_lists[::check_every]
        ]
        codec.check(texts[::check_every], sampled_ids, decoded[::check_every])
        results = {
            "n_tokens": counts,
            "token_ids": id_lists,
            "packed_ids": to_binary_array(
                ids, lengths_to_offsets(counts) * _ID_DTYPE.itemsize
            ),
            "decoded": pa.array(decoded, pa.string()),
        }
        yield to_struct_array(**{field: results[field] for field in fields})


def _broadcast_model(df: DataFrame, model_file: str) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())


def encode_pieces(
    docs: DataFrame,
    model_file: str,
    outputs: tuple[str, ...] = ("token_ids",),
    check_every: int = 1,
) -> DataFrame:
    """Tokenise each full text with BOS and EOS ids, adding ``n_tokens`` and the ``outputs`` without a shuffle.

    The available outputs are ``token_ids`` (an array), ``packed_ids`` (little-endian unsigned 32-bit integers) and
    ``decoded`` (the text decoded from the ids). By default, every text's encoding and decoding are validated against
    the sentencepiece library, and any mismatch fails the job. For a trusted model, increase ``check_every`` to
    validate only a sample. The model file is read on the driver; executors do not need it.

    Null text is treated as empty and yields only the BOS and EOS ids. Rows are encoded independently, so null
    document ids and duplicate rows are allowed. Worst-case time is O(n log n) for a text of n characters. Empty
    input returns no rows.
    """
    types = {
        "n_tokens": "long",
        "token_ids": "array<int>",
        "packed_ids": "binary",
        "decoded": "string",
    }
    fields = ["n_tokens", *outputs]
    kernel = partial(
        _encode_slices, _broadcast_model(docs, model_file), fields, check_every
    )
    return with_struct_fields(
        docs,
        apply_text_kernel(
            kernel, ", ".join(f"{field} {types[field]}" for field in fields)
        ),
    )


def decode_pieces(df: DataFrame, model_file: str) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, treating null arrays as empty and null ids as unknown."""
    model = _broadcast_model(df, model_file)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = PieceCodec(model.value)
        for batch in batches:
            counts = batch.value_lengths().fill_null(0).to_numpy()
            for rows in slice_by_size(counts, SLICE_BYTES):
                yield pa.array(
                    codec.decode(
                        batch[rows].flatten().fill_null(-1).to_numpy(), counts[rows]
                    ),
                    pa.string(),
                )

    return df.withColumn(
        "decoded", F.arrow_udf(decode, "string")(F.col("token_ids").cast("array<long>"))
    )
