"""Compression-based language identification: a text compresses best with the dictionary for its own language."""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sonolake.llm.batches import to_struct_array, apply_text_kernel
from sonolake.llm.columns import uniform, with_struct_fields
from sonolake.shipping import register_module_by_value

register_module_by_value(__name__)

UNDETERMINED = "und"
_LETTER = r"\p{L}"
# Compress in chunks of this size; otherwise back-references within a long text mask the effect of the dictionary.
_CHUNK_BYTES = 2048
# The compressor skips match finding in the last bytes of its input, which could cover all of an unpadded short text.
_PADDING = b" " + bytes(range(1, 9))
_TO_SPACES = bytes.maketrans(string.whitespace.encode(), b" " * len(string.whitespace))
_IGNORED_BYTES = (string.punctuation + string.digits).encode()


def _normalise_texts(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Lowercase texts and strip ASCII digits and punctuation, which indicate genre more than language."""
    lowered = pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
    return [
        b" " + text.translate(_TO_SPACES, _IGNORED_BYTES) + _PADDING for text in lowered
    ]


def _build_dictionary(sample: pa.Table, max_bytes: int) -> pa.Table:
    """Build a dictionary of the top words by document frequency, most frequent last to minimise match offsets."""
    doc_freq = Counter(
        word
        for text in _normalise_texts(sample["text"])
        for word in set(text.removesuffix(_PADDING).split())
    )
    content = b" ".join(
        [b"", *sorted(doc_freq, key=lambda word: (doc_freq[word], word)), b""]
    )
    return pa.table({"lang": sample["lang"][:1], "content": [content[-max_bytes:]]})


def learn_dictionaries(
    labelled_docs: DataFrame,
    sample_rows: int = 1000,
    dictionary_bytes: int = 1 << 16,
    max_languages: int = 1000,
) -> dict[str, bytes]:
    """Build a raw-content dictionary per ``lang`` from at most ``sample_rows`` of its distinct, untruncated texts.

    Reads only ``text`` and ``lang``, and ignores rows with a null language or no letters. The result is at most
    ``max_languages * dictionary_bytes`` bytes. Raises ``ValueError`` for more than ``max_languages`` languages.
    """
    valid_df = labelled_docs.select(
        F.col("lang").cast("string"), F.make_valid_utf8("text").alias("text")
    )
    valid_df = valid_df.filter(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER))
    counts = (
        valid_df.groupBy("lang")
        .agg(F.approx_count_distinct("text"))
        .limit(max_languages + 1)
        .collect()
    )
    if len(counts) > max_languages:
        raise ValueError(f"The labels name more than {max_languages} languages.")
    # Downsample first so that each language's task gets about twice the sample size, regardless of skew.
    rates_df = labelled_docs.sparkSession.createDataFrame(
        [(lang, 2 * sample_rows / count) for lang, count in counts],
        "lang string, rate double",
    )
    draw = uniform(F.col("text"))
    downsampled_df = (
        valid_df.join(F.broadcast(rates_df), "lang")
        .filter(draw < F.col("rate"))
        .select("lang", "text")
        .distinct()
    )
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy(draw, "text"))
    sample_df = downsampled_df.withColumn("place", row_number).filter(
        F.col("place") <= sample_rows
    )
    dictionaries_df = sample_df.groupBy("lang").applyInArrow(
        lambda group: _build_dictionary(group, dictionary_bytes),
        "lang string, content binary",
    )
    return {lang: bytes(content) for lang, content in dictionaries_df.collect()}


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a zstd compressor that uses ``content`` as its dictionary.

    A negative level leaves literals uncompressed, so every match saves bytes. At higher levels, short matches add bytes.
    """
    params = zstandard.ZstdCompressionParameters.from_level(
        -1,
        min_match=5,
        hash_log=16,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _compressed_size(compressor: zstandard.ZstdCompressor, text: bytes) -> int:
    starts = range(0, len(text), _CHUNK_BYTES)
    return sum(
        len(compressor.compress(text[start : start + _CHUNK_BYTES])) for start in starts
    )


def _classify(
    dictionaries: Broadcast, min_margin: float, slices: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    languages = sorted(dictionaries.value) or [UNDETERMINED]
    compressors = [
        _build_compressor(dictionaries.value.get(lang, b"")) for lang in languages
    ] + [_build_compressor(b"")]
    for texts in slices:
        normalised = _normalise_texts(texts)
        sizes = np.array(
            [
                [_compressed_size(compressor, text) for text in normalised]
                for compressor in compressors
            ]
        )
        best_index = sizes[:-1].argmin(axis=0)
        margin = (1 - sizes[:-1].min(axis=0) / np.sort(sizes, axis=0)[1]).clip(min=0)
        has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        is_classifiable = has_letter & bool(dictionaries.value)
        yield to_struct_array(
            lang_pred=pc.if_else(
                is_classifiable, pa.array(languages).take(best_index), UNDETERMINED
            ),
            score=margin * is_classifiable,
            rejected=~is_classifiable | (margin < min_margin),
        )


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.05
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` columns, computed from the full text only, without a shuffle.

    ``lang_pred`` is the language whose dictionary gives the smallest compressed size, with ties broken by name.
    ``score`` is the fraction of bytes saved over the runner-up, which may be the no-dictionary baseline. The
    prediction is rejected if that margin is below ``min_margin``, e.g. for mixed-language, unknown-language or
    very short text.

    Texts that are null or contain no letters are labelled ``und``, scored 0 and rejected, as are all texts when
    ``dictionaries`` is empty. Rows are classified independently, so null ids and duplicate rows are allowed.
    Empty input returns an empty DataFrame.
    """
    broadcast_dicts = docs.sparkSession.sparkContext.broadcast(dict(dictionaries))
    prediction = apply_text_kernel(
        partial(_classify, broadcast_dicts, min_margin),
        "lang_pred string, score double, rejected boolean",
    )
    return with_struct_fields(docs, prediction)
