"""Corpus pipeline stages that run the operators with their production settings.

Each stage takes ``(spark, docs, folder)`` and does any fitting on ``docs`` alone. All except ``tokenise`` return
exactly their input columns, regardless of column names. Handling of nulls, duplicate rows and empty input follows
the underlying operator.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonolake.llm.columns import WORD, in_fold
from sonolake.llm.language import identify_languages, learn_dictionaries
from sonolake.llm.line_chunks import remove_repeated_chunks
from sonolake.llm.mixing import mix_sources, explode_copies
from sonolake.llm.pieces import encode_pieces
from sonolake.llm.simhash import drop_near_duplicates
from sonolake.scratch import ScratchDir
from sonolake.session import configure

LANGUAGE_TEST_FOLD = 0
MIX_OPTIONS = {"weights": (5, 2, 1), "share": 1.5, "max_copies": 2}
PIECE_MODEL = "piece_bpe_32k.model"


def _apply_preserving_columns(
    docs: DataFrame, input_cols: list[str], func: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``func``, temporarily renaming passthrough columns to avoid collisions with its output columns."""
    temp_names = [
        name if name in input_cols else f"carried_{index}"
        for index, name in enumerate(docs.columns)
    ]
    return func(docs.toDF(*temp_names)).select(temp_names).toDF(*docs.columns)


def filter_identified_languages(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Drop documents whose language prediction is rejected. All are dropped if there is no labelled training text."""
    configure(spark)
    model = learn_dictionaries(docs.filter(~in_fold(LANGUAGE_TEST_FOLD)))
    return _apply_preserving_columns(
        docs, ["text"], lambda df: identify_languages(df, model).filter("NOT rejected")
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove duplicate line chunks, drop documents that become blank as a result, and update ``n_chars``."""

    def deduplicate(df: DataFrame) -> DataFrame:
        deduped = remove_repeated_chunks(df, ScratchDir(configure(spark)))
        changed = F.col("n_lines_removed") > 0
        if "n_chars" in df.columns:
            deduped = deduped.withColumn(
                "n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars"))
            )
        return deduped.filter(~changed | F.col("text").rlike(WORD))

    return _apply_preserving_columns(docs, ["doc_id", "text", "n_chars"], deduplicate)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group."""
    return drop_near_duplicates(docs, ScratchDir(configure(spark)))


def resample_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Resample by source weight, returning zero, one or two copies of each document with its original id."""
    scratch = ScratchDir(configure(spark))
    return _apply_preserving_columns(
        docs,
        ["doc_id", "text", "source"],
        lambda df: explode_copies(mix_sources(df, scratch, **MIX_OPTIONS)),
    )


def get_piece_model_path() -> str:
    """Return the SentencePiece model path in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens`` and ``packed_ids``, with digests of its token ids and decoded text."""
    encoded = encode_pieces(
        docs.select("doc_id", "text"),
        get_piece_model_path(),
        outputs=("packed_ids", "decoded"),
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
        "packed_ids",
    )
