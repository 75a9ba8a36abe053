"""Queries that run each corpus operator with production settings on a folder's ``documents`` or ``embeddings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonolake import filesystem
from sonolake.llm import stages
from sonolake.llm.columns import in_fold
from sonolake.llm.katz import fit_katz, score_texts
from sonolake.llm.language import identify_languages, learn_dictionaries
from sonolake.llm.licences import fit_licence_model, scan_licences
from sonolake.llm.line_chunks import remove_repeated_chunks
from sonolake.llm.mixing import mix_sources
from sonolake.llm.repetition import evaluate_repetition
from sonolake.llm.segment_search import top_inner_products
from sonolake.llm.simhash import simhash_components
from sonolake.llm.surrogates import replace_personal_data
from sonolake.scratch import ScratchDir
from sonolake.session import configure

SCORING_TEST_FOLD = 1
SURROGATE_KEY_SETTING = "spark.sonolake.surrogates.secret"
# Below this many bytes per core, a table has too few row groups to use every core.
_REPARTITION_BELOW_BYTES_PER_CORE = 4 << 20


def read_documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Read the given columns of the ``documents`` table, or all columns if none are given."""
    path = f"{folder}/documents.parquet"
    cores = spark.sparkContext.defaultParallelism
    docs = configure(spark).read.parquet(path).select(*columns or "*")
    is_small = (
        filesystem.total_bytes(spark, path) < cores * _REPARTITION_BELOW_BYTES_PER_CORE
    )
    return docs.repartition(cores, "doc_id") if is_small else docs


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 neighbours by integer inner product for each vector whose id is divisible by 100."""
    vectors = configure(spark).read.parquet(f"{folder}/embeddings.parquet")
    return top_inner_products(
        vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10, scale=1024
    )


def repetition_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word, symbol and repetition metrics, and whether it passes the quality filter."""
    evaluated = evaluate_repetition(read_documents(spark, folder, "doc_id", "text"))
    base_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    return evaluated.select(
        "doc_id", *base_columns, "kept", "covered_fraction", "longest_repeat"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    return simhash_components(
        read_documents(spark, folder, "doc_id", "text"), ScratchDir(spark)
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its token ids and decoded text."""
    return stages.tokenise(
        spark, read_documents(spark, folder, "doc_id", "text"), folder
    ).drop("packed_ids")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text after removing line chunks that occur earlier in the corpus."""
    return remove_repeated_chunks(
        read_documents(spark, folder, "doc_id", "text"), ScratchDir(spark)
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with compression dictionaries trained without the ``held_out`` documents."""
    docs = read_documents(spark, folder, "doc_id", "text", "lang")
    held_out = in_fold(stages.LANGUAGE_TEST_FOLD)
    predictions = identify_languages(docs, learn_dictionaries(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def backoff_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a Katz model trained without the ``held_out`` documents."""
    docs = read_documents(spark, folder, "doc_id", "text")
    held_out = in_fold(SCORING_TEST_FOLD)
    scratch = ScratchDir(spark)
    scored = score_texts(
        docs, fit_katz(docs.filter(~held_out), scratch.new_path("model")), scratch
    )
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return sampled word counts per document, with source weights cycling 5, 2, 1 and a budget of 150% of all words."""
    mixed = mix_sources(
        read_documents(spark, folder, "doc_id", "text", "source"),
        ScratchDir(spark),
        **stages.MIX_OPTIONS,
    )
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "copies",
        "inclusion",
    )


def pseudonymised_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with personal data replaced by surrogates.

    Set ``SURROGATE_KEY_SETTING`` on the session before publishing the result, because the default key is public.
    """
    key = spark.conf.get(SURROGATE_KEY_SETTING, "not a secret")
    return replace_personal_data(
        read_documents(spark, folder, "doc_id", "text"), key, ScratchDir(spark)
    )


def licence_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's confirmed licence families and the paragraphs classified as licence statements."""
    docs = read_documents(spark, folder, "doc_id", "text")
    with ScratchDir(spark) as scratch:
        model = fit_licence_model(docs, scratch)
    return scan_licences(docs, model).select(
        "doc_id", "licence", "licences", "findings"
    )
