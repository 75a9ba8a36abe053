"""Build a mixed, tokenised training corpus from raw documents. This module is part of ``sonolake.llm``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sonolake.llm import stages
from sonolake.llm.queries import read_documents
from sonolake.scratch import ScratchDir
from sonolake.session import eager_shuffle_cleanup

STAGES = [
    ("language_id", stages.filter_identified_languages),
    ("line_dedup", stages.deduplicate_lines),
    ("simhash_near_dedup", stages.deduplicate_documents),
    ("source_mixing", stages.resample_sources),
    ("sentencepiece", stages.tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the token ids of every sampled copy.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back by the next stage,
    so losing an executor never causes an earlier stage to be recomputed.
    """
    docs = read_documents(spark, sf_dir)
    scratch = ScratchDir(spark)
    with eager_shuffle_cleanup(spark):
        for _, stage in STAGES:
            docs = scratch.keep(stage(spark, docs, sf_dir))
    return docs
