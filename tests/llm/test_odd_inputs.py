"""Test every text operator and pipeline stage with nulls, duplicates, column name conflicts and empty input."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sonolake.llm import (
    katz,
    language,
    licences,
    line_chunks,
    mixing,
    pieces,
    repetition,
    simhash,
    stages,
    surrogates,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_df
from tests.physical import assert_scalable, get_query_plan

OPERATORS = {
    "repetition": lambda docs, scratch: repetition.evaluate_repetition(docs),
    "simhash": simhash.simhash_components,
    "pieces": lambda docs, scratch: pieces.encode_pieces(
        docs, stages.get_piece_model_path()
    ),
    "line_chunks": line_chunks.remove_repeated_chunks,
    "language": lambda docs, scratch: language.identify_languages(
        docs, language.learn_dictionaries(docs)
    ),
    "katz": lambda docs, scratch: katz.score_texts(
        docs, katz.fit_katz(docs, scratch.new_path("model")), scratch
    ),
    "mixing": lambda docs, scratch: mixing.mix_sources(docs, scratch, (5, 2, 1), 1.5),
    "surrogates": lambda docs, scratch: surrogates.replace_personal_data(
        docs, "key", scratch
    ),
    "licences": lambda docs, scratch: licences.scan_licences(
        docs, licences.fit_licence_model(docs, scratch)
    ),
}
JVM_ONLY_OPERATORS = {"line_chunks", "mixing", "surrogates", "licences"}
CONFLICTING_COLUMNS = (
    "Score results results_ row_key spans chunks unit plan copy copies size target stratum rate fingerprint n_words "
    "kept rejected lang_pred n_tokens owner matches kind value findings n_lines_removed carried_0 a.b"
).split()


def with_conflicting_columns(docs):
    return docs.select(
        "*",
        *(F.lit("own").alias(name) for name in CONFLICTING_COLUMNS),
        F.expr("map(1, 2) AS first")
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_one_row_per_edge_case_row(spark, scratch, name):
    result = OPERATORS[name](
        with_conflicting_columns(make_df(spark, EDGE_CASE_ROWS)), scratch
    )
    assert len({column.lower() for column in result.columns}) == len(result.columns)
    assert_scalable(result)
    assert name not in JVM_ONLY_OPERATORS or not re.search(
        "Python|Pandas|Arrow", get_query_plan(result, "simple")
    )
    rows = result.collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        doc[0] for doc in EDGE_CASE_ROWS
    )
    for column in {
        "results",
        "row_key",
        "spans",
        "unit",
        "plan",
        "matches",
        "a.b",
    } & set(result.columns):
        assert {row[column] for row in rows} == {"own"}
    first, second = (row for row in rows if row.doc_id == 950)
    assert first == second or first == pytest.approx(second)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_no_rows_for_empty_input(spark, scratch, name):
    assert OPERATORS[name](make_df(spark, []), scratch).collect() == []


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_preserves_input_schema(spark, name, stage):
    docs = with_conflicting_columns(make_df(spark, EDGE_CASE_ROWS))
    result = stage(spark, docs, "")
    rows = result.collect()
    assert result.dtypes == docs.dtypes
    assert {row[column] for row in rows for column in CONFLICTING_COLUMNS} == {"own"}
    assert all(
        row.n_chars == (None if row.text is None else len(row.text)) for row in rows
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_returns_no_rows_for_empty_input(spark, name, stage):
    assert (
        stage(spark, with_conflicting_columns(make_df(spark, [])), "").collect() == []
    )
