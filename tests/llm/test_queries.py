"""Test the predefined corpus queries against the sample tables."""

import re
import zlib
from collections import Counter, defaultdict

import pytest

from sonolake.llm import queries, queries_sql
from tests.compare import assert_same_rows, run_in_duckdb
from tests.llm.corpus import collect_by_id, lower_ascii, split_words


@pytest.fixture(scope="module")
def texts(spark, sample_folder):
    return dict(
        queries.read_documents(spark, sample_folder, "doc_id", "text").collect()
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.nearest_vectors, queries_sql.NEAREST_VECTORS),
        (queries.repetition_verdicts, queries_sql.REPETITION_BASE_RULES),
    ],
    ids=["nearest_vectors", "repetition_verdicts"],
)
def test_query_matches_reference_sql(spark, sample_folder, query, sql):
    result = query(spark, sample_folder)
    expected = run_in_duckdb(sample_folder, sql)
    assert_same_rows(result.select(result.columns[: expected.num_columns]), expected)


def test_language_model_training_excludes_held_out_fold(spark, sample_folder, texts):
    tokens = {
        doc_id: [*split_words(lower_ascii(text)), ""] for doc_id, text in texts.items()
    }
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1}
    counts = Counter(
        token for doc_id in texts.keys() - held_out for token in tokens[doc_id]
    )
    scored = collect_by_id(queries.backoff_scores(spark, sample_folder))
    for doc_id, doc_tokens in tokens.items():
        expected = (
            doc_id in held_out,
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            counts.total(),
        )
        assert scored[doc_id][1:5] == expected and scored[doc_id].score < 0
    assert (
        sum(scored[doc_id].score - scored[doc_id].base_score for doc_id in held_out) > 0
    )


def test_pseudonymisation_replaces_pii_and_preserves_other_texts(
    spark, sample_folder, texts
):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\d+\.\d+\.\d+\.\d+|\(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\b[0-9a-f]{40}\b"
    )
    pseudonymised = collect_by_id(queries.pseudonymised_texts(spark, sample_folder))
    before = {match for text in texts.values() for match in pii_pattern.findall(text)}
    after = {
        match
        for doc in pseudonymised.values()
        for match in pii_pattern.findall(doc.text)
    }
    assert len(before) == len(after) > 0 and not before & after
    assert all(
        pseudonymised[doc_id].text == text
        for doc_id, text in texts.items()
        if not re.search(r"\d\d|@", text)
    )


def test_licence_notices_map_to_one_family_and_default_to_unknown(
    spark, sample_folder, texts
):
    families = defaultdict(set)
    for doc in queries.licence_findings(spark, sample_folder).collect():
        match = re.search(
            "MIT License|Apache License|GNU General|CC BY-NC|All rights",
            texts[doc.doc_id],
        )
        families[match and match[0]].add(doc.licence)
    assert families == {
        None: {"unknown"},
        "MIT License": {"mit"},
        "Apache License": {"apache"},
        "GNU General": {"gpl"},
        "CC BY-NC": {"cc-by-nc"},
        "All rights": {"proprietary"},
    }
