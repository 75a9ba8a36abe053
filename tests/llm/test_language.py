import zlib

import pytest
from pyspark.sql import functions as F

from sonolake.llm import queries
from sonolake.llm.language import identify_languages, learn_dictionaries
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    collect_by_id,
    make_df,
    make_numbered_df,
    generate_text,
    make_row,
)

LABELLED_ROWS = [
    make_row(seed, generate_text(seed, 150, lang), lang)
    for lang in SYLLABLES
    for seed in range(30)
]


@pytest.fixture(scope="module")
def dictionaries(spark):
    return learn_dictionaries(make_df(spark, LABELLED_ROWS))


def test_identifies_language_of_unseen_texts_of_any_length(spark, dictionaries):
    rows = [
        make_row(n_words, generate_text("unseen", n_words, lang).upper(), lang)
        for lang in SYLLABLES
        for n_words in (12, 300, 30_000)
    ]
    for doc in identify_languages(make_df(spark, rows), dictionaries).collect():
        assert doc.lang_pred == doc.lang and not doc.rejected and 0.05 < doc.score <= 1


def test_prediction_uses_full_text(spark, dictionaries):
    text = (
        generate_text("start", 2_000, "aa") + " " + generate_text("rest", 20_000, "bb")
    )
    assert (
        identify_languages(make_numbered_df(spark, [text]), dictionaries)
        .first()
        .lang_pred
        == "bb"
    )


def test_texts_without_letters_are_undetermined_and_low_margins_are_rejected(
    spark, dictionaries
):
    predictions = collect_by_id(
        identify_languages(
            make_numbered_df(spark, [None, "", "12 + 3 😀", "qwxyj fgqwh xxjq"]),
            dictionaries,
        )
    )
    assert [
        (predictions[n].lang_pred, predictions[n].score, predictions[n].rejected)
        for n in range(4)
    ] == [
        *[("und", 0.0, True)] * 3,
        ("aa", 0.0, True),
    ]


def test_handles_single_language_and_empty_dictionaries(spark, dictionaries):
    docs = make_numbered_df(
        spark, [generate_text("new", 100, "aa"), generate_text("new", 100, "cc")]
    )
    predictions = collect_by_id(identify_languages(docs, {"aa": dictionaries["aa"]}))
    assert [(predictions[n].lang_pred, predictions[n].rejected) for n in range(2)] == [
        ("aa", False),
        ("aa", True),
    ]
    empty_dictionaries = learn_dictionaries(docs.withColumn("lang", F.lit(None)))
    assert {
        doc.lang_pred for doc in identify_languages(docs, empty_dictionaries).collect()
    } == {"und"}


def test_dictionary_learning_is_bounded_and_deterministic(spark):
    docs = make_df(spark, LABELLED_ROWS + EDGE_CASE_ROWS)
    learned_dictionaries = learn_dictionaries(docs, sample_rows=8, dictionary_bytes=500)
    assert {
        lang: len(content) for lang, content in learned_dictionaries.items()
    } == dict.fromkeys(SYLLABLES, 500)
    assert learned_dictionaries == learn_dictionaries(
        docs.repartition(5), sample_rows=8, dictionary_bytes=500
    )
    with pytest.raises(ValueError, match="more than 2 languages"):
        learn_dictionaries(docs, max_languages=2)


def test_held_out_accuracy_on_sample_tables(spark, sample_folder):
    labels = collect_by_id(
        queries.read_documents(spark, sample_folder, "doc_id", "lang")
    )
    predictions = queries.predicted_languages(spark, sample_folder).collect()
    assert all(
        doc.held_out == (zlib.crc32(str(doc.doc_id).encode()) % 5 == 0)
        for doc in predictions
    )
    is_correct = [
        doc.lang_pred == labels[doc.doc_id].lang for doc in predictions if doc.held_out
    ]
    assert len(predictions) == len(labels) and sum(is_correct) / len(is_correct) > 0.97
