import hashlib
import struct
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from sentencepiece import SentencePieceProcessor, SentencePieceTrainer

from sonolake.llm import stages
from sonolake.llm.batches import SLICE_BYTES
from sonolake.llm.pieces import PieceCodec, decode_pieces, encode_pieces, merge_symbols
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_numbered_df,
    generate_text,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    " " * 77,
    "=" * 101 + "\n" * 3,
    "한국어 문장, 中文句子。",
    generate_text(1, 300, "bb"),
    generate_text(1, 300, "cc"),
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=stages.get_piece_model_path())


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(Path(stages.get_piece_model_path()).read_bytes())


@pytest.fixture
def masking_model(tmp_path):
    """Train a model with a user-defined symbol that no BPE merge can produce, and return its path."""
    with open(tmp_path / stages.PIECE_MODEL, "wb") as file:
        options = {
            "model_type": "bpe",
            "vocab_size": 20,
            "user_defined_symbols": ["<mask>"],
            "minloglevel": 2,
        }
        SentencePieceTrainer.train(
            sentence_iterator=iter(["plain words"]), model_writer=file, **options
        )
    return tmp_path / stages.PIECE_MODEL


def test_merges_best_score_first_and_breaks_ties_leftmost():
    assert merge_symbols("abc", {"ab": 2, "bc": 1}) == ["a", "bc"]
    assert merge_symbols("aaa", {"aa": 0}) == ["aa", "a"]
    assert merge_symbols("abcd", {"ab": 1, "cd": 2, "bc": 3, "abcd": 4}) == ["abcd"]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text() | st.text(" ▁\nthe.-ä"), min_size=1, max_size=4))
def test_encode_matches_sentencepiece(codec, library, texts):
    ids, counts = codec.encode(texts)
    expected = library.encode(texts, add_bos=True, add_eos=True)
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == expected
    assert codec.decode(ids, counts) == library.decode(expected)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(3, 300) | st.integers(3, 31_999) | st.just(0), max_size=12))
def test_decode_matches_sentencepiece(codec, library, ids):
    assert codec.decode(np.array([1, *ids]), np.array([len(ids) + 1])) == [
        library.decode([1, *ids])
    ]


def test_check_rejects_mismatched_token_ids(codec):
    with pytest.raises(ValueError, match="other results"):
        codec.check(["text"], [[1, 2]], ["text"])


def test_dataframe_round_trip_matches_sentencepiece(spark, library):
    encoded_df = encode_pieces(
        make_numbered_df(spark, TEXTS), stages.get_piece_model_path(), check_every=1
    )
    for doc_id, row in collect_by_id(
        decode_pieces(encoded_df, stages.get_piece_model_path())
    ).items():
        ids = library.encode(TEXTS[doc_id] or "", add_bos=True, add_eos=True)
        assert (row.token_ids, row.n_tokens, row.decoded) == (
            ids,
            len(ids),
            library.decode(ids),
        )


def test_decodes_missing_and_out_of_range_ids(spark, library):
    df = spark.createDataFrame(
        [(0, None), (1, []), (2, [None, -1, 10**6])],
        "doc_id long, token_ids array<int>",
    )
    decoded = collect_by_id(decode_pieces(df, stages.get_piece_model_path()))
    assert [decoded[doc_id].decoded for doc_id in range(3)] == [
        "",
        "",
        library.decode([0, 0, 0]),
    ]


def test_tokenise_stage_computes_sha256_digests(spark, library):
    for doc_id, row in collect_by_id(
        stages.tokenise(spark, make_numbered_df(spark, TEXTS), "")
    ).items():
        ids = library.encode(TEXTS[doc_id] or "", add_bos=True, add_eos=True)
        assert (
            row.ids_sha256
            == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        )
        assert (
            row.decoded_sha256
            == hashlib.sha256(library.decode(ids).encode()).hexdigest()
        )


def test_single_encoding_mismatch_fails_job(spark, masking_model):
    docs = (
        make_numbered_df(spark, ["plain", "words", "plain <mask>", "words"])
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    assert (
        len(encode_pieces(docs.filter("doc_id != 2"), str(masking_model)).collect())
        == 3
    )
    with pytest.raises(PySparkException, match="other results"):
        encode_pieces(docs, str(masking_model)).collect()


def test_tokenise_stage_validates_every_text(spark, masking_model, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", str(masking_model.parent))
    docs = (
        make_numbered_df(spark, ["plain words"] * 21 + ["<mask>"])
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    with pytest.raises(PySparkException, match="other results"):
        stages.tokenise(spark, docs, "").collect()


def test_tokenise_stage_does_not_truncate_text_exceeding_slice_size(spark, library):
    prefix = generate_text("opening", SLICE_BYTES // 4)
    texts = [f"{prefix} one ending", f"{prefix} another ending"]
    assert len(prefix) > SLICE_BYTES
    tokenised = collect_by_id(
        stages.tokenise(spark, make_numbered_df(spark, texts), "")
    )
    for doc_id, text in enumerate(texts):
        ids = library.encode(text, add_bos=True, add_eos=True)
        assert np.frombuffer(tokenised[doc_id].packed_ids, "<u4").tolist() == ids
        assert (
            tokenised[doc_id].decoded_sha256
            == hashlib.sha256(library.decode(ids).encode()).hexdigest()
        )
