"""Test tokenizer encoding and decoding against the sentencepiece library."""

import os
import random

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymesh.llm.pieces import (
    DEFAULT_MODEL,
    decode_pieces,
    encode_pieces,
    load_piece_model,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, normalize_rows, generate_text


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


@pytest.fixture(scope="module")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    return sentencepiece.SentencePieceProcessor(model_file=path)


FRAGMENTS = [
    " ",
    "    ",
    "▁",
    "\n",
    "the",
    "ing",
    "a",
    "=",
    "<s>",
    "<0x41>",
    "é",
    "语",
    "🧿",
]
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join)


@settings(max_examples=200, deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=6))
def test_encoding_matches_sentencepiece(model, library, texts):
    assert model.encode(
        [text.encode() for text in texts]
    ).to_pylist() == library.encode(texts)


TOKEN_IDS = st.sampled_from(
    [0, 1, 2, 35, 198, 172, 229, 153, 132, 259, 28705]
) | st.integers(0, 31_999)


@settings(max_examples=400, deadline=None)
@given(id_lists=st.lists(st.lists(TOKEN_IDS, max_size=8), min_size=1, max_size=4))
def test_decoding_matches_sentencepiece(model, library, id_lists):
    decoded = model.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids) for ids in id_lists]


def test_encodes_very_long_words(model, library):
    long_word = "".join(random.Random(7).choices("etaoinshr", k=50_000))
    texts = [" " * 30_001 + "x", "a" * 30_001, long_word, "short", "=-" * 999]
    assert model.encode(
        [text.encode() for text in texts]
    ).to_pylist() == library.encode(texts)


def test_round_trips_edge_case_rows(spark, model, library):
    rows = [*EDGE_CASE_ROWS, (1, generate_text(random.Random(8), 500_000))]
    result_df = decode_pieces(encode_pieces(documents(spark, rows), model), model)
    expected = [
        (i, library.encode(text or ""), text or "", "extra") for i, text in rows
    ]
    actual = result_df.select("doc_id", "ids", "decoded", "key").collect()
    assert normalize_rows(actual) == normalize_rows(expected)
    assert (
        result_df._jdf.queryExecution().optimizedPlan().toString().count("over_texts(")
        == 1
    )


def test_handles_null_token_ids_and_empty_input(spark, model, library):
    rows = [(1, None), (2, []), (3, [None, *library.encode("two words"), None])]
    decoded_df = decode_pieces(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"), model
    )
    assert [row.decoded for row in decoded_df.orderBy("doc_id").collect()] == [
        "",
        "",
        "two words",
    ]
    assert (
        decode_pieces(encode_pieces(documents(spark, []), model), model).collect() == []
    )
