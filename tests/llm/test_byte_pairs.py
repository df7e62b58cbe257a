"""Byte-pair encoding against the tokenizer library, and round trips. All texts are made up for the test."""

import os

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from soundstage.llm import byte_pairs

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = [
    None, "", " ", "aaa", "a" * 50_000, "abc" * 20_000, " " * 30_000 + "x", "\r\n\t x  \n\n y", "I'll they'RE 12³ x²",
    "é ñ 😀 ​ ՘ ࢏ \U000323b0", "<|endoftext|> <|endoftext|><|endof", "Some words, and some more words. " * 300,
]


@pytest.fixture(scope="module")
def encoder():
    return byte_pairs.Encoder(byte_pairs.Vocabulary(PATH))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def test_encodes_and_decodes_like_the_library(spark, library):
    rows = [(i, t, "clash", b"x") for i, t in enumerate(TEXTS)] + [(None, "no id", None, None), (3, TEXTS[3], None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens string, ids binary")
    found = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, PATH), PATH).collect()
    expected = []
    for doc_id, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        expected.append((doc_id, len(ids), np.array(ids, "<u4").tobytes(), decoded))
    key = repr
    assert sorted(((r.doc_id, r.n_tokens, bytes(r.ids), r.text) for r in found), key=key) == sorted(expected, key=key)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab cdeinorst'\n1é")), max_size=5))
def test_any_words(encoder, library, texts):
    found = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)]
    assert found == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_forgets_words_and_cuts_long_texts(library, monkeypatch):
    monkeypatch.setattr(byte_pairs, "REMEMBERED_BYTES", 10)
    monkeypatch.setattr(byte_pairs, "CHARS_AT_ONCE", 20)
    monkeypatch.setattr(byte_pairs, "WORDS_AT_ONCE", 3)
    encoder = byte_pairs.Encoder(byte_pairs.Vocabulary(PATH))
    for text in TEXTS[6:]:
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_odd_ids_and_empty_tables(spark):
    ids = np.array([10 ** 9, 1], "<u4").tobytes()
    encoded = spark.createDataFrame([(1, 2, ids), (2, 0, None)], "doc_id int, n_tokens bigint, ids binary")
    assert {r.doc_id: r.text for r in byte_pairs.decode_ids(encoded, PATH).collect()} == {1: '"', 2: ""}
    none = spark.createDataFrame([], "doc_id string, text string")
    assert byte_pairs.decode_ids(byte_pairs.encode_texts(none, PATH), PATH).collect() == []
