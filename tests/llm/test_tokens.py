"""Encoding in pieces against the tokenizer itself, and token files against a plain loop."""

import os
import zlib

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shoprisk.llm.tokens import Encoder, token_index

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(BYTES)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@settings(max_examples=1500, deadline=None)
@given(st.one_of(st.text(max_size=30), st.text("ab'st1!. \n\t\x1c\x85\xa0 é", max_size=30)))
@example("  a  b \n c\n\n d   ")
@example("x <|endoftext|> y's  ")
@example("a\u2003 \u2003b\u3000 c \u2003 d\u2009\u2009e \u1680")
def test_pieces_give_the_same_ids(plain, text):
    global encoder
    encoder = globals().get("encoder") or Encoder(BYTES)
    assert encoder.in_pieces
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain(text)


def test_special_tokens_in_a_text(plain):
    text = "a <|endoftext|> b  c"
    as_text = np.frombuffer(Encoder(BYTES, special_as_text=True).encode(text), "<u4").tolist()
    assert np.frombuffer(Encoder(BYTES).encode(text), "<u4").tolist() == plain(text) != as_text
    tokenizer = Tokenizer.from_file(BYTES)
    tokenizer.encode_special_tokens = True
    assert as_text == tokenizer.encode(text, add_special_tokens=False).ids


def test_few_remembered_pieces_give_the_same_ids(plain):
    encoder, text = Encoder(BYTES, most_pieces=5), " ".join(f"word{i % 40}, x{i}!\n" for i in range(300))
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain(text)
    assert max(len(encoder.pieces), len(encoder.words)) <= 6


def test_other_tokenizers_get_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = "A few  words,\n and more"
    want = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(Encoder(path).encode(text), "<u4").tolist() == want


def test_token_files_equal_a_plain_loop(spark, plain):
    texts = [None, "", "One two, three.", "a <|endoftext|> b", "x " * 30_000, " \n ", "é" * 5000, "same", "same"]
    rows = [(7 * i % 31, t, "p", 0) for i, t in enumerate(texts * 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, path string, start int").repartition(5)
    want, start = [], 0
    for doc_id, text, *_ in sorted(rows, key=lambda r: (r[0], r[1] or "")):
        ids = plain(text or "") + [0]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_index(docs, BYTES).collect())) == sorted(want)
    assert token_index(docs.limit(0), BYTES).count() == 0
