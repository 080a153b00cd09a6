"""Vectorised byte-pair encoding against the sentencepiece library."""

from __future__ import annotations

import base64
import random
import string
import time

import pyarrow as pa
import pytest
import sentencepiece

from tests.llm.rows import ODD_TEXTS, documents
from vintner.llm.jobs import piece_model_path
from vintner.llm.sentencepieces import PieceTables, decode_texts, encode_texts


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=piece_model_path())


@pytest.fixture(scope="module")
def tables():
    return PieceTables.load(piece_model_path())


def test_any_text_is_encoded_as_the_library_does(library, tables):
    parts = "a b e t h the ing aaaa é 中 😀 ы 了 ▁ 0 < > . .. == \0 \t <s> <0x0A>".split(" ") + [" ", "  ", "    ", "\n"]
    rng = random.Random(3)
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 50))) for _ in range(3000)]
    texts += ["", " ", "▁", "a" * 3000, " " * 5000, "=" * 2001, "ab" * 4000]
    assert tables.encode(pa.array(texts)).to_pylist() == [library.encode(t) for t in texts]


def test_documents_survive_the_round_trip(spark, library, tables):
    encoded = encode_texts(documents(spark), tables)
    got = {r.doc_id: r for r in decode_texts(encoded, tables).collect()}
    assert len(got) == len(ODD_TEXTS)
    for i, text in enumerate(ODD_TEXTS):
        assert got[i].token_ids == library.encode(text or "")
        assert got[i].decoded == (text or "")
    assert sorted(encode_texts(documents(spark), tables, with_decoded=True).collect()) == sorted(got.values())


def test_ids_that_do_not_spell_text_decode_as_in_the_library(library, tables):
    rng = random.Random(4)
    ids = [[rng.randrange(3, 300) for _ in range(8)] for _ in range(500)] + [[]]
    assert tables.decode(pa.array(ids, pa.list_(pa.int32()))).to_pylist() == [library.decode(i) for i in ids]


def test_an_empty_table_gives_no_rows(spark, tables):
    assert decode_texts(encode_texts(documents(spark, []), tables), tables).count() == 0


def test_long_texts_without_spaces_take_no_longer_than_others():
    path = piece_model_path()
    tables, library = PieceTables.load(path), sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(3)
    letters = "".join(rng.choices(string.ascii_lowercase, k=200_000))
    encoded = base64.b64encode(rng.randbytes(150_000)).decode()
    joined = "".join(rng.choices("the river rose in spring and lower fields stood under water".split(), k=20_000))
    texts = [letters, encoded, joined, "中文文本没有空格" * 5000, "ab" * 40_000, "x" + "=" * 50_000, "a  b" * 50]
    texts += [left + " " * n + right for n in (15, 16, 17, 32, 33, 70, 50_001) for left in ("", "a") for right in ("", "b", "\n")]
    began = time.monotonic()
    got = tables.encode(pa.array(texts)).to_pylist()
    assert time.monotonic() - began < 60
    assert got == library.encode(texts)
