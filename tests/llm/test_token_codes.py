"""Directly addressable token codes: exact round trips, random access and the ``tokenizers`` library's ids."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from quotelake.llm import token_codes
from quotelake.llm.word_pieces import vocabulary_path
from tests.support import tables_dir


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(vocabulary_path())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@pytest.fixture(scope="module")
def vocabulary(spark):
    return token_codes.read_vocabulary_text(spark, vocabulary_path())


@pytest.mark.parametrize("ids", [[], [0], [255], [256], [2**32 - 1, 0, 7], list(range(3000)), [70_000] * 1025, [1] * 511 + [300] * 2])
def test_codes_give_every_id_back(ids):
    levels = token_codes.encode_levels(np.array(ids, dtype=np.uint64))
    assert token_codes.decode_levels(levels).tolist() == ids
    assert [token_codes.token_at(levels, i) for i in range(len(ids))] == ids


def test_word_by_word_ids_equal_the_librarys(library, vocabulary):
    # Random made-up texts with signs, marks, joined letters and white space of many kinds.
    rng = random.Random(8)
    letters = ["abcdefghij", "ABCxyz", "éèüßñİΣς", "0123", "!?.,%&*'", "你好한글", "각", "क़ख़", "😀👍🏽", "́̀", "\x1c\x85\xa0  \n\t"]
    texts = [" ".join("".join(rng.choice(rng.choice(letters)) for _ in range(rng.randint(1, 9))) for _ in range(15)) for _ in range(2000)]
    texts += [None, "", "Hello, World!", "x<|endoftext|>y", "<|EndOfText|>", "don't WON'T. it's", "Straße. ÉCOLE, été;", "a" * 2000, "\x1d"]
    encoder = token_codes.TextEncoder(vocabulary)
    for _ in range(2):  # once learning, once remembering
        found = encoder.encode(texts)
        for text, ids in zip(texts, found):
            assert np.frombuffer(ids, "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids, text


def test_files_hold_the_corpus_in_order(spark, scratch, library, vocabulary, monkeypatch):
    rows = [(7, "some words here"), (3, None), (5, ""), (None, "no id"), (9, "long " * 900), (7, "the same id"), (2**60, "last one")]
    documents = spark.createDataFrame([(a, b, i) for i, (a, b) in enumerate(rows)], "doc_id long, text string, start int")
    monkeypatch.setattr(token_codes, "SEGMENT_TOKENS", 4)
    token_codes.write_tokens(documents, scratch + "/codes", vocabulary)
    found = sorted(token_codes.read_tokens(spark, scratch + "/codes").collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in found] == [None, 3, 5, 7, 7, 9, 2**60]
    stream = []
    for r in found:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert r["start"] == len(stream) and r["n_tokens"] == len(ids)
        stream += ids
    want = {(i, *library.encode(t or "", add_special_tokens=False).ids, 1) for i, t in rows}
    assert {(r["doc_id"], *np.frombuffer(r["ids"], "<u4").tolist()) for r in found} == want
    places = spark.range(0, len(stream) + 5, 3).withColumnRenamed("id", "place")
    looked_up = {r["place"]: r["token"] for r in token_codes.tokens_at(places, scratch + "/codes").collect()}
    assert looked_up == {i: stream[i] for i in range(0, len(stream), 3)}
    token_codes.write_tokens(documents.limit(0), scratch + "/none", vocabulary)
    assert token_codes.read_tokens(spark, scratch + "/none").count() == 0


def test_every_document_of_the_odd_tables(spark, library):
    documents = spark.read.parquet(tables_dir("odd") + "/documents.parquet").select("doc_id", "text").collect()
    start, want = 0, []
    for doc_id, text in sorted(map(tuple, documents), key=lambda r: r[0]):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    found = token_codes.document_codes(spark, tables_dir("odd"))
    assert found.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert sorted(map(tuple, found.collect())) == want
