"""The token automaton against the ``tokenizers`` library, on made-up texts."""

from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer

from quotelake.llm.word_pieces import Encoder, encode_texts, read_vocabulary, vocabulary_path

ALPHABETS = [
    "abcdefghijklmnopqrstuvwxyz", "aaab", "éèüßñİΣς", "0123456789", "!?.,%&*#", "'strevmld", "你好世界", "😀👍🏽",
    "́̀", "\x1c\x85\xa0 \n",
]


@pytest.fixture(scope="module")
def automaton(spark):
    return read_vocabulary(spark, vocabulary_path())


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(vocabulary_path())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def test_ids_and_labels_equal_the_librarys(automaton, library):
    rng = random.Random(3)
    texts = [
        " ".join("".join(rng.choice(rng.choice(ALPHABETS)) for _ in range(rng.randint(1, 14))) for _ in range(20))
        for _ in range(1500)
    ]
    texts += ["", "a" * 3000, "ab" * 3000, "%" * 3000, "<|endoftext|>x<|startoftext|>  Y", "don't  WON'T"]
    encoder = Encoder(automaton)
    for text in texts:
        ids = encoder.encode(text).tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert automaton.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_rows_pass_through(spark, automaton):
    rows = spark.createDataFrame([(1, "Hello world", 7), (1, "Hello world", 7), (2, None, None), (3, "", 1)], "doc_id long, text string, tokens int")
    found = encode_texts(rows, automaton).collect()
    assert [r["decoded"] for r in found] == ["hello</w> world</w>"] * 2 + ["", ""]
    assert [(r["doc_id"], r["tokens"]) for r in found] == [(1, 7), (1, 7), (2, None), (3, 1)]
    assert encode_texts(rows.limit(0), automaton).count() == 0


def test_tokens_that_start_a_text(automaton):
    for text in ("international", "xqzt", "aaaa", "!!!!"):
        whole = [(end, automaton.ids[text[:end]]) for end in range(len(text), 0, -1) if text[:end] in automaton.ids]
        assert list(automaton._starting(text)) == whole
