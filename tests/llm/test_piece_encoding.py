"""Encoding and decoding against the sentencepiece library, on made-up texts."""

import random

import pytest
import sentencepiece

from moodstream.llm.piece_encoding import decode_ids, encode_texts
from moodstream.llm.subwords import tokenizer_file

ODD = [None, "", " ", "  a ", "a  b", "▁x", "ﬁ ①", "\n\nx", "<s>hi</s> <0x41>", "\0a\tb", "é é", "😀 𓀀𓀁 x", "a" * 5000, " " * 1000, "long text, " * 20_000]


@pytest.fixture(scope="module")
def model():
    return tokenizer_file("piece_bpe_32k.model")


def test_same_ids_and_texts_as_the_library(spark, model):
    pick = random.Random(1)
    texts = ODD + ["".join(pick.choices(" \n  abcdeéß中文ñ😀.,_-=0123▁", k=pick.randint(1, 60))) for _ in range(3000)]
    texts += ["".join(pick.choices(["the", "an", "in", "er", "on", "ing", "tion", " "], k=pick.randint(1, 40))) for _ in range(3000)]
    texts += texts[:20]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' ids", "'y' decoded")
    found = decode_ids(encode_texts(df, model), model).collect()
    assert len(found) == len(texts)
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    for r in found:
        ids = library.encode(texts[r.doc_id] or "")
        assert (r.ids, r.decoded) == (ids, library.decode(ids))


def test_decoding_any_bytes(spark, model):
    pick = random.Random(2)
    lists = [[pick.choice([pick.randrange(3, 259), pick.randrange(3, 32000), 0]) for _ in range(pick.randint(0, 8))] for _ in range(3000)]
    lists += [[1, 259, 2], [1], None]
    found = decode_ids(spark.createDataFrame([(x,) for x in lists], "ids array<int>"), model).collect()
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    assert [r.decoded for r in found] == [library.decode(r.ids or []) for r in found]


def test_empty_table(spark, model):
    empty = spark.createDataFrame([], "text string")
    assert decode_ids(encode_texts(empty, model), model).count() == 0
