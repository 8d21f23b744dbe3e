"""Byte-level BPE in shared chunks against the tokenizers library."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from churnscope.llm import bytepairs, packing, toxicity

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PARTS = [" ", "  ", "\n", "\n\n", "\t", " \n", "'l", "'ll", "l", "'", "é", "日本", "<|endoftext|>", "<|end", "a", "word", "123", "!?", "　", "\x85", "\xa0", "x y", "🎉", "\x1c", " don't"]


@pytest.fixture(scope="module")
def library():
    own = Tokenizer.from_file(PATH)
    return lambda text: np.array(own.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()


def test_chunks_give_the_ids_of_the_library(library, monkeypatch):
    monkeypatch.setattr(bytepairs, "CHUNK_BITS", 3)  # many cuts
    own, choose = bytepairs.BytePairs(open(PATH).read()), random.Random(5)
    for _ in range(5000):
        text = "".join(choose.choice(PARTS) for _ in range(choose.randint(0, 60)))
        ids = own.encode(text, own.in_chunks)
        assert ids == own.encode(text) == library(text) and own.decode(ids) == text


def test_runs_of_over_a_million_blanks(library):
    own = bytepairs.BytePairs(open(PATH).read())
    text = "ab " + " " * 1_500_000 + "x" + "\n" * 60_000 + " y " + " " * 70_000
    assert own.encode(text) == own.encode(text, own.in_chunks) == library(text)


def test_tables_keep_every_row(spark, library):
    texts = [None, "", "a <|endoftext|> b", "many words " * 3000, "many words " * 3000, "日本語" * 5000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(2, texts[2], "y")], "doc_id long, text string, ids string")
    got = sorted(tuple(r) for r in bytepairs.encode_and_decode(docs, PATH).collect())
    assert got == sorted((i, bytearray(library(t or "")), t or "") for i, t in [*enumerate(texts), (2, texts[2])])
    assert bytepairs.encode_and_decode(docs.limit(0), PATH).count() == 0
    pieces = sorted(packing.pack_documents(docs.where("doc_id = 2"), PATH).collect())
    assert all(r["ids"] == library(texts[2]) + np.uint32(2).tobytes() for r in pieces)


def test_labelled_texts_come_once_for_each_label(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "a"), (3, "a"), (4, None), (5, "b"), (6, "c")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 1), (3, 0), (4, 0), (5, None)], "doc_id long, toxic int")
    assert sorted(map(tuple, toxicity.labelled_texts(docs, labels).collect())) == [("", 0), ("a", 0), ("a", 1)]
