"""Token ids against another library with the same vocabulary, and round trips."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from railyard.llm import byte_pairs, packing


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_ids_equal_those_of_another_library(path):
    rng = np.random.default_rng(2)
    signs = [range(32, 127), range(0x80, 0x3000), range(0x1F000, 0x1FA00), (9, 10, 13, 32, 32, 0)]
    texts = ["".join(chr(rng.choice(signs[rng.integers(4)])) for _ in range(80)) for _ in range(400)]
    texts += ["", "I'll don't  stop\n\n now ", "<|endoftext|>", "▁ ▁a", "Zürich 東京 🚆🚆"]
    with open(path) as lines:
        codec = byte_pairs.Codec(byte_pairs.read_ranks(lines))
    other = packing.load_encoding(path)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in codec.encode(texts)] == [other.encode_ordinary(text) for text in texts]


def test_a_token_that_no_joining_reaches_is_still_used():
    ranks = {bytes([b]): b for b in range(256)} | {b"abc": 300, b"xy": 400}
    codec = byte_pairs.Codec(ranks)
    assert [np.frombuffer(i, "<u4").tolist() for i in codec.encode(["abc", "xyz", "abcd"])] == [[300], [400, 122], [97, 98, 99, 100]]


def test_documents_come_back(spark, path):
    texts = [None, "", "a b", "a b", " " * 1_000_000, "x" * 1_000_000, "Ende\x00 é\r\n"]
    docs = spark.createDataFrame([(i, t, "e", 1) for i, t in enumerate(texts)], "doc_id long, text string, ids string, n_tokens int")
    back = byte_pairs.decode(byte_pairs.encode(docs, path), path)
    assert {r.doc_id: bytes(r.decoded).decode() for r in back.collect()} == {i: t or "" for i, t in enumerate(texts)}
    assert {r.n_tokens for r in byte_pairs.encode(docs, path).filter("doc_id < 2").collect()} == {0}
    assert byte_pairs.encode(docs.filter(F.lit(False)), path).collect() == []
