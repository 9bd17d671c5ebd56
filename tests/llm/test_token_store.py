"""Token ids against the tokenizers library, and the store's exact round trip."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from paddock.llm import token_store
from paddock.llm.token_ids import TokenIds, vocabulary_path

SCHEMA = "doc_id long, text string, ids string, start int, shard int"


def odd_texts(n=300, seed=2):
    pick = random.Random(seed)
    pieces = ["word", "Word's", "It'S", "ÉTÉ", "e\u0301", "İ", "ß", "😀", "\u00a0", "\u2003", "\n", "\n\n", "\r\n", "\t", " ", "  ", "1234", "a1b2", "...",
              "<|endoftext|>", "don't", "'re", "中文", "\u200b", "x-y", "(ok)", "#tag", "\x00", "naïve,"]
    return ["".join(pick.choice(pieces) + pick.choice(["", " "]) for _ in range(pick.randint(0, 25))) for _ in range(n)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_ids_equal_whole_texts(name):
    plain, cached = Tokenizer.from_file(vocabulary_path(name)), TokenIds(vocabulary_path(name))
    for text in odd_texts():
        assert np.frombuffer(cached.encode(text.encode()), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_round_trip(spark, tmp_path):
    plain = Tokenizer.from_file(vocabulary_path("word_bpe_49k.json"))
    texts = [None, "", "long text " * 20_000, *odd_texts(200)]
    docs = spark.createDataFrame([(3 * i, t, "i", 1, 2) for i, t in enumerate(texts)], SCHEMA).repartition(6)
    token_store.write_store(docs, f"{tmp_path}/store", vocabulary_path("word_bpe_49k.json"))
    before = 0
    rows = sorted(token_store.read_store(spark, f"{tmp_path}/store").collect())
    assert len(rows) == len(texts)
    for row, text in zip(rows, texts):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [1]
        assert (row.start, row.n_tokens) == (before, len(ids)) and np.frombuffer(row.ids, "<u4").tolist() == ids
        before += len(ids)


def test_rank_coding():
    ranks = np.array([0, 255, 256, 65535, 65536, (1 << 24) - 1, 1 << 24, (1 << 32) - 1], np.uint32)
    control, data = token_store.encode_ranks(ranks)
    assert len(control) == 2 and len(data) == 1 + 1 + 2 + 2 + 3 + 3 + 4 + 4
    assert token_store.decode_ranks(control, data).tolist() == ranks.tolist()


def test_empty_and_repeated(spark, tmp_path):
    docs = spark.createDataFrame([(5, "a", "i", 1, 2), (5, "a", "i", 1, 2), (None, "b", "i", 1, 2)], SCHEMA)
    for name, frame, n in (("all", docs, 3), ("none", docs.limit(0), 0)):
        token_store.write_store(frame, f"{tmp_path}/{name}", vocabulary_path("word_bpe_49k.json"))
        assert token_store.read_store(spark, f"{tmp_path}/{name}").count() == n
