"""Packed pieces put together again, and the shape of sequences."""

import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from paddock.llm import packing
from paddock.llm.token_ids import vocabulary_path

SCHEMA = "doc_id long, text string, ids string, offset int, length int"


def test_every_id_in_one_piece(spark):
    pick = random.Random(3)
    texts = [None, "", "w " * 30_000] + ["some words here " * pick.randint(0, 200) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "i", 1, 2) for i, t in enumerate(texts)], SCHEMA)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs, vocabulary_path("byte_bpe_50k.json")).collect():
        assert len(r.ids) == 4 * r.length > 0
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist(), r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    plain = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        ids = []
        for start, part, total in sorted(pieces[i]):
            assert start == len(ids)
            ids += part
        assert ids == plain.encode(text or "", add_special_tokens=False).ids + [0] and total == len(ids)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end == 1024 or end < 1024 and end & (end - 1) == 0


@pytest.mark.parametrize("seed", range(10))
def test_costs_are_balanced(seed):
    pick = random.Random(seed)
    lengths = [min(500, int(pick.expovariate(1 / 200)) + 1) for _ in range(pick.choice([1, 5, 2000]))]
    out = packing.pack_lengths(lengths, 1024)
    assert sum(n for parts in out for *_, n in parts) == sum(lengths)
    assert all(sum(n for *_, n in parts) == 1024 for parts in out[:sum(lengths) // 1024])
    if len(lengths) == 2000:
        cost = lambda parts: sum(n * n for *_, n in parts)
        whole = [cost(p) for p in out[:sum(lengths) // 1024]]
        in_order, filled = [[]], 0
        for n in lengths:  # documents as they come, cut where a sequence is full
            while n:
                part = min(n, 1024 - filled)
                in_order[-1].append((0, 0, part))
                n, filled = n - part, filled + part
                if filled == 1024:
                    in_order.append([])
                    filled = 0
        assert np.std(whole) < np.std([cost(p) for p in in_order[:-1]])


@pytest.mark.parametrize("seed", range(5))
def test_cut_only_without_room(seed):
    pick = random.Random(seed)
    lengths = [pick.choice([pick.randint(1, 40), pick.randint(1, 1023)]) for _ in range(3000)]
    out = packing.pack_lengths(lengths, 1024)
    parts = defaultdict(list)
    for i, sequence in enumerate(out):
        for piece, _, n in sequence:
            parts[piece].append((i, n))
    room = [sum(n for *_, n in sequence) for sequence in out]
    for piece in sorted(parts, key=lambda p: (-lengths[p], p)):
        assert len(parts[piece]) == 1 or max(room) < lengths[piece]
        for i, n in parts[piece]:
            room[i] -= n


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a", "i", 1, 2)] * 3, SCHEMA)
    assert packing.pack(docs, vocabulary_path("byte_bpe_50k.json")).groupBy().sum("length").first()[0] == 6
    assert packing.pack(docs.limit(0), vocabulary_path("byte_bpe_50k.json")).count() == 0
