"""Collocations against counts of all phrases in plain Python."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from paddock.llm import collocations as co
from paddock.llm.phrase_trie import Trie, Words

# Bytes per phrase that building a trie may take at most; with wider numbers for its nodes it took 68.
PEAK = 50
SCHEMA = "doc_id long, text string, lang string, phrase string, words int, f int"


def plain(rows, least=10, top=2_000):
    f, n = defaultdict(Counter), Counter()
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in (1, 2, 3):
                f[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, counts in f.items():
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inside = {q for p, b in frequent.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * b >= 50 * frequent[q]}
        found = []
        for p, a in frequent.items():
            if p not in inside:
                score, k, l, r = min((1_000_000 * a * a // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]])
                                     for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, rank, p.decode(), -a, l, r, n[lang], -s) for rank, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    words = ["The", "cat", "sat", "on", "é", "ß", "Éa", "x" * 300, " ", "new", "york", "city"]
    text = lambda: "".join(rng.choice(words) + rng.choice([" "] * 8 + ["  ", "\t", ". ", "\n", ",", " ; "]) for _ in range(rng.randint(0, 60)))
    rows = [(text(), rng.choice(["en", "en", "de", None, "und", "", "a\tb"])) for _ in range(300)]
    return rows + [("New York City is big", "en")] * 40 + [(None, "en"), ("", "fr"), (" \n.", None), ("word " * 50_000, "en")]


@pytest.mark.parametrize("trie_phrases,held", [(1_000_000, 8_000_000), (150, 100)])
def test_matches_plain_counts(spark, monkeypatch, rows, trie_phrases, held):
    monkeypatch.setattr(co, "TRIE_PHRASES", trie_phrases)
    monkeypatch.setattr(co, "HELD_PHRASES", held)
    frame = spark.createDataFrame([(i, *r, "x", 1, 2) for i, r in enumerate(rows)], SCHEMA).repartition(5)
    found = list(map(tuple, co.collocations(frame).collect()))
    assert sorted(found) == plain(rows)
    assert len(found) > 100


def test_table_of_documents_and_no_rows(spark, rows, tmp_path):
    frame = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, lang string")
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(map(tuple, co.run_collocations(spark, str(tmp_path)).collect())) == plain(rows)
    assert co.collocations(frame.limit(0)).count() == 0
    assert co.collocations(frame.where("text = ''")).count() == 0


def test_trie_counts_every_position():
    rng = random.Random(2)
    texts = [" ".join(rng.choice("ab") * rng.randint(1, 3) for _ in range(200)) for _ in range(5)]
    codes = {f"{w} ".encode(): 300 * i for i, w in enumerate(["a", "aa", "b", "bb", "bbb"])}
    phrases = [(a, b) for a in codes for b in codes if a < b]
    keys = sorted((b"".join(codes[w].to_bytes(3) for w in phrase), i) for i, phrase in enumerate(phrases))
    counts = np.zeros(len(keys), np.int64)
    letters = np.frombuffer(b"".join(k for k, _ in keys), np.uint8)
    Trie(letters, np.array([len(k) for k, _ in keys]), np.array([i for _, i in keys])).count(Words(pa.array(texts)).coded(codes), np.zeros(5, np.int64), counts)
    expected = Counter(f"{a} {b} ".encode() for t in texts for a, b in zip(t.split(), t.split()[1:]))
    assert counts.tolist() == [expected[a + b] for a, b in phrases]


def test_texts_are_read_as_often_for_many_phrases(spark, monkeypatch, rows):
    monkeypatch.setattr(co, "TRIE_PHRASES", 50)
    read = spark.sparkContext.accumulator(0)

    def seen(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    frame = spark.createDataFrame([(r[0], r[1]) for r in rows], "text string, lang string").mapInArrow(seen, "text string, lang string")
    assert len(co.collocations(frame).collect()) > 100
    assert read.value == 3 * len(rows)


def test_a_trie_is_built_in_little_memory():
    codes = np.arange(200_000, dtype=">u4") * 7
    letters = codes.view(np.uint8).reshape(-1, 4)[:, 1:].ravel()
    tracemalloc.start()
    Trie(letters, np.full(len(codes), 3), np.arange(len(codes)))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < PEAK * len(codes)
