"""Source mixing: targets against step-by-step resharing, and taken sizes against targets."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from paddock.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string, key int, row int"


def plain_targets(sizes, weights=(3, 1, 2), share=1.5, most=2):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, full = share * sum(sizes.values()), set()
    while True:
        left = [s for s in order if s not in full]
        rest = total - sum(most * sizes[s] for s in full)
        target = {s: most * sizes[s] if s in full else rest * weight[s] / sum(weight[x] for x in left) for s in order}
        over = {s for s in left if target[s] > most * sizes[s]}
        if not over:
            return target
        full |= over


@pytest.mark.parametrize("names", [["a"], ["b", "a", None], ["B", "a", "é", "", "c", "d", None]])
def test_targets_and_taken(spark, names):
    pick = random.Random(len(names))
    rows = [(i, " ".join("w" * pick.randint(1, 40)), names[int(len(names) * pick.random() ** 2)], "s", 1, 2) for i in range(800)]
    rows += [(900, None, names[0], "s", 1, 2), (901, "", names[0], "s", 1, 2), (902, "w", None, "s", 1, 2)]
    docs = spark.createDataFrame(rows, SCHEMA)
    size, quality = mixing.word_count(F.col("text")), mixing.quality_weight(F.col("text"))
    mixed = mixing.mix(docs, size, quality).collect()
    source, sizes, taken, target = {r[0]: r[2] for r in rows}, defaultdict(int), defaultdict(int), {}
    for r in mixed:
        assert r.size == len((rows[[x[0] for x in rows].index(r.doc_id)][1] or "").split()) and 0 <= r.copies <= 2
        sizes[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.size * r.copies
        target[source[r.doc_id]] = r.target
    assert len(mixed) == len(rows)
    expected = plain_targets(sizes)
    for s in sizes:
        assert target[s] == pytest.approx(expected[s])
        assert abs(taken[s] - target[s]) <= 2
    again = mixing.mix(docs.repartition(5), size, quality).collect()
    assert {(r.doc_id, r.copies) for r in again} == {(r.doc_id, r.copies) for r in mixed}


def test_target_just_below_a_whole_epoch(spark):
    # 11 and 10 words: the second source's target is 9.5
    docs = spark.createDataFrame([(i, "w", "a" if i < 11 else "b", "s", 1, 2) for i in range(21)], SCHEMA)
    mixed = mixing.mix(docs, mixing.word_count(F.col("text")), F.lit(1.0)).collect()
    assert {(r.target, r.copies) for r in mixed if r.doc_id >= 11} == {(9.5, 1)}
    assert {r.copies for r in mixed if r.doc_id < 11} == {2}


def test_good_documents_are_drawn_more_often(spark):
    rows = [(i, ("word " * 10 if i % 2 else "#*$% " * 10), "ab"[i % 10 == 0], "s", 1, 2) for i in range(2000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mixing.mix(docs, F.lit(10), mixing.quality_weight(F.col("text")), weights=(1, 1), share=0.3).where("copies > 0 and doc_id % 10 > 0").collect()
    assert sum(r.doc_id % 2 for r in mixed) > 0.8 * len(mixed)


def test_mixed_documents_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b c", "x", "s", 1, 2)] * 2 + [(2, None, None, "s", 1, 2)], SCHEMA)
    out = mixing.mixed_documents(docs)
    assert out.columns == docs.columns and 2 <= out.where("doc_id = 1").count() <= 4
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_blank_texts_and_any_column_names(spark):
    rows = [(i, "w w" if i % 2 else " ", "ab"[i % 4 > 1], 1, 2, 3) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _id int, copies int, `a.b` int")
    for share in (0.7, 1.9, 2.5):
        mixed = mixing.mix(docs, mixing.word_count(F.col("text")), F.lit(1.0), share=share).collect()
        assert max(r.copies for r in mixed) <= 2
        assert all(r.copies <= r.target // r.source_size for r in mixed if not r.size)
    out = mixing.mixed_documents(docs)
    assert out.columns == docs.columns and {tuple(r) for r in out.collect()} <= set(rows)
