"""Toxicity scores on texts whose labels were held back. The insults are invented words."""

import random

from paddock.llm import toxicity

DOCS, LABELS = "doc_id long, text string, toxic int, score string", "doc_id long, quality int, toxic int"


def invented(n):
    pick = random.Random(8)
    calm = ["tree", "river", "the", "and", "stone", "walk", "green", "your", "house", "small", "light", "paper"]
    rude = ["grobnik", "flurzhead", "snargle", "GROBNIKS!!", "sn4rgle"]
    for i in range(n):
        words, toxic = pick.choices(calm, k=pick.randint(10, 80)), int(i % 4 == 0)
        for at in pick.sample(range(len(words)), 4 * toxic):
            words[at] = pick.choice(rude)
        yield i, " ".join(words), toxic


def test_held_out_accuracy(spark):
    rows = list(invented(1200))
    docs = spark.createDataFrame([(i, t, 9, "s") for i, t, _ in rows] + [(5000, None, 9, "s"), (5001, "", 9, "s"), (5001, "", 9, "s")], DOCS)
    labels = spark.createDataFrame([(i, 1, y) for i, _, y in rows if i % 3] + [(None, 1, 1), (1, 1, None)], LABELS)
    found = [(r.doc_id, r.score) for r in toxicity.score(docs, labels).collect()]
    assert len(found) == len(rows) + 3 and all(0 <= s <= 1 for _, s in found)
    truth = {i: y for i, _, y in rows if i % 3 == 0}
    right = sum((s >= 0.5) == truth[i] for i, s in found if i in truth)
    assert right >= 0.95 * len(truth)
    assert max(s for i, s in found if i >= 5000) < 0.5


def test_one_label_no_label_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b", 9, "s"), (2, None, 9, "s")], DOCS)
    labels = spark.createDataFrame([(1, 1, 1)], LABELS)
    assert {r.score for r in toxicity.score(docs, labels).collect()} == {1.0}
    assert {r.score for r in toxicity.score(docs, labels.limit(0)).collect()} == {0.0}
    assert toxicity.score(docs.limit(0), labels).count() == 0
