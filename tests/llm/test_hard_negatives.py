"""Hard negatives against scores of all pairs in plain Python."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, row string, score int, v int"


def plain(vectors, label):
    whole = {i: [int(np.floor(256 * float(np.float32(x)))) for x in v] for i, v in vectors.items()
             if v is not None and None not in v and np.isfinite(v).all() and label(i) is not None}
    score = lambda a, b: sum(x * y for x, y in zip(whole[a], whole[b]))
    out = []
    for a in whole:
        if a % 100:
            continue
        ranked = sorted((i for i in whole if i != a), key=lambda i: (-score(a, i), i))
        for p in [i for i in ranked if label(i) == label(a)][:5]:
            ps = score(a, p)
            fits = [i for i in ranked if label(i) != label(a) and 30 * ps <= 100 * score(a, i) <= 90 * ps]
            out += [(a, p, rank, i, ps, score(a, i)) for rank, i in enumerate(fits[:10], 1)]
    return sorted(out)


@pytest.mark.parametrize("anchor_rows,held", [(4_096, 2_000_000), (3, 500)])
def test_matches_all_pairs(spark, monkeypatch, anchor_rows, held):
    monkeypatch.setattr(hn, "ANCHOR_ROWS", anchor_rows)
    monkeypatch.setattr(hn, "HELD_PRODUCTS", held)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(5, 6))
    vectors = {i: (centres[i % 5] * 0.3 + 0.3 * rng.normal(size=6)).tolist() for i in range(700)}
    vectors |= {i: vectors[3] for i in range(700, 900)}  # a group of equal vectors
    vectors |= {900: None, 901: [None] * 6, 1000: [float("nan")] * 6, 1001: [float("inf")] * 6, 1100: [0.0] * 6, 1200: vectors[5][:4]}
    label = lambda i: None if i == 500 else i % 4
    frame = spark.createDataFrame([(i, v, label(i), "r", 1, 2) for i, v in vectors.items()], SCHEMA).repartition(5)
    found = hn.hard_negatives(frame, F.col("vec_id") % 100 == 0).collect()
    assert sorted(map(tuple, found)) == plain(vectors, label)


@pytest.mark.parametrize("size", [3, 300, 2 ** 20, 2 ** 27])
def test_packed_products_are_exact(size):
    rng = np.random.default_rng(size)
    anchors, rows = rng.integers(-size, size, (7, 9)), rng.integers(-size, size // 2, (11, 9))
    assert (hn.packed_products(anchors, rows) == anchors @ rows.T).all()
    assert hn.packed_products(anchors, rows[:0]).shape == (7, 0)


def test_no_anchor_no_rows_and_repeated_rows(spark):
    rows = [(0, [1.0], 1, "r", 1, 2), (1, [1.0], 1, "r", 1, 2), (1, [1.0], 1, "r", 1, 2), (2, [0.5], 3, "r", 1, 2), (None, [0.5], 3, "r", 1, 2)]
    frame = spark.createDataFrame(rows, SCHEMA)
    found = hn.hard_negatives(frame, F.col("vec_id") % 100 == 0).collect()
    assert list(map(tuple, found)) == [(0, 1, 1, 2, 65536, 32768)] * 2  # once for each of the equal rows
    assert hn.hard_negatives(frame.limit(0), F.col("vec_id") % 100 == 0).count() == 0
    assert hn.hard_negatives(frame, F.lit(False)).count() == 0


def test_every_hundredth_vector_is_an_anchor(spark, tmp_path):
    rng = np.random.default_rng(8)
    vectors = {i: rng.normal(size=5).tolist() for i in range(250)}
    spark.createDataFrame([(i, v, i % 10) for i, v in vectors.items()], "vec_id long, embedding array<float>, label int") \
        .write.parquet(f"{tmp_path}/embeddings.parquet")
    moved = lambda i: (i % 10 + 1) % 10 if i % 7 == 0 else i % 10
    assert sorted(map(tuple, hn.run_hard_negatives(spark, str(tmp_path)).collect())) == plain(vectors, moved)
