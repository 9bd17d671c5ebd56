"""Top products against products of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.llm import metric_search

SCHEMA = "vec_id long, embedding array<float>, row string, v int, score int"


def plain_top(vectors, k):
    whole = {i: np.floor(64 * np.array(v, np.float32).astype(np.float64)) for i, v in vectors.items()
             if v is not None and None not in v and np.isfinite(v).all()}
    out = []
    for q in whole:
        if q % 20 == 0:
            best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:k]
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return out


@pytest.mark.parametrize("page_rows,query_rows", [(16_384, 4_096), (40, 7)])
def test_matches_all_products(spark, monkeypatch, page_rows, query_rows):
    monkeypatch.setattr(metric_search, "PAGE_ROWS", page_rows)
    monkeypatch.setattr(metric_search, "QUERY_ROWS", query_rows)
    centres = np.random.default_rng(2).normal(size=(6, 8))
    vectors = {i: (centres[i % 6] + 0.2 * np.random.default_rng(i).normal(size=8)).tolist() for i in range(600)}
    vectors |= {i: vectors[3] for i in range(600, 660)}  # ties
    vectors |= {660: None, 661: [None] + [1.0] * 7, 680: [float("nan")] * 8, 700: [float("inf")] * 8, 720: [0.0] * 8}
    frame = spark.createDataFrame([(i, v, "r", 1, 2) for i, v in vectors.items()], SCHEMA)
    rows = metric_search.top_products(frame, F.col("vec_id") % 20 == 0).collect()
    assert sorted(map(tuple, rows)) == sorted(plain_top(vectors, 20))


def test_few_rows_and_none(spark):
    frame = spark.createDataFrame([(0, [1.0], "r", 1, 2), (1, [0.5], "r", 1, 2)], SCHEMA)
    assert [tuple(r) for r in metric_search.top_products(frame, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2048)]
    assert metric_search.top_products(frame.limit(0), F.col("vec_id") == 0).count() == 0
