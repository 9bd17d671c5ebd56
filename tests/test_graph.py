"""Ranks from finishing orders."""

import pytest

from paddock.operators import graph


def test_ranks_do_not_depend_on_how_scores_reach_the_rows(spark, monkeypatch):
    # three races with a tie and a driver who only ever wins
    rows = spark.createDataFrame([(1, 1, 1), (1, 2, 2), (1, 3, 2), (1, 4, 4), (2, 2, 1), (2, 4, 2), (3, 5, 1), (3, 3, 2)],
                                 "group long, node long, rank int")
    sent = {r.node: r.score for r in graph.finish_order_pagerank(rows, tolerance=1e-3).collect()}
    monkeypatch.setattr(graph, "BROADCAST_NODES", 0)
    joined = {r.node: r.score for r in graph.finish_order_pagerank(rows, tolerance=1e-3).collect()}
    assert sorted(sent) == [1, 2, 3, 4, 5] and sent == pytest.approx(joined, abs=1e-12)
    assert sum(sent.values()) == pytest.approx(1, abs=1e-9) and sent[1] > sent[2] > sent[4]
