"""Groups of equal texts against a dictionary of texts."""

import hashlib
import random

import pytest

from paddock.llm import exact_copies as ec

SCHEMA = "doc_id long, text string, stays int, part string, print string"


def plain(rows, pick=max):
    groups = {}
    for i, text in rows:
        groups.setdefault(text or "", []).append(i)
    return sorted((i, pick(groups[text or ""]), len(groups[text or ""]), i == pick(groups[text or ""]),
                   hashlib.sha256((text or "").encode()).hexdigest()) for i, text in rows)


@pytest.mark.parametrize("part_rows,keep_largest", [(1_000_000, True), (5, True), (5, False)])
def test_matches_dictionary(spark, monkeypatch, part_rows, keep_largest):
    monkeypatch.setattr(ec, "PART_ROWS", part_rows)  # five rows a part: three rounds
    rng = random.Random(1)
    texts = ["", None, " ", "a", "A", "a ", "é", "é", "long " * 200_000, "copied"] + [f"text {i}" for i in range(150)]
    rows = [(i, "copied" if i % 3 == 0 else rng.choice(texts)) for i in range(900)]
    frame = spark.createDataFrame([(*r, 1, "x", "y") for r in rows], SCHEMA).repartition(11)
    found = ec.exact_copies(frame, keep_largest=keep_largest)
    assert sorted(map(tuple, found.collect())) == plain(rows, max if keep_largest else min)


def test_repeated_and_missing_ids(spark):
    rows = [(7, "x"), (7, "x"), (None, "x"), (None, "y"), (None, "y")]
    frame = spark.createDataFrame([(*r, 1, "x", "y") for r in rows], SCHEMA)
    for keep_largest in (True, False):
        found = ec.exact_copies(frame, keep_largest=keep_largest).collect()
        assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept) for r in found) == [
            ("7", "7", 3, False), ("7", "7", 3, True), ("None", "7", 3, False), ("None", "None", 2, False), ("None", "None", 2, True)]


def test_table_of_documents(spark, tmp_path):
    rows = [(1, "b"), (2, "a"), (3, "b"), (4, None)]
    spark.createDataFrame([(*r, "en") for r in rows], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    found = ec.run_exact_copies(spark, str(tmp_path))
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(tuple, found.collect())) == plain(rows)


def test_empty_table(spark):
    assert ec.exact_copies(spark.createDataFrame([], SCHEMA)).count() == 0
