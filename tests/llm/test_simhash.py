"""SimHash groups against fingerprints and comparisons made one by one."""

import random
import re

import numpy as np
import pytest
import xxhash

from paddock.llm import simhash

SCHEMA = "doc_id long, text string, print string, component_id string, id int"


def plain_print(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Smallest id reachable over links of at most three bits."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] > group[b]:
                    group[a], changed = group[b], True
    return group


def invented_texts():
    pick = random.Random(5)
    words = ["été", "Stone", "river", "a", "b", "tree.", "\u00a0x", "LONG", "night", "day"]
    texts = [None, "", " \n ", "one", "ONE", "one two", "\x0b\x0cone\ttwo "]
    for _ in range(12):
        base = pick.choices(words, k=pick.randint(80, 200))
        texts.append(" ".join(base))
        for _ in range(5):
            near = list(base)
            near[pick.randrange(len(near))] = "changed"
            texts.append("\n".join(near))
    return texts


def test_groups_match_comparison_of_all_pairs(spark):
    texts = invented_texts()
    docs = spark.createDataFrame([(i, t, "p", "c", 0) for i, t in enumerate(texts)], SCHEMA)
    rows = simhash.components(docs).select("doc_id", simhash.hex_print("print").alias("hex"), "component_id").collect()
    prints = {i: plain_print(t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.hex for r in rows} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r.doc_id: r.component_id for r in rows} == plain_groups(prints)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(plain_groups(prints).values()))


@pytest.mark.parametrize("rows,choices", [(1 << 20, 4), (1 << 30, 10), (1 << 36, 20)])
def test_any_choice_of_blocks_finds_near_prints(rows, choices):
    masks, pick = simhash.block_masks(rows, 3), random.Random(4)
    assert len(masks) == choices and all(rows >> mask.bit_count() <= 64 for mask in (m & (1 << 64) - 1 for m in masks))
    for _ in range(500):
        changed = sum(1 << b for b in pick.sample(range(64), 3))
        assert any(changed & mask == 0 for mask in masks)


@pytest.mark.parametrize("bucket_mean", [64, 1e-6])
def test_split_buckets_lose_no_link(spark, monkeypatch, bucket_mean):
    """Chains of fingerprints three bits apart, in buckets far above the part size."""
    monkeypatch.setattr(simhash, "BUCKET_MEAN", bucket_mean)
    pick, codes = random.Random(9), set()
    for _ in range(20):
        code = pick.getrandbits(64) & ~0xFFFF  # the lowest block is shared by all
        for _ in range(12):
            codes.add(code)
            for bit in pick.sample(range(16, 64), 3):
                code ^= 1 << bit
    signed = [c - (1 << 64) if c >> 63 else c for c in codes]
    links = simhash.bucket_links(spark.createDataFrame([(c,) for c in signed], "print long"), part_rows=16).collect()
    mask, group = (1 << 64) - 1, {c: c for c in codes}
    for link in links:
        a, b = link.src & mask, link.dst & mask
        joined = {group[a], group[b]}
        group = {c: min(joined) if g in joined else g for c, g in group.items()}
    assert group == plain_groups({c: c for c in codes})


@pytest.mark.parametrize("n", [2, 17, 300])
def test_close_pairs_in_gray_order(n):
    codes = np.random.default_rng(n).integers(0, 1 << 10, n).astype(np.uint64)
    codes = codes[np.argsort(simhash.gray_rank(codes), kind="stable")]
    found = {(int(i), int(j)) for a, b in simhash.close_pairs(codes, 2) for i, j in zip(a, b)}
    assert found == {(i, j) for i in range(n) for j in range(i + 1, n) if (int(codes[i]) ^ int(codes[j])).bit_count() <= 2}


def test_any_column_names(spark):
    docs = spark.createDataFrame([(1, "same text", 5, 6, 7, "x"), (2, "same text", 5, 6, 7, "y")], "doc_id long, text string, _id int, id int, first_key int, `a.b` string")
    assert [tuple(r) for r in simhash.drop_near_duplicates(docs).collect()] == [(1, "same text", 5, 6, 7, "x")]


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "same text here", "p", "c", 0)] * 3 + [(None, "other words entirely", "p", "c", 0)], SCHEMA)
    assert simhash.components(docs).count() == 4
    assert sorted((r.doc_id or 0) for r in simhash.drop_near_duplicates(docs).collect()) == [0, 1]
    assert simhash.components(docs.limit(0)).count() == 0
