"""Near-duplicate documents by SimHash, linked through a Gray-order index.

Fingerprints are cut into blocks of bits. Those within ``max_bits`` agree wholly
on all but ``max_bits`` blocks, so they meet in a bucket for one such choice of
blocks. Larger tables are cut into more blocks: more choices, of which each fixes
more bits, so that buckets stay small. Within a bucket fingerprints are
sorted by Gray rank, which puts similar ones side by side, and grouped into
nodes that hold the bits their members share. Comparing nodes first drops whole
groups once the shared bits alone differ too much. A bucket hands on only a
spanning forest of its links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.common import read_table, stage, whole_row
from paddock.operators.graph import connected_components
from paddock.operators.skew import spread_join

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
# Buckets above this many fingerprints are split; every two parts still meet.
BUCKET_PART = 4096
# Blocks are added until a bucket of evenly spread fingerprints holds at most this many.
BUCKET_MEAN = 64
# Children per index node, and candidate pairs compared at a time.
FANOUT, PAIRS_AT_ONCE = 16, 1 << 20


def fingerprint(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a UTF-8 text: A-Z lower-cased, split at ASCII white space."""
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    joined, n = b" ".join(tokens), max(1, len(tokens) - words + 1)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate([[0], ends[:n - 1] + 1]).tolist()
    stops = ends[min(words, len(tokens)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, stops)], ">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        ones += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes(), "big")


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``text_key`` (hash of the text) and ``print`` (the fingerprint as a signed long)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), words) for t in batch.column(2)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.int64())],
                                             ["doc_id", "text_key", "print"])

    text = F.col(text_column)
    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"),
                       F.encode(text, "UTF-8").alias("text")) \
        .mapInArrow(run, "doc_id long, text_key long, print long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def close_pairs(codes: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (i, j), i < j, of ``codes`` that differ in at most ``max_bits`` bits.

    ``codes`` are in Gray order. Yields in blocks of bounded size.
    """
    levels = [(codes, np.full(len(codes), ~np.uint64(0)))]
    while len(levels[-1][0]) > FANOUT:
        pattern, mask = levels[-1]
        at = np.arange(0, len(pattern), FANOUT)
        first = np.repeat(pattern[at], FANOUT)[:len(pattern)]
        shared = np.bitwise_and.reduceat(mask & ~(pattern ^ first), at)
        levels.append((pattern[at] & shared, shared))

    def near(level: int, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pattern, mask = levels[level]
        keep = np.bitwise_count((pattern[i] ^ pattern[j]) & mask[i] & mask[j]) <= max_bits
        return i[keep], j[keep]

    top = len(levels) - 1
    work = [(top, *near(top, *np.triu_indices(len(levels[top][0]))))]
    while work:
        level, i, j = work.pop()
        if level == 0:
            distinct = i < j
            yield i[distinct], j[distinct]
            continue
        step = PAIRS_AT_ONCE // FANOUT ** 2
        if len(i) > step:
            work += [(level, i[a:a + step], j[a:a + step]) for a in range(0, len(i), step)]
            continue
        child, n = np.arange(FANOUT), len(levels[level - 1][0])
        a = (i[:, None, None] * FANOUT + child[:, None] + 0 * child).ravel()
        b = (j[:, None, None] * FANOUT + 0 * child[:, None] + child).ravel()
        real = (a < n) & (b < n) & (a <= b)
        work.append((level - 1, *near(level - 1, a[real], b[real])))


def forest(codes: np.ndarray, max_bits: int) -> np.ndarray:
    """For each code the index of the first code it is linked to, directly or not."""
    root = np.arange(len(codes))
    for i, j in close_pairs(codes, max_bits):
        while len(i):
            a, b = root[i], root[j]
            open_ = a != b
            i, j, a, b = i[open_], j[open_], a[open_], b[open_]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root != root[root]).any():
                root = root[root]
    return root


def block_masks(rows: int, max_bits: int) -> list[int]:
    """Bits to agree on, for every choice of all but ``max_bits`` blocks, as signed longs."""
    blocks = max_bits + 1
    while rows > BUCKET_MEAN * 2 ** (64 * (blocks - max_bits) // blocks):
        blocks += 1
    edges = [64 * b // blocks for b in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - max_bits)]
    return [mask - (mask >> 63 << 64) for mask in masks]


def bucket_links(prints: DataFrame, max_bits: int = MAX_BITS, part_rows: int = BUCKET_PART) -> DataFrame:
    """Links ``src``, ``dst`` that join all distinct ``print`` values within ``max_bits`` bits."""
    placed = prints.select("print", F.explode(F.array(*[
        F.struct(F.lit(i).alias("block"), F.col("print").bitwiseAND(F.lit(mask)).alias("bits"))
        for i, mask in enumerate(block_masks(prints.count(), max_bits))])).alias("k")).select("print", "k.block", "k.bits")
    sizes = placed.groupBy("block", "bits").agg(F.count(F.lit(1)).alias("n"))
    parts = F.ceil(F.col("n") / part_rows).cast("int")
    part = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    # rows of a split bucket go to one cell for each part, so that any two meet
    cells = placed.join(sizes.where("n > 1").withColumn("parts", parts), ["block", "bits"]) \
        .withColumn("part", part).withColumn("other", other) \
        .select("print", "block", "bits", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    key = ["block", "bits", "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def link(rows: np.ndarray, last: bool) -> tuple[pa.RecordBatch, np.ndarray]:
            """Links of all complete cells; the last cell may go on in the next batch."""
            new = np.flatnonzero((rows[1:, 1:] != rows[:-1, 1:]).any(1)) + 1
            bounds = [0, *new.tolist(), *([len(rows)] if last else [])]
            src, dst = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for a, b in zip(bounds, bounds[1:]):
                if b - a == 2:
                    if np.bitwise_count((rows[a, 0] ^ rows[a + 1, 0]).view(np.uint64)) <= max_bits:
                        src.append(rows[a + 1:b, 0])
                        dst.append(rows[a:a + 1, 0])
                elif b - a > 2:
                    codes = rows[a:b, 0].copy().view(np.uint64)
                    codes = codes[np.argsort(gray_rank(codes))]
                    root = forest(codes, max_bits)
                    linked = root != np.arange(len(root))
                    src.append(codes[linked].view(np.int64))
                    dst.append(codes[root[linked]].view(np.int64))
            out = pa.RecordBatch.from_arrays([pa.array(np.concatenate(src)), pa.array(np.concatenate(dst))], ["src", "dst"])
            return out, rows[len(rows) if last else bounds[-1]:]

        for batch in batches:
            held.append(np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns], 1))
            if sum(map(len, held)) > 4 * part_rows:
                out, rest = link(np.ascontiguousarray(np.concatenate(held)), False)
                held = [rest]
                yield out
        if held:
            yield link(np.ascontiguousarray(np.concatenate(held)), True)[0]

    return cells.repartition(*key).sortWithinPartitions(*key).mapInArrow(run, "src long, dst long")


def components(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = SHINGLE_WORDS,
               max_bits: int = MAX_BITS) -> DataFrame:
    """Each row's fingerprint and the first document of its near-duplicate group.

    Returns ``doc_id``, ``text_key``, ``print``, ``component_id`` (the smallest
    id reachable over links of at most ``max_bits`` bits) and ``component_key``
    (that document's text key). NULL and empty texts have fingerprint 0 and are
    linked like others; NULL ids come last, and repeated rows are in one group.
    An empty table gives no rows; other columns are ignored.
    """
    printed = stage(fingerprints(docs, id_column, text_column, words), "simhash")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("first")
    nodes = stage(printed.groupBy("print").agg(first), "simhash-prints")
    links = stage(bucket_links(nodes.select("print"), max_bits).distinct(), "simhash-links")
    ends = links.select(F.col("src").alias("id")).union(links.select("dst")).distinct()
    grouped = connected_components(ends, links).select(F.col("id").alias("print"), "component")
    firsts = nodes.join(grouped, "print").groupBy("component").agg(F.min("first").alias("group_first"))
    lookup = stage(nodes.join(grouped.join(firsts, "component"), "print", "left")
                   .select("print", F.coalesce("group_first", "first").alias("first")), "simhash-groups")
    # very many documents may share a fingerprint
    return spread_join(printed, lookup, ["print"]).select(
        "doc_id", "text_key", "print", F.col("first.doc_id").alias("component_id"),
        F.col("first.text_key").alias("component_key"))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """``docs`` with one document left of each near-duplicate group: that of the smallest id.

    NULL and empty texts are one group. Of repeated rows one stays; a row without
    an id stays only where no other of its group has one. Columns may have any
    names, and an empty table stays empty.
    """
    found = components(docs, id_column, text_column, **options)
    first = found.where(F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("text_key") == F.col("component_key"))) \
        .select(F.col("doc_id").alias("first_id"), F.col("text_key").alias("first_key")).distinct()
    rows = docs.select(whole_row(docs).alias("doc"), F.col(id_column).cast("long").alias("id"), F.xxhash64(text_column).alias("key"))
    kept = rows.join(first, F.col("id").eqNullSafe(F.col("first_id")) & (F.col("key") == F.col("first_key")))
    return kept.dropDuplicates(["id", "key"]).select("doc.*")


def hex_print(column: Column) -> Column:
    """A fingerprint as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(column), 16, "0"))


def run_simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document: 3-word shingles, at most 3 bits apart."""
    found = components(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", hex_print(F.col("print")).alias("fingerprint"), "component_id")
