"""Phrases whose words stand together more often than the words' own counts suggest.

Three steps keep all but the frequent phrases out of the shuffles:

1. Every phrase falls into a bucket by its hash, and the buckets are counted.
2. A phrase can only be frequent if its bucket is full enough, and those of all
   phrases within it are. The few that pass are the candidates.
3. In the same pass, each task sorts the candidates of a block of its texts into
   a trie of bounded size, steps through it from all positions of the block at
   once and counts the phrases found. The counts of all blocks are added.

A text only meets the trie of its own block, so the work grows with the texts
and not with the texts times the candidates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.common import read_table, stage
from paddock.llm.phrase_trie import Block, in_slices, seeds

# Candidates at which a trie is full, at most 2 ** MOST_BUCKET_BITS buckets, and buckets or counts in one row.
TRIE_PHRASES, MOST_BUCKET_BITS, ROW_SIZE = 500_000, 29, 1 << 16
# Phrases that a task holds before it passes on their buckets.
HELD_PHRASES = 8_000_000
PARTS = "trie int, part int, places binary, counts binary"


def _counted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values in order, and how often each occurs."""
    values = np.sort(values)
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)
    return values[first], np.diff(first, append=len(values))


def _parts(trie: int, places: np.ndarray, counts: np.ndarray):
    """Counts at ascending places as rows, one for every ROW_SIZE places."""
    cuts = np.searchsorted(places, np.arange(0, int(places[-1]) + ROW_SIZE, ROW_SIZE)) if len(places) else [0]
    rows = [(i, a, b) for i, (a, b) in enumerate(zip(cuts, [*cuts[1:], len(places)])) if b > a]
    places, counts = (places % ROW_SIZE).astype("<u2"), counts.astype("<u4")
    yield pa.RecordBatch.from_arrays([
        pa.array([trie] * len(rows), pa.int32()), pa.array([i for i, _, _ in rows], pa.int32()),
        pa.array([places[a:b].tobytes() for _, a, b in rows], pa.binary()),
        pa.array([counts[a:b].tobytes() for _, a, b in rows], pa.binary())], ["trie", "part", "places", "counts"])


def _added(rows: pa.Table) -> np.ndarray:
    """The sum of the rows of one part."""
    total = np.zeros(ROW_SIZE, np.int64)
    for places, counts in zip(rows["places"], rows["counts"]):
        total[np.frombuffer(places.as_py(), "<u2")] += np.frombuffer(counts.as_py(), "<u4")
    return total


def words_per_language(texts: DataFrame) -> DataFrame:
    """``lang`` and ``n``, its number of words."""
    def count(batches):
        for words, langs in in_slices(batches):
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(np.bincount(words.doc, minlength=len(langs)))],
                                             ["lang", "n"])

    return texts.mapInArrow(count, "lang string, n long").groupBy("lang").agg(F.sum("n").alias("n"))


def full_buckets(texts: DataFrame, least: int, longest: int, bits: int) -> np.ndarray:
    """One bit for each of 2 ** ``bits`` buckets: whether ``least`` phrases or more fell into it."""
    def count(batches):
        held, size = [], 0
        for words, langs in in_slices(batches):
            for length in range(1, longest + 1):
                found, inside = words.hashes(length, seeds(langs))
                held.append((found[inside] >> np.uint64(64 - bits)).astype(np.uint32))
                size += len(held[-1])
            if size > HELD_PHRASES:
                yield from _parts(0, *_counted(np.concatenate(held)))
                held, size = [], 0
        if held:
            yield from _parts(0, *_counted(np.concatenate(held)))

    def add(rows: pa.Table) -> pa.Table:
        return pa.table({"part": rows["part"][:1], "full": pa.array([np.packbits(_added(rows) >= least).tobytes()])})

    full = np.zeros((max(1, 2 ** bits // ROW_SIZE), ROW_SIZE // 8), np.uint8)
    for row in texts.mapInArrow(count, PARTS).groupBy("part").applyInArrow(add, "part int, full binary").toLocalIterator():
        full[row.part] = np.frombuffer(row.full, np.uint8)
    return full.ravel()


def count_phrases(texts: DataFrame, full: np.ndarray, least: int, longest: int, bits: int) -> DataFrame:
    """Words and phrases that occur ``least`` times or more: ``lang``, ``phrase`` (a blank after each word) and ``f``, how often."""
    shared = texts.sparkSession.sparkContext.broadcast(full)

    def count(batches):
        full, block = shared.value, Block()
        for words, langs in in_slices(batches):
            within, first, sizes, prints = np.ones(len(words), bool), [], [], []
            for length in range(1, longest + 1):
                found, inside = words.hashes(length, seeds(langs))
                bucket = found >> np.uint64(64 - bits)
                # both phrases that are shorter by one word must have passed
                within = (within if length == 1 else within & np.append(within[1:], False)) & inside
                within &= (full[bucket >> np.uint64(3)] >> (7 - (bucket & np.uint64(7))).astype(np.uint8) & 1).astype(bool)
                at = np.flatnonzero(within)
                first.append(at)
                sizes.append(np.full(len(at), length))
                prints.append(found[at])
            block.add(words, langs, np.concatenate(first), np.concatenate(sizes), np.concatenate(prints))
            if len(block) > TRIE_PHRASES:
                yield block.counted()
                block = Block()
        if len(block):
            yield block.counted()

    return texts.mapInArrow(count, "lang string, phrase string, f long").groupBy("lang", "phrase").agg(F.sum("f").alias("f")) \
        .where(F.col("f") >= least)


def collocations(docs: DataFrame, least: int = 10, longest: int = 3, contained_percent: int = 50, top: int = 2_000,
                 text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` words by the square of their count over their parts' counts.

    Texts lose the case of A-Z, and phrases do not cross ``.,;:!?`` or line
    breaks. A phrase that occurs ``least`` times or more, ``a``, is cut in two
    where 1,000,000 * a * a / (l * r) is lowest, l and r being the counts of the
    two parts; that is its ``score``, rounded down. Phrases are left out where a
    longer frequent one around them has ``contained_percent`` of their count or
    more. Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words
    of the language) and ``score``.

    NULL texts count as empty and a NULL language as ``und``. Repeated rows count
    each time. Without texts there are no rows; other columns are ignored.
    """
    texts = docs.select(F.coalesce(F.col(text_column), F.lit("")).alias("text"), F.coalesce(F.col(lang_column), F.lit("und")).alias("lang"))
    words = stage(words_per_language(texts), "words")
    phrases = (words.agg(F.sum("n")).first()[0] or 0) * longest
    # so many buckets that few rare phrases share a full one
    bits = min(MOST_BUCKET_BITS, max(16, (phrases * 3 // least).bit_length()))
    counts = stage(count_phrases(texts, full_buckets(texts, least, longest, bits), least, longest, bits), "phrase-counts") \
        .select("lang", F.split(F.rtrim("phrase"), " ").alias("words"), "f")
    frequent = counts.where(F.size("words") > 1)
    within = frequent.where(F.size("words") > 2).select("lang", "f", F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), F.size("words") - 1), lambda size: F.transform(
            F.sequence(F.lit(1), F.size("words") - size + 1), lambda at: F.slice("words", at, size))))).alias("words")) \
        .groupBy("lang", "words").agg(F.max("f").alias("around"))
    kept = frequent.join(within, ["lang", "words"], "left") \
        .where(F.col("around").isNull() | (100 * F.col("around") < contained_percent * F.col("f")))
    part = lambda name, count: counts.select("lang", F.col("words").alias(name), F.col("f").alias(count))
    exact = lambda name: F.col(name).cast("decimal(15,0)")
    cuts = kept.select("lang", "words", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")) \
        .withColumns({"first": F.slice("words", F.lit(1), F.col("k")), "rest": F.slice("words", F.col("k") + 1, F.size("words") - F.col("k"))}) \
        .join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]) \
        .withColumns({"over": exact("a") * exact("a") * 1_000_000, "under": exact("l") * exact("r")})
    scored = cuts.groupBy("lang", "words", "a").agg(F.min(F.struct(F.expr("over div under").alias("score"), "k", "l", "r")).alias("cut")) \
        .select("lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(words, "lang") \
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def run_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 closest phrases of every language of the documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
