"""Hard negatives: rows of another label that score close to an anchor's positives.

Inner products of whole-number vectors are taken several rows at a time. Each
row's components are shifted above zero and placed side by side, as fields of
one wide integer per component, so that a single product with an anchor's
component serves all rows of that integer. The fields are wide enough for the
sums never to run into each other; taking them apart and undoing the shift gives
the exact products.

Anchors are sent out in blocks of bounded size, and every task passes over its
own rows once per block, so rows are never shuffled. Only each task's best rows
per anchor are.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.common import read_table, stage

# Anchors in one block, and products of a block that a task holds at once.
ANCHOR_ROWS, HELD_PRODUCTS = 4_096, 2_000_000
# Whole numbers below 2 ** EXACT_BITS are exact as doubles.
EXACT_BITS = 53
FOUND = "anchor_row long, anchor_id long, positive long, vec_id long, row long, score long"


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of whole numbers as rows of a matrix; shorter ones end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def packed_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of every anchor with every row, exact for whole numbers of any size."""
    (count, width), shift_a, shift_r = rows.shape, -int(anchors.min(initial=0)), -int(rows.min(initial=0))
    largest = (int(anchors.max(initial=0)) + shift_a) * (int(rows.max(initial=0)) + shift_r) * width
    bits = max(largest.bit_length(), 1)
    fields, kind = (EXACT_BITS // bits, np.float64) if bits <= EXACT_BITS else (8, object)
    anchors = anchors.astype(kind) + shift_a
    each = -(-count // fields)
    shifted = np.zeros((fields * each, width), kind)
    shifted[:count] = rows.astype(kind) + shift_r
    wide = sum(shifted[i * each:(i + 1) * each] * kind(2 ** (i * bits)) if kind is np.float64
               else shifted[i * each:(i + 1) * each] * 2 ** (i * bits) for i in range(fields))
    packed = anchors @ wide.T
    if kind is np.float64:
        packed = packed.astype(np.int64)
    out = np.concatenate([packed >> i * bits & (1 << bits) - 1 for i in range(fields)], axis=1)[:, :count]
    shifts = shift_a * shifted[:count].sum(1) - shift_a * shift_r * width
    if kind is np.float64:
        return out - (shift_r * anchors.sum(1)).astype(np.int64)[:, None] - shifts.astype(np.int64)
    return (out - (shift_r * anchors.sum(1))[:, None] - shifts).astype(np.int64)


class Best:
    """The ``k`` best rows of every query: highest score, then smallest id, then smallest row."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.kept = tuple(np.zeros(0, np.int64) for _ in range(4))  # query, score, id, row
        self.floor = np.full(queries, np.iinfo(np.int64).min)
        self.floor_id = np.full(queries, np.iinfo(np.int64).max)

    def add(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        query, score, ids, rows = map(np.concatenate, zip(self.kept, (query, score, ids, rows)))
        order = np.lexsort((rows, ids, -score, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        order, query, rank = (x[rank < self.k] for x in (order, query, rank))
        self.kept = query, score[order], ids[order], rows[order]
        last = rank == self.k - 1
        self.floor[query[last]], self.floor_id[query[last]] = self.kept[1][last], self.kept[2][last]


def best_in_bands(rows: DataFrame, asking: list[tuple], same_label: bool, k: int, width: int) -> DataFrame:
    """Each task's ``k`` best rows for every anchor and band of scores in ``asking``.

    ``asking`` lists (row, id, label, vector, bands), a band being (name, low, high).
    Rows of the anchor's label are searched, or those of all others.
    """
    spark = rows.sparkSession
    at = [(i, *band) for i, anchor in enumerate(asking) for band in anchor[4]]
    shared = spark.sparkContext.broadcast((
        *[np.array([a[i] for a in asking], np.int64) for i in range(3)],
        np.array([a[3] for a in asking], np.int64), *[np.array([b[i] for b in at], np.int64) for i in range(4)]))

    def search(batches):
        own, own_ids, labels, anchors, of, name, low, high = shared.value
        best = Best(len(of), k)
        # the queries that are their anchor's first band, those that are its second, and so on
        turn = np.arange(len(of)) - np.searchsorted(of, of)
        turns = [np.flatnonzero(turn == i) for i in range(turn.max() + 1)]
        for batch in batches:
            vectors, step = matrix(batch.column(3), width), max(1, HELD_PRODUCTS // len(own))
            row, ids, label = (batch.column(i).to_numpy() for i in range(3))
            # a short first part gives all queries a floor before the long ones
            for begin in [0, *range(min(64, step), len(row), step)]:
                part = slice(begin, begin + (step if begin else min(64, step)))
                scores = packed_products(anchors, vectors[part])
                fits = (labels[:, None] == label[part]) == same_label
                fits &= own[:, None] != row[part]
                for query in turns:
                    score = scores[of[query]]
                    open_ = fits[of[query]] & (score >= np.maximum(low, best.floor)[query, None]) & (score <= high[query, None])
                    q, r = np.nonzero(open_)
                    score, q = score[q, r], query[q]
                    new = (score > best.floor[q]) | (ids[part][r] <= best.floor_id[q])
                    best.add(q[new], score[new], ids[part][r][new], row[part][r][new])
        query, score, ids, row = best.kept
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
            own[of[query]], own_ids[of[query]], name[query], ids, row, score)],
            ["anchor_row", "anchor_id", "positive", "vec_id", "row", "score"])

    return rows.select("row", "vec_id", "label", "v").mapInArrow(search, FOUND)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low_percent: int = 30,
                   high_percent: int = 90, scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding",
                   label: str | Column = "label") -> DataFrame:
    """For each anchor and each of its best rows of the same label, the best rows of other labels.

    Components become floor(``scale`` * x); a score is an inner product with the
    anchor and must fit 64 bits. A negative scores from ``low_percent`` to
    ``high_percent`` of its positive. Returns ``anchor_id``, ``positive_id``,
    ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``; higher
    scores come first, ties by smaller id.

    Rows without an id, label or vector, or with a NULL or non-finite component,
    take no part. Repeated rows each count as rows of their own. Shorter vectors
    count as padded with zeros. An empty table gives no rows; other columns are ignored.
    """
    spark = vectors.sparkSession
    whole = F.transform(vector_column, lambda x: F.floor(scale * x.cast("double")))
    broken = F.exists(vector_column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf")))
    rows = stage(vectors.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).cast("long").alias("vec_id"),
        (F.col(label) if isinstance(label, str) else label).cast("long").alias("label"),
        F.when(~broken, whole).alias("v"), F.coalesce(is_anchor, F.lit(False)).alias("anchor")).dropna(), "vectors")
    width, count = rows.agg(F.coalesce(F.max(F.size("v")), F.lit(0)), F.count_if("anchor")).first()
    result = ("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    if not count:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                         "positive_score long, negative_score long")
    blocks = -(-count // ANCHOR_ROWS)
    anchors = rows.where("anchor").withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)))

    def limits(positive: int, score: int | None) -> tuple[int, int, int]:
        """The least and greatest score that a negative of this positive may have; any if there is none."""
        return (positive, -2 ** 63, 2 ** 63 - 1) if score is None else (
            positive, -(-low_percent * score // 100), high_percent * score // 100)

    def search(asking: DataFrame, same_label: bool, k: int) -> DataFrame:
        """The ``k`` best of all tasks, with their rank."""
        parts = []
        for block in range(blocks):
            found = [(r.row, r.vec_id, r.label, r.v + [0] * (width - len(r.v)), [limits(*band) for band in r.bands])
                     for r in asking.where(F.col("block") == block).collect()]
            if found:
                parts.append(best_in_bands(rows, found, same_label, k, width))
        if not parts:
            return spark.createDataFrame([], FOUND).withColumn("rank", F.lit(1))
        order = Window.partitionBy("anchor_row", "positive").orderBy(F.desc("score"), "vec_id", "row")
        return reduce(DataFrame.unionByName, parts).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    chosen = stage(search(anchors.withColumn("bands", F.array(F.struct(F.lit(0), F.lit(None).cast("long")))), True, positives),
                   "positives")
    bands = chosen.groupBy(F.col("anchor_row").alias("row")).agg(F.collect_list(F.struct("rank", "score")).alias("bands"))
    found = search(anchors.join(bands, "row"), False, negatives)
    return found.join(chosen.select("anchor_row", F.col("rank").alias("positive"), F.col("vec_id").alias("positive_id"),
                                    F.col("score").alias("positive_score")), ["anchor_row", "positive"]) \
        .withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"}).select(*result)


def run_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector; each seventh vector's label is moved on by one first."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0, label=moved)
