"""Exact top-k inner products by best-first search in metric trees.

Inner products become distances by giving every vector one more component that
lifts it to a common length: the nearest vectors are then those of the highest
products. Pages hold vectors of one nearest pivot and of like distance to it. A
query first sees the page that it lies in itself, which bounds its k-th best
product, and then visits only pages that the triangle inequality leaves open. In
a page, nodes hold a covering radius and each member's distance to its node's
centre; both spare products that cannot enter a query's best.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.common import read_table, stage
from paddock.session import cut_lineage

# Least number of pivots. There is one per page, as long as the sample below has enough vectors.
PIVOTS = 16
# Vectors per page, per tree node, and queries that search a page together.
PAGE_ROWS, NODE_ROWS, QUERY_ROWS = 16_384, 256, 4_096
# Vectors that every query sees first, for a bound on its k-th best product. Pivots come from them.
SAMPLE_ROWS = 1_024
# Queries of a page that are compared with it at a time for a better bound.
BOUND_ROWS = 512


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Little-endian doubles as rows; shorter vectors end in zeros."""
    out = np.zeros((len(column), width))
    for row, value in zip(out, column):
        row[:len(value.as_py()) // 8] = np.frombuffer(value.as_py(), "<f8")
    return out


class MetricTree:
    """Nodes of vectors around centres, for the ``k`` highest products of many queries."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, rows: np.ndarray, longest: float):
        lifted = np.column_stack([vectors, np.sqrt(np.maximum(longest - (vectors ** 2).sum(1), 0))])
        self.centres = lifted[np.random.default_rng(7).permutation(len(lifted))[:-(-len(lifted) // NODE_ROWS)]]
        squares = (lifted ** 2).sum(1)[:, None] + (self.centres ** 2).sum(1) - 2 * lifted @ self.centres.T
        node = squares.argmin(1)
        to_centre = np.sqrt(np.maximum(squares[np.arange(len(lifted)), node], 0))
        order = np.lexsort((to_centre, node))
        self.vectors, self.ids, self.rows, self.to_centre = vectors[order], ids[order], rows[order], to_centre[order]
        self.bounds = np.searchsorted(node[order], np.arange(len(self.centres) + 1))
        self.radius = np.array([self.to_centre[b - 1] if b > a else -np.inf
                                for a, b in zip(self.bounds, self.bounds[1:])])
        self.longest = longest

    def search(self, queries: np.ndarray, own: np.ndarray, floor: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
        """(query, score, id, row) of each query's ``k`` best with a score of at least its ``floor``."""
        squares = (queries ** 2).sum(1)
        away = np.sqrt(np.maximum(squares[:, None] + self.longest - 2 * queries @ self.centres[:, :-1].T, 0))
        open_from = away - self.radius
        order = open_from.argsort(1)
        best = [np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64), np.zeros(0, np.int64)]
        floor = floor.copy()
        for step in range(len(self.centres)):
            # as far away as a vector may lie, with room for rounding
            reach = np.sqrt(np.maximum(squares + self.longest - 2 * floor, 0)) * (1 + 1e-9) + 1e-6
            nodes = order[:, step]
            active = open_from[np.arange(len(queries)), nodes] <= reach
            if not active.any():
                break
            found = [best]
            for node in np.unique(nodes[active]):
                asking = np.flatnonzero(active & (nodes == node))
                a, b = self.bounds[node:node + 2]
                near, far = away[asking, node] - reach[asking], away[asking, node] + reach[asking]
                b = a + np.searchsorted(self.to_centre[a:b], far.max(), "right")
                a += np.searchsorted(self.to_centre[a:b], near.min())
                scores = queries[asking] @ self.vectors[a:b].T
                q, v = np.nonzero((scores >= floor[asking, None]) & (self.rows[a:b] != own[asking, None]))
                found.append([asking[q], scores[q, v], self.ids[a:b][v], self.rows[a:b][v]])
            q, score, ids, rows = map(np.concatenate, zip(*found))
            order_ = np.lexsort((rows, ids, -score, q))
            q = q[order_]
            rank = np.arange(len(q)) - np.searchsorted(q, q)
            keep = rank < k
            best = [q[keep], *[x[order_][keep] for x in (score, ids, rows)]]
            full = rank[keep] == k - 1
            floor[best[0][full]] = np.maximum(floor[best[0][full]], best[1][full])
        return tuple(best)


def top_products(vectors: DataFrame, is_query, k: int = 20, id_column: str = "vec_id",
                 vector_column: str = "embedding", scale: int = 64) -> DataFrame:
    """The ``k`` rows of highest inner product for every row that ``is_query`` marks.

    Components are floor(``scale`` * x). Returns ``query_id``, ``rank``,
    ``vec_id`` and ``score``; ties go to the smaller id, and a row never finds
    itself, though an equal row under the same id may. Vectors that are NULL or
    hold a NULL or non-finite component take no part; shorter vectors count as
    padded with zeros. An empty table gives no rows; other columns are ignored.
    """
    spark = vectors.sparkSession
    usable = F.col(vector_column).isNotNull() & ~F.exists(vector_column, lambda x: x.isNull() | F.isnan(x) | (
        F.abs(x.cast("double")) == float("inf")))

    def to_whole(batches):
        for batch in batches:
            found = [np.floor(scale * np.asarray(v.as_py(), np.float64)) for v in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), batch.column(3), pa.array([v.astype("<f8").tobytes() for v in found], pa.binary()),
                 pa.array([float(v @ v) for v in found], pa.float64())], ["row", "vec_id", "query", "v", "square"])

    whole = stage(vectors.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).cast("long").alias("vec_id"),
                                 F.col(vector_column).alias("v"), F.coalesce(is_query, F.lit(False)).alias("query"),
                                 usable.alias("usable")).where("usable").drop("usable")
                  .mapInArrow(to_whole, "row long, vec_id long, query boolean, v binary, square double"), "vectors")
    totals = whole.agg(F.max("square").alias("longest"), F.max(F.length("v")).alias("bytes"),
                       F.count_if("query").alias("queries"), F.count(F.lit(1)).alias("rows")).first()
    result = "query_row long, query_id long, vec_id long, row long, score double"
    if not totals.queries:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    longest, width = totals.longest, totals.bytes // 8
    # bounded samples: pivots, and vectors for a first bound on each query's k-th best
    sample = matrix(pa.array([r.v for r in whole.orderBy(F.xxhash64("row")).limit(SAMPLE_ROWS).select("v").collect()],
                             pa.binary()), width)
    pivots = np.unique(sample, axis=0)
    pivots = pivots[np.random.default_rng(7).permutation(len(pivots))[:max(PIVOTS, totals.rows // PAGE_ROWS)]]
    heights = np.sqrt(np.maximum(longest - (pivots ** 2).sum(1), 0))
    shared = spark.sparkContext.broadcast((sample, pivots, heights))

    def assign(batches):
        _, pivots, heights = shared.value
        for batch in batches:
            v = matrix(batch.column(3), width)
            height = np.sqrt(np.maximum(longest - (v ** 2).sum(1), 0))
            squares = 2 * longest - 2 * (v @ pivots.T + height[:, None] * heights)
            pivot = squares.argmin(1)
            away = np.sqrt(np.maximum(squares[np.arange(len(v)), pivot], 0))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(pivot), pa.array(away)],
                                             ["row", "vec_id", "query", "v", "pivot", "away"])

    # sorted by pivot and distance, and cut into pages of bounded size; equal vectors may fill many
    place = ["pivot", "away", "row"]
    dealt = stage(whole.select("row", "vec_id", "query", "v").mapInArrow(
        assign, "row long, vec_id long, query boolean, v binary, pivot long, away double")
        .repartitionByRange(*place).sortWithinPartitions(*place)
        .withColumn("page", F.floor(F.monotonically_increasing_id() / PAGE_ROWS)), "vector-pages")
    pages = cut_lineage(dealt.groupBy("pivot", "page").agg(F.min("away").alias("near"), F.max("away").alias("far")))
    # one row per pivot, of which there are at most as many as vectors in the sample
    near, far = np.full(len(pivots), np.inf), np.full(len(pivots), -np.inf)
    for r in pages.groupBy("pivot").agg(F.min("near").alias("near"), F.max("far").alias("far")).collect():
        near[r.pivot], far[r.pivot] = r.near, r.far

    visits = pa.list_(pa.struct([("pivot", pa.int64()), ("low", pa.float64()), ("high", pa.float64())]))

    def route(page: pa.Table) -> pa.Table:
        """The queries of a page, each with a bound on its k-th best product and the pivots and distances to search."""
        sample, pivots, _ = shared.value
        vectors, asking = matrix(page["v"], width), np.flatnonzero(page["query"].to_numpy())
        out = [pa.table({"row": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "v": pa.array([], pa.binary()),
                         "floor": pa.array([], pa.float64()), "visits": pa.array([], visits)})]
        for at in range(0, len(asking), BOUND_ROWS):
            own = asking[at:at + BOUND_ROWS]
            q, floor = vectors[own], np.full(len(own), -np.inf)
            if len(sample) > k:  # the query itself may be in the sample
                floor = np.partition(q @ sample.T, len(sample) - k - 1, axis=1)[:, len(sample) - k - 1]
            if len(vectors) > k:
                scores = q @ vectors.T
                scores[np.arange(len(own)), own] = -np.inf
                floor = np.maximum(floor, np.partition(scores, len(vectors) - k, axis=1)[:, len(vectors) - k])
            squares = (q ** 2).sum(1)
            # as far away as a vector may lie, with room for rounding
            reach = np.sqrt(np.maximum(squares + longest - 2 * floor, 0)) * (1 + 1e-9) + 1e-6
            away = np.sqrt(np.maximum(squares[:, None] + longest - 2 * q @ pivots.T, 0))
            low, high = away - reach[:, None], away + reach[:, None]
            open_ = (low <= far) & (high >= near)
            found = pa.StructArray.from_arrays([pa.array(np.nonzero(open_)[1]), pa.array(low[open_]), pa.array(high[open_])],
                                               fields=list(visits.value_type))
            starts = np.concatenate([[0], np.cumsum(open_.sum(1))]).astype(np.int32)
            rows = page.take(pa.array(own))
            out.append(pa.table({"row": rows["row"], "vec_id": rows["vec_id"], "v": rows["v"], "floor": pa.array(floor),
                                 "visits": pa.ListArray.from_arrays(pa.array(starts), found)}))
        return pa.concat_tables(out)

    asking = stage(dealt.groupBy("pivot", "page").applyInArrow(
        route, "row long, vec_id long, v binary, floor double, visits array<struct<pivot:long,low:double,high:double>>"), "vector-queries")
    key = ["pivot", "page"]
    reached = asking.withColumn("visit", F.explode("visits")).withColumn("pivot", F.col("visit.pivot")).join(pages, "pivot") \
        .where((F.col("near") <= F.col("visit.high")) & (F.col("far") >= F.col("visit.low")))
    # a page goes to as many tasks as its queries need
    busy = cut_lineage(reached.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / QUERY_ROWS).alias("teams")))
    asked = reached.join(busy, key).select(*key, F.pmod(F.xxhash64("row"), F.col("teams")).alias("team"), "row", "vec_id", "v", "floor")
    searched = dealt.join(busy, key).select(*key, F.explode(F.sequence(F.lit(0).cast("long"), F.col("teams") - 1)).alias("team"), "row", "vec_id", "v")

    def search(queries: pa.Table, page: pa.Table) -> pa.Table:
        if not len(queries) or not len(page):
            return pa.table({name: pa.array([], kind) for name, kind in zip(
                ("query_row", "query_id", "vec_id", "row", "score"), [pa.int64()] * 4 + [pa.float64()])})
        # a NULL id sorts after all others
        ids = page["vec_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        tree = MetricTree(matrix(page["v"], width), ids, page["row"].to_numpy(), longest)
        own = queries["row"].to_numpy()
        q, score, ids, rows = tree.search(matrix(queries["v"], width), own, queries["floor"].to_numpy(), k)
        return pa.table({"query_row": own[q], "query_id": queries["vec_id"].take(pa.array(q)), "vec_id": pa.array(
            ids, mask=ids == np.iinfo(np.int64).max), "row": rows, "score": score})

    found = asked.groupBy(*key, "team").cogroup(searched.groupBy(*key, "team")).applyInArrow(search, result)
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"), "row")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))


def run_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 highest inner products for every twentieth vector against all others."""
    return top_products(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
