"""Iterative graph jobs as DataFrame loops: connected components and PageRank.

Each iteration is a few joins and aggregations; the small per-node state is
checkpointed to the shared folder every iteration, which keeps plans short
and lets a lost executor recompute one iteration instead of all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.session import cut_lineage

# Nodes whose scores are sent to every task in each iteration.
BROADCAST_NODES = 2_000_000


def connected_components(nodes: DataFrame, edges: DataFrame, max_iterations: int = 1000) -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    ``nodes`` has ``id``; ``edges`` has ``src`` and ``dst`` (either direction).
    Labels spread to neighbours by min-propagation, and each round also jumps
    to the label of the label, which shortens long chains. Returns ``id``,
    ``component`` and ``size``.
    """
    links = edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))) \
        .where(F.col("src") != F.col("dst")).distinct()
    links = cut_lineage(links)
    labels = cut_lineage(nodes.select("id", F.col("id").alias("label")).distinct())
    for _ in range(max_iterations):
        spread = links.join(labels.withColumnRenamed("id", "src"), "src") \
            .select(F.col("dst").alias("id"), "label")
        proposed = labels.unionByName(spread).groupBy("id").agg(F.min("label").alias("label"))
        jumped = proposed.alias("p").join(
            proposed.select(F.col("id").alias("label"), F.col("label").alias("hop")), "label", "left") \
            .select("id", F.least(F.col("label"), F.coalesce("hop", "label")).alias("label"))
        updated = cut_lineage(jumped)
        changed = updated.join(labels.withColumnRenamed("label", "old"), "id") \
            .where(F.col("label") != F.col("old")).limit(1).count()
        labels = updated
        if changed == 0:
            break
    else:
        raise RuntimeError("connected components did not converge")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("id", F.col("label").alias("component"), "size")


def finish_order_pagerank(rows: DataFrame, damping: float = 0.85, tolerance: float = 1e-12,
                          max_iterations: int = 10000) -> DataFrame:
    """PageRank over "finished behind" links, without listing the pairs.

    ``rows`` has ``group`` (a race), ``node`` (a driver) and ``rank`` (the
    finishing position). Every pair of rows in a group where ``a`` has the
    smaller rank links ``b``'s node to ``a``'s with weight 1. Instead of
    materialising those pairs, each iteration sums, per group, the score share
    of the rows with larger ranks. The rows are dealt once, neighbouring groups
    together: a task then has all of a group and meets few nodes, and only its
    sum for each node is shuffled. Iterates from a uniform start until the total
    absolute change is below ``tolerance``. Returns ``node`` and ``score``.
    """
    by_rank = Window.partitionBy("group").orderBy("rank")
    placed = cut_lineage(rows.select("group", "node", "rank").repartitionByRange("group").select(
        "group", "node", (F.rank().over(by_rank) - 1).alias("ahead"),
        (F.rank().over(Window.partitionBy("group").orderBy(F.col("rank").desc())) - 1).alias("behind")))
    degree = placed.groupBy("node").agg(F.sum("ahead").alias("out_w"), F.sum("behind").alias("in_w"))
    nodes = cut_lineage(degree.where((F.col("out_w") > 0) | (F.col("in_w") > 0))
                        .select("node", F.col("out_w").cast("double").alias("out_w")))
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("score"))
    # small enough to send to every task; otherwise the rows meet the shares in a shuffle
    to_tasks = F.broadcast if n <= BROADCAST_NODES else lambda df: df
    linked = placed.join(to_tasks(nodes.select("node")), "node", "left_semi").select("group", "node", "ahead") \
        .repartitionByRange("group").persist()
    linked.count()  # once stored, Spark knows that a group's rows lie together
    behind = Window.partitionBy("group").orderBy(F.col("ahead").desc()).rangeBetween(Window.unboundedPreceding, -1)
    scores, dangling = nodes.withColumn("score", F.lit(1.0 / n)), F.sum(F.when(F.col("out_w") == 0, F.col("new")))
    lost = nodes.where(F.col("out_w") == 0).count() / n
    for _ in range(max_iterations):
        share = scores.select("node", F.when(F.col("out_w") > 0, F.col("score") / F.col("out_w"))
                              .otherwise(0.0).alias("share"))
        inflow = linked.join(to_tasks(share), "node").select("node", F.sum("share").over(behind).alias("inflow")) \
            .groupBy("node").agg(F.sum("inflow").alias("inflow"))
        base = (1.0 - damping) / n + damping * lost / n
        updated = cut_lineage(scores.join(inflow, "node", "left").select(
            "node", "out_w", "score", (F.lit(base) + damping * F.coalesce("inflow", F.lit(0.0))).alias("new")))
        change, lost = updated.agg(F.sum(F.abs(F.col("new") - F.col("score"))), F.coalesce(dangling, F.lit(0.0))).first()
        scores = updated.select("node", "out_w", F.col("new").alias("score"))
        if change < tolerance:
            break
    linked.unpersist()
    return scores.select("node", "score")
