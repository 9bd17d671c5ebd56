"""Mix sources to target weights by weighted sampling without replacement.

Every document gets an exponential key divided by its quality weight
(Efraimidis and Spirakis), so that sorting by key draws documents with
probability in proportion to their weight. A source's target is first met by
complete epochs; the rest is filled with the documents of smallest key whose
sizes, summed in key order, fit the budget.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.common import WORD, read_table, stage, whole_row

# Key ranges per source: only the range in which the budget ends is sorted.
RANGES = 4096
# A table of sources up to this many rows is broadcast; a larger one is joined by shuffle.
BROADCAST_SOURCES = 10_000


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def quality_weight(text: Column) -> Column:
    """Between 0.05 and 1: falls with the share of symbols that prose rarely holds."""
    length = F.length(text)
    symbols = length - F.length(F.translate(text, "#*$%&|<>{}!", ""))
    return F.coalesce(F.when(length > 0, F.greatest(F.lit(0.05), 1 - 4 * symbols / length)), F.lit(0.05))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_epochs: float) -> DataFrame:
    """Target per source from its total ``source_size``.

    Sources in order of their code points, NULL last, get the weights in turn.
    Targets share ``share`` times all sizes by weight; none exceeds
    ``most_epochs`` times its source's size, and the excess goes to the others
    by weight. That is one level that all targets below their limit have in
    common. Walking the sources by limit per weight, each step gives the level if
    those before it are at their limits; the largest that its source allows is it.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = sizes.select("source", "source_size", (F.col("source_size") * most_epochs).alias("limit"), F.get(
        cycle, F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1,
                      F.lit(len(weights)))).alias("weight"))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) \
        / F.sum("weight").over(rest)
    return weighted.withColumn("level", level).withColumn(
        "level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(everything)) \
        .select("source", "source_size",
                F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target"))


def mix(docs: DataFrame, size: Column, quality: Column, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
        most_epochs: int = 2, id_column: str = "doc_id", text_column: str = "text",
        source_column: str = "source", seed: int = 7) -> DataFrame:
    """How often the mix takes each row of ``docs``.

    Returns ``doc_id``, ``text_key`` (hash of the text), ``size``,
    ``source_size``, ``target`` and ``copies``. A source's taken sizes miss its
    target by less than its smallest gap-filling document allows: after the
    documents that fit in key order, the one that best fills what is left is
    added. Rows with NULL or empty text have size 0 and are in complete epochs
    only; a NULL source is a source; equal rows are interchangeable. The same
    input gives the same mix. An empty table gives no rows.
    """
    text = F.col(text_column)
    uniform = (F.pmod(F.xxhash64(F.lit(seed), F.col(id_column), text), F.lit(1 << 52)) + 1) / float((1 << 52) + 1)
    light = stage(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("doc_id"), F.xxhash64(text).alias("text_key"),
        F.col(source_column).alias("source"), size.cast("long").alias("size"),
        (-F.log(uniform) / quality).alias("key")), "mix") \
        .withColumn("range", F.floor((1 - F.exp(-F.col("key"))) * RANGES).cast("int"))
    ranged = light.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    sizes = ranged.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    # rounded first: a target just below a whole epoch is that epoch, and the budget is less than one
    whole = F.round("target").cast("long")
    targets = stage(source_targets(sizes, weights, share, most_epochs).withColumn(
        "epochs", F.when(F.col("source_size") > 0, F.floor(whole / F.col("source_size"))).otherwise(0))
        .withColumn("budget", whole - F.col("epochs") * F.col("source_size")), "targets")
    small = targets.count() <= BROADCAST_SOURCES
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    by_key = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    # at most RANGES rows per source, of which one holds the end of the budget
    cut = ranged.withColumn("before", F.coalesce(F.sum("range_size").over(by_key), F.lit(0)))
    cut = cut.join(targets.select(F.col("source").alias("s"), "budget"), F.col("source").eqNullSafe(F.col("s"))) \
        .where((F.col("before") <= F.col("budget")) & (F.col("budget") < F.col("before") + F.col("range_size"))) \
        .select("source", F.col("range").alias("last_range"), F.col("budget") - F.col("before"))
    cut = cut.toDF("source", "last_range", "room")
    plan = targets.join(cut, same(targets, cut), "left").select(targets["*"], "last_range", "room")
    plan = stage(plan, "mix-plan")
    hint = F.broadcast if small else lambda df: df
    planned = light.join(hint(plan.withColumnRenamed("source", "s")), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    inside = planned.where((F.col("range") == F.col("last_range")) & (F.col("size") > 0))
    summed = F.sum("size").over(Window.partitionBy("source").orderBy("key", "doc_id", "row")
                                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    fitting = stage(inside.withColumn("summed", summed).where(F.col("summed") <= F.col("room"))
                    .select("row", "source", "size"), "mix-last-range")
    used = fitting.groupBy("source").agg(F.sum("size").alias("used"))
    gaps = plan.where("last_range is not null").join(used.withColumnRenamed("source", "s"),
                                                     F.col("source").eqNullSafe(F.col("s")), "left") \
        .select(F.col("source").alias("s"), (F.col("room") - F.coalesce("used", F.lit(0))).alias("gap"))
    left = planned.where(F.col("range") >= F.col("last_range")).join(fitting.select("row"), "row", "left_anti")
    filler = left.join(hint(gaps), F.col("source").eqNullSafe(F.col("s"))) \
        .where((F.col("size") > 0) & (F.abs(F.col("size") - F.col("gap")) < F.col("gap"))) \
        .groupBy("source").agg(F.min(F.struct(F.abs(F.col("size") - F.col("gap")), "key", "doc_id", "row")).alias("m")) \
        .select("m.row")
    picked = fitting.select("row").unionByName(filler).withColumn("picked", F.lit(1))
    extra = F.when(F.col("picked").isNotNull() | ((F.col("range") < F.col("last_range")) & (F.col("size") > 0)), 1).otherwise(0)
    return planned.join(picked, "row", "left").select(
        "doc_id", "text_key", "size", "source_size", "target", (F.col("epochs") + extra).cast("int").alias("copies"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with the same columns.

    Rows equal in id and text share their copies: each gets the mean number,
    rounded up or down at random where it is no whole number. Empty and NULL texts
    come with complete epochs only. Columns may have any names, and an empty table
    stays empty.
    """
    taken = mix(docs, word_count(F.col("text")), quality_weight(F.col("text")), **options) \
        .groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key")) \
        .agg((F.sum("copies") / F.count(F.lit(1))).alias("copies"))
    keyed = docs.select(whole_row(docs).alias("doc")).join(
        taken.where("copies > 0"), F.col("doc.doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("doc.text") == F.col("key")))
    return keyed.withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.floor(F.col("copies") + F.rand(7)).cast("int")))) \
        .select("doc.*")


def run_mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents: sources weigh 3, 1, 2 in turn and share 150% of all words."""
    docs = read_table(spark, tables_dir, "documents")
    return mix(docs, word_count(F.col("text")), quality_weight(F.col("text"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).cast("long").alias("taken"))
