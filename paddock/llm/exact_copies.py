"""Groups of documents with equal texts, found by merging runs of digests as a tree.

Each part of the table first makes one sorted run of its texts' digests, so that
a text with very many copies is one entry of a run. Runs are then merged in
rounds. In every round a part exchanges entries only with the few parts whose
number differs from its own in one digit: an entry moves to the one that has
this digit in common with the entry's digest. After one round for each digit all
entries of a digest have met, and no part ever held more than its share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.common import read_table, stage

# Runs merged at once, and digests that one part of the last round should hold.
MERGED_RUNS, PART_ROWS = 8, 1_000_000
# Texts are equal if all of these are.
DIGEST = ["sha256", "length", "print"]


def merge_runs(runs: DataFrame, rounds: int, best) -> DataFrame:
    """One entry per digest from ``runs``, which has ``run`` (a part's number), the digest, ``stays`` and ``copies``.

    ``best`` is the aggregate that picks which entry's ``stays`` remains.
    """
    parts = MERGED_RUNS ** rounds
    digit = lambda number, place: number % (place * MERGED_RUNS) - number % place
    for place in (MERGED_RUNS ** i for i in range(rounds)):
        run, home = F.col("run"), F.pmod("print", F.lit(parts))
        runs = runs.withColumn("run", (run - digit(run, place) + digit(home, place)).cast("int")) \
            .repartitionById(parts, "run").groupBy("run", *DIGEST).agg(best("stays").alias("stays"), F.sum("copies").alias("copies"))
    return runs.drop("run")


def exact_copies(docs: DataFrame, text: str | Column = "text", id_column: str = "doc_id", keep_largest: bool = True) -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Rows form a group if their texts are equal byte for byte. The row with the
    largest id stays (or the smallest), and ``keep_id`` is its id. NULL texts
    count as empty. Rows that repeat an id are rows of their own, of which one
    stays; a row without an id stays only if it has no copy with one. An empty
    table gives no rows; other columns are ignored.
    """
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    # without an id: below all others if the largest stays, else above them
    rank = F.struct(F.col(id_column).isNull() != F.lit(keep_largest), F.col(id_column).alias("id"),
                    F.monotonically_increasing_id().alias("row"))
    rows = stage(docs.select(rank.alias("stays"), F.spark_partition_id().alias("part"), F.unhex(F.sha2(text, 256)).alias("sha256"),
                             F.octet_length(text).alias("length"), F.xxhash64(text).alias("print")), "digests")
    rounds, count = 1, rows.count()
    while MERGED_RUNS ** rounds * PART_ROWS < count:
        rounds += 1
    best = F.max if keep_largest else F.min
    runs = rows.groupBy("part", *DIGEST).agg(best("stays").alias("stays"), F.count(F.lit(1)).alias("copies"))
    merged = merge_runs(runs.withColumn("run", F.col("part") % MERGED_RUNS ** rounds).drop("part"), rounds, best)
    # back by way of the runs, so that the rows of a large group stay spread over its parts
    groups = runs.select("part", *DIGEST).join(merged.where("copies > 1").withColumnRenamed("stays", "first"), DIGEST)
    return rows.join(groups, ["part", *DIGEST], "left").select(
        F.col("stays.id").alias(id_column), F.coalesce("first", "stays")["id"].alias("keep_id"),
        F.coalesce("copies", F.lit(1)).alias("group_size"), F.coalesce(F.col("first.row") == F.col("stays.row"), F.lit(True)).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"))


def run_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays of it."""
    return exact_copies(read_table(spark, tables_dir, "documents"))
