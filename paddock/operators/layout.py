"""How the rows of a table are dealt to tasks and files."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bits of each column's share of the order.
CURVE_BITS = 8
# Rows that a task sorts or groups at once.
TASK_ROWS = 2_000_000


def dealt_by_key(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``table`` with the rows of a key in one task, and about TASK_ROWS rows or fewer in each.

    Grouping or ranking by the keys then needs no other shuffle, and its memory
    does not grow with the table. Otherwise Spark would first sort or group each
    piece of a file, which may hold many times more rows and, where few keys
    repeat, drops hardly any. Rows are counted first, so ``table`` should be a
    stored one. A small table stays as it is.
    """
    tasks = table.count() // TASK_ROWS
    if tasks <= int(table.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return table.repartition(*keys) if tasks else table
    return table.repartition(tasks, *keys)


def along_curve(df: DataFrame, first: str, second: str, files: int) -> DataFrame:
    """``df`` in ``files`` partitions, ordered along a curve that keeps near values of both columns together.

    Each column is cut into ranges of about equally many rows, and the bits of
    the two range numbers take turns. Written as Parquet, most files then hold
    few values of either column, so a filter on one of them skips the others by
    their smallest and largest values. NULLs come first.
    """
    shares = [i / 2 ** CURVE_BITS for i in range(1, 2 ** CURVE_BITS)]
    cuts = df.agg(*[F.percentile_approx(c, shares).alias(c) for c in (first, second)]).first()

    def number(name: str) -> Column:
        # ranges begin at the cuts; a value with many rows is cut off from its neighbours
        return F.size(F.filter(F.lit(sorted(set(cuts[name] or []))), lambda cut: cut <= F.col(name)))

    bits = [F.shiftleft(F.shiftright(number(name), i).bitwiseAND(F.lit(1)), 2 * i + step)
            for step, name in enumerate((second, first)) for i in range(CURVE_BITS)]
    placed = df.withColumn("_curve", reduce(Column.bitwiseOR, bits))
    return placed.repartitionByRange(files, "_curve", first, second).sortWithinPartitions("_curve", first, second).drop("_curve")
