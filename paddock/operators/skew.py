"""Joins on keys of which a few hold a large part of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.session import cut_lineage

# Pieces per even share of a task: more of them fall more evenly on the tasks.
PIECES = 8
JOINS = ("inner", "left", "left_semi", "left_anti")


def spread_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """``left.join(right, keys, how)`` where no key of ``left`` is left to a single task.

    Keys are counted first. One with more rows than an even share per task is
    dealt to several tasks by a hash of each row, and its rows of ``right`` are
    copied to all of them; other keys are joined as usual. Fewer keys than tasks
    can be that frequent, so their list is small enough to broadcast. Rows
    without a key match nothing and are dealt to all tasks. ``left`` is read
    three times and should be a stored table.
    """
    if how not in JOINS:
        raise ValueError(f"unknown join {how!r}")
    keys = list(keys)
    tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total = left.count()
    salt = "_salt"
    while salt in left.columns or salt in right.columns:
        salt += "_"
    heavy = cut_lineage(left.groupBy(*keys).agg(F.count(F.lit(1)).alias(salt)).where(F.col(salt) * tasks > total)
                        .withColumn(salt, F.ceil(PIECES * F.col(salt) * tasks / total).cast("int")))
    if heavy.isEmpty():
        return left.join(right, keys, how)
    no_key = F.lit(False)
    for key in keys:
        no_key |= F.col(key).isNull()
    dealt = F.pmod(F.xxhash64(*left.columns), F.when(no_key, tasks).otherwise(F.coalesce(salt, F.lit(1)))).cast("int")
    copies = F.explode(F.sequence(F.lit(0), F.coalesce(salt, F.lit(1)) - 1))
    return left.join(F.broadcast(heavy), keys, "left").withColumn(salt, dealt) \
        .join(right.join(F.broadcast(heavy), keys, "left").withColumn(salt, copies), [*keys, salt], how).drop(salt)
