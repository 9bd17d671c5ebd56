"""Ordering helpers: countback order and a distributed global row number.

``row_number()`` over a window without ``partitionBy`` moves every row into a
single task. ``number_in_order`` numbers rows in a total order without that:
range-partition and sort by the order, count rows per partition (one small row
per partition), turn the counts into offsets, and add each row's index within
its partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.session import cut_lineage

# Lower 33 bits of monotonically_increasing_id() are the row's index in its partition.
_INDEX_BITS = 33


def countback_order(points: str = "points", wins: str = "wins", seconds: str = "seconds",
                    thirds: str = "thirds", last: Sequence[Column] = ()) -> list[Column]:
    """Points, wins, second places, third places, all descending with NULL last,
    then the final tie-breaks in ``last``."""
    return [F.col(points).desc_nulls_last(), F.col(wins).desc_nulls_last(),
            F.col(seconds).desc_nulls_last(), F.col(thirds).desc_nulls_last(), *last]


def number_in_order(df: DataFrame, order: Sequence[Column], name: str = "row_number") -> DataFrame:
    """Add a 1-based ``name`` column that numbers the rows of ``df`` in ``order``.

    The order should be total (end with a unique tie-break) for the numbers to
    be reproducible. The sorted rows are checkpointed once so that the
    partition counts and the final numbering see the same partitions.
    """
    ranged = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = cut_lineage(ranged.withColumn("_part", F.shiftright("_mid", _INDEX_BITS)))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    # one row per partition: a bounded, small table
    numbered = ranged.join(F.broadcast(offsets), "_part")
    index = F.col("_mid").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    return numbered.withColumn(
        name, (F.coalesce(F.col("_offset"), F.lit(0)) + index + 1).cast("int")
    ).drop("_mid", "_part", "_offset")
