"""Reducing repeated rows per key.

Bronze is append-only: a key may be delivered again later, sometimes corrected,
and some rows are loaded twice in one batch. Each reduction numbers the rows of
a key in a total order and keeps the first. Spark plans the ``= 1`` filter as a
window group limit, applied before the shuffle as well as after it, so repeated
deliveries are dropped map-side and a key's rows never need to fit in memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of every key in ``order``; NULL keys group together."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def latest_per_key(df: DataFrame, keys: Sequence[str], loaded_at: str = "ingestion_date",
                   tie_break: Sequence[str] | None = None) -> DataFrame:
    """Keep the latest delivery of every key.

    The survivor has the latest ``loaded_at``; among rows sharing it, the
    greatest by ``tie_break`` (default: the other columns in column order),
    with NULL lowest. Identical rows collapse to one.
    """
    others = [c for c in df.columns if c not in keys and c != loaded_at]
    breaks = list(tie_break if tie_break is not None else others)
    order = [F.col(loaded_at).desc_nulls_last(), *[F.col(c).desc_nulls_last() for c in breaks]]
    return keep_first(df, keys, order)


def earliest_per_key(df: DataFrame, keys: Sequence[str], loaded_at: str = "ingestion_date",
                     tie_break: Sequence[str] | None = None) -> DataFrame:
    """Keep the earliest delivery of every key; ties go to the greatest ``tie_break``."""
    others = [c for c in df.columns if c not in keys and c != loaded_at]
    breaks = list(tie_break if tie_break is not None else others)
    order = [F.col(loaded_at).asc_nulls_last(), *[F.col(c).desc_nulls_last() for c in breaks]]
    return keep_first(df, keys, order)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep one whole row per ``keys``: the one smallest by ``order_by``.

    With a unique ``order_by`` column (such as a result id) the survivor is fixed,
    unlike ``dropDuplicates``, whose survivor is arbitrary.
    """
    return keep_first(df, keys, [F.col(c).asc_nulls_first() for c in order_by])
