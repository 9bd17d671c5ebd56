"""Bounded-memory estimates: distinct counts, quantiles and heavy hitters.

All three run as ordinary grouped aggregations with map-side partial
aggregation: HyperLogLog++ sketches for distinct counts, mergeable quantile
summaries for percentiles, and per-key counts for heavy hitters (whose key
set, drivers, is small), so no group's raw values are ever gathered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.session import cut_lineage


def approx_distinct(df: DataFrame, keys: Sequence[str], column: str, name: str,
                    relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct values of ``column`` per group (HyperLogLog++)."""
    return df.groupBy(*keys).agg(
        F.approx_count_distinct(column, rsd=relative_error).cast("double").alias(name))


def approx_quantiles(df: DataFrame, keys: Sequence[str], column: str,
                     quantiles: dict[str, float], accuracy: int = 10000,
                     count_name: str = "n") -> DataFrame:
    """Exact count and estimated quantiles of ``column`` per group.

    ``accuracy`` bounds the rank error to ``1 / accuracy`` of the group size.
    """
    probs = list(quantiles.values())
    out = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        F.percentile_approx(column, probs, accuracy).alias("_q"))
    return out.select(*keys, count_name, *[
        F.element_at("_q", i + 1).cast("double").alias(name) for i, name in enumerate(quantiles)])


def heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their exact share.

    One pass counts rows per key (combined map-side); the per-key counts are
    kept once and their total taken from them.
    """
    counts = cut_lineage(df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")))
    total = counts.agg(F.sum("_n")).first()[0] or 0
    if total == 0:
        return counts.select(key, F.lit(0.0).alias("share")).where(F.lit(False))
    return counts.select(key, (F.col("_n") / F.lit(float(total))).alias("share")) \
        .where(F.col("share") >= min_share)
