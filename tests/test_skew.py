"""Joins on heavy keys: the same rows as a plain join, and no task with most of them."""

import os
import statistics

import pytest
from pyspark.sql import functions as F

from paddock.operators.skew import JOINS, spread_join
from paddock.plans import pace
from paddock.plans.silver import SilverFrames


@pytest.mark.parametrize("how", JOINS)
def test_same_rows_as_a_plain_join(spark, how):
    left = spark.range(3000).select(F.when(F.col("id") % 3 > 0, F.col("id") % 40).alias("k"), (F.col("id") % 7).alias("_salt"), "id")
    left = left.withColumn("k", F.when(F.col("id") < 900, 5).otherwise(F.col("k")))
    right = spark.createDataFrame([(5, "a"), (5, "b"), (6, "c"), (None, "d"), (99, "e")], "k long, v string")
    found, want = spread_join(left, right, ["k"], how), left.join(right, ["k"], how)
    assert found.columns == want.columns
    assert found.exceptAll(want).count() == 0 and want.exceptAll(found).count() == 0
    assert spread_join(left.limit(0), right, ["k"], how).count() == 0


def test_heavy_key_is_shared_by_tasks(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        left = spark.range(80_000).select(F.when(F.col("id") % 10 < 5, 1).otherwise(F.col("id")).alias("k"), "id")
        right = spark.range(80_000).select(F.col("id").alias("k"))
        size = lambda df: [r[1] for r in df.groupBy(F.spark_partition_id()).count().collect()]
        plain, spread = size(left.join(right, "k")), size(spread_join(left, right, ["k"]))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", str(10 << 20))
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(plain) == sum(spread) == 80_000
    assert max(plain) > 40_000 and max(spread) < 2 * statistics.median(spread)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_slow_laps(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    frames = SilverFrames(spark, folder)
    races = {r.race_id: r.circuit_id for r in frames["races"].collect()}
    laps = [r for r in frames["lap_times"].collect() if r.milliseconds is not None and r.race_id in races]
    times = {}
    for r in laps:
        times.setdefault((r.driver_id, races[r.race_id]), []).append(r.milliseconds)
    usual = {k: statistics.median(v) for k, v in times.items() if None not in k}
    want = {(r.race_id, r.driver_id, r.lap) for r in laps
            if r.milliseconds > pace.SLOW * usual.get((r.driver_id, races[r.race_id]), float("inf"))}
    assert {(r.race_id, r.driver_id, r.lap) for r in pace.run_slow_laps(spark, folder).collect()} == want
