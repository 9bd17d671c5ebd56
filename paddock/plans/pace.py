"""Laps far off a driver's own pace: traffic, damage, safety cars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.skew import spread_join
from paddock.plans.silver import SilverFrames, fresh_store

# A lap is slow if it takes more than this part of the driver's usual time on the circuit.
SLOW = 1.3


def slow_laps(laps: DataFrame, races: DataFrame, slow: float = SLOW) -> DataFrame:
    """Laps that took over ``slow`` times the driver's median lap on that circuit, over all years.

    ``laps`` is a stored table. Untimed laps, and those of unknown races, count for nothing.
    """
    timed = laps.where("milliseconds is not null").join(races.select("race_id", "year", "circuit_id"), "race_id") \
        .select("race_id", "year", "circuit_id", "driver_id", "lap", "milliseconds")
    usual = timed.groupBy("driver_id", "circuit_id").agg(F.percentile("milliseconds", F.lit(0.5)).alias("usual_ms"))
    return spread_join(timed, usual, ["driver_id", "circuit_id"]).where(F.col("milliseconds") > slow * F.col("usual_ms")) \
        .select("race_id", "year", "circuit_id", "driver_id", "lap", "milliseconds", "usual_ms",
                (F.col("milliseconds") / F.col("usual_ms")).alias("times_usual"))


def run_slow_laps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every lap far slower than its driver's median on the same circuit."""
    frames = SilverFrames(spark, tables_dir)
    laps = fresh_store(spark, "pace").stage("silver", "lap_times", frames["lap_times"])
    return slow_laps(laps, frames["races"])
