"""The wide table of timed laps, laid out for filters by season and by driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators.layout import along_curve
from paddock.plans.analytics import stint_lengths, with_gaps
from paddock.plans.silver import SilverFrames, fresh_store

LAPS_PER_FILE, LEAST_FILES = 2_000_000, 64


def lap_entries(frames) -> DataFrame:
    """One row per silver lap with its season, driver, team, stint and gaps; what is not known is NULL.

    Laps are dealt by race once. What the cars of a race have in common comes to
    them as one row per race, so a driver with very many laps is spread over all
    races. The laps are read twice and should be a stored table.
    """
    entry, laps = ["race_id", "driver_id"], frames["lap_times"].select("race_id", "driver_id", "lap", "position", "milliseconds")
    stints = stint_lengths(frames["pit_stops"], frames["results"]).groupBy(*entry).agg(
        F.collect_list(F.struct("stint_no", "start_lap", "end_lap")).alias("stints"))
    cars = laps.select(*entry).distinct().join(frames["drivers"].select("driver_id", "driver_name"), "driver_id", "left") \
        .join(frames["results"].select(*entry, "constructor_id"), entry, "left").join(stints, entry, "left")
    races = cars.groupBy("race_id").agg(F.map_from_entries(F.collect_list(F.struct(
        "driver_id", F.struct("driver_name", "constructor_id", "stints")))).alias("cars")) \
        .join(frames["races"].select("race_id", "year", "circuit_id"), "race_id", "left")
    best = F.min("milliseconds").over(Window.partitionBy("race_id"))
    stint = F.get(F.filter("car.stints", lambda s: F.col("lap").between(s["start_lap"], s["end_lap"])), F.lit(0))["stint_no"]
    return with_gaps(laps).withColumn("off_best_ms", (F.col("milliseconds") - best).cast("long")).join(races, "race_id") \
        .withColumn("car", F.element_at("cars", F.col("driver_id"))).select(
            *entry, "lap", "year", "circuit_id", "car.driver_name", "car.constructor_id", "position", "milliseconds",
            stint.alias("stint_no"), "gap_ms", "off_best_ms")


def run_lap_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide table of timed laps, stored in gold."""
    store = fresh_store(spark, "laps")
    silver = SilverFrames(spark, tables_dir)
    frames = {name: silver[name] for name in ("races", "drivers", "results", "pit_stops")}
    frames["lap_times"] = store.stage("silver", "lap_times", silver["lap_times"].select("race_id", "driver_id", "lap", "position", "milliseconds"))
    entries = store.stage("gold", "lap_entries", lap_entries(frames))
    files = max(LEAST_FILES, entries.count() // LAPS_PER_FILE)
    store.publish("gold", "lap_entries", along_curve(entries, "year", "driver_id", files))
    return store.read("gold", "lap_entries")
