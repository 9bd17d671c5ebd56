"""The wide lap table and column profiles against plain Python."""

import datetime as dt
import math
import os
import time
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from paddock.plans import analytics, form, laps, profile
from paddock.plans.silver import SilverFrames
from paddock.sources.datasets import read_table


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_every_lap_once_with_all_that_is_known(spark, tables):
    frames = SilverFrames(spark, tables)
    table = laps.run_lap_entries(spark, tables).cache()
    found = {(r.race_id, r.driver_id, r.lap): r for r in table.collect()}
    timed = frames["lap_times"].collect()
    assert len(found) == len(timed) == table.count()
    races, drivers = ({r[0]: r for r in frames[n].collect()} for n in ("races", "drivers"))
    teams = {(r.race_id, r.driver_id): r.constructor_id for r in frames["results"].collect()}
    gaps = {(r.race_id, r.driver_id, r.lap): r.gap_ms for r in analytics.run_gap_to_leader_by_lap(spark, tables).collect()}
    stints = {(r.race_id, r.driver_id, lap): r.stint_no for r in analytics.run_stint_lengths(spark, tables).collect()
              for lap in range(r.start_lap, r.end_lap + 1)}
    best = defaultdict(lambda: math.inf)
    for r in timed:
        best[r.race_id] = min(best[r.race_id], math.inf if r.milliseconds is None else r.milliseconds)
    for r in timed:
        key, race, driver = (r.race_id, r.driver_id, r.lap), races.get(r.race_id), drivers.get(r.driver_id)
        assert tuple(found[key]) == (*key, race and race.year, race and race.circuit_id, driver and driver.driver_name, teams.get(key[:2]),
                                     r.position, r.milliseconds, stints.get(key), gaps.get(key),
                                     None if r.milliseconds is None else r.milliseconds - best[r.race_id])


def test_either_filter_skips_most_files(spark, sf001):
    table = laps.run_lap_entries(spark, sf001).withColumn("file", F.input_file_name()).cache()
    files = table.groupBy("file").agg(*[f(c).alias(f"{f.__name__}_{c}") for c in ("year", "driver_id") for f in (F.min, F.max)]).collect()
    for column in ("year", "driver_id"):
        values = [r[0] for r in table.where(f"{column} is not null").select(column).distinct().collect()]
        read = [sum((f[f"min_{column}"] or 0) <= v <= (f[f"max_{column}"] or 0) for f in files) for v in values]
        assert sum(read) / len(read) < len(files) / 2


def test_profile_of_every_column(spark, tables):
    found = {tuple(r)[:2]: tuple(r)[2:] for r in profile.run_column_profile(spark, tables).collect()}
    epoch = dt.datetime(1970, 1, 1)
    white = " \t\r\n"
    for name in ("drivers", "races", "status_codes", "circuits"):
        frame = read_table(spark, tables, name)
        stamps = {c for c, kind in frame.dtypes if kind == "timestamp"}
        rows = frame.withColumns({c: F.unix_micros(c) / 1e6 for c in stamps}).collect()
        for column in frame.columns:
            values = [r[column] for r in rows if r[column] is not None]
            text = [v for v in values if isinstance(v, str)]
            size = [len(v) if isinstance(v, str) else (v - epoch.date()).days if isinstance(v, dt.date) else v for v in values]
            size = [s for s in size if not math.isnan(s)]
            blank = sum(not v.strip(white) for v in text)
            assert found[name, column] == (
                len(rows), len(rows) - len(values), text.count("\\N"), blank, sum(v != v.strip(white) for v in text) - sum(
                    v != "" and not v.strip(white) for v in text), len(set(values)), min(size, default=None), max(size, default=None))


def test_profile_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "a int, `b.c` string")
    assert [tuple(r) for r in profile.column_profile(empty, "none").orderBy("column_name").collect()] == [
        ("none", name, 0, 0, 0, 0, 0, 0, None, None) for name in ("a", "b.c")]


@pytest.fixture
def many_laps(spark, tmp_path):
    spark.range(40_000).select((F.col("id") % 40).alias("race_id"), F.expr("id div 40 % 20").alias("driver_id"), F.expr("int(id div 800 + 1)").alias("lap"),
                               F.expr("int(90000 + id % 977)").alias("milliseconds"), F.lit(1).alias("position")).write.parquet(f"{tmp_path}/laps")
    return spark.read.parquet(f"{tmp_path}/laps")


def dealt(frame):
    """How often the plan of ``frame`` deals rows by a key."""
    return frame._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_laps_are_dealt_once_for_gaps_and_battles(spark, many_laps):
    for report in (analytics.gap_to_leader_by_lap(many_laps), form.on_track_battles(analytics.gap_to_leader_by_lap(many_laps))):
        assert dealt(report) == 1


def test_wide_table_deals_laps_by_race_alone(spark, many_laps, sf001):
    silver = SilverFrames(spark, sf001)
    frames = {name: silver[name].limit(5) for name in ("races", "drivers", "results", "pit_stops")}
    plan = laps.lap_entries({**frames, "lap_times": many_laps})._jdf.queryExecution().executedPlan().toString()
    assert [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "lap#" in line] == []


def test_grid_of_a_season_with_very_many_races(spark):
    races = spark.range(30_000).select(F.col("id").alias("race_id"), F.lit(2024).alias("year"), F.lit("2024-03-01").alias("date"))
    results = spark.range(30_000 * 40).select(F.expr("id div 40").alias("race_id"), F.expr("id % 40").alias("driver_id"), F.expr("int(id % 40 + 1)").alias("position"))
    began = time.monotonic()
    found = analytics.season_results_grid(results.where("race_id % 3 = 1"), races, 2024).collect()
    assert time.monotonic() - began < 30
    assert {r.driver_id: (r.races_entered, r.positions) for r in found} == {
        d: (10_000, [None, d + 1, None] * 10_000) for d in range(40)}
