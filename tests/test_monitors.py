"""Streaming jobs against batch results, for feeds cut into batches in several ways."""

import os

import pytest
from pyspark.sql import functions as F

from paddock.operators.dedupe import earliest_per_key, keep_first
from paddock.plans.gold import weekend_points
from paddock.plans.silver import SilverFrames, fresh_store
from paddock.sources.datasets import read_table
from paddock.streaming import monitors


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def feed(spark, df, folder, files):
    """The rows of ``df`` as a stream of one batch per file, in no order of time."""
    df.repartition(files).write.parquet(str(folder))
    return monitors.stream_table(spark, str(folder), max_files_per_trigger=1)


def same(a, b):
    return a.columns == b.columns and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("files", [1, 4])
def test_first_arrivals_do_not_depend_on_batches(spark, tables, tmp_path, files):
    laps = read_table(spark, tables, "lap_times").where("raceId % 7 = 0").cache()
    found = monitors.stream_dedupe(spark, feed(spark, laps, tmp_path / "laps", files), fresh_store(spark, "t_first"))
    assert same(found, earliest_per_key(laps, monitors.LAP_KEY))


def test_a_redelivered_lap_is_not_passed_on_again(spark, tmp_path):
    store, folder = fresh_store(spark, "t_again"), tmp_path / "laps"
    rows = lambda day, laps: spark.createDataFrame([(1, 2, lap, day) for lap in laps], "raceId long, driverId long, lap int, position int") \
        .withColumn("ingestion_date", F.timestamp_seconds(F.col("position") * 86400)).coalesce(1)
    for day, laps in ((1, [1, 2, None]), (2, [2, 3, None])):
        rows(day, laps).write.mode("append").parquet(str(folder))
        found = monitors.stream_dedupe(spark, monitors.stream_table(spark, str(folder)), store)
    assert {(r.lap, r.position) for r in found.collect()} == {(1, 1), (2, 1), (None, 1), (3, 2)}
    assert spark.read.parquet(f"{store.table_dir('silver', 'lap_times_first')}/batches").count() == 4


@pytest.mark.parametrize("days,dealt_again", [([1], False), ([1, 2, None], False), ([1, 1], True), ([2, 3, 1], True), ([None, None], True), ([None, 2], True)])
def test_first_arrivals_are_dealt_again_only_if_late_ones_came(spark, tmp_path, days, dealt_again):
    store, folder = fresh_store(spark, "t_order"), tmp_path / "laps"
    for number, day in enumerate(days):
        spark.createDataFrame([(1, None, 1, number, day), (1, 2, number, 5, day)], "raceId long, driverId long, lap int, position int, day int") \
            .select("raceId", "driverId", "lap", "position", F.timestamp_seconds(F.col("day") * 86400).alias("ingestion_date")) \
            .coalesce(1).write.mode("append").parquet(str(folder))
        found = monitors.stream_dedupe(spark, monitors.stream_table(spark, str(folder)), store)
    assert same(found, earliest_per_key(spark.read.parquet(str(folder)), monitors.LAP_KEY))
    assert ("Exchange" in found._jdf.queryExecution().executedPlan().toString()) == dealt_again


@pytest.mark.parametrize("files", [1, 3])
def test_provisional_points_equal_first_announcements(spark, tables, tmp_path, files):
    first, feeds = {}, []
    for name, key in (("results", "resultId"), ("sprint_results", "sprintResultId")):
        rows = read_table(spark, tables, name).cache()
        others = [F.col(c).desc_nulls_last() for c in rows.columns[1:-1]]
        first[name] = keep_first(rows, ["raceId", "driverId"], [F.col("ingestion_date"), F.col(key), *others]) \
            .withColumnsRenamed({"raceId": "race_id", "driverId": "driver_id"})
        feeds.append(feed(spark, rows, tmp_path / name, files))
    at = [rows.select("race_id", "driver_id", F.col("ingestion_date").alias(name)) for name, rows in first.items()]
    want = weekend_points(first["results"], first["sprint_results"]).join(at[0], ["race_id", "driver_id"], "left") \
        .join(at[1], ["race_id", "driver_id"], "left").select(
            "race_id", "driver_id", "points", "race_position", F.greatest("results", "sprint_results").alias("complete_at"))
    assert same(monitors.provisional_points(*feeds, fresh_store(spark, "t_points")), want)


def test_live_positions_equal_the_last_lap(spark, tables, tmp_path):
    laps = read_table(spark, tables, "lap_times").where("raceId % 7 = 0").cache()
    found = monitors.live_lap_positions(spark, feed(spark, laps, tmp_path / "laps", 3), fresh_store(spark, "t_live"))
    last = keep_first(laps, ["raceId", "driverId"], [F.col(c).desc_nulls_last() for c in ("lap", "ingestion_date", "position", "milliseconds")])
    assert same(found, last.select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), F.col("lap").alias("last_lap"),
                                   "position", "milliseconds"))


def test_arrivals_per_hour(spark, tables, tmp_path):
    stops = read_table(spark, tables, "pit_stops").cache()
    found = monitors.windowed_arrivals(spark, feed(spark, stops, tmp_path / "stops", 2), fresh_store(spark, "t_hours"))
    want = stops.groupBy(F.date_trunc("hour", "ingestion_date").alias("window_start")).agg(
        F.count(F.lit(1)), F.count_distinct("driverId"), F.count_distinct("raceId"))
    assert sorted(map(tuple, found.drop("window_end").collect())) == sorted(map(tuple, want.collect()))


def test_streamed_results_equal_silver(spark, tables):
    assert same(monitors.run_stream_results_upsert(spark, tables), SilverFrames(spark, tables)["results_all_rows"])
