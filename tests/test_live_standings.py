"""Standings kept by changes against standings computed afresh, after each of several deliveries."""

import os

import pytest
from pyspark.sql import functions as F

from paddock.plans import gold
from paddock.plans.silver import SilverFrames, clean, fresh_store
from paddock.sources.datasets import read_table
from paddock.streaming import monitors, standings


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_equal_after_every_delivery(spark, tables, tmp_path):
    frames = SilverFrames(spark, tables)
    races, drivers = frames["races"].cache(), frames["drivers"].cache()
    season = races.groupBy("year").count().orderBy(F.desc("year")).where("year <= 2024").first().year
    in_season = races.where(F.col("year") == season).select(F.col("race_id").alias("raceId"))
    rows = {name: read_table(spark, tables, name) for name in standings.FEEDS}
    first = rows["results"].join(in_season, "raceId", "left_semi").orderBy("resultId").limit(3).cache()
    other = in_season.agg(F.max("raceId")).first()[0]
    # made up for the test: three results move to another race, then out of the season
    later = F.timestamp_seconds(F.lit(4_000_000_000))
    moved = first.withColumns({"raceId": F.lit(other).cast(first.schema["raceId"].dataType), "ingestion_date": later})
    gone = moved.withColumns({"raceId": F.lit(-1).cast(first.schema["raceId"].dataType), "ingestion_date": later + F.expr("interval 1 day")})
    rows["results"] = rows["results"].withColumn("n", F.pmod(F.xxhash64("resultId", "ingestion_date"), F.lit(2))) \
        .unionByName(moved.withColumn("n", F.lit(2))).unionByName(gone.withColumn("n", F.lit(3)))
    rows["sprint_results"] = rows["sprint_results"].withColumn("n", F.pmod(F.xxhash64("sprintResultId"), F.lit(3)))
    live = standings.LiveStandings(fresh_store(spark, "t_live_gold"), races, drivers, season)
    for step in range(4):
        for name, df in rows.items():
            df.where(F.col("n") == step).drop("n").coalesce(1).write.mode("append").parquet(str(tmp_path / name))
        found = live.add({name: monitors.stream_table(spark, str(tmp_path / name)) for name in rows})
        points = gold.weekend_points(*[clean(rows[n].where(F.col("n") <= step).drop("n"), n) for n in standings.FEEDS])
        assert list(map(tuple, found.collect())) == list(map(tuple, gold.season_standings(points, races, drivers, season).orderBy("standing").collect()))
