"""Season tables against standings computed afresh."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from paddock.plans import gold, seasons
from paddock.plans.silver import SilverFrames, clean
from paddock.sources.datasets import read_table


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_every_season_equals_a_fresh_build(spark, tables):
    frames = SilverFrames(spark, tables)
    found = seasons.run_standings_every_season(spark, tables).cache()
    fresh = seasons.standings_by_season(frames["results"], frames["sprint_results"], frames["races"], frames["drivers"])
    assert rows(found) == rows(fresh)
    one = gold.season_standings(gold.weekend_points(frames["results"], frames["sprint_results"]), frames["races"], frames["drivers"], 2024)
    assert rows(found.where("year = 2024").drop("year")) == rows(one)


def test_levels_add_up(spark, tables):
    frames = SilverFrames(spark, tables)
    years = {r.race_id: r.year for r in frames["races"].collect()}
    want = defaultdict(lambda: [0.0, 0, 0, set(), set()])
    for name in seasons.FEEDS:
        for r in frames[name].collect():
            if r.race_id in years:
                y, c, d = years[r.race_id], r.constructor_id, r.driver_id
                for key in ((y, "driver_in_team", c, d), (y, "driver", None, d), (y, "team", c, None), (y, "season", None, None)):
                    total = want[key]
                    total[0] += r.points or 0
                    total[1] += name == "results" and r.position == 1
                    total[2] += name == "results" and r.position in (1, 2, 3)
                    total[3].add(r.race_id)
                    total[4].add(d)
    found = {tuple(r)[:4]: tuple(r)[4:] for r in seasons.run_season_totals_by_level(spark, tables).collect()}
    assert found == {k: (p, w, q, len(a), len(b)) for k, (p, w, q, a, b) in want.items()}


def test_levels_count_races_once_without_copies_of_the_rows(spark):
    entries = "race_id long, driver_id long, constructor_id long, points float, position int"
    results = spark.createDataFrame([(1, 7, 3, 25.0, 1), (1, 8, 3, None, None), (2, 7, 4, 18.0, 2), (2, None, 4, 1.0, 9), (9, 7, 3, 5.0, 1)], entries)
    sprints = spark.createDataFrame([(1, 7, 3, 8.0, 1), (1, 7, 4, 2.5, 6)], entries)
    races = spark.createDataFrame([(1, 2024), (2, 2024)], "race_id long, year int")
    found = seasons.totals_by_level(results, sprints, races)
    assert rows(found) == sorted([
        (2024, "driver_in_team", 3, 7, 33.0, 1, 1, 1, 1), (2024, "driver_in_team", 3, 8, 0.0, 0, 0, 1, 1),
        (2024, "driver_in_team", 4, 7, 20.5, 0, 1, 2, 1), (2024, "driver_in_team", 4, None, 1.0, 0, 0, 1, 0),
        (2024, "driver", None, 7, 53.5, 1, 2, 2, 1), (2024, "driver", None, 8, 0.0, 0, 0, 1, 1), (2024, "driver", None, None, 1.0, 0, 0, 1, 0),
        (2024, "team", 3, None, 33.0, 1, 1, 1, 2), (2024, "team", 4, None, 21.5, 0, 1, 2, 1),
        (2024, "season", None, None, 54.5, 1, 2, 2, 2)], key=str)
    # Spark copies every row for each level or column that it counts apart
    for frame in (found, seasons.totals_per_driver_in_team(results, sprints, races)):
        assert "Expand" not in frame._jdf.queryExecution().toString()


def test_history_equals_what_had_arrived(spark, tables):
    races = clean(read_table(spark, tables, "races"), "races").cache()
    feeds = [read_table(spark, tables, name).cache() for name in seasons.FEEDS]
    history = seasons.run_standings_history(spark, tables).cache()
    dates = sorted(r[0] for r in feeds[0].select("ingestion_date").union(feeds[1].select("ingestion_date")).distinct().collect())
    for at in (dates[0], dates[len(dates) // 2], dates[-1]):
        points = gold.weekend_points(*[clean(f.where(F.col("ingestion_date") <= F.lit(at)), n) for n, f in zip(seasons.FEEDS, feeds)])
        afresh = points.join(races.select("race_id", "year"), "race_id").groupBy("year", "driver_id").agg(
            F.coalesce(F.sum(F.col("points").cast("double")), F.lit(0.0)), F.count_if(F.col("race_position") == 1),
            F.count_if(F.col("race_position").between(1, 3)))
        valid = history.where((F.col("valid_from") <= F.lit(at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(at))))
        assert rows(valid.select("year", "driver_id", "points", "wins", "podiums")) == rows(afresh)
    repeated = history.alias("a").join(history.alias("b"), F.expr(
        "a.year = b.year and a.driver_id = b.driver_id and a.valid_to = b.valid_from and a.points = b.points and a.wins = b.wins "
        "and a.podiums = b.podiums"))
    assert repeated.count() == 0
