"""A small worked example from bronze rows through to the season standings."""

import datetime as dt

from pyspark.sql import types as T

from paddock.plans.gold import gold_job, weekend_points
from paddock.plans.silver import clean, fresh_store

LOADED = dt.datetime(2023, 1, 15, 9, 30)


def bronze(spark, dataset, columns, rows):
    from paddock.sources.datasets import declared_schema
    declared = [T.StructField(f.name, f.dataType, True) for f in declared_schema(dataset).fields]
    schema = T.StructType(declared + [T.StructField("ingestion_date", T.TimestampType())])
    full = []
    for r in rows:
        given = dict(zip(columns, r))
        full.append(tuple(given.get(f.name, "\\N" if isinstance(f.dataType, T.StringType) else None)
                          for f in schema.fields[:-1]) + (LOADED,))
    return spark.createDataFrame(full, schema)


def frames(spark):
    drivers = bronze(spark, "drivers", ["driverId", "code", "forename", "surname"], [
        (1, "STO", " Ada ", "Stone"), (2, "\\N", "Ben", " Okafor"), (3, "LUN", "Cy", "Lund"),
        (4, "LND", "Cy", "Lund"), (5, "MAR", "Dee", "Marsh"), (6, "VOS", "Eli", "Voss")])
    races = bronze(spark, "races", ["raceId", "year", "date", "time"], [
        (10, 2021, "2021-03-07", "14:10:59"), (11, 2021, "2021-04-04", "\\N"),
        (12, 2022, "2022-03-06", "09:00:00")])
    results = bronze(spark, "results", ["resultId", "raceId", "driverId", "position", "points"], [
        (1, 10, 1, 1, 25.0), (2, 10, 2, 2, 18.0), (3, 10, 3, 3, 15.0), (4, 11, 1, None, 0.0),
        (5, 11, 2, 5, 5.0), (6, 11, 4, 1, 12.5), (7, 11, 4, 6, 4.0), (8, 12, 6, 1, 25.0),
        (9, 10, 99, 4, 12.0)])
    sprints = bronze(spark, "sprint_results", ["sprintResultId", "raceId", "driverId", "position", "points"],
                     [(1, 11, 2, 2, 2.0), (2, 11, 5, 1, 3.0)])
    return {"drivers": clean(drivers, "drivers"), "races": clean(races, "races"),
            "results": clean(results, "results"), "sprint_results": clean(sprints, "sprint_results"),
            "_results_bronze": results}


def test_silver_layers(spark):
    f = frames(spark)
    codes = {r.driver_id: r.code for r in f["drivers"].collect()}
    assert codes[2] is None
    names = {r.driver_id: r.driver_name for r in f["drivers"].collect()}
    assert names[1] == "Ada Stone" and names[2] == "Ben Okafor"
    stamps = {r.race_id: r.timestamp for r in f["races"].collect()}
    assert stamps == {10: dt.datetime(2021, 3, 7, 14, 10), 11: None, 12: dt.datetime(2022, 3, 6, 9, 0)}
    assert f["results"].count() == 8
    assert clean(f["_results_bronze"], "results_all_rows").count() == 9
    assert weekend_points(f["results"], f["sprint_results"]).count() == 9


def test_season_standings_and_two_seasons(spark):
    f = frames(spark)
    store = fresh_store(spark, "golden")
    got = [tuple(r) for r in gold_job(store, f, 2021).collect()]
    assert got == [(1, "Cy Lund", 27.5, 1, 2), (2, "Ada Stone", 25.0, 1, 1),
                   (3, "Ben Okafor", 25.0, 0, 1), (4, "Dee Marsh", None, 0, 0)]
    gold_job(store, f, 2022)
    stored = sorted((tuple(r) for r in store.read("gold", "driver_standings").collect()),
                    key=lambda r: r[0])
    assert stored == [("Ada Stone", 25.0, 1, 1), ("Ben Okafor", 25.0, 0, 1), ("Cy Lund", 27.5, 1, 2),
                      ("Dee Marsh", None, 0, 0), ("Eli Voss", 25.0, 1, 1)]


def test_replace_mode_keeps_only_last_season(spark):
    f = frames(spark)
    store = fresh_store(spark, "golden_replace")
    gold_job(store, f, 2021, mode="replace")
    gold_job(store, f, 2022, mode="replace")
    assert [tuple(r) for r in store.read("gold", "driver_standings").collect()] == [
        ("Eli Voss", 25.0, 1, 1)]
