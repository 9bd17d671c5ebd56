"""Silver to gold: weekend points and season standings.

Weekend points pair each race result with the sprint result of the same race
and driver (a full outer join, so either side may be missing). A season's
standings join those rows to races (for the year) and drivers (for the display
name), total the points and count first, second and third places, and order
the drivers by countback. Sprints add points but never wins or podiums.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators.ranking import countback_order, number_in_order
from paddock.plans.silver import SPECS, SilverFrames, fresh_store, load
from paddock.session import cut_lineage
from paddock.sources.datasets import read_table
from paddock.sources.tables import LayerStore

STANDINGS_TABLE = "driver_standings"


def weekend_points(results: DataFrame, sprint_results: DataFrame,
                   count_sprint_only: bool = False) -> DataFrame:
    """One row per race result and sprint result of the same race and driver.

    Matched pairs give one row each, unmatched rows of either side one row.
    ``points`` is race points plus sprint points, a missing sprint counting 0;
    it is NULL without race points, so sprint-only points are lost unless
    ``count_sprint_only`` is set, in which case each missing side counts 0 and
    only two missing sides give NULL. ``race_position`` is the race position.
    """
    race = results.select("race_id", "driver_id", F.col("points").alias("race_points"),
                          F.col("position").alias("race_position"))
    sprint = sprint_results.select("race_id", "driver_id",
                                   F.col("points").alias("sprint_points"))
    paired = race.join(sprint, ["race_id", "driver_id"], "full")
    if count_sprint_only:
        points = F.when(F.col("race_points").isNull() & F.col("sprint_points").isNull(), None) \
            .otherwise(F.coalesce("race_points", F.lit(0.0)) + F.coalesce("sprint_points", F.lit(0.0)))
    else:
        points = F.col("race_points") + F.coalesce(F.col("sprint_points"), F.lit(0.0))
    return paired.select("race_id", "driver_id", points.cast("float").alias("points"),
                         "race_position")


def season_totals(points: DataFrame, races: DataFrame, drivers: DataFrame, season: int | None,
                  group_by: Sequence[str] = ("driver_name",)) -> DataFrame:
    """Points, wins, seconds, thirds and podiums per group for one season.

    ``season=None`` keeps every season and adds ``year`` to the grouping.
    """
    season_races = races.select("race_id", "year")
    if season is not None:
        season_races = season_races.where(F.col("year") == F.lit(season))
    rows = (points.join(season_races, "race_id")
            .join(drivers.select("driver_id", "driver_name"), "driver_id"))
    keys = [*(["year"] if season is None else []), *group_by]
    return rows.groupBy(*keys).agg(
        F.sum(F.col("points").cast("double")).alias("points"),
        F.count_if(F.col("race_position") == 1).alias("wins"),
        F.count_if(F.col("race_position") == 2).alias("seconds"),
        F.count_if(F.col("race_position") == 3).alias("thirds"),
    ).withColumn("podiums", F.col("wins") + F.col("seconds") + F.col("thirds"))


def season_standings(points: DataFrame, races: DataFrame, drivers: DataFrame,
                     season: int) -> DataFrame:
    """The season's standings by display name, numbered in countback order.

    Namesakes merge; all NULL names form one group. Ties after third places
    go to the display name, ascending with NULL last.
    """
    totals = season_totals(points, races, drivers, season)
    order = countback_order(last=[F.col("driver_name").asc_nulls_last()])
    numbered = number_in_order(totals, order, "standing")
    return numbered.select("standing", "driver_name", "points", "wins", "podiums")


def standings_by_driver_id(points: DataFrame, races: DataFrame, drivers: DataFrame,
                           season: int) -> DataFrame:
    """The season's standings per driver id, so namesakes stay apart."""
    totals = season_totals(points, races, drivers, season, group_by=("driver_id",))
    names = drivers.select("driver_id", "driver_name")
    order = countback_order(last=[F.col("driver_id").asc_nulls_last()])
    numbered = number_in_order(totals, order, "standing")
    return numbered.join(names, "driver_id", "left").select(
        "standing", "driver_id", "driver_name", "points", "wins", "podiums")


def season_leaders(points: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """The standings leader of every season: year, driver_name, points, wins.

    Each season is one window partition over its per-driver totals; the filter
    on the first row lets Spark keep only the running leader before the shuffle.
    """
    totals = season_totals(points, races, drivers, None)
    order = countback_order(last=[F.col("driver_name").asc_nulls_last()])
    first = F.row_number().over(Window.partitionBy("year").orderBy(*order))
    return (totals.withColumn("_place", first).where(F.col("_place") == 1)
            .select("year", "driver_name", "points", "wins"))


def store_standings(store: LayerStore, standings: DataFrame, mode: str = "upsert") -> None:
    """Store the standings in gold: upsert on driver_name, or replace atomically."""
    stored = standings.select("driver_name", "points", "wins", "podiums")
    if mode == "upsert":
        store.upsert("gold", STANDINGS_TABLE, stored, ["driver_name"])
    elif mode == "replace":
        store.replace("gold", STANDINGS_TABLE, stored)
    else:
        raise ValueError(f"unknown mode {mode!r}")


def gold_job(store: LayerStore, frames, season: int | None = None, mode: str = "upsert",
             points: DataFrame | None = None) -> DataFrame:
    """Compute a season's standings, store them in gold and return them in order.

    ``frames`` gives the silver tables; ``points`` defaults to weekend points
    computed from them. ``season`` defaults to the current calendar year.
    """
    season = _dt.date.today().year if season is None else season
    if points is None:
        points = weekend_points(frames["results"], frames["sprint_results"])
    standings = cut_lineage(season_standings(points, frames["races"], frames["drivers"], season))
    store_standings(store, standings, mode)
    return standings.orderBy("standing")


# Report entry points over the bronze tables of a folder ----------------------

def run_silver_driver_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekend points per driver and race, upserted on (race_id, driver_id)."""
    store = fresh_store(spark, "points")
    frames = SilverFrames(spark, tables_dir)
    rows = weekend_points(frames["results"], frames["sprint_results"])
    store.upsert("silver", STANDINGS_TABLE, rows, ["race_id", "driver_id"],
                 repeated_keys="replace")
    return store.read("silver", STANDINGS_TABLE)


def run_gold_season_standings(spark: SparkSession, tables_dir: str, season: int = 2024) -> DataFrame:
    """The flagship: one season's driver standings, stored in gold, in standing order."""
    store = fresh_store(spark, "gold")
    return gold_job(store, SilverFrames(spark, tables_dir), season)


def run_gold_standings_two_seasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored gold standings after 2023 and then 2024: earlier drivers stay."""
    store = fresh_store(spark, "gold2")
    frames = SilverFrames(spark, tables_dir)
    gold_job(store, frames, 2023)
    gold_job(store, frames, 2024)
    return store.read("gold", STANDINGS_TABLE)


def run_gold_standings_replace_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored gold standings after 2023 and then 2024 in replace mode: only 2024."""
    store = fresh_store(spark, "goldr")
    frames = SilverFrames(spark, tables_dir)
    gold_job(store, frames, 2023, mode="replace")
    gold_job(store, frames, 2024, mode="replace")
    return store.read("gold", STANDINGS_TABLE)


def run_gold_rerun_same_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored gold standings after two runs for 2024: a NULL name is inserted twice."""
    store = fresh_store(spark, "goldx")
    frames = SilverFrames(spark, tables_dir)
    gold_job(store, frames, 2024)
    gold_job(store, frames, 2024)
    return store.read("gold", STANDINGS_TABLE)


def run_standings_counting_sprint_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2024 standings where sprint points count even without a race result."""
    frames = SilverFrames(spark, tables_dir)
    points = weekend_points(frames["results"], frames["sprint_results"], count_sprint_only=True)
    return season_standings(points, frames["races"], frames["drivers"], 2024).orderBy("standing")


def run_driver_standings_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2024 standings per driver id."""
    frames = SilverFrames(spark, tables_dir)
    points = weekend_points(frames["results"], frames["sprint_results"])
    return standings_by_driver_id(points, frames["races"], frames["drivers"], 2024) \
        .orderBy("standing")


def run_season_champions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The standings leader of every season in the data."""
    frames = SilverFrames(spark, tables_dir)
    points = weekend_points(frames["results"], frames["sprint_results"])
    return season_leaders(points, frames["races"], frames["drivers"])


def run_layered_in_order(spark: SparkSession, tables_dir: str, season: int = 2024,
                         store: LayerStore | None = None) -> DataFrame:
    """The whole chain in dependency order, every layer stored.

    Silver drivers, races, results and sprint results (each from its complete
    bronze table), then weekend points, then the season's gold standings.
    Any failing step raises and stops the run.
    """
    store = store or fresh_store(spark, "layered")
    store.ensure_layers()
    for name in ("drivers", "races", "results", "sprint_results"):
        load(store, name, read_table(spark, tables_dir, name))
    frames = SilverFrames(spark, tables_dir, store)
    rows = weekend_points(frames["results"], frames["sprint_results"])
    store.upsert("silver", STANDINGS_TABLE, rows, ["race_id", "driver_id"],
                 repeated_keys="replace")
    return gold_job(store, frames, season, points=store.read("silver", STANDINGS_TABLE))


def full_refresh(store: LayerStore, reload_bronze, season: int) -> LayerStore:
    """Discard every layer table and load checkpoint, then rebuild from scratch.

    The layer schemas are dropped with their table names, and the rebuild
    moves to a fresh root, so old data, old versions and old stream
    checkpoints are left behind together and no stale or duplicate row can
    survive. ``reload_bronze(new_store)`` fills bronze again; silver, weekend
    points and gold for ``season`` follow. Returns the new store.
    """
    store.drop_all()
    fresh = LayerStore(store.spark, f"{store.root}-refresh-{uuid.uuid4().hex[:8]}", store.prefix)
    fresh.ensure_layers()
    reload_bronze(fresh)
    for name in ("drivers", "races", "results", "sprint_results"):
        load(fresh, name, fresh.read("bronze", SPECS[name].bronze))
    frames = SilverFrames(fresh.spark, None, fresh)
    rows = weekend_points(frames["results"], frames["sprint_results"])
    fresh.upsert("silver", STANDINGS_TABLE, rows, ["race_id", "driver_id"], repeated_keys="replace")
    gold_job(fresh, frames, season, points=fresh.read("silver", STANDINGS_TABLE))
    return fresh


def run_full_refresh(spark: SparkSession, tables_dir: str, season: int = 2024) -> DataFrame:
    """Gold standings after earlier runs left stale rows and a full refresh rebuilt all layers."""
    store = fresh_store(spark, "refresh")
    frames = SilverFrames(spark, tables_dir, store)
    bulk = read_table(spark, tables_dir, "results")
    first = bulk.agg(F.min("ingestion_date").alias("_first"))
    load(store, "results", bulk.join(F.broadcast(first),
                                     bulk["ingestion_date"] == first["_first"], "left_semi"))
    load(store, "results", bulk)
    gold_job(store, frames, season - 1)
    gold_job(store, frames, season)

    def reload_bronze(target: LayerStore) -> None:
        for name in ("drivers", "races", "results", "sprint_results"):
            target.publish("bronze", name, read_table(spark, tables_dir, name))

    return full_refresh(store, reload_bronze, season).read("gold", STANDINGS_TABLE)
