"""Season tables in gold: standings of every season, totals at several levels, and standings over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators.dedupe import keep_first
from paddock.operators.ranking import countback_order
from paddock.plans.gold import season_totals, weekend_points
from paddock.plans.silver import SPECS, SilverFrames, clean, fresh_store
from paddock.session import cut_lineage
from paddock.sources.datasets import read_table
from paddock.sources.parts import replace_parts
from paddock.sources.tables import LayerStore

FEEDS = ("results", "sprint_results")
EVERY_SEASON = "standings_every_season"


def standings_by_season(results: DataFrame, sprint_results: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """The standings of every season of ``races``, each numbered from 1 in countback order."""
    totals = season_totals(weekend_points(results, sprint_results), races, drivers, None)
    order = Window.partitionBy("year").orderBy(*countback_order(last=[F.col("driver_name").asc_nulls_last()]))
    return totals.select("year", F.row_number().over(order).alias("standing"), "driver_name", "points", "wins", "podiums")


def refresh_seasons(store: LayerStore, feeds: dict[str, DataFrame], arrived: dict[str, DataFrame], races: DataFrame,
                    drivers: DataFrame) -> DataFrame:
    """Bring the stored standings up to date with the bronze rows ``arrived``, and return them.

    ``feeds`` has all bronze rows, those of ``arrived`` included. A season is
    touched if one of its races has a new row or an earlier version of a result
    that has one. Only touched seasons are computed, from the results that ever
    belonged to them, and only their files are replaced.
    """
    spark, path = store.spark, f"{store.table_dir('gold', EVERY_SEASON)}/seasons"
    touched = None
    for name in FEEDS:
        key = SPECS[name].keys[0]
        changed = feeds[name].join(arrived[name].select(key).distinct(), key, "left_semi").select(F.col("raceId").alias("race_id"))
        touched = changed if touched is None else touched.union(changed)
    years = cut_lineage(races.join(touched.distinct(), "race_id", "left_semi").select("year").distinct())
    if not years.isEmpty():
        in_touched = cut_lineage(races.join(F.broadcast(years), "year", "left_semi"))
        frames = {}
        for name in FEEDS:
            key, race = SPECS[name].keys[0], in_touched.select(F.col("race_id").alias("raceId"))
            ever = feeds[name].join(race, "raceId", "left_semi").select(key).distinct()
            frames[name] = clean(feeds[name].join(ever, key, "left_semi"), name)
        rows = standings_by_season(*[frames[name] for name in FEEDS], in_touched, drivers)
        # a season that lost all its rows still replaces its old ones, by a row without a standing
        replace_parts(years.join(rows, "year", "left"), path, "year")
        store.register_path("gold", EVERY_SEASON, path)
    if not store.exists("gold", EVERY_SEASON):
        return standings_by_season(*[clean(feeds[name], name) for name in FEEDS], races, drivers).limit(0)
    return store.read("gold", EVERY_SEASON).where("standing is not null") \
        .select(F.col("year").cast("int").alias("year"), "standing", "driver_name", "points", "wins", "podiums")


def totals_per_driver_in_team(results: DataFrame, sprint_results: DataFrame, races: DataFrame) -> DataFrame:
    """Each season's totals per driver within a team, with the races that it adds to each level above.

    A race counts at the first of its rows in a group: ``races`` has those of the
    driver in the team, and ``driver_races``, ``team_races`` and ``season_races``
    add up to the different races of a driver, a team and a season. So no step
    holds a copy of the rows for every level.
    """
    entry = ["race_id", "driver_id", "constructor_id", "points"]
    rows = results.select(*entry, "position").unionByName(sprint_results.select(*entry, F.lit(None).cast("int").alias("position"))) \
        .join(races.select("race_id", "year"), "race_id")
    race, total = ["race_id", "year"], ["year", "constructor_id", "driver_id"]
    # joining, ordering and adding up are dealt to tasks of their own, so that none holds the rows for all three
    rows = rows.repartition(*race)
    # the first three windows share one order of the rows
    firsts = {"season_races": (race, ["constructor_id", "driver_id", "points"]), "team_races": ([*race, "constructor_id"], ["driver_id", "points"]),
              "races": ([*race, "constructor_id", "driver_id"], ["points"]), "driver_races": ([*race, "driver_id"], ["constructor_id"])}
    for name, (group, order) in firsts.items():
        rows = rows.withColumn(name, F.row_number().over(Window.partitionBy(*group).orderBy(*order)) == 1)
    return rows.repartition(*total).groupBy(*total).agg(
        F.sum(F.col("points").cast("double")).alias("points"), F.count_if(F.col("position") == 1).alias("wins"),
        F.count_if(F.col("position").between(1, 3)).alias("podiums"), *[F.count_if(name).alias(name) for name in firsts])


def totals_by_level(results: DataFrame, sprint_results: DataFrame, races: DataFrame) -> DataFrame:
    """Each season's totals per driver within a team, per driver, per team and for all.

    Sprints add points, races and drivers, but no wins or podiums; they count
    without a race result too. Rows of unknown races do not.
    """
    in_team = cut_lineage(totals_per_driver_in_team(results, sprint_results, races))

    def total(level: str, *ids: str) -> DataFrame:
        return in_team.groupBy("year", *ids).agg(
            F.lit(level).alias("level"), *[F.sum(c).alias(c) for c in ("points", "wins", "podiums")],
            F.sum(f"{level}_races").alias("races"), F.count_distinct("driver_id").alias("drivers"))

    levels = in_team.withColumns({"level": F.lit("driver_in_team"), "drivers": F.col("driver_id").isNotNull().cast("long")})
    for upper in (total("driver", "driver_id"), total("team", "constructor_id"), total("season")):
        levels = levels.unionByName(upper, allowMissingColumns=True)
    return levels.select("year", "level", "constructor_id", "driver_id", F.coalesce("points", F.lit(0.0)).alias("points"),
                         "wins", "podiums", "races", "drivers")


def _versions(bronze: DataFrame, name: str) -> DataFrame:
    """Each result's deliveries with the time from which and until which they were the latest."""
    key = SPECS[name].keys[0]
    others = [c for c in bronze.columns if c not in (key, "ingestion_date")]
    deliveries = keep_first(bronze, [key, "ingestion_date"], [F.col(c).desc_nulls_last() for c in others])
    until = F.lead("ingestion_date").over(Window.partitionBy(key).orderBy("ingestion_date"))
    return deliveries.select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), F.col(key).alias("id"),
                             "points", "position", F.lit(name).alias("feed"), F.col("ingestion_date").alias("since"), until.alias("until"))


def standings_history(results: DataFrame, sprint_results: DataFrame, races: DataFrame) -> DataFrame:
    """Every version of each driver's season totals, with the period in which it held.

    What a driver's weekend was worth is worked out for each moment at which one
    of its bronze rows came or was replaced. The differences from one such moment
    to the next, added up over a season, give the totals at every moment.
    """
    weekend = ["race_id", "driver_id"]
    versions = cut_lineage(_versions(results, "results").unionByName(_versions(sprint_results, "sprint_results")))
    moments = versions.select(*weekend, F.col("since").alias("at")).unionByName(
        versions.where("until is not null").select(*weekend, F.col("until").alias("at"))).distinct()
    race = F.col("feed") == "results"
    # few versions per driver and race: of the race the lowest result id counts, of the sprint all rows
    worth = moments.join(versions, weekend, "left").where((F.col("since") <= F.col("at")) & (
        F.col("until").isNull() | (F.col("at") < F.col("until")))).groupBy(*weekend, "at").agg(
            F.min_by(F.struct("points", "position"), F.when(race, F.col("id"))).alias("race"),
            F.collect_list(F.when(~race, F.coalesce("points", F.lit(0.0)))).alias("sprints"))
    pairs = F.greatest(F.size("sprints"), F.lit(1))
    points = F.aggregate(F.when(F.size("sprints") > 0, F.col("sprints")).otherwise(F.array(F.lit(0.0))), F.lit(0.0),
                         lambda total, sprint: total + (F.col("race.points") + sprint).cast("float").cast("double"))
    measures = {"rows": pairs, "points": F.coalesce(points, F.lit(0.0)),
                "wins": F.when(F.col("race.position") == 1, pairs).otherwise(0),
                "podiums": F.when(F.col("race.position").between(1, 3), pairs).otherwise(0)}
    # a moment at which no row is left counts as nothing
    worth = moments.join(worth.select(*weekend, "at", *[m.alias(c) for c, m in measures.items()]), [*weekend, "at"], "left").na.fill(0)
    before = Window.partitionBy(*weekend).orderBy("at")
    changes = worth.select(*weekend, "at", *[(F.col(c) - F.coalesce(F.lag(c).over(before), F.lit(0))).alias(c) for c in measures]) \
        .join(races.select("race_id", "year"), "race_id").groupBy("year", "driver_id", "at").agg(*[F.sum(c).alias(c) for c in measures])
    in_time = Window.partitionBy("year", "driver_id").orderBy("at")
    totals = changes.select("year", "driver_id", "at", *[F.sum(c).over(in_time).alias(c) for c in measures])
    state = F.when(F.col("rows") > 0, F.struct("points", "wins", "podiums"))
    changed = totals.withColumn("state", state).withColumn("_first", F.row_number().over(in_time) == 1) \
        .withColumn("_before", F.lag("state").over(in_time)).where("_first or not (state <=> _before)")
    return changed.withColumn("valid_to", F.lead("at").over(in_time)).where("state is not null").select(
        "year", "driver_id", "points", F.col("wins").cast("long").alias("wins"), F.col("podiums").cast("long").alias("podiums"),
        F.col("at").alias("valid_from"), "valid_to")


# Report entry points over the bronze tables of a folder ----------------------

def run_standings_every_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standings of every season, stored after the first load and refreshed with all later deliveries."""
    store, frames = fresh_store(spark, "everyseason"), SilverFrames(spark, tables_dir)
    races, drivers = cut_lineage(frames["races"]), cut_lineage(frames["drivers"])
    feeds = {name: read_table(spark, tables_dir, name) for name in FEEDS}
    first = feeds["results"].agg(F.min("ingestion_date")).first()[0]
    in_first = F.lit(True) if first is None else F.col("ingestion_date") <= F.lit(first)
    begin = {name: rows.where(in_first) for name, rows in feeds.items()}
    refresh_seasons(store, begin, begin, races, drivers)
    return refresh_seasons(store, feeds, {name: rows.where(~in_first) for name, rows in feeds.items()}, races, drivers)


def run_season_totals_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every season's totals per driver within a team, driver, team and season."""
    frames = SilverFrames(spark, tables_dir)
    return totals_by_level(frames["results"], frames["sprint_results"], frames["races"])


def run_standings_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of the season totals of all drivers, stored in gold."""
    store = fresh_store(spark, "overtime")
    races = SilverFrames(spark, tables_dir)["races"]
    store.publish("gold", "standings_history", standings_history(*[read_table(spark, tables_dir, name) for name in FEEDS], races))
    return store.read("gold", "standings_history")
