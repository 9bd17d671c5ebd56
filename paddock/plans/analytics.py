"""Reports over the silver tables.

Every report is a function of silver DataFrames (see ``SilverFrames``), built
from joins, grouped aggregations and windows partitioned by race and driver, so
that no group larger than one driver's race reaches a single task. Each
``run_*`` function computes its report from the bronze tables of a folder.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions.clock import date_plus_clock, duration_ms, iso_date
from paddock.operators.ranking import countback_order, number_in_order
from paddock.plans.silver import SilverFrames

# Points for finishing positions 1 to 10 in the modern scale.
MODERN_POINTS = [25, 18, 15, 12, 10, 8, 6, 4, 2, 1]

# Weekend sessions with their date and time columns; the race uses its date text.
SESSIONS = [
    ("fp1", "fp1_date", "fp1_time"),
    ("fp2", "fp2_date", "fp2_time"),
    ("fp3", "fp3_date", "fp3_time"),
    ("quali", "quali_date", "quali_time"),
    ("sprint", "sprint_date", "sprint_time"),
    ("race", "date", "time"),
]


# Careers and seasons ---------------------------------------------------------

def driver_career_summary(drivers: DataFrame, results: DataFrame, races: DataFrame) -> DataFrame:
    """Starts, wins, podiums, points and first and last season per driver."""
    rows = results.join(races.select("race_id", "year"), "race_id", "left")
    per_driver = rows.groupBy("driver_id").agg(
        F.countDistinct("race_id").alias("starts"),
        F.count_if(F.col("position") == 1).alias("wins"),
        F.count_if(F.col("position").between(1, 3)).alias("podiums"),
        F.sum(F.col("points").cast("double")).alias("points"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    return drivers.select("driver_id", "driver_name").join(per_driver, "driver_id", "left").select(
        "driver_id", "driver_name",
        F.coalesce("starts", F.lit(0)).cast("bigint").alias("starts"),
        F.coalesce("wins", F.lit(0)).cast("bigint").alias("wins"),
        F.coalesce("podiums", F.lit(0)).cast("bigint").alias("podiums"),
        F.coalesce("points", F.lit(0.0)).alias("points"),
        "first_year", "last_year")


def season_calendar(races: DataFrame) -> DataFrame:
    """Races, sprint weekends and first and last race date per season."""
    day = iso_date("date")
    return races.groupBy("year").agg(
        F.count(F.lit(1)).alias("races"),
        F.count("sprint_date").alias("sprint_weekends"),
        F.min(day).alias("first_race"),
        F.max(day).alias("last_race"),
    )


def circuit_usage(circuits: DataFrame, races: DataFrame) -> DataFrame:
    """Races hosted and span of seasons per circuit."""
    per_circuit = races.groupBy("circuit_id").agg(
        F.count(F.lit(1)).alias("races"), F.min("year").alias("first_year"),
        F.max("year").alias("last_year"))
    return circuits.select("circuit_id", "name", "country").join(per_circuit, "circuit_id", "left") \
        .select("circuit_id", "name", "country",
                F.coalesce("races", F.lit(0)).cast("bigint").alias("races"),
                "first_year", "last_year")


def constructor_driver_lineups(results: DataFrame, races: DataFrame) -> DataFrame:
    """The sorted distinct drivers each constructor fielded in each season."""
    rows = results.join(races.select("race_id", "year"), "race_id")
    return rows.groupBy("year", "constructor_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.array_sort(F.collect_set("driver_id")).alias("drivers"),
    ).select("year", "constructor_id", F.size("drivers").cast("bigint").alias("driver_count"),
             "entries", "drivers")


def race_winners(results: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """Every position-1 result with race name, date, driver and constructor."""
    wins = results.where(F.col("position") == 1).select("race_id", "driver_id", "constructor_id")
    return (wins.join(races.select("race_id", "year", F.col("name").alias("race_name"),
                                   F.col("date").alias("race_date")), "race_id")
            .join(drivers.select("driver_id", "driver_name"), "driver_id", "left")
            .select("race_id", "year", "race_name", "race_date", "driver_id", "driver_name",
                    "constructor_id"))


def driver_age_at_first_win(results: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """Each winner's first win and age in whole years on that day."""
    wins = (results.where(F.col("position") == 1).select("race_id", "driver_id")
            .join(races.select("race_id", iso_date("date").alias("day")), "race_id")
            .where(F.col("day").isNotNull())
            .join(drivers.select("driver_id", "driver_name", "dob"), "driver_id"))
    first = wins.groupBy("driver_id").agg(
        F.min(F.struct("day", "race_id", "driver_name", "dob")).alias("w"))
    day, dob = F.col("w.day"), F.col("w.dob")
    before_birthday = (F.month(day) < F.month(dob)) | (
        (F.month(day) == F.month(dob)) & (F.dayofmonth(day) < F.dayofmonth(dob)))
    age = F.year(day) - F.year(dob) - F.when(before_birthday, 1).otherwise(0)
    return first.select("driver_id", F.col("w.driver_name").alias("driver_name"),
                        F.col("w.race_id").alias("first_win_race_id"),
                        day.alias("first_win_date"), age.cast("int").alias("age_years"))


def grid_to_finish_gain(results: DataFrame, races: DataFrame) -> DataFrame:
    """Average, best and worst places gained from grid to finish per driver and season."""
    rows = (results.where(F.col("position").isNotNull() & (F.col("grid") > 0))
            .join(races.select("race_id", "year"), "race_id")
            .withColumn("gain", F.col("grid") - F.col("position")))
    return rows.groupBy("year", "driver_id").agg(
        F.count(F.lit(1)).alias("races"), F.avg("gain").alias("avg_gain"),
        F.max("gain").alias("best_gain"), F.min("gain").alias("worst_gain"))


def retirement_causes_by_season(results: DataFrame, races: DataFrame,
                                status_codes: DataFrame) -> DataFrame:
    """Non-finishes per season and finish status; lapped finishers are not retirements."""
    rows = (results.select("race_id", "status_id")
            .join(races.select("race_id", "year"), "race_id")
            .join(status_codes.select("status_id", "status"), "status_id"))
    kept = rows.where(F.col("status").isNotNull() & (F.col("status") != "Finished")
                      & ~F.col("status").rlike(r"^\+[0-9]+ Laps?$"))
    return kept.groupBy("year", "status").agg(F.count(F.lit(1)).alias("retirements"))


def rescored_season_standings(results: DataFrame, races: DataFrame) -> DataFrame:
    """Every season re-scored with the modern points scale, ranked within the season."""
    scale = F.array(*[F.lit(p) for p in MODERN_POINTS])
    earned = F.when(F.col("position").between(1, len(MODERN_POINTS)),
                    F.element_at(scale, F.col("position"))).otherwise(0)
    rows = results.join(races.select("race_id", "year"), "race_id")
    totals = rows.groupBy("year", "driver_id").agg(
        F.sum(earned).cast("bigint").alias("rescored_points"),
        F.count_if(F.col("position") == 1).alias("wins"))
    rank = F.row_number().over(Window.partitionBy("year").orderBy(
        F.col("rescored_points").desc(), F.col("wins").desc(), F.col("driver_id").asc()))
    return totals.withColumn("season_rank", rank.cast("int"))


def season_results_grid(results: DataFrame, races: DataFrame, season: int) -> DataFrame:
    """Each driver's finishing position in every race of a season, in race order.

    Each list is put together from the driver's own races and runs of NULL
    between them. Drivers stay spread over all tasks, as their lists are long
    where a season has many races.
    """
    season_races = races.where(F.col("year") == season).select("race_id", iso_date("date").alias("d"))
    order = F.row_number().over(Window.partitionBy(F.lit(season)).orderBy(
        F.col("d").asc_nulls_last(), "race_id"))
    numbered = season_races.withColumn("race_order", order)
    race_count = numbered.count()
    per_race = (results.select("race_id", "driver_id", "position")
                .join(numbered.select("race_id", "race_order"), "race_id")
                .repartition(int(results.sparkSession.conf.get("spark.sql.shuffle.partitions")), "driver_id")
                .groupBy("driver_id", "race_order").agg(F.min("position").alias("p")))
    before = F.lag("race_order", 1, 0).over(Window.partitionBy("driver_id").orderBy("race_order"))
    per_driver = per_race.withColumn("missed", F.col("race_order") - before - 1).groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("races_entered"), F.max("race_order").alias("last"),
        F.sort_array(F.collect_list(F.struct("race_order", "missed", "p"))).alias("entered"))
    nothing = lambda times: F.array_repeat(F.lit(None).cast("int"), times)
    positions = F.concat(F.flatten(F.transform("entered", lambda e: F.concat(nothing(e["missed"]), F.array(e["p"])))),
                         nothing(F.lit(race_count) - F.col("last")))
    return per_driver.select("driver_id", F.col("races_entered").cast("bigint").alias("races_entered"),
                       positions.alias("positions"))


def standings_progression(points: DataFrame, races: DataFrame, drivers: DataFrame,
                          season: int) -> DataFrame:
    """Each driver's running season points, race by race."""
    season_races = races.where(F.col("year") == season).select("race_id", iso_date("date").alias("d"))
    order = F.row_number().over(Window.partitionBy(F.lit(season)).orderBy(
        F.col("d").asc_nulls_last(), "race_id"))
    numbered = season_races.withColumn("race_order", order.cast("int")).drop("d")
    rows = (points.join(numbered, "race_id")
            .join(drivers.select("driver_id"), "driver_id", "left_semi"))
    per_race = rows.groupBy("driver_id", "race_order").agg(
        F.sum(F.col("points").cast("double")).alias("race_points"))
    running = F.sum(F.coalesce("race_points", F.lit(0.0))).over(
        Window.partitionBy("driver_id").orderBy("race_order")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cumulative = per_race.withColumn("cumulative_points", running).drop("race_points")
    return rows.join(cumulative, ["driver_id", "race_order"]).select(
        "race_id", "race_order", "driver_id", "points", "cumulative_points")


def constructor_season_standings(results: DataFrame, sprint_results: DataFrame, races: DataFrame,
                                 constructors: DataFrame, season: int) -> DataFrame:
    """A season's constructor standings; sprint rows add points only."""
    season_races = races.where(F.col("year") == season).select("race_id")
    race_rows = results.select("race_id", "constructor_id", "points", "position")
    sprint_rows = sprint_results.select("race_id", "constructor_id", "points",
                                        F.lit(None).cast("int").alias("position"))
    rows = (race_rows.unionByName(sprint_rows).join(season_races, "race_id")
            .join(constructors.select("constructor_id", "name"), "constructor_id"))
    totals = rows.groupBy("constructor_id", "name").agg(
        F.sum(F.col("points").cast("double")).alias("points"),
        F.count_if(F.col("position") == 1).alias("wins"),
        F.count_if(F.col("position") == 2).alias("seconds"),
        F.count_if(F.col("position") == 3).alias("thirds"))
    order = countback_order(last=[F.col("constructor_id").asc()])
    numbered = number_in_order(totals, order, "standing")
    return numbered.select("standing", "constructor_id", "name", "points", "wins",
                           (F.col("wins") + F.col("seconds") + F.col("thirds")).alias("podiums")) \
        .orderBy("standing")


# Laps and pit stops ------------------------------------------------------------

def fastest_lap_per_race(lap_times: DataFrame) -> DataFrame:
    """The fastest timed lap of every race; ties give several rows."""
    timed = lap_times.where(F.col("milliseconds").isNotNull()) \
        .select("race_id", "driver_id", "lap", "milliseconds")
    best = timed.groupBy("race_id").agg(F.min("milliseconds").alias("milliseconds"))
    return timed.join(best, ["race_id", "milliseconds"]).select(
        "race_id", "driver_id", "lap", "milliseconds")


def laps_led(lap_times: DataFrame) -> DataFrame:
    """Laps at position 1 per driver and race, with the first and last led lap."""
    return lap_times.where(F.col("position") == 1).groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("laps_led"), F.min("lap").alias("first_led"),
        F.max("lap").alias("last_led"))


def lap_position_changes(lap_times: DataFrame) -> DataFrame:
    """Places gained and lost lap over lap per driver and race."""
    w = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    prev_lap, prev_pos = F.lag("lap").over(w), F.lag("position").over(w)
    step = F.when((prev_lap == F.col("lap") - 1) & prev_pos.isNotNull()
                  & F.col("position").isNotNull(), prev_pos - F.col("position"))
    rows = lap_times.select("race_id", "driver_id", "lap", "position").withColumn("step", step)
    return rows.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("laps"),
        F.coalesce(F.sum(F.when(F.col("step") > 0, F.col("step"))), F.lit(0)).cast("bigint")
        .alias("gained"),
        F.coalesce(F.sum(F.when(F.col("step") < 0, -F.col("step"))), F.lit(0)).cast("bigint")
        .alias("lost"))


def lap_time_consistency(lap_times: DataFrame) -> DataFrame:
    """Lap count, mean, sample spread and best lap per driver and race, lap 1 left out."""
    rows = lap_times.where((F.col("lap") != 1) & F.col("milliseconds").isNotNull())
    return rows.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("laps"), F.avg("milliseconds").alias("mean_ms"),
        F.stddev_samp("milliseconds").alias("stddev_ms"), F.min("milliseconds").alias("best_ms"))


def with_gaps(laps: DataFrame) -> DataFrame:
    """``laps`` with ``cumulative_ms``, a driver's race time so far, and ``gap_ms`` to the fastest of that lap.

    Both are NULL where an earlier lap has no time. Rows are dealt by race once;
    running times and leaders are found there.
    """
    timed = F.when(F.col("lap") >= 1, F.col("milliseconds").cast("bigint"))
    w = Window.partitionBy("race_id", "driver_id").orderBy("lap").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = laps.repartition("race_id").withColumn("_timed", F.count(timed).over(w)).withColumn("_sum", F.sum(timed).over(w)) \
        .withColumn("cumulative_ms", F.when((F.col("lap") >= 1) & (F.col("_timed") == F.col("lap")), F.col("_sum"))).drop("_timed", "_sum")
    return running.withColumn("gap_ms", F.col("cumulative_ms") - F.min("cumulative_ms").over(Window.partitionBy("race_id", "lap")))


def gap_to_leader_by_lap(lap_times: DataFrame) -> DataFrame:
    """Running race time per driver and lap, and the gap to the fastest running time."""
    return with_gaps(lap_times.select("race_id", "driver_id", "lap", "milliseconds")).where("cumulative_ms is not null") \
        .select("race_id", "driver_id", "lap", "cumulative_ms", "gap_ms")


def pit_stop_summary(pit_stops: DataFrame) -> DataFrame:
    """Stops and their total, shortest and longest durations per driver and race."""
    return pit_stops.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("stops"),
        F.sum(F.col("milliseconds").cast("bigint")).alias("total_ms"),
        F.min("milliseconds").alias("shortest_ms"), F.max("milliseconds").alias("longest_ms"))


def fastest_pit_stop_by_constructor_season(pit_stops: DataFrame, results: DataFrame,
                                           races: DataFrame) -> DataFrame:
    """Stop count and fastest stop per constructor and season."""
    rows = (pit_stops.select("race_id", "driver_id", "milliseconds")
            .join(results.select("race_id", "driver_id", "constructor_id"), ["race_id", "driver_id"])
            .join(races.select("race_id", "year"), "race_id"))
    return rows.groupBy("year", "constructor_id").agg(
        F.count(F.lit(1)).alias("stops"), F.min("milliseconds").alias("fastest_ms"))


def stint_lengths(pit_stops: DataFrame, results: DataFrame) -> DataFrame:
    """Stints between pit stops per driver and race, with first and last lap."""
    race_laps = results.groupBy("race_id", "driver_id").agg(F.max("laps").alias("laps")) \
        .where(F.col("laps") > 0)
    stops = (pit_stops.where(F.col("lap").isNotNull()).select("race_id", "driver_id", "lap")
             .distinct()
             .join(race_laps, ["race_id", "driver_id"])
             .where((F.col("lap") >= 1) & (F.col("lap") <= F.col("laps") - 1))
             .select("race_id", "driver_id", F.col("lap").alias("end_lap")))
    finish = race_laps.select("race_id", "driver_id", F.col("laps").alias("end_lap"))
    ends = stops.unionByName(finish)
    w = Window.partitionBy("race_id", "driver_id").orderBy("end_lap")
    return ends.select(
        "race_id", "driver_id",
        F.row_number().over(w).cast("int").alias("stint_no"),
        (F.coalesce(F.lag("end_lap").over(w), F.lit(0)) + 1).cast("int").alias("start_lap"),
        F.col("end_lap").cast("int").alias("end_lap"),
    ).withColumn("stint_laps", (F.col("end_lap") - F.col("start_lap") + 1).cast("int"))


def pit_stop_duration_outliers(pit_stops: DataFrame, factor: float = 3.0) -> DataFrame:
    """Stops longer than ``factor`` times their race's median stop.

    The exact median comes from a per-race histogram of durations: rows are
    first counted per (race, duration), so a race with very many stops shrinks
    to its distinct durations before any window runs.
    """
    timed = pit_stops.where(F.col("milliseconds").isNotNull())
    hist = timed.groupBy("race_id", "milliseconds").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("race_id").orderBy("milliseconds")
    cum = hist.select("race_id", "milliseconds", "c",
                      F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
                      .alias("upto"),
                      F.sum("c").over(Window.partitionBy("race_id")).alias("n"))
    lo = (F.col("n") + 1) / 2
    low_rank, high_rank = F.floor(lo), F.ceil(lo)

    def covers(k):
        return (F.col("upto") >= k) & (F.col("upto") - F.col("c") < k)

    medians = cum.groupBy("race_id").agg(
        ((F.max(F.when(covers(low_rank), F.col("milliseconds")))
          + F.max(F.when(covers(high_rank), F.col("milliseconds")))) / 2.0).alias("race_median"))
    return (timed.join(medians, "race_id")
            .where(F.col("milliseconds") > factor * F.col("race_median"))
            .select("race_id", "driver_id", "stop", "milliseconds", "race_median"))


# Qualifying ---------------------------------------------------------------------

def qualifying_best_time(qualifying: DataFrame) -> DataFrame:
    """Best valid session time in milliseconds per qualifying entry."""
    times = F.array(*[F.struct(duration_ms(q, allow_hours=False, require_minutes=True).alias("ms"),
                               F.lit(i).alias("i"), F.lit(q).alias("session"))
                      for i, q in enumerate(["q1", "q2", "q3"])])
    valid = F.filter(times, lambda t: t["ms"].isNotNull())
    # smallest time first; on equal times the later session first
    best = F.get(F.array_sort(valid, lambda a, b: F.when(a["ms"] < b["ms"], -1)
                              .when(a["ms"] > b["ms"], 1)
                              .otherwise(b["i"] - a["i"])), F.lit(0))
    return qualifying.select("qualify_id", "race_id", "driver_id",
                             best["ms"].alias("best_ms"), best["session"].alias("best_session"))


def pole_positions(qualifying: DataFrame, drivers: DataFrame) -> DataFrame:
    """Pole positions per driver."""
    poles = qualifying.where(F.col("position") == 1).groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("poles"), F.countDistinct("race_id").alias("pole_races"))
    return poles.join(drivers.select("driver_id", "driver_name"), "driver_id", "left").select(
        "driver_id", "driver_name", "poles", "pole_races")


# Sessions -------------------------------------------------------------------------

def session_schedule_long(races: DataFrame) -> DataFrame:
    """One row per race and session with its date, time text and start timestamp."""
    entries = []
    for session, day_col, time_col in SESSIONS:
        day = iso_date(day_col) if day_col == "date" else F.col(day_col)
        entries.append(F.struct(F.lit(session).alias("session"), day.alias("session_date"),
                                F.col(time_col).alias("session_time")))
    long = races.select("race_id", F.explode(F.array(*entries)).alias("s")).select("race_id", "s.*")
    return long.where(F.col("session_date").isNotNull()).withColumn(
        "starts_at", date_plus_clock("session_date", "session_time"))


# Drivers and data quality -------------------------------------------------------

@F.pandas_udf(T.StringType())
def nfc(names: pd.Series) -> pd.Series:
    """Unicode NFC form of each text, so composed and decomposed accents compare equal."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))


def namesake_drivers(drivers: DataFrame) -> DataFrame:
    """Display names held by more than one driver id, compared in NFC form."""
    named = drivers.where(F.col("driver_name").isNotNull()) \
        .select(nfc("driver_name").alias("driver_name"), "driver_id")
    groups = named.groupBy("driver_name").agg(
        F.countDistinct("driver_id").alias("ids"),
        F.array_sort(F.collect_set("driver_id")).alias("driver_ids"))
    return groups.where(F.col("ids") > 1)


def orphan_results(results: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """Results whose driver or race is missing from silver."""
    known_drivers = drivers.select("driver_id", F.lit(True).alias("_d")).distinct()
    known_races = races.select("race_id", F.lit(True).alias("_r")).distinct()
    rows = (results.select("result_id", "race_id", "driver_id")
            .join(known_drivers, "driver_id", "left").join(known_races, "race_id", "left"))
    return rows.select("result_id", "race_id", "driver_id",
                       F.col("_d").isNull().alias("missing_driver"),
                       F.col("_r").isNull().alias("missing_race")) \
        .where(F.col("missing_driver") | F.col("missing_race"))


def results_durations_ms(results: DataFrame) -> DataFrame:
    """Race times, gaps and fastest-lap times of results in milliseconds."""
    time_ms = duration_ms("time")
    return results.select(
        "result_id", time_ms.alias("time_ms"),
        F.when(time_ms.isNotNull(), F.trim(F.col("time")).startswith("+")).alias("is_gap"),
        duration_ms("fastest_lap_time").alias("fastest_lap_ms"))


def teammate_head_to_head(results: DataFrame) -> DataFrame:
    """How often each driver finished ahead of or behind each teammate.

    Teammates are rows of one constructor at one race; a car maker enters a
    handful of cars per race, so the pairs per race stay few and the join is
    on the full (race_id, constructor_id) key.
    """
    cars = results.select("race_id", "constructor_id", "driver_id", "position_order")
    mate = cars.select("race_id", "constructor_id", F.col("driver_id").alias("teammate_id"),
                       F.col("position_order").alias("mate_order"))
    pairs = cars.join(mate, ["race_id", "constructor_id"]) \
        .where(F.col("driver_id") != F.col("teammate_id"))
    return pairs.groupBy("driver_id", "teammate_id").agg(
        F.count(F.lit(1)).alias("races"),
        F.count_if(F.col("position_order") < F.col("mate_order")).alias("ahead"),
        F.count_if(F.col("position_order") > F.col("mate_order")).alias("behind"))


# Report entry points over the bronze tables of a folder --------------------------

def _frames(spark: SparkSession, tables_dir: str) -> SilverFrames:
    return SilverFrames(spark, tables_dir)


def run_driver_career_summary(spark, tables_dir):
    """Career totals per driver."""
    f = _frames(spark, tables_dir)
    return driver_career_summary(f["drivers"], f["results"], f["races"])


def run_season_calendar(spark, tables_dir):
    """Races, sprint weekends and date span per season."""
    return season_calendar(_frames(spark, tables_dir)["races"])


def run_circuit_usage(spark, tables_dir):
    """Races hosted per circuit."""
    f = _frames(spark, tables_dir)
    return circuit_usage(f["circuits"], f["races"])


def run_constructor_driver_lineups(spark, tables_dir):
    """Drivers fielded per constructor and season."""
    f = _frames(spark, tables_dir)
    return constructor_driver_lineups(f["results"], f["races"])


def run_race_winners(spark, tables_dir):
    """The winner of every race."""
    f = _frames(spark, tables_dir)
    return race_winners(f["results"], f["races"], f["drivers"])


def run_driver_age_at_first_win(spark, tables_dir):
    """First win and age on that day per winner."""
    f = _frames(spark, tables_dir)
    return driver_age_at_first_win(f["results"], f["races"], f["drivers"])


def run_grid_to_finish_gain(spark, tables_dir):
    """Places gained from grid to finish per driver and season."""
    f = _frames(spark, tables_dir)
    return grid_to_finish_gain(f["results"], f["races"])


def run_retirement_causes_by_season(spark, tables_dir):
    """Non-finishes per season and status."""
    f = _frames(spark, tables_dir)
    return retirement_causes_by_season(f["results"], f["races"], f["status_codes"])


def run_rescored_season_standings(spark, tables_dir):
    """Every season re-scored with modern points."""
    f = _frames(spark, tables_dir)
    return rescored_season_standings(f["results"], f["races"])


def run_season_results_grid(spark, tables_dir, season: int = 2024):
    """The 2024 results grid."""
    f = _frames(spark, tables_dir)
    return season_results_grid(f["results"], f["races"], season)


def run_standings_progression(spark, tables_dir, season: int = 2024):
    """Running 2024 points per driver."""
    from paddock.plans.gold import weekend_points
    f = _frames(spark, tables_dir)
    points = weekend_points(f["results"], f["sprint_results"])
    return standings_progression(points, f["races"], f["drivers"], season)


def run_constructor_season_standings(spark, tables_dir, season: int = 2024):
    """2024 constructor standings."""
    f = _frames(spark, tables_dir)
    return constructor_season_standings(f["results"], f["sprint_results"], f["races"],
                                        f["constructors"], season)


def run_fastest_lap_per_race(spark, tables_dir):
    """Fastest lap of every race."""
    return fastest_lap_per_race(_frames(spark, tables_dir)["lap_times"])


def run_laps_led(spark, tables_dir):
    """Laps led per driver and race."""
    return laps_led(_frames(spark, tables_dir)["lap_times"])


def run_lap_position_changes(spark, tables_dir):
    """Places gained and lost per driver and race."""
    return lap_position_changes(_frames(spark, tables_dir)["lap_times"])


def run_lap_time_consistency(spark, tables_dir):
    """Lap-time spread per driver and race."""
    return lap_time_consistency(_frames(spark, tables_dir)["lap_times"])


def run_gap_to_leader_by_lap(spark, tables_dir):
    """Running time and gap to the leader per lap."""
    return gap_to_leader_by_lap(_frames(spark, tables_dir)["lap_times"])


def run_pit_stop_summary(spark, tables_dir):
    """Pit stops per driver and race."""
    return pit_stop_summary(_frames(spark, tables_dir)["pit_stops"])


def run_fastest_pit_stop_by_constructor_season(spark, tables_dir):
    """Fastest pit stop per constructor and season."""
    f = _frames(spark, tables_dir)
    return fastest_pit_stop_by_constructor_season(f["pit_stops"], f["results"], f["races"])


def run_stint_lengths(spark, tables_dir):
    """Stints between pit stops."""
    f = _frames(spark, tables_dir)
    return stint_lengths(f["pit_stops"], f["results"])


def run_pit_stop_duration_outliers(spark, tables_dir):
    """Pit stops over three times their race's median."""
    return pit_stop_duration_outliers(_frames(spark, tables_dir)["pit_stops"])


def run_qualifying_best_time(spark, tables_dir):
    """Best qualifying time per entry."""
    return qualifying_best_time(_frames(spark, tables_dir)["qualifying"])


def run_pole_positions(spark, tables_dir):
    """Pole positions per driver."""
    f = _frames(spark, tables_dir)
    return pole_positions(f["qualifying"], f["drivers"])


def run_session_schedule_long(spark, tables_dir):
    """One row per race weekend session."""
    return session_schedule_long(_frames(spark, tables_dir)["races"])


def run_namesake_drivers(spark, tables_dir):
    """Display names shared by several driver ids."""
    return namesake_drivers(_frames(spark, tables_dir)["drivers"])


def run_orphan_results(spark, tables_dir):
    """Results without a known driver or race."""
    f = _frames(spark, tables_dir)
    return orphan_results(f["results"], f["races"], f["drivers"])


def run_results_durations_ms(spark, tables_dir):
    """Result times in milliseconds."""
    return results_durations_ms(_frames(spark, tables_dir)["results_all_rows"])


def run_teammate_head_to_head(spark, tables_dir):
    """Head-to-head record between teammates."""
    return teammate_head_to_head(_frames(spark, tables_dir)["results"])
