"""Form reports: team progress and the lead over a season, places won on Sunday, tyre wear and close fights.

All work on silver tables. Windows run per season and team, or per race and
driver; nothing needs the whole history in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.clock import iso_date
from paddock.plans.analytics import gap_to_leader_by_lap, stint_lengths
from paddock.plans.gold import weekend_points
from paddock.plans.silver import SilverFrames

# Two cars are close within this many milliseconds; a battle lasts this many laps.
CLOSE_MS, BATTLE_LAPS = 1000, 3


def race_order(races: DataFrame, date: Column | None = None) -> DataFrame:
    """``race_id``, ``year`` and the race's number within its year, by date, then id."""
    date = iso_date("date") if date is None else date
    by_date = Window.partitionBy("year").orderBy(date.asc_nulls_last(), "race_id")
    return races.select("race_id", "year", F.row_number().over(by_date).cast("int").alias("race_order"))


def constructor_standings_progression(results: DataFrame, sprint_results: DataFrame, races: DataFrame,
                                      constructors: DataFrame) -> DataFrame:
    """Each constructor's points per race, sprint included, and its running total in the season."""
    cars = results.select("race_id", "constructor_id", "points") \
        .unionByName(sprint_results.select("race_id", "constructor_id", "points")) \
        .join(constructors.select("constructor_id"), "constructor_id", "left_semi")
    per_race = cars.groupBy("race_id", "constructor_id").agg(
        F.coalesce(F.sum(F.col("points").cast("double")), F.lit(0.0)).alias("points"))
    so_far = Window.partitionBy("year", "constructor_id").orderBy("race_order") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_race.join(race_order(races), "race_id").select(
        "year", "race_order", "race_id", "constructor_id", "points", F.sum("points").over(so_far).alias("cumulative_points"))


def championship_lead(points: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """The leader of every season after each race, the margin, and whether the lead changed hands.

    A driver's total holds from one of their races to the next. Such a span is
    laid out in blocks of 1, 2, 4, ... races, and each block keeps its two best
    totals; a race then looks up the few blocks that hold it. This needs
    neither a total for every driver after every race nor points that only grow.
    """
    numbered = race_order(races, F.col("date"))
    per_race = points.join(drivers.select("driver_id"), "driver_id", "left_semi").join(numbered, "race_id") \
        .groupBy("year", "driver_id", "race_order").agg(
            F.coalesce(F.sum(F.col("points").cast("double")), F.lit(0.0)).alias("points"),
            F.count_if(F.col("race_position") == 1).alias("wins"))
    driver = Window.partitionBy("year", "driver_id").orderBy("race_order")
    so_far = driver.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = numbered.groupBy("year").agg(F.max("race_order").alias("last"))
    spans = per_race.join(last, "year").select(
        "year", "driver_id", F.sum("points").over(so_far).alias("total"), F.sum("wins").over(so_far).alias("wins"),
        F.col("race_order").alias("first"), F.coalesce(F.lead("race_order").over(driver), F.col("last") + 1).alias("next"))

    def blocks(level: Column) -> Column:
        """The span's own blocks of 2^level races: at most one at each end."""
        size = F.pow(F.lit(2.0), level)
        low, high = F.ceil(F.col("first") / size), F.floor(F.col("next") / size)
        at = lambda block: F.struct(level.alias("level"), block.cast("long").alias("block"))
        return F.filter(F.array(F.when((low < high) & (low % 2 == 1), at(low)),
                                F.when((low + low % 2 < high) & (high % 2 == 1), at(high - 1))), lambda b: b.isNotNull())

    levels = F.sequence(F.lit(0), F.floor(F.log2(F.col("next") - F.col("first") + 0.5)).cast("int"))
    placed = spans.withColumn("b", F.explode(F.flatten(F.transform(levels, blocks)))).select("*", "b.*").drop("b")
    best = [F.desc("total"), F.desc("wins"), F.asc("driver_id")]

    def two_best(rows: DataFrame, *keys: str) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(*best))
        return rows.withColumn("place", place).where("place <= 2")

    held = two_best(placed, "year", "level", "block").select("year", "level", "block", "driver_id", "total", "wins")
    asked = numbered.join(last, "year").withColumn("level", F.explode(F.sequence(
        F.lit(0), F.floor(F.log2(F.col("last") + 0.5)).cast("int")))) \
        .withColumn("block", F.floor(F.col("race_order") / F.pow(F.lit(2.0), F.col("level"))).cast("long"))
    leads = two_best(asked.join(held, ["year", "level", "block"]), "year", "race_order", "race_id") \
        .groupBy("year", "race_order", "race_id").agg(
            F.max(F.when(F.col("place") == 1, F.col("driver_id"))).alias("leader_id"),
            F.max(F.when(F.col("place") == 1, F.col("total"))).alias("leader_points"),
            F.max(F.when(F.col("place") == 2, F.col("total"))).alias("second"))
    before = F.lag("leader_id").over(Window.partitionBy("year").orderBy("race_order"))
    return leads.select("year", "race_order", "race_id", "leader_id", "leader_points",
                        (F.col("leader_points") - F.col("second")).alias("margin"),
                        F.coalesce(before != F.col("leader_id"), F.lit(False)).alias("lead_changed"))


def qualifying_to_race_delta(qualifying: DataFrame, results: DataFrame, races: DataFrame) -> DataFrame:
    """Mean places gained from qualifying to the finishing order, per driver and season."""
    started = qualifying.where("position is not null").groupBy("race_id", "driver_id").agg(
        F.min_by("position", "qualify_id").alias("qualified"))
    return results.join(started, ["race_id", "driver_id"]).join(races.select("race_id", "year"), "race_id") \
        .groupBy("year", "driver_id").agg(F.count(F.lit(1)).alias("races"),
                                          F.avg(F.col("qualified") - F.col("position_order")).alias("avg_delta"))


def stint_pace_degradation(stints: DataFrame, lap_times: DataFrame) -> DataFrame:
    """Milliseconds lost per lap in each stint, by least squares over its inner laps.

    A stint's first and last lap hold the start or the pit lane and are left
    out; a stint needs two more timed laps.
    """
    inner = (F.col("lap") > F.col("start_lap")) & (F.col("lap") < F.col("end_lap"))
    timed = lap_times.where("milliseconds is not null").select("race_id", "driver_id", "lap", "milliseconds")
    slope = F.regr_slope(F.col("milliseconds"), F.col("lap"))
    return timed.join(stints, ["race_id", "driver_id"]).where(inner).groupBy("race_id", "driver_id", "stint_no").agg(
        F.count(F.lit(1)).alias("laps"), F.avg("milliseconds").alias("mean_ms"),
        F.when(F.abs(slope) <= 0.001, 0.0).otherwise(slope).alias("slope_ms")).where("laps >= 2")


def on_track_battles(gaps: DataFrame, close_ms: int = CLOSE_MS, least_laps: int = BATTLE_LAPS) -> DataFrame:
    """Runs of laps at which the same two drivers are within ``close_ms`` of each other.

    Each car of a lap only meets those that follow it within ``close_ms``, not
    all others. All steps keep the rows of a race together.
    """
    behind = Window.partitionBy("race_id", "lap").orderBy("cumulative_ms").rangeBetween(Window.currentRow, close_ms)
    near = F.collect_list(F.struct(F.col("driver_id").alias("id"), F.col("cumulative_ms").alias("ms"))).over(behind)
    cars = gaps.withColumn("near", near).select("race_id", "lap", "driver_id", F.col("cumulative_ms").alias("ms"), F.explode("near").alias("other"))
    gap = F.col("other.ms") - F.col("ms")
    # cars with equal times meet twice; the lower id then counts as ahead
    low_first = F.col("driver_id") < F.col("other.id")
    pairs = cars.where((F.col("driver_id") != F.col("other.id")) & ((gap > 0) | low_first)).select(
        "race_id", "lap", F.least("driver_id", "other.id").alias("driver_id"), F.greatest("driver_id", "other.id").alias("rival_id"),
        gap.alias("gap_ms"), low_first.alias("ahead"))
    pair = Window.partitionBy("race_id", "driver_id", "rival_id").orderBy("lap")
    runs = pairs.withColumn("run", F.col("lap") - F.row_number().over(pair)).withColumn("before", F.lag("ahead").over(pair)) \
        .withColumn("swapped", (F.lag("lap").over(pair) == F.col("lap") - 1) & (F.col("before") != F.col("ahead")))
    return runs.groupBy("race_id", "driver_id", "rival_id", "run").agg(
        F.min("lap").cast("int").alias("start_lap"), F.max("lap").cast("int").alias("end_lap"),
        F.count(F.lit(1)).cast("int").alias("laps"), F.min("gap_ms").cast("long").alias("closest_ms"),
        F.count_if("swapped").alias("swaps")).where(F.col("laps") >= least_laps).drop("run")


def run_constructor_standings_progression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Constructor points race by race, for every season."""
    f = SilverFrames(spark, tables_dir)
    return constructor_standings_progression(f["results"], f["sprint_results"], f["races"], f["constructors"])


def run_championship_lead(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who led every season's championship after each race."""
    f = SilverFrames(spark, tables_dir)
    return championship_lead(weekend_points(f["results"], f["sprint_results"]), f["races"], f["drivers"])


def run_qualifying_to_race_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places gained from qualifying to the finish, per driver and season."""
    f = SilverFrames(spark, tables_dir)
    return qualifying_to_race_delta(f["qualifying"], f["results"], f["races"])


def run_stint_pace_degradation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tyre wear of every stint."""
    f = SilverFrames(spark, tables_dir)
    return stint_pace_degradation(stint_lengths(f["pit_stops"], f["results"]), f["lap_times"])


def run_on_track_battles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close fights of every race."""
    return on_track_battles(gap_to_leader_by_lap(SilverFrames(spark, tables_dir)["lap_times"]))
