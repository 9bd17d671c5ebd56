"""Lasting records: the wide table of race entries, the history of results, and the account of all rows.

The first two are stored as tables of their own; the third follows every bronze
row to silver, so that silent losses show.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.cleaning import null_markers, trim_columns
from paddock.functions.names import snake_case_columns
from paddock.operators.dedupe import keep_first
from paddock.operators.layout import dealt_by_key
from paddock.plans.silver import SPECS, SilverFrames, fresh_store
from paddock.session import cut_lineage
from paddock.sources.datasets import read_table

# Datasets on their way to silver, and the table that each reference must be found in.
DATASETS = ("circuits", "constructors", "status_codes", "drivers", "races", "results", "sprint_results", "qualifying",
            "lap_times", "pit_stops")
REFERENCES = {"race_id": "races", "driver_id": "drivers", "constructor_id": "constructors", "circuit_id": "circuits",
              "status_id": "status_codes"}
ACCOUNTS = ("bronze_rows", "copy_rows", "superseded_rows", "dropped_rows", "silver_rows", "orphan_rows")


def race_entries(frames) -> DataFrame:
    """One row per silver result with all that is known about it; what is not known is NULL.

    Pit stops and laps are summed per race and driver before they are joined.
    """
    entry = ["race_id", "driver_id"]
    circuits = frames["circuits"].select("circuit_id", F.col("name").alias("circuit_name"), "country")
    races = frames["races"].select("race_id", "year", F.col("name").alias("race_name"), F.col("date").alias("race_date"),
                                   "circuit_id").join(circuits, "circuit_id", "left")
    qualified = frames["qualifying"].where("position is not null").groupBy(*entry).agg(
        F.min_by("position", "qualify_id").alias("qualifying_position"))
    stops = frames["pit_stops"].groupBy(*entry).agg(
        F.count(F.lit(1)).alias("pit_stops"), F.sum("milliseconds").alias("pit_ms"))
    laps = frames["lap_times"].groupBy(*entry).agg(
        F.count(F.lit(1)).alias("timed_laps"), F.min("milliseconds").alias("best_lap_ms"))
    results = frames["results"].select("result_id", *entry, "constructor_id", "status_id", "grid", "position", "points", "laps")
    return results.join(races, "race_id", "left") \
        .join(frames["drivers"].select("driver_id", "driver_name"), "driver_id", "left") \
        .join(frames["constructors"].select("constructor_id", F.col("name").alias("constructor_name")), "constructor_id", "left") \
        .join(frames["status_codes"].select("status_id", "status"), "status_id", "left") \
        .join(qualified, entry, "left").join(stops, entry, "left").join(laps, entry, "left") \
        .select("result_id", *entry, "constructor_id", "year", "race_name", "race_date", "circuit_name", "country",
                "driver_name", "constructor_name", "status", "grid", "position", "points", "laps", "qualifying_position",
                F.coalesce("pit_stops", F.lit(0)).alias("pit_stops"), "pit_ms",
                F.coalesce("timed_laps", F.lit(0)).alias("timed_laps"), "best_lap_ms")


def results_history(results: DataFrame) -> DataFrame:
    """Every version of each bronze result, with the period in which it was current.

    A delivery that repeats the version before it starts no new one; rows of one
    delivery that differ are settled as in the silver table.
    """
    others = [c for c in results.columns if c not in ("resultId", "ingestion_date")]
    deliveries = keep_first(results, ["resultId", "ingestion_date"], [F.col(c).desc_nulls_last() for c in others])
    rows = null_markers(snake_case_columns(trim_columns(deliveries, SPECS["results_all_rows"].trim)))
    values = [c for c in rows.columns if c != "ingestion_date"]
    in_time = Window.partitionBy("result_id").orderBy("ingestion_date")
    changed = rows.withColumn("_before", F.lag(F.struct(*values)).over(in_time)) \
        .where(~F.col("_before").eqNullSafe(F.struct(*values)))
    until = F.lead("ingestion_date").over(in_time)
    return changed.select(*values, F.row_number().over(in_time).alias("version_no"), F.col("ingestion_date").alias("valid_from"),
                          until.alias("valid_to"), until.isNull().alias("is_current"))


def layer_reconciliation(frames: SilverFrames) -> DataFrame:
    """Where the bronze rows of every dataset went, and silver rows with broken references.

    ``copy_rows`` equal another row in every column, ``superseded_rows`` gave way
    to another delivery of their key, ``dropped_rows`` to another result of the
    same race and driver. Silver rows are counted per set of references first,
    so that few rows are joined.
    """
    known = {column: cut_lineage(frames[table].select(column).distinct()) for column, table in REFERENCES.items()}
    one = lambda df, name, **counts: df.agg(*[F.coalesce(counts.get(c, F.lit(0)), F.lit(0)).cast("long").alias(c) for c in (
        "bronze", "different", "kept", "silver", "orphans")]).withColumn("dataset", F.lit(name))
    parts = []
    for name in DATASETS:
        keys, silver = SPECS[name].keys, frames[name]
        bronze = dealt_by_key(frames.bronze(name), keys)
        in_order = Window.partitionBy(*keys).orderBy(*[c for c in bronze.columns if c not in keys])
        # equal rows share a rank, so only the first of them has its own number as its rank
        places = bronze.select(F.row_number().over(in_order).alias("number"), F.rank().over(in_order).alias("rank"))
        parts.append(one(places, name, bronze=F.count(F.lit(1)), different=F.count_if(F.col("number") == F.col("rank")),
                         kept=F.count_if(F.col("number") == 1)))
        ids = [c for c, table in REFERENCES.items() if c in silver.columns and table != name]
        rows = silver.groupBy(*ids).agg(F.count(F.lit(1)).alias("n"))
        orphan = F.lit(False)
        for column in ids:
            rows = rows.join(known[column].withColumn(f"_{column}", F.lit(True)), column, "left")
            orphan |= F.col(column).isNotNull() & F.col(f"_{column}").isNull()
        parts.append(one(rows, name, silver=F.sum("n"), orphans=F.sum(F.when(orphan, F.col("n")))))
    total = parts[0]
    for part in parts[1:]:
        total = total.unionByName(part)
    total = total.groupBy("dataset").agg(*[F.sum(c).alias(c) for c in total.columns if c != "dataset"])
    return total.select("dataset", *[value.alias(c) for c, value in zip(ACCOUNTS, (
        F.col("bronze"), F.col("bronze") - F.col("different"), F.col("different") - F.col("kept"),
        F.col("kept") - F.col("silver"), F.col("silver"), F.col("orphans")))])


def run_gold_race_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide table of race entries, stored in gold by season."""
    store = fresh_store(spark, "entries")
    entries = race_entries(SilverFrames(spark, tables_dir))
    store.publish("gold", "race_entries", entries, split_by="year")
    return store.read("gold", "race_entries").withColumn("year", F.col("year").cast("int")).select(*entries.columns)


def run_results_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each result, stored as a silver table."""
    store = fresh_store(spark, "history")
    store.publish("silver", "results_history", results_history(read_table(spark, tables_dir, "results")))
    return store.read("silver", "results_history")


def run_layer_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The account of all bronze rows."""
    return layer_reconciliation(SilverFrames(spark, tables_dir))
