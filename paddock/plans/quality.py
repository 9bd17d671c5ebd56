"""Bronze audits and keyed merges: what arrived, when, twice, or incomplete.

Bronze keeps every delivery, so these jobs read it directly: they count
missing required cells, audit redelivered keys, measure how late results
arrive, reduce deliveries to the latest per key and merge later deliveries
into stored tables.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions.cleaning import is_missing_text
from paddock.functions.clock import iso_date
from paddock.functions.names import snake_case_column
from paddock.operators.dedupe import latest_per_key
from paddock.operators.layout import dealt_by_key
from paddock.plans.silver import SilverFrames, fresh_store
from paddock.sources.datasets import read_table, required_columns
from paddock.sources.tables import AmbiguousMergeError

# Bronze datasets whose declared non-nullable columns are audited.
AUDITED_DATASETS = ["drivers", "races", "results", "sprint_results"]

# Tables whose column names the cleaning layer renames.
NAMED_TABLES = ["circuits", "constructors", "status_codes", "drivers", "races", "results",
                "sprint_results", "qualifying", "lap_times", "pit_stops", "landing_lines"]

LAP_KEY = ["raceId", "driverId", "lap"]


def utc_day(ts) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def declared_nullability(table: DataFrame, dataset: str) -> DataFrame:
    """Rows missing each declared non-nullable column of one bronze table.

    One pass over the table computes every count; the counts are then turned
    into one row per column.
    """
    types = dict((f.name, f.dataType) for f in table.schema.fields)
    cols = required_columns(dataset)
    counts = []
    for c in cols:
        missing = is_missing_text(F.col(c)) if isinstance(types[c], T.StringType) \
            else F.col(c).isNull()
        counts.append(F.count_if(missing).alias(c))
    wide = table.agg(F.count(F.lit(1)).alias("_total"), *counts)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("missing_rows"))
                      for c in cols])
    return wide.select(F.lit(dataset).alias("dataset"), F.explode(pairs).alias("p"), "_total") \
        .select("dataset", "p.column_name", "p.missing_rows",
                F.col("_total").alias("total_rows"))


def redelivery_audit(results: DataFrame) -> DataFrame:
    """Result ids delivered more than once: versions, load span and points before and after."""
    others = [c for c in results.columns if c != "ingestion_date"]
    loaded = F.col("ingestion_date")
    audit = results.groupBy("resultId").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct(F.struct(*others)).alias("versions"),
        F.min(loaded).alias("first_load"), F.max(loaded).alias("last_load"),
        F.max(F.struct((-F.unix_micros(loaded)).alias("t"), F.col("points"))).alias("_first"),
        F.max(F.struct(F.unix_micros(loaded).alias("t"), F.col("points"))).alias("_last"),
    ).where(F.col("deliveries") > 1)
    return audit.select("resultId", "deliveries", "versions", "first_load", "last_load",
                        (F.col("versions") > 1).alias("changed"),
                        F.col("_first.points").alias("points_first"),
                        F.col("_last.points").alias("points_last"))


def results_arrival_lag(results: DataFrame, races: DataFrame) -> DataFrame:
    """Days from race day until a race's results first reached bronze."""
    arrivals = results.groupBy(F.col("raceId").alias("race_id")).agg(
        F.min("ingestion_date").alias("first_load"), F.max("ingestion_date").alias("last_load"),
        F.count(F.lit(1)).alias("result_rows"))
    dated = races.select("race_id", iso_date("date").alias("race_date")) \
        .where(F.col("race_date").isNotNull())
    return dated.join(arrivals, "race_id").select(
        "race_id", "race_date", "first_load", "last_load",
        F.datediff(utc_day(F.col("first_load")), F.col("race_date")).cast("int").alias("lag_days"),
        "result_rows")


def column_names(spark: SparkSession, tables_dir: str, tables=NAMED_TABLES) -> DataFrame:
    """One row per stored column of each table with its snake-case name."""
    rows = [(t, f.name, i + 1) for t in tables
            for i, f in enumerate(read_table(spark, tables_dir, t).schema.fields)]
    names = spark.createDataFrame(rows, "table_name string, column_name string, ordinal int")
    return names.withColumn("snake_name", snake_case_column(F.col("column_name")))


def _first_load_split(bronze: DataFrame):
    first = bronze.agg(F.min("ingestion_date").alias("_first"))
    is_first = bronze["ingestion_date"] == first["_first"]
    initial = bronze.join(F.broadcast(first), is_first, "left_semi")
    later = bronze.join(F.broadcast(first), is_first, "left_anti")
    return initial, later


# Report entry points over the bronze tables of a folder ------------------------

def run_declared_nullability_check(spark, tables_dir):
    """Missing cells per declared non-nullable column of the audited datasets."""
    parts = [declared_nullability(read_table(spark, tables_dir, d), d) for d in AUDITED_DATASETS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_redelivery_audit(spark, tables_dir):
    """Result ids delivered more than once."""
    return redelivery_audit(read_table(spark, tables_dir, "results"))


def run_results_arrival_lag(spark, tables_dir):
    """How long after race day results first arrived."""
    frames = SilverFrames(spark, tables_dir)
    return results_arrival_lag(read_table(spark, tables_dir, "results"), frames["races"])


def run_snake_case_columns(spark, tables_dir):
    """Snake-case name of every source column."""
    return column_names(spark, tables_dir)


def run_latest_delivery_per_key(spark, tables_dir):
    """Latest delivery per race, driver and lap of the lap timing table."""
    return latest_per_key(read_table(spark, tables_dir, "lap_times"), LAP_KEY)


def run_upsert_single_key(spark, tables_dir):
    """Merge later driver deliveries into the first bulk load on driverId."""
    bronze = read_table(spark, tables_dir, "drivers")
    initial, later = _first_load_split(bronze)
    store = fresh_store(spark, "upsert1")
    store.publish("silver", "drivers_merged", latest_per_key(initial, ["driverId"]))
    store.upsert("silver", "drivers_merged", latest_per_key(later, ["driverId"]), ["driverId"])
    return store.read("silver", "drivers_merged")


def run_upsert_composite_key(spark, tables_dir,
                             cutoff: _dt.datetime = _dt.datetime(2024, 1, 1, tzinfo=_dt.timezone.utc)):
    """Merge lap timing deliveries from ``cutoff`` on into the earlier ones."""
    bronze = dealt_by_key(read_table(spark, tables_dir, "lap_times"), LAP_KEY)
    split = F.col("ingestion_date") < F.timestamp_seconds(F.lit(int(cutoff.timestamp())))
    store = fresh_store(spark, "upsertn")
    store.publish("silver", "lap_times_merged", latest_per_key(bronze.where(split), LAP_KEY))
    store.upsert("silver", "lap_times_merged", latest_per_key(bronze.where(~split), LAP_KEY),
                 LAP_KEY)
    return store.read("silver", "lap_times_merged")


def run_upsert_rejects_ambiguous_source(spark, tables_dir):
    """Merge unreduced later driver deliveries; an ambiguous merge leaves the table as it was."""
    bronze = read_table(spark, tables_dir, "drivers")
    initial, later = _first_load_split(bronze)
    store = fresh_store(spark, "upsertx")
    store.publish("silver", "drivers_merged", latest_per_key(initial, ["driverId"]))
    try:
        store.upsert("silver", "drivers_merged", later, ["driverId"])
    except AmbiguousMergeError:
        pass
    return store.read("silver", "drivers_merged")
