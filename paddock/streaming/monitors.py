"""Streaming jobs over the bronze feeds.

Each job reads a bronze table as a Structured Streaming file source, keeps its
progress in a checkpoint under the store's root and drains what is available
(``availableNow``) before returning. Sinks are written so that a replayed
micro-batch (after a lost executor or a restart) rewrites exactly its own
output: per-batch folders keyed by batch id, or keyed upserts that are
idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.clock import iso_date
from paddock.operators.dedupe import earliest_per_key, keep_first
from paddock.plans.quality import utc_day
from paddock.plans.silver import SilverFrames, clean, fresh_store
from paddock.sources.datasets import table_path
from paddock.sources.parts import upsert_parts
from paddock.sources.tables import LayerStore

LAP_KEY = ["raceId", "driverId", "lap"]
LATE_AFTER_SECONDS = 30 * 24 * 3600


def stream_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored Parquet table (a file or a folder of files) read as a stream.

    The file source watches folders, so a single-file table is watched through
    its folder with a filter on its file name.
    """
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isFile(hpath):
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    return reader.parquet(path)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name} failed: {query.exception()}")


def drain(stream: DataFrame, store: LayerStore, name: str, handle: Callable[[DataFrame, int], None],
          mode: str = "append") -> None:
    """Pass what is available to ``handle``, batch by batch."""
    query = (stream.writeStream.outputMode(mode).foreachBatch(handle)
             .option("checkpointLocation", store.checkpoint_dir("silver", name))
             .trigger(availableNow=True).queryName(f"{store.prefix}_{name}").start())
    _run(query)


def _batch_sink(store: LayerStore, name: str) -> str:
    return f"{store.table_dir('silver', name)}/batches"


def _read_batches(spark: SparkSession, sink: str, keep_number: bool = False) -> DataFrame | None:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(sink)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    return spark.read.parquet(sink) if keep_number else spark.read.parquet(sink).drop("batch")


def _log_changes(changes: DataFrame, store: LayerStore, name: str, keys: Sequence[str]) -> DataFrame:
    """Drain a stream of changed rows into a log, and return the last row of each key.

    ``changes`` comes from streaming state and has at most one row per key and
    batch. Each batch writes a folder of its own and reads nothing stored
    before, so a replayed batch replaces only itself.
    """
    sink = _batch_sink(store, name)
    query = (changes.writeStream.outputMode("update")
             .foreachBatch(lambda batch, number: batch.write.mode("overwrite").parquet(f"{sink}/batch={number}"))
             .option("checkpointLocation", store.checkpoint_dir("silver", name))
             .trigger(availableNow=True).queryName(f"{store.prefix}_{name}").start())
    _run(query)
    logged = _read_batches(store.spark, sink, keep_number=True)
    if logged is None:
        return store.spark.createDataFrame([], changes.schema)
    return keep_first(logged, keys, [F.desc("batch")]).drop("batch")


def _earliest(row_columns: Sequence[str], id_column: str | None = None) -> Column:
    """A value that is greatest for the earliest delivery; ties go to the lowest id, then the greatest other values."""
    before = [(-F.unix_micros("ingestion_date")).alias("before")]
    lowest = [(-F.col(id_column)).alias("low")] if id_column else []
    return F.struct(*before, *lowest, *row_columns)


# Deduplicating the lap feed ------------------------------------------------------

def _arrived_in_order(passed: DataFrame, sink: str) -> bool:
    """Whether all rows of each batch below ``sink`` arrived after those of the batches before it.

    A key that was passed on before is then never passed on again.
    """
    path = passed.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(sink)
    if len(path.getFileSystem(passed.sparkSession.sparkContext._jsc.hadoopConfiguration()).listStatus(path)) < 2:
        return True
    at = F.coalesce(F.unix_micros("ingestion_date"), F.lit(2 ** 63 - 1))  # rows without a time count as the latest
    spans = passed.groupBy("batch").agg(F.min(at).alias("first"), F.max(at).alias("last")).orderBy("batch").collect()  # one row per batch
    last = accumulate((span.last for span in spans), max)
    return all(before < span.first for before, span in zip(last, spans[1:]))


def stream_dedupe(spark: SparkSession, source: DataFrame, store: LayerStore,
                  keys=LAP_KEY, name: str = "lap_times_first") -> DataFrame:
    """Pass each key on once, at its first arrival.

    Each batch is reduced to the earliest delivery of every key (ties go to the
    greatest other values), and what was passed on before is dropped. The rest is
    written to a folder of its own, which a replayed batch replaces; these folders
    hold the keys seen so far. The result is the same however the feed is cut into
    batches, and in whatever order they come.
    """
    sink = _batch_sink(store, name)
    arrived = _earliest([c for c in source.columns if c not in keys and c != "ingestion_date"])

    def handle(batch: DataFrame, number: int) -> None:
        first = earliest_per_key(batch, keys)
        seen = _read_batches(spark, sink, keep_number=True) if number else None
        if seen is not None:
            seen = seen.where(F.col("batch") < number).select(*[F.col(k).alias(f"_{k}") for k in keys], arrived.alias("_seen"))
            same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
            first = first.withColumn("_arrived", arrived).join(seen, [*same, F.col("_seen") >= F.col("_arrived")], "left_anti") \
                .drop("_arrived")
        first.write.mode("overwrite").parquet(f"{sink}/batch={number}")

    drain(source, store, name, handle)
    passed = _read_batches(spark, sink, keep_number=True)
    if passed is None:
        return spark.createDataFrame([], source.schema)
    # a batch that came late may hold earlier deliveries than those before it
    return (passed if _arrived_in_order(passed, sink) else earliest_per_key(passed.drop("batch"), keys)).select(*source.columns)


# Pairing the race and sprint feeds ---------------------------------------------------

def provisional_points(results: DataFrame, sprint_results: DataFrame, store: LayerStore,
                       name: str = "provisional_points") -> DataFrame:
    """Each driver's weekend points as first announced, from the race and sprint feeds together.

    State holds the first announcement of either feed for every race and driver,
    so one side may arrive any time after the other. Later corrections change
    nothing. ``complete_at`` is when the later of the two arrived.
    """
    def announced(feed: DataFrame, own: str, other: DataFrame, other_name: str) -> DataFrame:
        columns = lambda df: df.columns[1:-1]  # all between the id and the load time
        empty = other.select(_earliest(columns(other), other.columns[0])).schema[0].dataType
        return feed.select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
                           _earliest(columns(feed), feed.columns[0]).alias(own), F.lit(None).cast(empty).alias(other_name))

    both = announced(results, "race", sprint_results, "sprint").unionByName(announced(sprint_results, "sprint", results, "race"))
    first = both.groupBy("race_id", "driver_id").agg(F.max("race").alias("race"), F.max("sprint").alias("sprint"))
    rows = first.select("race_id", "driver_id",
                        (F.col("race.points") + F.coalesce("sprint.points", F.lit(0.0))).cast("float").alias("points"),
                        F.col("race.position").alias("race_position"),
                        F.timestamp_micros(-F.least("race.before", "sprint.before")).alias("complete_at"))
    return _log_changes(rows, store, name, ["race_id", "driver_id"])


# Running state per key -----------------------------------------------------------

def _upsert_sink(store: LayerStore, name: str, keys: list[str]):
    """Merge each batch into the table ``name``, rewriting only the parts that hold its first key's values."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        path = f"{store.table_dir('silver', name)}/parts"
        upsert_parts(store.spark, path, batch, keys, split_keys=keys[:1])
        if not store.exists("silver", name):
            store.register_path("silver", name, path)
    return handle


def _read_parts(store: LayerStore, rows: DataFrame, name: str) -> DataFrame:
    return store.read("silver", name).select(*rows.columns) if store.exists("silver", name) \
        else store.spark.createDataFrame([], rows.schema)


def live_lap_positions(spark: SparkSession, source: DataFrame, store: LayerStore,
                       name: str = "live_positions") -> DataFrame:
    """Each driver's latest running position in every race, kept as streaming state.

    The state per (race, driver) is one struct: the highest lap, then its
    latest delivery; a late row for an earlier lap cannot displace it. Updated
    keys of each micro-batch are upserted into the sink table.
    """
    latest = source.groupBy("raceId", "driverId").agg(
        F.max(F.struct("lap", "ingestion_date", "position", "milliseconds")).alias("s"))
    rows = latest.select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
                         F.col("s.lap").alias("last_lap"), F.col("s.position").alias("position"),
                         F.col("s.milliseconds").alias("milliseconds"))
    query = (rows.writeStream.outputMode("update")
             .foreachBatch(_upsert_sink(store, name, ["race_id", "driver_id"]))
             .option("checkpointLocation", store.checkpoint_dir("silver", name))
             .trigger(availableNow=True).queryName(f"{store.prefix}_{name}").start())
    _run(query)
    return _read_parts(store, rows, name)


def windowed_arrivals(spark: SparkSession, source: DataFrame, store: LayerStore,
                      name: str = "pit_stop_arrivals", width: str = "1 hour") -> DataFrame:
    """Rows, distinct drivers and distinct races per tumbling load-time window.

    No watermark: a late row updates its window instead of being dropped.
    Distinct counts come from per-window sets, bounded by the number of
    drivers and races.
    """
    counts = source.groupBy(F.window("ingestion_date", width).alias("w")).agg(
        F.count(F.lit(1)).alias("stop_rows"),
        F.size(F.collect_set("driverId")).cast("bigint").alias("drivers"),
        F.size(F.collect_set("raceId")).cast("bigint").alias("races"))
    rows = counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         "stop_rows", "drivers", "races")
    query = (rows.writeStream.outputMode("update")
             .foreachBatch(_upsert_sink(store, name, ["window_start"]))
             .option("checkpointLocation", store.checkpoint_dir("silver", name))
             .trigger(availableNow=True).queryName(f"{store.prefix}_{name}").start())
    _run(query)
    return _read_parts(store, rows, name)


# Keeping silver current from the stream --------------------------------------------

def stream_results_upsert(spark: SparkSession, source: DataFrame, store: LayerStore,
                          table: str = "results_all_rows") -> DataFrame:
    """Clean each micro-batch of bronze results and upsert it into silver.

    A row replaces the stored row of its result id only if it was not loaded
    earlier, so replays and out-of-order batches never roll a row back.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        cleaned = clean(batch, "results_all_rows")
        if store.exists("silver", table):
            stored = store.read("silver", table).select(
                "result_id", F.col("ingestion_date").alias("_stored_at"))
            stale = cleaned.join(stored, "result_id").where(
                F.col("ingestion_date") < F.col("_stored_at")).select("result_id")
            cleaned = cleaned.join(stale, "result_id", "left_anti")
        store.upsert("silver", table, cleaned, ["result_id"])

    drain(source, store, f"{table}_stream", handle)
    return store.read("silver", table)


# Stream-static joins ------------------------------------------------------------------

def _append(stream: DataFrame, store: LayerStore, name: str) -> DataFrame:
    path = f"{store.table_dir('silver', name)}/data"
    query = (stream.writeStream.format("parquet").option("path", path)
             .option("checkpointLocation", store.checkpoint_dir("silver", name))
             .outputMode("append").trigger(availableNow=True)
             .queryName(f"{store.prefix}_{name}").start())
    _run(query)
    store.register_path("silver", name, path)
    return store.read("silver", name)


def late_results_alerts(spark: SparkSession, source: DataFrame, races: DataFrame,
                        store: LayerStore, name: str = "late_results") -> DataFrame:
    """Alert on every result row loaded more than 30 days after midnight UTC of race day."""
    dated = races.select(F.col("race_id").alias("raceId"), iso_date("date").alias("race_date")) \
        .where(F.col("race_date").isNotNull())
    deadline = F.timestamp_seconds(F.unix_date("race_date").cast("bigint") * 86400
                                   + LATE_AFTER_SECONDS)
    alerts = (source.join(dated, "raceId")
              .where(F.col("ingestion_date") > deadline)
              .select("resultId", "raceId", "driverId", "race_date", "ingestion_date",
                      F.datediff(utc_day(F.col("ingestion_date")), F.col("race_date"))
                      .cast("int").alias("lag_days")))
    return _append(alerts, store, name)


def enrich_pit_stops(spark: SparkSession, source: DataFrame, results: DataFrame,
                     races: DataFrame, store: LayerStore,
                     name: str = "pit_stops_enriched") -> DataFrame:
    """Pit stop feed joined to each stop's constructor and season."""
    cars = results.select("race_id", "driver_id", "constructor_id")
    seasons = races.select("race_id", "year")
    rows = (source.select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
                          "stop", "lap", "milliseconds")
            .join(cars, ["race_id", "driver_id"]).join(seasons, "race_id")
            .select("race_id", "driver_id", "stop", "lap", "milliseconds", "constructor_id", "year"))
    return _append(rows, store, name)


# Report entry points over the bronze tables of a folder --------------------------

def run_stream_dedupe_lap_times(spark, tables_dir):
    """The lap feed with each race, driver and lap passed on once."""
    store = fresh_store(spark, "dedupe")
    return stream_dedupe(spark, stream_table(spark, table_path(tables_dir, "lap_times")), store)


def run_provisional_weekend_points(spark, tables_dir):
    """Weekend points as first announced, paired from both results feeds."""
    store = fresh_store(spark, "provisional")
    return provisional_points(*[stream_table(spark, table_path(tables_dir, name)) for name in ("results", "sprint_results")], store)


def run_live_lap_positions(spark, tables_dir):
    """Latest running position per driver and race from the lap feed."""
    store = fresh_store(spark, "live")
    return live_lap_positions(spark, stream_table(spark, table_path(tables_dir, "lap_times")), store)


def run_windowed_pit_stop_arrivals(spark, tables_dir):
    """Pit stop rows arriving per hour of load time."""
    store = fresh_store(spark, "arrivals")
    return windowed_arrivals(spark, stream_table(spark, table_path(tables_dir, "pit_stops")), store)


def run_stream_results_upsert(spark, tables_dir):
    """Silver results kept current from the bronze results stream."""
    store = fresh_store(spark, "streamup")
    return stream_results_upsert(spark, stream_table(spark, table_path(tables_dir, "results")), store)


def run_late_results_alerts(spark, tables_dir):
    """Result rows that arrived more than 30 days after their race."""
    store = fresh_store(spark, "late")
    races = SilverFrames(spark, tables_dir)["races"]
    return late_results_alerts(spark, stream_table(spark, table_path(tables_dir, "results")),
                               races, store)


def run_stream_pit_stops_enriched(spark, tables_dir):
    """Pit stop feed with constructor and season."""
    store = fresh_store(spark, "enriched")
    frames = SilverFrames(spark, tables_dir)
    return enrich_pit_stops(spark, stream_table(spark, table_path(tables_dir, "pit_stops")),
                            frames["results"], frames["races"], store)
