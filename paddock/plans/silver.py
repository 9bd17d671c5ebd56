"""Bronze to silver: clean, key and upsert every dataset.

Each dataset gets one cleaning transform. The steps run in a fixed order:
reduce repeated deliveries to the latest per key, trim text, snake-case the
column names, derive columns, drop columns, and last turn the missing marker
into NULL. Derived values are therefore computed before markers are nulled,
so a ``\\N`` forename gives the display name ``\\N Surname``.

The cleaned frame is then upserted into its silver table on the snake-cased key.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.clock import date_plus_clock
from paddock.functions.cleaning import display_name, null_markers, trim_columns
from paddock.functions.names import snake_case, snake_case_columns
from paddock.operators.dedupe import first_per_key, latest_per_key
from paddock.operators.layout import dealt_by_key
from paddock.session import new_run_root
from paddock.sources.datasets import read_table
from paddock.sources.tables import LayerStore


@dataclass(frozen=True)
class SilverSpec:
    """How one bronze dataset becomes its silver table."""

    bronze: str                       # bronze table name
    keys: tuple[str, ...]             # bronze key columns
    trim: tuple[str, ...] = ()        # text columns stripped of outer spaces
    drop: tuple[str, ...] = ()        # snake-case columns removed
    silver: str = ""                  # silver table name (default: bronze name)
    tie_break: tuple[str, ...] | None = None
    extra: dict = field(default_factory=dict)

    @property
    def table(self) -> str:
        return self.silver or self.bronze

    @property
    def silver_keys(self) -> list[str]:
        return [snake_case(k) for k in self.keys]


SPECS: dict[str, SilverSpec] = {
    "drivers": SilverSpec("drivers", ("driverId",),
                          ("driverRef", "code", "forename", "surname", "nationality"),
                          ("url", "forename", "surname")),
    "drivers_split_name": SilverSpec("drivers", ("driverId",),
                                     ("driverRef", "code", "forename", "surname", "nationality"),
                                     ("url",), silver="drivers_split_name"),
    "races": SilverSpec("races", ("raceId",), ("name",), ("url",)),
    "results": SilverSpec("results", ("resultId",), ("positionText",)),
    "results_all_rows": SilverSpec("results", ("resultId",), ("positionText",),
                                   silver="results_all_rows"),
    "sprint_results": SilverSpec("sprint_results", ("sprintResultId",), ("positionText",)),
    "circuits": SilverSpec("circuits", ("circuitId",), ("name", "location", "country"), ("url",)),
    "constructors": SilverSpec("constructors", ("constructorId",),
                               ("constructorRef", "name", "nationality"), ("url",)),
    "status_codes": SilverSpec("status_codes", ("statusId",), ("status",)),
    "qualifying": SilverSpec("qualifying", ("qualifyId",)),
    "lap_times": SilverSpec("lap_times", ("raceId", "driverId", "lap")),
    "pit_stops": SilverSpec("pit_stops", ("raceId", "driverId", "stop")),
}

# Session columns of a race weekend that get a start timestamp in silver races.
RACE_TIMESTAMPS = [
    ("timestamp", "date", "time"),
    ("fp1_timestamp", "fp1_date", "fp1_time"),
    ("fp2_timestamp", "fp2_date", "fp2_time"),
    ("fp3_timestamp", "fp3_date", "fp3_time"),
    ("sprint_timestamp", "sprint_date", "sprint_time"),
]


def clean(bronze: DataFrame, spec_name: str) -> DataFrame:
    """Clean one bronze dataset into the rows of its silver table."""
    spec = SPECS[spec_name]
    df = latest_per_key(bronze, list(spec.keys), tie_break=spec.tie_break)
    df = trim_columns(df, spec.trim)
    df = snake_case_columns(df)
    if spec_name == "drivers":
        df = df.withColumn("driver_name", display_name("forename", "surname"))
    elif spec_name == "races":
        df = df.withColumns({
            out: date_plus_clock(day, clock, date_is_date=(day != "date"))
            for out, day, clock in RACE_TIMESTAMPS
        })
    elif spec_name == "results":
        # one result per race and driver: the lowest result id survives
        df = first_per_key(df, ["race_id", "driver_id"], ["result_id"])
    df = df.drop(*spec.drop)
    return null_markers(df)


def load(store: LayerStore, spec_name: str, bronze: DataFrame) -> DataFrame:
    """Clean ``bronze`` and upsert it into its silver table; return the table."""
    spec = SPECS[spec_name]
    store.upsert("silver", spec.table, clean(bronze, spec_name), spec.silver_keys)
    return store.read("silver", spec.table)


class SilverFrames:
    """Silver tables for reports: read from a store, or cleaned from bronze on the fly."""

    def __init__(self, spark: SparkSession, tables_dir: str | None = None,
                 store: LayerStore | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.store = store
        self._cache: dict[str, DataFrame] = {}

    def bronze(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    def __getitem__(self, spec_name: str) -> DataFrame:
        if spec_name not in self._cache:
            spec = SPECS[spec_name]
            if self.store is not None and self.store.exists("silver", spec.table):
                self._cache[spec_name] = self.store.read("silver", spec.table)
            else:
                self._cache[spec_name] = clean(dealt_by_key(self.bronze(spec.bronze), spec.keys), spec_name)
        return self._cache[spec_name]


def fresh_store(spark: SparkSession, label: str) -> LayerStore:
    """A store in a new folder under the shared storage root, with its own schemas."""
    root = new_run_root(spark, label)
    return LayerStore(spark, root, prefix=f"{label}_{root.rsplit('-', 1)[1]}")


def run_silver(spark: SparkSession, tables_dir: str, spec_name: str) -> DataFrame:
    """Load one silver table from the bronze tables in ``tables_dir``; return it."""
    store = fresh_store(spark, "silver")
    return load(store, spec_name, read_table(spark, tables_dir, SPECS[spec_name].bronze))


def run_silver_drivers(spark, tables_dir):
    """Silver drivers with a display name, upserted on driver_id."""
    return run_silver(spark, tables_dir, "drivers")


def run_silver_drivers_split_name(spark, tables_dir):
    """Silver drivers keeping forename and surname, in its own table."""
    return run_silver(spark, tables_dir, "drivers_split_name")


def run_silver_races(spark, tables_dir):
    """Silver races with race and session start timestamps, upserted on race_id."""
    return run_silver(spark, tables_dir, "races")


def run_silver_results(spark, tables_dir):
    """Silver results, one per race and driver, upserted on result_id."""
    return run_silver(spark, tables_dir, "results")


def run_silver_results_all_rows(spark, tables_dir):
    """Silver results keeping every result id, in its own table."""
    return run_silver(spark, tables_dir, "results_all_rows")


def run_silver_sprint_results(spark, tables_dir):
    """Silver sprint results, upserted on sprint_result_id."""
    return run_silver(spark, tables_dir, "sprint_results")


def run_silver_circuits(spark, tables_dir):
    """Silver circuits, upserted on circuit_id."""
    return run_silver(spark, tables_dir, "circuits")


def run_silver_constructors(spark, tables_dir):
    """Silver constructors, upserted on constructor_id."""
    return run_silver(spark, tables_dir, "constructors")


def run_silver_status_codes(spark, tables_dir):
    """Silver finish status codes, upserted on status_id."""
    return run_silver(spark, tables_dir, "status_codes")


def run_silver_qualifying(spark, tables_dir):
    """Silver qualifying, upserted on qualify_id."""
    return run_silver(spark, tables_dir, "qualifying")


def run_silver_lap_times(spark, tables_dir):
    """Silver lap times, upserted on race_id, driver_id and lap."""
    return run_silver(spark, tables_dir, "lap_times")


def run_silver_pit_stops(spark, tables_dir):
    """Silver pit stops, upserted on race_id, driver_id and stop."""
    return run_silver(spark, tables_dir, "pit_stops")


def run_silver_rerun_idempotent(spark, tables_dir):
    """Load silver results twice on unchanged bronze; the second run changes nothing."""
    store = fresh_store(spark, "rerun")
    bronze = read_table(spark, tables_dir, "results")
    load(store, "results", bronze)
    return load(store, "results", bronze)


def run_silver_incremental_upsert(spark, tables_dir):
    """Load silver results from the first bulk delivery, then from all deliveries."""
    store = fresh_store(spark, "incremental")
    bronze = read_table(spark, tables_dir, "results")
    first_load = bronze.agg(F.min("ingestion_date").alias("_first"))
    bulk = bronze.join(F.broadcast(first_load),
                       bronze["ingestion_date"] == first_load["_first"], "left_semi")
    load(store, "results", bulk)
    return load(store, "results", bronze)
