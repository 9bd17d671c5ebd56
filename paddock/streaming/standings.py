"""One season's standings, kept current by the changes that each batch of results brings.

For every result, streaming state holds the latest delivery and the races it was
ever listed under. A batch therefore names the races it touches. What their
weekends were worth before is taken away and what they are worth now is added:
signed rows per driver, whose sums are the totals. Other races are not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from paddock.operators.ranking import countback_order, number_in_order
from paddock.plans.gold import store_standings, weekend_points
from paddock.plans.silver import SPECS, SilverFrames, clean, fresh_store
from paddock.session import cut_lineage
from paddock.sources.datasets import table_path
from paddock.sources.parts import replace_parts
from paddock.sources.tables import LayerStore
from paddock.streaming.monitors import drain, stream_table

FEEDS = ("results", "sprint_results")
# Sums over drivers' weekends; decimals, so that what is added and taken away again leaves nothing.
MEASURES = {
    "entries": "1",
    "scored": "cast(points is not null as int)",
    "points": "coalesce(cast(cast(points as double) as decimal(28,10)), 0)",
    "wins": "cast(race_position <=> 1 as int)",
    "seconds": "cast(race_position <=> 2 as int)",
    "thirds": "cast(race_position <=> 3 as int)",
}
CHANGES = "driver_name string, entries bigint, scored bigint, points decimal(38,10), wins bigint, seconds bigint, thirds bigint"


class LiveStandings:
    """The standings of one season in ``store``, fed by streams of race and sprint results.

    One feed is drained at a time. A batch that is run again after a failure
    changes nothing twice: its signed rows are written once, before the results
    they were worked out from are replaced.
    """

    def __init__(self, store: LayerStore, races: DataFrame, drivers: DataFrame, season: int):
        self.store, self.spark = store, store.spark
        self.races = cut_lineage(races.where(F.col("year") == season).select(F.col("race_id").alias("raceId")).distinct())
        self.drivers = cut_lineage(drivers.select("driver_id", "driver_name"))
        self.current = {name: f"{store.table_dir('silver', f'current_{name}')}/races" for name in FEEDS}
        self.changes = f"{store.table_dir('gold', 'standings_changes')}/batches"

    def _exists(self, path: str) -> bool:
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)

    def _held(self, name: str, schema: StructType, touched: list[int]) -> DataFrame:
        """The latest results of the races ``touched``, each of which has a folder of its own."""
        if not self._exists(self.current[name]):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(StructType([*schema, StructField("held", BooleanType())])) \
            .parquet(self.current[name]).where(F.col("raceId").isin(touched) & F.col("held")).drop("held")

    def _worth(self, rows: dict[str, DataFrame], sign: int) -> DataFrame:
        points = weekend_points(*[clean(rows[name], name) for name in FEEDS]).join(self.drivers, "driver_id")
        return points.select("driver_name", *[(sign * F.expr(value)).alias(name) for name, value in MEASURES.items()])

    def add(self, feeds: dict[str, DataFrame]) -> DataFrame:
        """Drain both feeds (streams of bronze rows), updating the stored standings after every batch."""
        schemas = {name: feed.schema for name, feed in feeds.items()}
        for name in FEEDS:
            key = SPECS[name].keys[0]
            others = [c for c in feeds[name].columns if c not in (key, "ingestion_date")]
            latest = feeds[name].groupBy(key).agg(F.max(F.struct("ingestion_date", *others)).alias("last"),
                                                  F.collect_set("raceId").alias("races")) \
                .select(*[F.col(c) if c == key else F.col(f"last.{c}").alias(c) for c in feeds[name].columns], "races")

            def handle(batch: DataFrame, number: int, name=name, key=key) -> None:
                batch = cut_lineage(batch)
                # at most the races of one season
                touched = [r.raceId for r in self.races.join(batch.select(F.explode("races").alias("raceId")), "raceId", "left_semi").collect()]
                if not touched:
                    return
                before = {n: self._held(n, s, touched) for n, s in schemas.items()}
                arrived = batch.where(F.col("raceId").isin(touched)).drop("races")
                after = cut_lineage(before[name].join(batch.select(F.col(key).alias("_id")), F.col(key).eqNullSafe(F.col("_id")), "left_anti")
                                    .unionByName(arrived))
                log = f"{self.changes}/feed={name}/batch={number}"
                if not self._exists(f"{log}/_SUCCESS"):
                    self._worth(before, -1).unionByName(self._worth({**before, name: after}, 1)).groupBy("driver_name") \
                        .agg(*[F.sum(m).alias(m) for m in MEASURES]).write.mode("overwrite").parquet(log)
                # a race that lost all its results keeps a row that is not held
                held = after.withColumn("held", F.lit(True))
                replace_parts(self.races.where(F.col("raceId").isin(touched)).join(held, "raceId", "left"), self.current[name], "raceId")
                self.publish()

            drain(latest, self.store, f"standings_{name}", handle, "update")
        return self.publish()

    def publish(self) -> DataFrame:
        """Add up all changes, and store and return the standings."""
        changes = self.spark.read.schema(CHANGES).parquet(f"{self.changes}/*/*") if self._exists(self.changes) \
            else self.spark.createDataFrame([], CHANGES)
        totals = changes.groupBy("driver_name").agg(*[F.sum(m).alias(m) for m in MEASURES]).where("entries > 0") \
            .withColumn("points", F.when(F.col("scored") > 0, F.col("points").cast("double"))) \
            .withColumn("podiums", F.col("wins") + F.col("seconds") + F.col("thirds"))
        numbered = number_in_order(totals, countback_order(last=[F.col("driver_name").asc_nulls_last()]), "standing") \
            .select("standing", "driver_name", "points", "wins", "podiums")
        store_standings(self.store, numbered, "replace")
        return numbered.orderBy("standing")


def run_streaming_season_standings(spark: SparkSession, tables_dir: str, season: int = 2024) -> DataFrame:
    """2024 standings kept current from the results and sprint results streams."""
    frames = SilverFrames(spark, tables_dir)
    live = LiveStandings(fresh_store(spark, "livegold"), frames["races"], frames["drivers"], season)
    return live.add({name: stream_table(spark, table_path(tables_dir, name)) for name in FEEDS})
