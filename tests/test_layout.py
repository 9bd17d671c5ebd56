"""Rows dealt to tasks by key."""

from pyspark.sql import functions as F

from paddock.operators import layout
from paddock.plans import quality, records


def test_tasks_grow_in_number_and_not_in_size(spark, monkeypatch):
    monkeypatch.setattr(layout, "TASK_ROWS", 100)
    table = spark.range(5_000).select((F.col("id") % 2_500).alias("key"), "id")
    dealt = layout.dealt_by_key(table, ["key"])
    tasks = dealt.groupBy(F.spark_partition_id().alias("task")).agg(F.count("*").alias("rows"), F.collect_set("key").alias("keys")).collect()
    assert len(tasks) == 50 and max(t.rows for t in tasks) < 200
    assert sum(len(t.keys) for t in tasks) == 2_500 and sum(t.rows for t in tasks) == 5_000


def test_small_tables_stay_as_they_are(spark):
    table = spark.range(50)
    assert layout.dealt_by_key(table, ["id"]) is table


def _laps(spark, tmp_path, rows):
    spark.createDataFrame(rows, "raceId long, driverId long, lap int, position int, time string, milliseconds int, ingestion_date string") \
        .withColumn("ingestion_date", F.to_timestamp("ingestion_date")).write.parquet(f"{tmp_path}/lap_times.parquet")
    return str(tmp_path)


class _Frames(dict):
    """Silver frames whose bronze tables are at hand."""

    def __init__(self, bronze, silver):
        super().__init__(silver)
        self.bronze = lambda name: bronze[name]


def test_copies_and_older_deliveries_are_told_apart(spark, tmp_path, monkeypatch, capfd):
    monkeypatch.setattr(layout, "TASK_ROWS", 2)
    monkeypatch.setattr(records, "DATASETS", ("lap_times",))
    monkeypatch.setattr(records, "REFERENCES", {"race_id": "races"})
    # made up for the test: a copy with a missing time, a correction, and two rows without a driver
    rows = [(1, 1, 1, 1, None, 90, "2024-01-01"), (1, 1, 1, 1, None, 90, "2024-01-01"), (1, 1, 1, 2, "1:30", 90, "2024-01-02"),
            (1, None, 1, 1, "1:31", 91, "2024-01-01"), (1, None, 1, 1, "1:31", 91, "2024-01-01"), (2, 1, 1, 1, "1:32", 92, "2024-01-01")]
    bronze = spark.read.parquet(_laps(spark, tmp_path, rows) + "/lap_times.parquet")
    silver = spark.createDataFrame([(1, 1), (1, None), (2, 1)], "race_id long, driver_id long")
    account = records.layer_reconciliation(_Frames({"lap_times": bronze}, {
        "lap_times": silver, "races": spark.createDataFrame([(1,)], "race_id long")}))
    assert [tuple(r) for r in account.collect()] == [("lap_times", 6, 2, 1, 0, 3, 1)]
    # no task groups whole rows, as its memory would grow with the pieces of the files
    account.explain()
    assert "keys=[raceId" not in capfd.readouterr().out


def test_laps_are_not_ranked_before_they_are_dealt(spark, tmp_path, monkeypatch):
    rows = [(race, 1, lap, 1, "1:30", 90, day) for race in range(5) for lap in range(4) for day in ("2023-05-01", "2024-05-01")[:1 + lap % 2]]
    tables, dealt = _laps(spark, tmp_path, rows), []
    monkeypatch.setattr(layout, "TASK_ROWS", 1)
    monkeypatch.setattr(quality, "latest_per_key", lambda df, keys, real=quality.latest_per_key: dealt.append(df) or real(df, keys))
    merged = quality.run_upsert_composite_key(spark, tables)
    assert merged.count() == 20 and merged.where("ingestion_date >= '2024-01-01'").count() == 10
    assert [df.rdd.getNumPartitions() for df in dealt] == [30, 30]
