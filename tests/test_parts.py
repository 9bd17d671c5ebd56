"""Merges that rewrite only the parts they touch."""

import os

import pytest
from pyspark.sql import functions as F

from paddock.session import new_run_root
from paddock.sources.parts import replace_parts, upsert_parts
from paddock.sources.tables import AmbiguousMergeError, merge_rows


def files(path):
    return {os.path.join(folder, name): os.stat(os.path.join(folder, name)).st_mtime_ns for folder, _, names in os.walk(path.removeprefix("file:")) for name in names
            if name.startswith("part-")}


def test_only_touched_parts_are_rewritten(spark):
    path = f"{new_run_root(spark, 'parts')}/laps"
    laps = spark.range(5_000).select((F.col("id") % 100).alias("race"), F.col("id").alias("lap"), F.lit("old").alias("v"))
    upsert_parts(spark, path, laps, ["race", "lap"], parts=16, split_keys=["race"])
    before = files(path)
    # half of one race changes, one of its laps loses its value, and one is new
    change = laps.where("race = 7 and lap < 2500").withColumn("v", F.when(F.col("lap") > 7, F.lit("new"))) \
        .union(spark.createDataFrame([(7, 9_999, "new")], "race long, lap long, v string"))
    merged = upsert_parts(spark, path, change, ["race", "lap"], parts=16, split_keys=["race"])
    after = files(path)
    assert len(before.items() & after.items()) == len(before) - 1 and len(before) > 8
    expected = merge_rows(laps, change, ["race", "lap"])
    assert merged.exceptAll(expected).count() == 0 and expected.exceptAll(merged).count() == 0

    # a write that fails, and one that is refused, leave the table as it was
    broken = change.withColumn("v", F.when(F.col("lap") == 107, F.raise_error(F.lit("lost"))).otherwise(F.col("v")))
    with pytest.raises(Exception, match="lost"):
        replace_parts(broken.withColumn("part_of_16", F.lit(3)), path, "part_of_16")
    with pytest.raises(AmbiguousMergeError):
        upsert_parts(spark, path, change.union(change), ["race", "lap"], parts=16, split_keys=["race"])
    with pytest.raises(ValueError, match="8 parts"):
        upsert_parts(spark, path, change, ["race", "lap"], parts=8, split_keys=["race"])
    assert upsert_parts(spark, path, change.limit(0), ["race", "lap"], parts=16, split_keys=["race"]).count() == expected.count()
    assert files(path) == after
