import pytest

from pyspark.sql import functions as F

from paddock.plans.silver import fresh_store
from paddock.sources.tables import AmbiguousMergeError, check_unambiguous, merge_rows

SCHEMA = "k int, v string"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: (r[0] is None, r[0] or 0, r[1] or ""))


def test_matched_rows_replaced_even_by_null(spark):
    target = spark.createDataFrame([(1, "old"), (2, "keep")], SCHEMA)
    source = spark.createDataFrame([(1, None), (3, "new")], SCHEMA)
    assert rows(merge_rows(target, source, ["k"])) == [(1, None), (2, "keep"), (3, "new")]


def test_null_keys_never_match(spark):
    target = spark.createDataFrame([(None, "t")], SCHEMA)
    source = spark.createDataFrame([(None, "s")], SCHEMA)
    assert sorted(r.v for r in merge_rows(target, source, ["k"]).collect()) == ["s", "t"]


def test_repeated_source_key_for_new_key_is_inserted_twice(spark):
    target = spark.createDataFrame([(1, "a")], SCHEMA)
    source = spark.createDataFrame([(5, "x"), (5, "y")], SCHEMA)
    assert rows(merge_rows(target, source, ["k"])) == [(1, "a"), (5, "x"), (5, "y")]


def test_empty_source_leaves_target(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA)
    source = spark.createDataFrame([], SCHEMA)
    assert rows(merge_rows(target, source, ["k"])) == [(1, "a"), (2, "b")]


def test_ambiguous_merge_fails_and_table_is_unchanged(spark):
    store = fresh_store(spark, "t_ambiguous")
    store.publish("silver", "t", spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA))
    with pytest.raises(AmbiguousMergeError):
        store.upsert("silver", "t", spark.createDataFrame([(1, "x"), (1, "y")], SCHEMA), ["k"])
    assert rows(store.read("silver", "t")) == [(1, "a"), (2, "b")]
    assert store.versions("silver", "t") == [1]


def test_upsert_creates_then_merges_and_is_idempotent(spark):
    store = fresh_store(spark, "t_idem")
    source = spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA)
    store.upsert("silver", "t", source, ["k"])
    store.upsert("silver", "t", source, ["k"])
    assert rows(store.read("silver", "t")) == [(1, "a"), (2, "b")]
    store.upsert("silver", "t", spark.createDataFrame([(2, "c"), (3, "d")], SCHEMA), ["k"])
    assert rows(store.read("silver", "t")) == [(1, "a"), (2, "c"), (3, "d")]


def test_new_session_view_attaches_latest_version(spark):
    store = fresh_store(spark, "t_attach")
    store.publish("gold", "t", spark.createDataFrame([(1, "a")], SCHEMA))
    store.publish("gold", "t", spark.createDataFrame([(2, "b")], SCHEMA))
    store.drop_all()
    assert store.attach() == [store.name("gold", "t")]
    assert rows(store.read("gold", "t")) == [(2, "b")]


def test_composite_key_merge(spark):
    schema = "a int, b int, v string"
    target = spark.createDataFrame([(1, 1, "x"), (1, 2, "y")], schema)
    source = spark.createDataFrame([(1, 2, "z"), (2, 1, "w")], schema)
    got = sorted(tuple(r) for r in merge_rows(target, source, ["a", "b"]).collect())
    assert got == [(1, 1, "x"), (1, 2, "z"), (2, 1, "w")]


def test_the_target_is_not_read_to_check_a_source_without_repeated_keys(spark):
    unreadable = spark.range(3).select(F.raise_error(F.lit("read")).cast("int").alias("k"))
    check_unambiguous(unreadable, spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA), ["k"])
