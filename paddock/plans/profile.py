"""Column profiles of the loaded datasets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.plans.records import DATASETS
from paddock.sources.datasets import read_table

_WHITE = r"[ \t\r\n]"


def _measure(name: str, kind: T.DataType) -> Column:
    """The number by which a column's values are ranged."""
    value = F.col(f"`{name}`")
    if isinstance(kind, T.StringType):
        return F.length(value).cast("double")
    if isinstance(kind, T.DateType):
        return F.unix_date(value).cast("double")
    if isinstance(kind, T.TimestampType):
        return F.unix_micros(value) / 1e6
    return F.nanvl(value.cast("double"), F.lit(None).cast("double"))


def column_profile(df: DataFrame, dataset: str) -> DataFrame:
    """One row per column: missing, blank and padded cells, different values and their range.

    Cells are counted per column and value first, so that equal ones never
    travel apart and distinct values need no sets.
    """
    text = {f.name: isinstance(f.dataType, T.StringType) for f in df.schema}
    exact = lambda f: F.col(f"`{f.name}`") + F.lit(0.0).cast(f.dataType) if isinstance(f.dataType, (T.FloatType, T.DoubleType)) \
        else F.col(f"`{f.name}`")  # zero has one sign
    cells = df.select(F.explode(F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.lit(text[f.name]).alias("is_text"),
                                                   exact(f).cast("string").alias("value"), _measure(f.name, f.dataType).alias("measure"))
                                          for f in df.schema])).alias("c")).select("c.*")
    values = cells.groupBy("column_name", "is_text", "value", "measure").agg(F.count(F.lit(1)).alias("n"))
    value, count = F.col("value"), lambda which: F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0))
    blank = F.col("is_text") & value.rlike(rf"^{_WHITE}*\z")
    found = values.groupBy("column_name").agg(
        F.sum("n").alias("row_count"), count(value.isNull()).alias("null_count"), count(F.col("is_text") & (value == "\\N")).alias("marker_count"),
        count(blank).alias("blank_count"), count(F.col("is_text") & ~blank & value.rlike(rf"^{_WHITE}|{_WHITE}\z")).alias("padded_count"),
        F.count("value").alias("distinct_count"), F.min("measure").alias("low"), F.max("measure").alias("high"))
    # every column has a row, that of an empty table too
    names = df.sparkSession.createDataFrame([(dataset, name) for name in df.columns], "dataset string, column_name string")
    return names.join(found, "column_name", "left").select("dataset", "column_name", *[
        c if c in ("low", "high") else F.coalesce(c, F.lit(0)).alias(c) for c in found.columns[1:]])


def run_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile of every column of all ten datasets."""
    return reduce(DataFrame.unionByName, [column_profile(read_table(spark, tables_dir, name), name) for name in DATASETS])
