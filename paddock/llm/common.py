"""Helpers shared by the corpus operations: table access, staging and word rules."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.session import new_run_root

# A word is a run of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The whole table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stage(df: DataFrame, label: str, codec: str = "zstd") -> DataFrame:
    """Write ``df`` to a new folder of the shared storage and read it back.

    Used where several later steps read one costly result: it runs once, later
    plans start from the files, and a lost executor takes nothing with it.
    """
    path = f"{new_run_root(df.sparkSession, label)}/table"
    df.write.option("compression", codec).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_row(docs: DataFrame) -> Column:
    """All columns of a row as one value, so that their names cannot clash with others in a join."""
    return F.struct(*[F.col(f"`{name}`") for name in docs.columns])


def ascii_lower(column: Column) -> Column:
    """Lower-case A-Z only; other letters keep their case."""
    return F.translate(column, string.ascii_uppercase, string.ascii_lowercase)
