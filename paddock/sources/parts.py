"""Tables split into folders by a column, of which a write replaces only some.

Spark's dynamic partition overwrite writes the new files beside the table and
puts them in place once all tasks are done. A write that fails before that leaves
every old row readable, and parts without new rows keep their files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.session import cut_lineage
from paddock.sources.tables import merge_rows


def replace_parts(rows: DataFrame, path: str, split_by: str) -> None:
    """Store ``rows`` at ``path`` in place of all rows that share a value of ``split_by`` with them."""
    rows.hint("rebalance", split_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy(split_by).parquet(path)


def upsert_parts(spark: SparkSession, path: str, source: DataFrame, keys: Sequence[str], parts: int = 64,
                 split_keys: Sequence[str] | None = None) -> DataFrame:
    """Merge ``source`` into the table at ``path`` on ``keys`` as ``merge_rows`` does, and return the table.

    Rows are dealt to ``parts`` folders by a hash of ``split_keys`` (default: all
    keys), and only folders that ``source`` has rows for are read and rewritten.
    Changes that share few values of ``split_keys``, such as one race, stay
    within few folders. A table keeps the number of parts it was begun with.
    """
    column = f"part_of_{parts}"
    source = cut_lineage(source.withColumn(column, F.pmod(F.xxhash64(*(split_keys or keys)), F.lit(parts)).cast("int")))
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    exists = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)
    touched = [r[0] for r in source.select(column).distinct().collect()]  # at most ``parts``
    if touched:
        if exists:
            stored = spark.read.parquet(path)
            if column not in stored.columns:
                raise ValueError(f"{path} is not split into {parts} parts")
            source = merge_rows(stored.where(F.col(column).isin(touched)), source, keys)
        replace_parts(source, path, column)
    elif not exists:
        return source.drop(column)
    return spark.read.parquet(path).drop(column)
