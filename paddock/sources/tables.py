"""Layer tables (bronze, silver, gold) stored as versioned Parquet folders.

Plain Parquet has no row-level ``MERGE`` and Spark refuses to overwrite a table
it is reading, so every write of a table goes to a new numbered folder and the
table name (a view in the session catalog) is then pointed at it. A failed write
therefore leaves the previous version readable, and an upsert may read the old
version while writing the new one. A new session re-attaches the highest
version that has a ``_SUCCESS`` marker.

The limits are a single writer per table and a full rewrite on every upsert; on
a catalog with row-level operations, ``DataFrame.mergeInto`` replaces this.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LAYERS = ("bronze", "silver", "gold")


class AmbiguousMergeError(ValueError):
    """Several source rows would replace one stored row."""


class LayerStore:
    """Names and folders of the layer tables of one deployment.

    ``prefix`` names the catalog schemas (``<prefix>_bronze`` and so on);
    ``root`` is the shared folder holding every table version and checkpoint.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = "f1"):
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", prefix):
            raise ValueError(f"bad schema prefix {prefix!r}")
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix

    # names and folders -------------------------------------------------
    def schema(self, layer: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}")
        return f"{self.prefix}_{layer}"

    def name(self, layer: str, table: str) -> str:
        return f"{self.schema(layer)}.{table}"

    def table_dir(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def checkpoint_dir(self, layer: str, table: str) -> str:
        """Stream checkpoint of a table; it lives and dies with the table's data."""
        return f"{self.root}/_checkpoints/{layer}/{table}"

    # catalog -----------------------------------------------------------
    def ensure_layers(self) -> None:
        """Create the three layer schemas if absent (idempotent)."""
        for layer in LAYERS:
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self.schema(layer)} "
                           f"LOCATION '{self.root}/_schemas/{layer}'")

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(layer, table))

    def read(self, layer: str, table: str) -> DataFrame:
        """Scan a whole layer table by name."""
        return self.spark.table(self.name(layer, table))

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        return hpath.getFileSystem(conf), hpath, jvm

    def versions(self, layer: str, table: str) -> list[int]:
        """Committed versions of a table, oldest first."""
        fs, base, jvm = self._fs(self.table_dir(layer, table))
        if not fs.exists(base):
            return []
        found = []
        for status in fs.listStatus(base):
            m = re.fullmatch(r"v(\d+)", status.getPath().getName())
            if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(m.group(1)))
        return sorted(found)

    def _point(self, layer: str, table: str, path: str) -> None:
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name(layer, table)} AS "
            f"SELECT * FROM parquet.`{path}`")

    def register_path(self, layer: str, table: str, path: str) -> None:
        """Point a table name at a folder written by a streaming sink."""
        self.ensure_layers()
        self._point(layer, table, path)

    def attach(self) -> list[str]:
        """Register the latest committed version of every stored table by name."""
        self.ensure_layers()
        attached = []
        for layer in LAYERS:
            fs, base, _ = self._fs(f"{self.root}/{layer}")
            if not fs.exists(base):
                continue
            for status in fs.listStatus(base):
                table = status.getPath().getName()
                versions = self.versions(layer, table)
                if versions:
                    self._point(layer, table, f"{self.table_dir(layer, table)}/v{versions[-1]:06d}")
                    attached.append(self.name(layer, table))
        return attached

    # writes ------------------------------------------------------------
    def publish(self, layer: str, table: str, df: DataFrame, split_by: str | None = None) -> str:
        """Write ``df`` as the next version of a table and point the name at it.

        Readers of the name see the old version until the write has committed.
        ``split_by`` names a column whose values get a folder each, so that
        queries for some of them read no others; rows without a value are kept.
        The stored table has that column last.
        """
        self.ensure_layers()
        versions = self.versions(layer, table)
        path = f"{self.table_dir(layer, table)}/v{(versions[-1] + 1 if versions else 1):06d}"
        if split_by is None:
            df.write.mode("errorifexists").parquet(path)
        else:
            # few files per value, while Spark still splits a value with very many rows
            df.hint("rebalance", split_by).write.mode("errorifexists").partitionBy(split_by).parquet(path)
            fs, folder, _ = self._fs(path)
            if len(fs.listStatus(folder)) < 2:  # no rows: one file holds the columns
                df.limit(0).write.mode("append").parquet(path)
        self._point(layer, table, path)
        return path

    def upsert(self, layer: str, table: str, source: DataFrame, keys: Sequence[str],
               repeated_keys: str = "fail") -> str:
        """Merge ``source`` into a table on ``keys``; create the table on first use.

        Matched rows are replaced in every column (even by NULL), new rows are
        inserted and nothing is deleted. Keys match by plain equality, so a NULL
        key never matches. Fails, leaving the table unchanged, when one stored
        row would match several source rows, unless ``repeated_keys`` is
        ``"replace"``: then all stored rows of a key give way to all source rows
        of that key, which equals the merge whenever source keys are unique.
        """
        if not self.exists(layer, table):
            return self.publish(layer, table, source)
        staged = self.stage(layer, table, source)
        return self.publish(layer, table, merge_rows(self.read(layer, table), staged, keys,
                                                           repeated_keys))

    def stage(self, layer: str, table: str, df: DataFrame) -> DataFrame:
        """Write ``df`` once to a staging folder and read it back.

        The merge reads its source twice (the ambiguity check and the write);
        staging keeps the source's shuffles from running twice and cuts lineage.
        """
        path = f"{self.table_dir(layer, table)}/_staging/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    def replace(self, layer: str, table: str, df: DataFrame) -> str:
        """Replace a table's whole content atomically."""
        return self.publish(layer, table, df)

    def drop_all(self) -> None:
        """Drop every layer schema with its table names.

        The versioned folders stay where they are; a refresh moves to a new
        root so that data and stream checkpoints are discarded together.
        """
        for layer in LAYERS:
            self.spark.sql(f"DROP SCHEMA IF EXISTS {self.schema(layer)} CASCADE")


def merge_rows(target: DataFrame, source: DataFrame, keys: Sequence[str],
               repeated_keys: str = "fail") -> DataFrame:
    """The rows of ``target`` after an upsert of ``source`` on ``keys``.

    Every source row, plus the target rows whose key no source row has. Columns
    follow the target's order. Raises ``AmbiguousMergeError`` before anything
    is written when a target key occurs in several source rows; this is
    checked with a distributed aggregation, not by collecting keys.
    """
    missing = [c for c in target.columns if c not in source.columns]
    if missing:
        raise ValueError(f"source lacks target columns {missing}")
    keys = list(keys)
    if repeated_keys not in ("fail", "replace"):
        raise ValueError(f"unknown repeated_keys {repeated_keys!r}")
    if repeated_keys == "fail":
        check_unambiguous(target, source, keys)
    kept = target.join(source.select(*keys), keys, "left_anti")
    return kept.select(*target.columns).unionByName(source.select(*target.columns))


def check_unambiguous(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``AmbiguousMergeError`` if a target key occurs in several source rows."""
    keys = list(keys)
    repeated = source.groupBy(*keys).count().where(F.col("count") > 1).drop("count")
    if repeated.isEmpty():  # the target, often much larger, need not be read
        return
    clash = repeated.join(target.select(*keys), keys, "left_semi")
    if not clash.isEmpty():
        raise AmbiguousMergeError(
            f"several source rows match one stored row on {keys}; nothing was written")
