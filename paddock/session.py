"""Session settings and the shared storage root.

Tables, stream checkpoints and lineage cuts live under one shared folder: the
one the cluster names in ``spark.checkpoint.dir``. Jobs read it from the
session; they never fall back to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for derived timestamps, ANSI on,
# adaptive execution for shuffle sizing and skewed joins.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "paddock",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings.

    ``master`` is left to ``spark-submit`` when None.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def storage_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session has none: a job must not invent a local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared storage folder: set spark.checkpoint.dir for the session")
    return root.rstrip("/")


def new_run_root(spark: SparkSession, label: str = "run") -> str:
    """A fresh, unique folder under the storage root for one run's tables."""
    return f"{storage_root(spark)}/paddock/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df, eager: bool = True):
    """Materialise ``df`` in the reliable checkpoint folder and cut its lineage.

    Used by iterative jobs so that plans stay short and a lost executor does
    not force recomputation from the first iteration.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(storage_root(spark))
    return df.checkpoint(eager=eager)
