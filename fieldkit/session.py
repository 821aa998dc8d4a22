"""Session helpers: a sensible local session and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = "local[*]", app: str = "fieldkit", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and UTC time.

    ``master=None`` keeps the master chosen by spark-submit.
    """
    builder = SparkSession.builder.appName(app)
    if master is not None:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Checkpoints, saved models and streaming progress live below it, so every
    executor sees them. The setting belongs to the cluster; this function only
    reads it, and fails when it is missing rather than guessing a local path.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder below the work root for one run's outputs."""
    return "/".join([work_root(spark), *parts, uuid.uuid4().hex])


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new Parquet folder below the shared work root and read it back.

    Cuts the lineage: later steps and retries after a lost executor read the
    files instead of computing ``df`` again.
    """
    path = scratch_path(df.sparkSession, "stored", name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
