"""Session helpers: a configured SparkSession and lineage cutting."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "taxastat", **conf) -> SparkSession:
    """A session with adaptive execution (runtime re-planning, skew-join splitting,
    partition coalescing) and the Spark UI off for batch runs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
    }
    defaults.update(conf)
    for k, v in defaults.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    return spark.conf.get("spark.checkpoint.dir", None) or os.environ.get("SPARK_CHECKPOINT_DIR") or None


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` so later plans start from it.

    With a checkpoint folder the data is written there (reliable checkpoint,
    survives the loss of executors); without one it is persisted to memory and
    disk, and a lost block is recomputed from its lineage.
    """
    spark = df.sparkSession
    if checkpoint_dir(spark):
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(checkpoint_dir(spark))
        return df.checkpoint(eager=True)
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    df.count()
    return df


def output_root(spark: SparkSession, name: str) -> str:
    """Where a job without an explicit destination writes: ``spark.taxastat.output.dir``
    if set, else a folder under the shared checkpoint folder, else under the warehouse."""
    base = spark.conf.get("spark.taxastat.output.dir", None)
    if not base:
        ck = checkpoint_dir(spark)
        base = f"{ck.rstrip('/')}/taxastat-output" if ck else spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/{name}"
