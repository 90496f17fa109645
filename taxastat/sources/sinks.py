"""Writing tables, and replacing published layers without a moment in which none is readable.

A published layer is never overwritten. Each run writes a version in a folder of its own,
and its last step adds one file to the log ``published`` that names the new version. Until
then readers find the version before it, also if the run stops halfway. Several layers that
belong together are switched by one entry. Versions that the log no longer names stay until
the owner of the folder deletes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Independent writes submitted at once; each is its own Spark job.
MAX_CONCURRENT_WRITES = 4

# For columns that can hold very long texts: Parquet keeps no further copies of a value, for a
# dictionary or as the column's least and greatest one, and compresses it piece by piece.
LONG_TEXTS = ("PD", "PD_det")
LONG_TEXT_OPTIONS = {"compression": "zstd"} | {
    f"{setting}#{c}": "false" for c in LONG_TEXTS for setting in ("parquet.enable.dictionary", "parquet.column.statistics.enabled")}

LOG = "published"
LOG_SCHEMA = "number long, layer string, folder string"


def layer_path(root: str, layer: str) -> str:
    return f"{root.rstrip('/')}/{layer}"


def write_table(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> str:
    """Write one table of a folder that belongs to this run; a repeated step replaces it whole."""
    path = layer_path(root, name)
    writer = df.write.mode("overwrite").options(**(LONG_TEXT_OPTIONS if set(LONG_TEXTS) & set(df.columns) else {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def new_version(layer: str) -> str:
    """The folder, under the root, for a new version of a layer."""
    return f"{layer}/{uuid.uuid4().hex}"


def publish(spark: SparkSession, root: str, folders: dict[str, str], number: int | None = None) -> None:
    """Make written folders the current versions of their layers, all at once.

    Entries count by their number; without one, the entry follows the last one.
    """
    if number is None:
        last = _log(spark, root)
        number = 1 + ((last.agg(F.max("number")).first()[0] if last else None) or 0)
    rows = [(number, layer, folder) for layer, folder in folders.items()]
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(layer_path(root, LOG))


def _log(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(layer_path(root, LOG))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def published_layers(spark: SparkSession, root: str) -> dict[str, str]:
    """The paths of the current versions by layer; none before the first run is finished."""
    log = _log(spark, root)
    if log is None:
        return {}
    current = log.groupBy("layer").agg(F.max(F.struct("number", "folder")).alias("last"))
    return {r["layer"]: layer_path(root, r["last"]["folder"]) for r in current.collect()}


def replace_layer(df: DataFrame, root: str, layer: str, partition_by: list[str] | None = None) -> str:
    """Write a new version of a published layer, switch to it and return its path. ``df`` may read the old one."""
    folder = new_version(layer)
    path = write_table(df, root, folder, partition_by)
    publish(df.sparkSession, root, {layer: folder})
    return path


def run_concurrently(steps: Sequence[Callable[[], str]], max_parallel: int = MAX_CONCURRENT_WRITES) -> list[str]:
    """Run independent write steps at the same time and return their results in order.

    Each step submits its own Spark jobs from its own thread, so jobs with
    fewer tasks than the cluster has slots (small tables, single files) share
    the slots instead of queueing. The first failure is raised.
    """
    if len(steps) <= 1 or max_parallel <= 1:
        return [step() for step in steps]
    with ThreadPoolExecutor(max_workers=min(max_parallel, len(steps))) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]
