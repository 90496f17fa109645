"""Register rows arriving as a stream of Parquet files.

Rows are ordered as in a batch read of the same files: by part number, then by row. The
order of arrival and the number of files in a micro-batch therefore don't matter.

The stream itself holds no state. Each micro-batch stores one part, with a state per key
that can be merged with others. Most parts hold their own batch only. Every eighth one
replaces the parts before it, every 64th those of the last 64 batches, and so on. The
work of a batch therefore doesn't grow with the number of earlier ones, apart from these
merges, and a reader merges a few parts only. Which parts count follows from the number of
the batch, so a batch that is run again after a stop leaves the same result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from taxastat import config as C
from taxastat.functions.ordered import (
    Concat,
    Flag,
    concat_all,
    concat_distinct_nonblank,
    concat_nonblank,
    finish_states,
    gather_parts,
    merge_states,
    ordered_parts,
)
from taxastat.functions.sizing import broadcast_if_bounded
from taxastat.operators.territories import territory_bridge, territory_hierarchy
from taxastat.sources.normalize import trim_text
from taxastat.sources.ordinal import file_place
from taxastat.sources.sinks import layer_path, new_version, publish, published_layers, write_table

PARTS = "parts"
# So many parts of one size are merged into the next larger one.
FAN = 8


@dataclass(frozen=True)
class StatusTable:
    """A status table that a stream keeps up to date: its keys, their types and its columns."""

    keys: Sequence[str]
    specs: Sequence[Concat | Flag]
    schema: str


NATIONAL_PROTECTION = StatusTable(
    ["CD_REF"], [concat_all("CODE_STATUT", "PN"), concat_nonblank("RQ_STATUT", "PN_det")],
    "CD_REF bigint, PN string, PN_det string")
DETERMINANT_SPECIES = StatusTable(
    ["REGION", "CD_REF"], [Flag("ZNIEFF"), concat_distinct_nonblank("RQ_STATUT", "ZNIEFF_det")],
    "REGION string, CD_REF bigint, ZNIEFF string, ZNIEFF_det string")


def register_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files at ``source`` (a folder or a file pattern), trimmed, with
    each row's place in the input: its row number ``ord`` in a range ``_bucket`` of a file."""
    reader = spark.readStream.schema(spark.read.parquet(source).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    row = F.col("_metadata.row_index")
    bucket = F.struct(*file_place("_metadata.file_path"), F.floor(row / C.ORDERED_BUCKET_ROWS).alias("range"))
    return trim_text(reader.parquet(source).withColumns({"ord": row, "_bucket": bucket}))


def live_parts(batches: int) -> list[int]:
    """The batches whose stored parts hold everything after so many batches, latest first.

    The part of batch b, counted from 1, covers the last n batches, where n is the largest
    power of ``FAN`` that divides b.
    """
    live = []
    while batches:
        size = 1
        while batches % (size * FAN) == 0:
            size *= FAN
        live.append(batches)
        batches -= size
    return live


def _read_parts(spark: SparkSession, out_root: str, batches: list[int]) -> DataFrame:
    return spark.read.parquet(*[layer_path(out_root, f"{PARTS}/{b}") for b in batches])


def _merge_batches(table: StatusTable, out_root: str):
    """The work on one micro-batch: store its results as a new part, together with the parts that this one replaces."""

    def merge(rows: DataFrame, batch_id: int) -> None:
        spark, batch = rows.sparkSession, batch_id + 1
        states = gather_parts(ordered_parts(rows, [*table.keys, "_bucket"], table.specs), table.keys, table.specs)
        kept = live_parts(batch)[1:]
        replaced = [b for b in live_parts(batch - 1) if b not in kept]
        if replaced:
            states = merge_states(states.unionByName(_read_parts(spark, out_root, replaced)), table.keys, table.specs)
        folder = f"{PARTS}/{batch}"
        write_table(states, out_root, folder)
        publish(spark, out_root, {PARTS: folder}, number=batch)

    return merge


def _start(rows: DataFrame, table: StatusTable, out_root: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = rows.writeStream.foreachBatch(_merge_batches(table, out_root)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_table(spark: SparkSession, out_root: str, table: StatusTable) -> DataFrame:
    """The table as of the last finished micro-batch; empty if there is none yet."""
    last = published_layers(spark, out_root).get(PARTS)
    if last is None:
        return spark.createDataFrame([], table.schema)
    states = merge_states(_read_parts(spark, out_root, live_parts(int(last.rpartition("/")[2]))), table.keys, table.specs)
    return finish_states(states, table.keys, table.specs)


def progress_folder(spark: SparkSession, source: str, out_root: str) -> str:
    """Where a stream over the files of ``source`` keeps its progress.

    A stream takes each file name up once. If a file that an earlier run may have read was
    replaced or is gone, its rows can't be taken back, so everything starts again in a new folder.
    Call this before and after a run, so that files that arrive meanwhile are noted too.
    """
    there = spark.read.format("binaryFile").load(source).select("path", "modificationTime", "length")
    noted = published_layers(spark, out_root)
    folder = noted.get("progress")
    if folder:
        seen = spark.read.parquet(layer_path(folder, "files"))
        if not seen.join(there, there.columns, "left_anti").isEmpty():
            folder = None
    if not folder:
        version = new_version("progress")
        publish(spark, out_root, {"progress": version})
        folder = layer_path(out_root, version)
    there.write.mode("append").parquet(layer_path(folder, "files"))
    return folder


def national_protection_stream(spark: SparkSession, source: str, out_root: str, checkpoint: str,
                               max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    rows = register_stream(spark, source, max_files_per_trigger).where(
        (F.col("LB_TYPE_STATUT") == F.lit(C.NATIONAL_PROTECTION)) & F.col("LB_ADM_TR").isin(C.NATIONAL_TERRITORIES))
    return _start(rows, NATIONAL_PROTECTION, out_root, checkpoint, available_now)


def determinant_species_stream(spark: SparkSession, source: str, dep: DataFrame, out_root: str, checkpoint: str,
                               max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    bridge = broadcast_if_bounded(territory_bridge(territory_hierarchy(dep)).select("REGION", "territory"), dep, 3)
    rows = register_stream(spark, source, max_files_per_trigger).where(F.col("LB_TYPE_STATUT") == F.lit(C.DETERMINANT))
    rows = rows.join(bridge, rows.LB_ADM_TR == bridge.territory)
    return _start(rows, DETERMINANT_SPECIES, out_root, checkpoint, available_now)
