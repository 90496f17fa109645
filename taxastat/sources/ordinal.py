"""Row position in input order.

Concatenating jobs join values "in input order", and Spark keeps no row order
after a shuffle. Every scan therefore adds ``ord``, the row's 0-based position
in the stored table, computed from file metadata at the scan:
``_metadata.row_index`` within a file plus the number of rows of the files
before it (files by part number). No global sort or ``row_number()`` is used.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Up to this many files, the per-file offset table is broadcast to the scan.
MAX_BROADCAST_FILES = 200_000


def read_parquet_ordered(spark: SparkSession, path: str, ord_col: str = "ord") -> DataFrame:
    """Read a Parquet table and add ``ord_col``, the row's position in input order."""
    df = spark.read.parquet(path)
    return with_ordinal(df, ord_col)


def file_place(path: str) -> list:
    """The place of a part file in its table: folder, then part number, which may have more
    digits than the names are padded to (-1 if there is none), then name."""
    number = F.regexp_extract(path, r"/part-(\d+)[^/]*$", 1).try_cast("bigint")
    return [F.regexp_extract(path, r"^(.*)/", 1).alias("folder"), F.coalesce(number, F.lit(-1)).alias("number"),
            F.col(path).alias("file")]


def with_ordinal(df: DataFrame, ord_col: str = "ord") -> DataFrame:
    """Add the input-order position to a file-based DataFrame straight from its scan."""
    files = df.inputFiles()
    located = df.withColumns(
        {"_ord_file": F.col("_metadata.file_path"), "_ord_row": F.col("_metadata.row_index")}
    )
    if len(files) <= 1:
        return located.withColumn(ord_col, F.col("_ord_row")).drop("_ord_file", "_ord_row")
    # One row per file: the number of rows stored before it.
    counts = located.groupBy("_ord_file").agg(F.count(F.lit(1)).alias("_ord_n"))
    before = Window.orderBy(*file_place("_ord_file")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_ord_file", F.coalesce(F.sum("_ord_n").over(before), F.lit(0)).alias("_ord_offset")
    )
    if len(files) <= MAX_BROADCAST_FILES:
        offsets = F.broadcast(offsets)
    return (
        located.join(offsets, "_ord_file")
        .withColumn(ord_col, F.col("_ord_offset") + F.col("_ord_row"))
        .drop("_ord_file", "_ord_row", "_ord_offset")
    )


def in_file_order(rows: DataFrame, file: str, row: str) -> DataFrame:
    """Sort rows by the place of their ``file`` in its table, then by ``row``, a whole number; drop both columns.

    Most rows follow the row before them already when they are read. Rows that do so are sorted
    as one compressed block, which takes a fraction of the disk that single rows would.
    """
    given = rows.drop(file, row)
    columns = given.columns

    def pack(batches):
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        for batch in batches:
            files, places = batch.column(file), batch.column(row).to_numpy()
            codes = files.dictionary_encode().indices.to_numpy()
            starts = np.flatnonzero((np.diff(places) != 1) | (np.diff(codes) != 0)) + 1
            payload = batch.select(columns)
            for start, end in zip([0, *starts], [*starts, batch.num_rows]):
                if start == end:
                    continue
                block = pa.BufferOutputStream()
                with pa.ipc.new_stream(block, payload.schema, options=options) as stream:
                    stream.write_batch(payload.slice(start, end - start))
                yield pa.RecordBatch.from_arrays(
                    [files.slice(start, 1), pa.array([places[start]], pa.int64()), pa.array([block.getvalue().to_pybytes()])],
                    ["file", "row", "block"])

    def unpack(batches):
        for batch in batches:
            for block in batch.column("block"):
                yield from pa.ipc.open_stream(block.as_buffer())

    blocks = rows.mapInArrow(pack, "file string, row long, block binary").orderBy(*file_place("file"), "row")
    return blocks.select("block").mapInArrow(unpack, given.schema)
