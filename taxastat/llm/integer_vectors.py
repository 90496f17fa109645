"""Vectors with integer components, for operators whose results must be exact."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def by_length(vectors: DataFrame) -> Iterator[tuple[int, float, DataFrame]]:
    """(length, largest absolute component, rows) for each length of the table's usable vectors.

    Rows with a null id, a null or empty vector, or null or non-finite components are left
    out. Vectors of different lengths can't be compared, so each length is a table of its own.
    """
    usable = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    largest = F.array_max(F.transform("embedding", lambda x: F.abs(x.cast("double"))))
    lengths = usable.groupBy(F.size("embedding").alias("length")).agg(F.max(largest).alias("largest"))
    for row in sorted(lengths.collect()):
        yield row["length"], row["largest"], usable.where(F.size("embedding") == row["length"])


def integer_rows(column: pa.Array, length: int, scale: int) -> np.ndarray:
    """floor(scale * x) of every component x, a row for each vector."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(scale * flat).astype(np.int64).reshape(-1, length)
