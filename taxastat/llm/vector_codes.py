"""Compress vectors to short codes with integer arithmetic only.

A vector is cut into equal parts, and each part is replaced by the index of the nearest
entry in a codebook of its position. The codebooks start from the vectors with the
smallest ids and are refined in a few rounds of assignment and averaging.

The nearest entry is found on Walsh-Hadamard transforms. The transform adds and subtracts
components only, and it keeps squared distances up to a factor, the padded length of a
part. Coefficients are compared in sequency order, from slow to fast changes of sign. The
squared differences summed so far can only grow, so an entry whose sum already exceeds
the full distance of another one is dropped. Everything stays an integer, so results are
the same on every machine and for every partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxastat.llm.integer_vectors import by_length, integer_rows
from taxastat.session import cut_lineage

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
#: Coefficients that are added before entries are dropped again.
STEP = 4
#: Share of entries left from which on they are compared one by one.
SPARSE = 0.1
#: Vectors that are compared with the codebooks at once.
BLOCK = 250


def walsh(parts: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of the last axis, padded with zeros to a power of two, in sequency order."""
    size = 1 << (parts.shape[-1] - 1).bit_length()
    pad = [(0, 0)] * (parts.ndim - 1) + [(0, size - parts.shape[-1])]
    out, signs, half = np.pad(parts, pad), np.ones((1, 1), np.int64), 1
    while half < size:
        pairs = out.reshape(*parts.shape[:-1], -1, 2, half)
        low, high = pairs[..., 0, :], pairs[..., 1, :]
        out = np.stack([low + high, low - high], axis=-2).reshape(*parts.shape[:-1], size)
        signs = np.block([[signs, signs], [signs, -signs]])
        half *= 2
    changes = (signs[:, 1:] != signs[:, :-1]).sum(axis=1)
    return out[..., np.argsort(changes)]


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry (ties: the smallest) and squared distance, from transforms of both."""
    size, rows = points.shape[1], np.arange(len(points))
    far, columns, done = np.zeros((len(points), len(entries)), np.int64), np.ascontiguousarray(entries.T), 0
    near = far == 0
    # Whole columns are added while many entries are left, single entries are looked up afterwards.
    while done < size and near.mean() > SPARSE:
        for c in range(done, min(done + STEP, size)):
            apart = points[:, c, None] - columns[c]
            far += apart * apart
        done += STEP
        # The full distance of the entry that leads so far bounds the distance of the nearest one.
        bound = ((points - entries[far.argmin(axis=1)]) ** 2).sum(axis=1)
        near = far <= bound[:, None]
    row, entry = np.nonzero(near)
    left = far[row, entry]
    for c in range(done, size, STEP):
        left += ((points[row, c:c + STEP] - entries[entry, c:c + STEP]) ** 2).sum(axis=1)
        near = left <= bound[row]
        row, entry, left = row[near], entry[near], left[near]
    least = np.minimum.reduceat(left, np.searchsorted(row, rows)) if len(points) else left
    best = left == least[row]
    first = np.searchsorted(row[best], rows)
    return entry[best][first], least // size


@dataclass
class Codebooks:
    """``entries[p, e]`` is entry e for part p; ``length`` is that of the vectors."""

    entries: np.ndarray
    length: int

    def parts(self, column: pa.Array) -> np.ndarray:
        return cut(integer_rows(column, self.length, SCALE))

    def assign(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes and squared distances, both (vector, part)."""
        points, entries = walsh(parts), walsh(self.entries)
        found = [nearest(points[:, p], entries[p]) for p in range(PARTS)]
        return np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def cut(rows: np.ndarray) -> np.ndarray:
    """Vectors as (vector, part, position); zeros fill up the last part."""
    return np.pad(rows, ((0, 0), (0, -rows.shape[1] % PARTS))).reshape(len(rows), PARTS, -1)


def refined(rows: DataFrame, books: Codebooks) -> Codebooks:
    """Codebooks whose entries are the means, rounded down, of the parts assigned to them.

    Each task adds up its parts by entry, so a few numbers per entry are all that is shuffled.
    """
    shape = books.entries.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(shape, np.int64), np.zeros(shape[:2], np.int64)
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                parts = books.parts(batch["embedding"].slice(at, BLOCK))
                codes, _ = books.assign(parts)
                for p in range(PARTS):
                    np.add.at(sums[p], codes[:, p], parts[:, p])
                    counts[p] += np.bincount(codes[:, p], minlength=shape[1])
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(counts[part, entry]),
             pa.array(list(sums[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "n", "sums"])

    added = rows.select("embedding").mapInArrow(add_up, "part long, entry long, n long, sums array<long>")
    total = added.groupBy("part", "entry").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[d]) for d in range(shape[2])]).alias("sums"))
    entries = books.entries.copy()
    for row in total.collect():  # one row per entry in use
        entries[row["part"], row["entry"]] = np.array(row["sums"]) // row["n"]
    return Codebooks(entries, books.length)


def first_codebooks(rows: DataFrame, length: int) -> Codebooks:
    """The parts of the vectors with the smallest ids; equal ids are taken in the order of their vectors."""
    first = rows.select("vec_id", "embedding").orderBy("vec_id", "embedding").limit(ENTRIES).toArrow()
    return Codebooks(cut(integer_rows(first["embedding"].combine_chunks(), length, SCALE)).swapaxes(0, 1), length)


def vector_codes(vectors: DataFrame) -> tuple[DataFrame, dict[int, Codebooks]]:
    """(vec_id, label, length, code, error) of every usable vector, and the codebooks by vector length.

    ``code`` holds two hexadecimal digits for each part, ``error`` is the squared distance
    between the vector's integer components and its entries. Null vectors and those with
    null or non-finite components are left out, equal rows are coded each, and an empty
    table gives no rows. Where a length isn't a multiple of the number of parts, the last part
    is shorter. Components too large for exact 64-bit distances raise an error.
    """
    spark, coded, books = vectors.sparkSession, None, {}
    ids, labels = (dict(vectors.dtypes)[c] for c in ("vec_id", "label"))
    schema = f"vec_id {ids}, label {labels}, length int, code string, error long"
    for length, largest, rows in by_length(vectors.select("vec_id", "label", "embedding")):
        if (largest * SCALE + 1) * 4 * length >= 2**30:
            raise ValueError(f"components up to {largest} are too large for exact codes of {length} components")
        book = first_codebooks(rows, length)
        for _ in range(ROUNDS):
            book = refined(rows, book)
        books[length] = book
        part = rows.mapInArrow(_coder(book), schema)
        coded = part if coded is None else coded.unionByName(part)
    return (spark.createDataFrame([], schema) if coded is None else cut_lineage(coded)), books


def _coder(book: Codebooks):
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                some = batch.slice(at, BLOCK)
                codes, errors = book.assign(book.parts(some["embedding"]))
                text = [bytes(c).hex() for c in codes.astype(np.uint8)]
                yield pa.RecordBatch.from_arrays(
                    [some["vec_id"], some["label"], pa.array(np.full(len(some), book.length, np.int32)),
                     pa.array(text, pa.string()), pa.array(errors.sum(axis=1))],
                    ["vec_id", "label", "length", "code", "error"])

    return code
