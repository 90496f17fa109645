"""Mine hard negatives for training on vector similarity, with exact integer scores.

For each anchor, its most similar rows of the same label are its positives. Hard negatives
of a positive are rows of another label that are nearly as similar to the anchor, but not
so similar that their label is in doubt.

The inner products come from tables. For each group of eight dimensions, a table holds the
sum of every subset of an anchor's components there. A candidate is packed into bit planes:
plane b has one byte for each group, with bit b of its eight components. Each byte looks up
a subset sum, and the planes are added with a shift between them. This gives the exact
inner product without a multiplication for each pair and dimension.

Anchors are sent to the candidates in blocks of bounded size. A task keeps only the best
few candidates for each anchor, so what is shuffled doesn't grow with the candidates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxastat.llm.integer_vectors import by_length, integer_rows
from taxastat.session import cut_lineage

SCALE = 256
#: Anchors that are sent to all candidates at once, on average.
ANCHORS_PER_BLOCK = 1_000
#: Candidates that are scored at once.
BLOCK = 500
NONE = np.iinfo(np.int64).min


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Tables (group, byte, anchor): the sum of an anchor's components whose bits are set in the byte."""
    groups = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % 8))).reshape(len(anchors), -1, 8).transpose(1, 2, 0)
    tables = np.zeros((len(groups), 256, len(anchors)), np.int64)
    for bit in range(8):
        tables[:, 1 << bit:2 << bit] = tables[:, :1 << bit] + groups[:, bit, None]
    return tables


def bit_planes(rows: np.ndarray, planes: int) -> np.ndarray:
    """Bytes (plane, group, row) of integers in two's complement with ``planes`` bits."""
    bits = (rows[None] >> np.arange(planes)[:, None, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").transpose(0, 2, 1)


def scores(tables: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products (row, anchor). The highest plane holds the signs, so it counts negatively."""
    total = np.zeros((planes.shape[2], tables.shape[2]), np.int64)
    looked = np.empty_like(total)
    for high, plane in enumerate(planes[::-1]):
        total <<= 1
        for table, at in zip(tables, plane, strict=True):
            np.take(table, at, axis=0, out=looked, mode="clip")
            if high:
                total += looked
            else:
                total -= looked
    return total


@dataclass
class Best:
    """The ``size`` best candidates of each anchor so far: highest score first, then smallest id."""

    score: np.ndarray
    id: np.ndarray

    @classmethod
    def empty(cls, size: int, anchors: int) -> Best:
        return cls(np.full((size, anchors), NONE), np.zeros((size, anchors), np.int64))

    def add(self, score: np.ndarray, allowed: np.ndarray, ids: np.ndarray) -> None:
        """Take up candidates (row, anchor), with rows in the order of their ids."""
        size, n = len(self.score), len(ids)
        # Score and place in one number, so equal scores are ranked by id.
        key = np.where(allowed, score * n + np.arange(n - 1, -1, -1)[:, None], NONE)
        top = np.partition(key, n - size, axis=0)[n - size:] if n > size else key
        some = np.flatnonzero((top > NONE).any(axis=0))
        top = top[:, some]
        new = np.where(top > NONE, top // n, NONE)
        both = np.concatenate([self.score[:, some], new])
        whose = np.concatenate([self.id[:, some], ids[n - 1 - top % n]])
        order = np.lexsort((whose, -np.maximum(both, NONE + 1)), axis=0)[:size]
        self.score[:, some] = np.take_along_axis(both, order, axis=0)
        self.id[:, some] = np.take_along_axis(whose, order, axis=0)


@dataclass
class Anchors:
    """A block of anchors."""

    id: np.ndarray
    label: np.ndarray
    rows: np.ndarray


def best_candidates(rows: DataFrame, anchors: Anchors, planes: int, size: int,
                    conditions: list[Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]]) -> DataFrame:
    """(anchor, place, best): for each anchor, by its place in the block, and each of the
    ``conditions``, the ``size`` best candidates as an array of (score, id), best first.

    A condition takes the scores (row, anchor), whether labels are equal, and whether ids are.
    """
    length = anchors.rows.shape[1]
    sent = rows.sparkSession.sparkContext.broadcast((anchors, conditions))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, conditions = sent.value
        tables = subset_sums(anchors.rows)
        best = [Best.empty(size, len(anchors.id)) for _ in conditions]
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                some = pa.Table.from_batches([batch.slice(at, BLOCK)]).sort_by("vec_id").combine_chunks()
                ids, labels = some["vec_id"].to_numpy(), some["label"].to_numpy()
                found = scores(tables, bit_planes(integer_rows(some["embedding"].chunk(0), length, SCALE), planes))
                same, own = labels[:, None] == anchors.label, ids[:, None] == anchors.id
                for kept, allows in zip(best, conditions, strict=True):
                    kept.add(found, allows(found, same, own), ids)
        for place, kept in enumerate(best):
            _, anchor = full = np.nonzero(kept.score > NONE)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor), pa.array(np.full(len(anchor), place)), pa.array(kept.score[full]), pa.array(kept.id[full])],
                ["anchor", "place", "score", "id"])

    found = rows.mapInArrow(score, "anchor long, place long, score long, id long")
    order = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("less"), "id")))
    best = F.transform(F.slice(order, 1, size), lambda s: F.struct((-s["less"]).alias("score"), s["id"].alias("id")))
    return found.groupBy("anchor", "place").agg(best.alias("best"))


@dataclass
class NearlyAsSimilar:
    """Candidates of another label whose score lies between two percentages of a positive's score."""

    positive: np.ndarray
    low: int
    high: int

    def __call__(self, score: np.ndarray, same: np.ndarray, own: np.ndarray) -> np.ndarray:
        return ~same & (self.low * self.positive <= 100 * score) & (100 * score <= self.high * self.positive)


def _same_label(score: np.ndarray, same: np.ndarray, own: np.ndarray) -> np.ndarray:
    return same & ~own


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   low: int = 50, high: int = 95) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``is_anchor`` selects the anchors among the rows (vec_id, label, embedding); ids and labels
    are integers. A positive whose score is p has up to ``negatives`` rows of another label with
    low * p <= 100 * score <= high * p, best first, ties by id. Rows with a null label, a null
    vector, or null or non-finite components take no part. Vectors are compared with those of
    their length. Equal rows count each as candidates and once as anchors. Components too
    large for exact 64-bit scores raise an error.
    """
    spark, found = vectors.sparkSession, None
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    labelled = vectors.where(F.col("label").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding")
    for length, largest, rows in by_length(labelled):
        planes = int(largest * SCALE + 1).bit_length() + 1
        if 2 * planes + length.bit_length() + max(BLOCK, 100).bit_length() > 63:
            raise ValueError(f"components up to {largest} are too large for exact scores of {length} components")
        chosen = rows.where(is_anchor)
        blocks = 1 + chosen.count() // ANCHORS_PER_BLOCK
        for block in range(blocks):
            mined = _mine(rows, chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block), length, planes,
                          positives, negatives, low, high)
            if mined is not None:
                found = mined if found is None else found.unionByName(mined)
    return spark.createDataFrame([], schema) if found is None else found.select(
        *[F.col(c.split()[0]).cast(c.split()[1]) for c in schema.split(", ")])


def _mine(rows: DataFrame, chosen: DataFrame, length: int, planes: int, positives: int, negatives: int,
          low: int, high: int) -> DataFrame | None:
    """The hard negatives of one block of anchors."""
    once = chosen.groupBy("vec_id").agg(F.min(F.struct("embedding", "label")).alias("row")).select("vec_id", "row.*")
    block = once.toArrow().sort_by("vec_id").combine_chunks()
    if not len(block):
        return None
    anchors = Anchors(block["vec_id"].to_numpy(), block["label"].to_numpy(), integer_rows(block["embedding"].chunk(0), length, SCALE))
    score, ids = np.full((positives, len(block)), -1), np.zeros((positives, len(block)), np.int64)
    for row in best_candidates(rows, anchors, planes, positives, [_same_label]).collect():  # a few rows per anchor of the block
        for place, hit in enumerate(row["best"]):
            score[place, row["anchor"]], ids[place, row["anchor"]] = hit["score"], hit["id"]
    # No score lies between these percentages of a negative number, so -1 stands for a missing positive.
    mined = best_candidates(rows, anchors, planes, negatives, [NearlyAsSimilar(s, low, high) for s in score])
    place, anchor = np.nonzero(score >= 0)
    pairs = rows.sparkSession.createDataFrame(pa.table({
        "anchor": anchor, "place": place, "anchor_id": anchors.id[anchor],
        "positive_id": ids[place, anchor], "positive_score": score[place, anchor]}))
    return cut_lineage(mined.join(F.broadcast(pairs), ["anchor", "place"]).select(
        "anchor_id", "positive_id", "positive_score", F.posexplode("best").alias("before", "hit")).select(
        "anchor_id", "positive_id", (F.col("before") + 1).alias("rank"), F.col("hit.id").alias("negative_id"),
        "positive_score", F.col("hit.score").alias("negative_score")))
