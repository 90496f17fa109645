"""Near-duplicate vectors by an inverted multi-index.

Each half of the vectors has a codebook of its own; a pair of codes is a cell of the
product grid. A vector is stored in the cell of its nearest codes. To find its
neighbours it visits cells in the order of growing distance, nearest code pair first
(multi-sequence traversal), as many as are needed to reach the target recall. That
number is measured: vectors at exactly the threshold from sampled ones are made, and
the place of their cell in the traversal is noted.

Vectors that meet in a cell are compared exactly. Large cells are compared in blocks,
and a task passes on counts and links to the smallest member instead of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxastat.llm.components import components
from taxastat.llm.integer_vectors import by_length
from taxastat.llm.near_duplicates import smallest_reachable
from taxastat.session import cut_lineage

#: Vectors that fit the codebooks at most; all vectors are indexed.
SAMPLE_ROWS = 20_000
VECTORS_PER_CELL = 500
MAX_CODES = 1024
TARGET_RECALL = 0.999
BLOCK = 2_000


def unit_rows(vectors: pa.Array, size: int) -> np.ndarray:
    """Vectors scaled to length 1 in double precision."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def codebook(points: np.ndarray, codes: int, rng: np.random.Generator, passes: int = 12) -> np.ndarray:
    """Centres of a k-means clustering; a centre without points stays where it was."""
    centres = points[rng.choice(len(points), codes, replace=False)]
    for _ in range(passes):
        nearest = distances(points, centres).argmin(axis=1)
        count = np.bincount(nearest, minlength=codes)
        sums = np.array([np.bincount(nearest, column, codes) for column in points.T]).reshape(-1, codes).T
        centres = np.where(count[:, None] > 0, sums / np.maximum(count, 1)[:, None], centres)
    return centres


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances, up to a constant per point."""
    return (centres**2).sum(axis=1) - 2 * points @ centres.T


@dataclass
class MultiIndex:
    """Codebooks of both halves and the number of cells that a vector visits."""

    left: np.ndarray
    right: np.ndarray
    visits: int = 1

    def cells(self, units: np.ndarray, visits: int) -> np.ndarray:
        """The nearest ``visits`` cells of each vector, nearest first.

        The cell of the a-th nearest left and b-th nearest right code has a * b - 1 cells
        before it at least, so only combinations with a * b <= visits are looked at.
        """
        half, codes = self.left.shape[1], len(self.left)
        near = [distances(units[:, :half], self.left), distances(units[:, half:], self.right)]
        order = [np.argsort(d, axis=1, kind="stable")[:, :visits] for d in near]
        near = [np.take_along_axis(d, o, axis=1) for d, o in zip(near, order, strict=True)]
        ranks = np.array([(a, b) for a in range(min(visits, codes)) for b in range(min(codes, visits // (a + 1)))])
        total = near[0][:, ranks[:, 0]] + near[1][:, ranks[:, 1]]
        first = np.argsort(total, axis=1, kind="stable")[:, :visits]
        a, b = ranks[first, 0], ranks[first, 1]
        return np.take_along_axis(order[0], a, axis=1) * codes + np.take_along_axis(order[1], b, axis=1)


def fit_index(units: np.ndarray, rows: int, threshold: float, recall: float = TARGET_RECALL, seed: int = 3) -> MultiIndex:
    """Codebooks for ``rows`` vectors from a sample, and the visits that reach the recall."""
    rng, size = np.random.default_rng(seed), units.shape[1]
    codes = int(min(MAX_CODES, len(units), max(1, np.ceil(np.sqrt(rows / VECTORS_PER_CELL)))))
    half = size // 2
    index = MultiIndex(codebook(units[:, :half], codes, rng), codebook(units[:, half:], codes, rng))
    probe = units[rng.choice(len(units), min(len(units), 2_000), replace=False)]
    noise = rng.normal(size=probe.shape)
    noise -= (noise * probe).sum(axis=1, keepdims=True) * probe
    noise /= np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-12)
    moved = threshold * probe + np.sqrt(1 - threshold**2) * noise
    target, reach = index.cells(moved, 1), min(codes * codes, 64)
    while True:
        met = index.cells(probe, reach) == target
        place = np.where(met.any(axis=1), met.argmax(axis=1), codes * codes)
        visits = int(np.quantile(place, recall, method="higher")) + 1
        if visits <= reach or reach == codes * codes:
            index.visits = min(visits, codes * codes)
            return index
        reach = min(codes * codes, reach * 4)


def linked_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id.

    Vectors of one length with equal labels link at a cosine of ``threshold`` or more. Vectors
    without a label, and null or zero ones or ones with null or non-finite components, link
    with nothing and are their own component. Repeated rows count each as a vector.
    """
    good = vectors.where(F.col("label").isNotNull()).select("vec_id", "label", "embedding")
    found = None
    for length, _, rows in by_length(good):
        some = _close_vectors(rows.where(F.exists("embedding", lambda x: x != 0)), length, threshold)
        if some is not None:
            found = some if found is None else found.unionByName(some)
    if found is None:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    links = found.groupBy("vec_id").agg(F.sum("n").alias("links"))
    joined = components(found.select("vec_id", "low")).toDF("vec_id", "component")
    return vectors.select("vec_id").join(links, "vec_id", "left").join(joined, "vec_id", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"))


def _close_vectors(good: DataFrame, size: int, threshold: float) -> DataFrame | None:
    """(vec_id, n, low) for each cell in which a vector has links: their number and the smallest id reached there."""
    rows = good.count()
    if not rows:
        return None
    share = int(min(1.0, SAMPLE_ROWS / rows) * 1_000_000)
    drawn = good.where(F.pmod(F.xxhash64(F.lit("sample"), "vec_id"), F.lit(1_000_000)) < share)
    sample = drawn.orderBy("vec_id").toPandas() if share else good.limit(1).toPandas()
    if not len(sample):
        sample = good.orderBy("vec_id").limit(1000).toPandas()
    index = fit_index(unit_rows(pa.array(list(sample["embedding"])), size), rows, threshold)
    shared = good.sparkSession.sparkContext.broadcast(index)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.slice(at, BLOCK)
                cells = shared.value.cells(unit_rows(part["embedding"], size), shared.value.visits)
                # A pair from two cells meets once: where the vector of the larger cell visits the smaller.
                row, column = np.nonzero(cells <= cells[:, :1])
                taken = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [*taken.columns, pa.array(cells[row, column]), pa.array(column == 0)],
                    ["vec_id", "label", "embedding", "cell", "stored"])

    kind = dict(good.dtypes)
    visited = cut_lineage(good.mapInArrow(visit, f"vec_id {kind['vec_id']}, label {kind['label']}, "
                                          f"embedding {kind['embedding']}, cell long, stored boolean"))
    blocks = visited.groupBy("label", "cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    dealt = visited.join(blocks, ["label", "cell"]).withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "vec_id", "label", "cell", "embedding", "stored", "own",
        F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def compare(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("vec_id").combine_chunks()
        ids, own = tile["vec_id"].to_numpy(), tile["own"].to_numpy()
        units, stored = unit_rows(tile["embedding"].chunk(0), size), tile["stored"].to_numpy()
        close = (units @ units.T >= threshold) & (stored[:, None] | stored[None, :])
        if tile["low"][0] != tile["high"][0]:
            close &= own[:, None] != own[None, :]
        np.fill_diagonal(close, False)
        some = close.any(axis=1)
        return pa.table({"vec_id": ids[some], "n": close.sum(axis=1)[some], "low": ids[smallest_reachable(close)][some]})

    return cut_lineage(dealt.groupBy("label", "cell", "low", "high").applyInArrow(compare, "vec_id long, n long, low long"))
