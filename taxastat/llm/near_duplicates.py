"""Group documents whose sets of word shingles are similar.

Sketches come from fast similarity sketching: in each round every shingle of a text is
thrown into one of the sketch's bins, a bin keeps the smallest shingle of the first
round that reaches it, and after as many rounds as there are bins, each further round
fills one fixed bin. Every bin is thus filled, short sets included, and equal bins
estimate similarity as closely as independent samples.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxastat.functions.sizing import broadcast_if_small
from taxastat.llm.components import components
from taxastat.llm.text_hashing import Words, mix, word_blocks
from taxastat.session import cut_lineage


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first): the distinct shingles of text r are hashes[first[r]:first[r + 1]], ascending.

    A text with fewer words than ``size`` has its whole word sequence as one shingle.
    """
    at, hashes = words.windows(size)
    rows = words.rows[at]
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    rows, hashes = np.concatenate([rows, short]), np.concatenate([hashes, words.whole()[short]])
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.searchsorted(rows[new], np.arange(len(words.first)))


def sketch(hashes: np.ndarray, first: np.ndarray, bins: int) -> np.ndarray:
    """One row of ``bins`` filled bins per set; rows of empty sets are zero."""
    n = len(first) - 1
    table = np.full(n * bins, np.uint64(2**64 - 1))
    rows = np.repeat(np.arange(n), np.diff(first))
    filled = np.zeros((n, bins), bool)
    for turn in range(2 * bins):
        if not len(rows):
            break
        thrown = mix(hashes + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % 2**64))
        column = (thrown % np.uint64(bins)).astype(np.int64) if turn < bins else np.full(len(rows), turn - bins)
        cell = rows * bins + column
        free = ~filled.ravel()[cell]
        np.minimum.at(table, cell[free], mix(thrown[free]))
        filled.ravel()[cell[free]] = True
        if turn < 8 or turn % 8 == 0:
            open_rows = ~filled.all(axis=1)[rows]
            rows, hashes = rows[open_rows], hashes[open_rows]
    table = table.reshape(n, bins)
    table[np.diff(first) == 0] = 0
    return table


def band_keys(table: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One key per set and band; equal only where all bins of the band are equal."""
    order = np.arange(1, rows + 1, dtype=np.uint64)
    keys = [mix(np.bitwise_xor.reduce(mix(table[:, b * rows:(b + 1) * rows] + order), axis=1) + np.uint64(b))
            for b in range(bands)]
    return np.stack(keys, axis=1).view(np.int64)


def sketched(documents: DataFrame, size: int, bands: int, rows: int) -> DataFrame:
    """(doc_id, n_shingles, sum_a, sum_b, bands): two order-free sums identify the set."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, words in word_blocks(batch["text"], lower=True):
                hashes, first = shingle_sets(words, size)
                keys = band_keys(sketch(hashes, first, bands * rows), bands, rows)
                sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes + np.uint64(s)))]) for s in (1, 2)]
                sums = [(s[first[1:]] - s[first[:-1]]).view(np.int64) for s in sums]
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(end - row + 1, dtype=np.int32) * bands), pa.array(keys.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][row:end], pa.array(np.diff(first)), *map(pa.array, sums), lists],
                    ["doc_id", "n_shingles", "sum_a", "sum_b", "bands"])

    return documents.select("doc_id", "text").mapInArrow(
        count, "doc_id long, n_shingles long, sum_a long, sum_b long, bands array<long>")


def similar(hashes: np.ndarray, first: np.ndarray, percent: int) -> np.ndarray:
    """Matrix of the sets with 100 * intersection >= percent * union, compared in full."""
    n, sizes = len(first) - 1, np.diff(first)
    rows = np.repeat(np.arange(n), sizes)
    _, column, count = np.unique(hashes, return_inverse=True, return_counts=True)
    shared = count[column] > 1
    place = np.cumsum(count > 1) - 1
    rows, column = rows[shared], place[column[shared]]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    both = np.zeros((n, n), np.float32)
    columns = int(column[-1]) + 1 if len(column) else 0
    width = max(1, min(columns, 8_000_000 // n))
    for start in range(0, columns, width):
        a, b = np.searchsorted(column, [start, start + width])
        part = np.zeros((n, width), np.float32)
        part[rows[a:b], column[a:b] - start] = 1
        both += part @ part.T
    union = sizes[:, None] + sizes[None, :] - both.astype(np.int64)
    return 100 * both.astype(np.int64) >= percent * union


def smallest_reachable(linked: np.ndarray) -> np.ndarray:
    """For each node of a link matrix, the first node that links reach."""
    reach = np.arange(len(linked))
    while True:
        low = np.minimum(reach, np.where(linked, reach[None, :], len(linked)).min(axis=1))
        low = low[low]
        if (low == reach).all():
            return reach
        reach = low


#: Sets and shingles that one comparison holds at most; larger groups are compared block by block.
BLOCK_SETS = 1_500
BLOCK_SHINGLES = 2_000_000


def near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80, bands: int = 30, rows: int = 6) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    Documents link if their sets of ``size``-word shingles (A-Z folded to lower case)
    have an intersection of at least ``percent`` hundredths of their union, and
    ``component_id`` is the smallest doc_id that links reach. With the default bands a
    pair at 85 % is missed with a probability below one in a million, one at 80 % below
    one in ten thousand. Null and empty texts have no shingles and link with nothing.

    Equal sets are compared once. Sets that share a band form candidate groups, and
    only their texts are shuffled. Groups are compared in blocks of bounded size,
    every pair on the full sets, and only links to the smallest member leave a task.
    """
    sets = cut_lineage(sketched(documents, size, bands, rows))
    distinct = cut_lineage(sets.where("n_shingles > 0").groupBy("sum_a", "sum_b").agg(
        F.min("doc_id").alias("first_id"), F.any_value("n_shingles").alias("n"), F.any_value("bands").alias("bands")))
    banded = distinct.select("first_id", F.explode("bands").alias("band"))
    heads = banded.groupBy("band").agg(F.min("first_id").alias("head"), F.max("first_id").alias("last")).where("head <> last")
    groups = components(banded.join(heads.select("band", "head"), "band").select("first_id", "head"))
    groups = groups.union(groups.select("component", "component").distinct()).toDF("first_id", "group")
    members = groups.join(distinct.select("first_id", "n"), "first_id")
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("n") / BLOCK_SHINGLES)).cast("int")
    dealt = members.groupBy("group").agg(blocks.alias("blocks"), F.sum("n").alias("shingles"))
    packs = 1 + (dealt.agg(F.sum("shingles")).first()[0] or 0) // BLOCK_SHINGLES
    own = F.pmod(F.xxhash64("first_id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = members.join(dealt, "group").withColumn("own", own).select("first_id", "group", "blocks", "own", other.alias("other"))
    placed = placed.where("blocks = 1 or own <> other or blocks = 0").select(
        "first_id", "group",
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("group"), F.lit(packs))).otherwise(F.col("group")).alias("pack"),
        F.when(F.col("blocks") == 1, -1).otherwise(F.least("own", "other")).alias("low"),
        F.greatest("own", "other").alias("high"))
    texts = documents.select(F.col("doc_id").alias("first_id"), "text").join(broadcast_if_small(cut_lineage(placed)), "first_id")

    def link(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("group", "ascending"), ("first_id", "ascending")]).combine_chunks()
        ids, group = tile["first_id"].to_numpy(), tile["group"].to_numpy()
        parts = [shingle_sets(words, size) for _, _, words in word_blocks(tile["text"].chunk(0), lower=True)]
        hashes = np.concatenate([h for h, _ in parts])
        first = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(f) for _, f in parts]))])
        edges = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1], [True]]))
        low = ids.copy()
        for a, b in zip(edges, edges[1:]):
            reach = smallest_reachable(similar(hashes[first[a]:first[b]], first[a:b + 1] - first[a], percent))
            low[a:b] = ids[a:b][reach]
        return pa.table({"a": ids[low != ids], "b": low[low != ids]})

    links = texts.groupBy("pack", "low", "high").applyInArrow(link, "a long, b long")
    joined = components(links).toDF("first_id", "component")
    classes = distinct.select("sum_a", "sum_b", "first_id").join(joined, "first_id", "left").select(
        "sum_a", "sum_b", F.coalesce("component", "first_id").alias("component"))
    return sets.drop("bands").join(classes, ["sum_a", "sum_b"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"))
