"""Remove passages of 35 or more words that occur more than once, anywhere in the texts.

Hashing every window of 35 words would shuffle more data than the texts themselves.
Windows of 15 words, called anchors, are hashed instead, and only where the word's
position modulo 21 lies in a difference cover: a set whose differences give every
remainder. Two equal passages of 35 words, wherever they start, then have an anchor
at the same place in both. So every repeated passage holds a repeated anchor, and only
the 35-word windows around repeated anchors are hashed and compared.

No pairs are formed. Texts are dealt into groups of bounded size. Each group sends its
hashes to the buckets they belong to, packed in arrays, and gets back which of its
places are repeated. Hashes that repeat within a group are sent once, so a passage that
most texts share adds one entry per group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxastat.llm.text_hashing import Words, word_blocks

WINDOW = 35
PERIOD = 21
COVER = (3, 6, 7, 12, 14)
ANCHOR = WINDOW - PERIOD + 1

#: Bytes of text in a group, and words per bucket of hashes: what one task holds at a time.
GROUP_BYTES = 12_000_000
WORDS_PER_BUCKET = 4_000_000

HASHES = "bucket int, part int, hashes binary, places binary, known binary"
PLACES = "part int, places binary"


def _pack(values: np.ndarray) -> bytes:
    """Bytes of equal weight side by side, which the shuffle compresses well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes()


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(size, -1).T).view(kind).ravel()


def send(part: int, hashes: np.ndarray, places: np.ndarray, buckets: int) -> pa.Table:
    """Rows that carry the hashes of one group of texts to their buckets.

    Hashes found twice here are known to be repeated: their places are passed on as
    they are, and one entry with place -1 tells the bucket about the hash.
    """
    order = np.argsort(hashes, kind="stable")
    hashes, places = hashes[order], places[order].astype(np.int32)
    same = np.zeros(len(hashes) + 1, bool)
    same[1:-1] = hashes[1:] == hashes[:-1]
    repeated = same[1:] | same[:-1]
    known = places[repeated]
    places = np.where(repeated, np.int32(-1), places)[~same[:-1]]
    hashes = hashes[~same[:-1]]
    owner = ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    edges = np.searchsorted(owner, np.arange(buckets + 1))
    full = np.flatnonzero(np.diff(edges))
    rows = [(b, part, _pack(hashes[edges[b]:edges[b + 1]]), _pack(places[edges[b]:edges[b + 1]]), b"") for b in full]
    if rows:
        rows[0] = (*rows[0][:4], _pack(known))
    names = ("bucket", "part", "hashes", "places", "known")
    kinds = (pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary())
    return pa.table([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names=list(names))


def answer(sent: pa.Table) -> pa.Table:
    """For one bucket of hashes: the places of those that occur more than once, per group of texts."""
    parts, known = sent["part"].to_pylist(), sent["known"].to_pylist()
    hashes = [_unpack(x, np.uint64) for x in sent["hashes"].to_pylist()]
    places = np.concatenate([_unpack(x, np.int32) for x in sent["places"].to_pylist()])
    source = np.repeat(np.arange(len(parts)), [len(h) for h in hashes])
    hashes = np.concatenate(hashes)
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    same = np.zeros(len(hashes) + 1, bool)
    same[1:-1] = hashes[1:] == hashes[:-1]
    found = np.zeros(len(hashes), bool)
    found[order] = same[1:] | same[:-1]
    found &= places >= 0
    source, places = source[found], places[found]
    edges = np.searchsorted(source, np.arange(len(parts) + 1))
    rows = [(p, _pack(places[a:b])) for p, a, b in zip(parts, edges, edges[1:]) if b > a]
    rows += [(p, k) for p, k in zip(parts, known) if k]
    return pa.table([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary())],
                    names=["part", "places"])


def _ordered(texts: pa.Table) -> pa.Table:
    """The same order in every pass, so that places mean the same words."""
    return texts.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _words(texts: pa.Table) -> Iterator[tuple[int, int, int, Words]]:
    """(place of the first word, first row, end row, words) of the blocks of a group."""
    place = 0
    column = texts["text"].combine_chunks()
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) and column.num_chunks else column
    for row, end, words in word_blocks(column):
        yield place, row, end, words
        place += len(words.hashes)


def _marked(places: pa.Table, size: int, before: int, after: int) -> np.ndarray:
    """Which of ``size`` words lie from ``before`` words before a place to ``after`` after it."""
    steps = np.zeros(size + 1, np.int32)
    for packed in places["places"].to_pylist():
        at = _unpack(packed, np.int32)
        np.add.at(steps, np.maximum(at - before, 0), 1)
        np.add.at(steps, np.minimum(at + after + 1, size), -1)
    return np.cumsum(steps[:-1]) > 0


def _concat(arrays: list[np.ndarray], kind: type) -> np.ndarray:
    return np.concatenate(arrays) if arrays else np.zeros(0, kind)


def remove_repeats(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and text, the kept words joined by a space.

    A word goes if a window of 35 words around it also starts elsewhere, in the same or
    another text; all copies go. Null and empty texts have no words. A repeated row is a
    copy like any other.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts, buckets = 1 + size // GROUP_BYTES, 1 + size // (6 * WORDS_PER_BUCKET)
    cover = np.isin(np.arange(PERIOD), COVER)
    part = F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(parts)).cast("int").alias("part")
    texts = documents.select(part, "doc_id", "text").groupBy("part")

    def anchors(group: pa.Table) -> pa.Table:
        hashes, places = [], []
        for place, _, _, words in _words(_ordered(group)):
            at, found = words.windows(ANCHOR)
            chosen = cover[(at - words.first[words.rows[at]]) % PERIOD]
            hashes.append(found[chosen])
            places.append(at[chosen] + place)
        return send(group["part"][0].as_py(), _concat(hashes, np.uint64), _concat(places, np.int64), buckets)

    def windows(group: pa.Table, repeated: pa.Table) -> pa.Table:
        hashes, places = [], []
        if len(group) and len(repeated):
            blocks = list(_words(_ordered(group)))
            near = _marked(repeated, sum(len(w.hashes) for *_, w in blocks), PERIOD - 1, 0)
            for place, _, _, words in blocks:
                at, found = words.windows(WINDOW)
                chosen = near[at + place]
                hashes.append(found[chosen])
                places.append(at[chosen] + place)
        return send(group["part"][0].as_py() if len(group) else 0, _concat(hashes, np.uint64),
                    _concat(places, np.int64), buckets)

    def kept(group: pa.Table, repeated: pa.Table) -> pa.Table:
        group = _ordered(group)
        blocks = list(_words(group))
        gone = _marked(repeated, sum(len(w.hashes) for *_, w in blocks), 0, WINDOW - 1)
        n_words, n_removed, texts = [], [], []
        for place, _, _, words in blocks:
            lost = gone[place:place + len(words.hashes)]
            n_words.append(words.counts)
            n_removed.append(np.diff(np.concatenate([[0], np.cumsum(lost)])[words.first]))
            raw = words.data.tobytes()
            for a, b in zip(words.first, words.first[1:]):
                pairs = zip(words.starts[a:b][~lost[a:b]].tolist(), words.ends[a:b][~lost[a:b]].tolist())
                texts.append(b" ".join([raw[s:e] for s, e in pairs]).decode())
        return pa.table({"doc_id": group["doc_id"], "n_words": _concat(n_words, np.int64).astype(np.int64),
                         "n_removed": _concat(n_removed, np.int64).astype(np.int64), "text": pa.array(texts, pa.string())})

    near = texts.applyInArrow(anchors, HASHES).groupBy("bucket").applyInArrow(answer, PLACES)
    full = texts.cogroup(near.groupBy("part")).applyInArrow(windows, HASHES).groupBy("bucket").applyInArrow(answer, PLACES)
    return texts.cogroup(full.groupBy("part")).applyInArrow(
        kept, "doc_id long, n_words long, n_removed long, text string")
