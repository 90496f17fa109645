"""Quality classifier with supervised subword embeddings.

Every word, every pair of words and every run of three and four bytes of a text,
spaces included, is hashed to a row of an embedding table. A document is the mean of its rows, and a
softmax layer gives the class. Table and layer are trained together by stochastic
gradient descent on a bounded sample of labelled documents, whole texts each.

For two classes the softmax depends on the mean only through one direction, so the
trained table folds to one number per row, and scoring whole texts is a mean of
those numbers, computed block by block in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxastat.llm.labels import training_sample
from taxastat.llm.text_hashing import mix, split_words, text_blocks

BUCKET_BITS = 17
DIMENSIONS = 10
#: Bound on the number of labelled documents that training reads.
TRAINING_ROWS = 4_000


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(buckets, first) of a block of texts: text r has buckets[first[r]:first[r + 1]]."""
    words = split_words(data, offsets)
    drop = np.uint64(64 - BUCKET_BITS)
    owner = words.rows
    parts = [(owner, (words.hashes >> drop).astype(np.int32))]
    # A word pair is hashed by its difference, so all immediate repetitions share one bucket.
    pair = np.flatnonzero(owner[1:] == owner[:-1])
    parts.append((owner[pair], (mix(words.hashes[pair + 1] - words.hashes[pair]) >> drop).astype(np.int32)))
    rows = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    wide = data.astype(np.uint64)
    for size in (3, 4):
        if len(data) >= size:
            n = len(data) - size + 1
            gram = np.full(n, size, np.uint64)
            for k in range(size):
                gram = (gram << np.uint64(8)) | wide[k:k + n]
            inside = rows[:n] == rows[size - 1:]
            hashed = (gram * np.uint64(0x9E3779B97F4A7C15)) >> drop
            parts.append((rows[:n][inside], hashed[inside].astype(np.int32)))
    counts = [np.bincount(r, minlength=len(offsets) - 1) for r, _ in parts]
    first = np.concatenate([[0], np.cumsum(sum(counts))])
    buckets = np.empty(first[-1], np.int32)
    start = first[:-1].copy()
    for (r, b), count in zip(parts, counts, strict=True):
        own = np.concatenate([[0], np.cumsum(count)])[:-1]
        buckets[np.arange(len(b)) - own[r] + start[r]] = b
        start += count
    return buckets, first


@dataclass
class QualityModel:
    """One number per bucket, and the bias; a text scores the sigmoid of its mean plus bias."""

    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 for every text; an empty text gets that of the bias."""
        out = np.empty(len(texts))
        for row, end, data, offsets in text_blocks(texts):
            buckets, first = features(data, offsets)
            sums = np.concatenate([[0.0], np.cumsum(self.weights[buckets], dtype=np.float64)])
            mean = (sums[first[1:]] - sums[first[:-1]]) / np.maximum(1, np.diff(first))
            out[row:end] = 1 / (1 + np.exp(-(mean + self.bias)))
        return out

    def score_array(self, texts: pa.Array) -> pa.Array:
        return pa.array(self.score(texts))


def sample_features(sample: DataFrame) -> DataFrame:
    """(label, buckets, counts) of each sampled text, computed where the text is read."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_blocks(batch["text"]):
                buckets, first = features(data, offsets)
                pairs = [np.unique(buckets[a:b], return_counts=True) for a, b in zip(first, first[1:])]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"][row:end], "label": batch["label"][row:end],
                    "buckets": [p[0].astype(np.int32).tobytes() for p in pairs],
                    "counts": [p[1].astype(np.float32).tobytes() for p in pairs]})

    return sample.mapInArrow(count, "doc_id long, label int, buckets binary, counts binary")


def train(rows: pd.DataFrame, steps: int = 750, batch: int = 32, rate: float = 20.0, seed: int = 7) -> QualityModel:
    """Fit table and softmax layer by ``steps`` steps of gradient descent on (label, buckets, counts).

    Without rows of both classes, every text gets the share of label 1 (one half if unlabelled).
    """
    y = rows["label"].to_numpy(dtype=np.int64)
    share = (y.sum() + 1) / (len(y) + 2)
    if len(set(y)) < 2:
        return QualityModel(np.zeros(1 << BUCKET_BITS, np.float32), float(np.log(share / (1 - share))))
    rng = np.random.default_rng(seed)
    table = rng.uniform(-1, 1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    layer, bias = np.zeros((DIMENSIONS, 2), np.float32), np.log(np.array([1 - share, share], np.float32))
    ids = [np.frombuffer(b, np.int32) for b in rows["buckets"]]
    parts = [np.frombuffer(c, np.float32) / max(1.0, np.frombuffer(c, np.float32).sum()) for c in rows["counts"]]
    passes, done = max(1, round(steps * batch / len(y))), 0
    steps = passes * -(-len(y) // batch)
    for _ in range(passes):
        order = rng.permutation(len(y))
        for at in range(0, len(y), batch):
            chosen = order[at:at + batch]
            step = rate * (1 - done / steps)
            done += 1
            means = np.stack([parts[i] @ table[ids[i]] for i in chosen])
            logits = means @ layer + bias
            p = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = p / p.sum(axis=1, keepdims=True)
            error[np.arange(len(chosen)), y[chosen]] -= 1
            error /= len(chosen)
            back = error @ layer.T
            layer -= np.float32(step / 10) * (means.T @ error)
            bias -= np.float32(step / 10) * error.sum(axis=0)
            for i, g in zip(chosen, back, strict=True):  # the buckets of one text are distinct
                table[ids[i]] -= np.float32(step) * parts[i][:, None] * g
    return QualityModel((table @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def fit_quality(documents: DataFrame, labels: DataFrame, usable=None, rows: int = TRAINING_ROWS) -> QualityModel:
    """Train on at most about ``rows`` labelled documents; ``usable`` restricts the labels by doc_id."""
    sample = training_sample(documents, labels, "quality", F.lit(True) if usable is None else usable, rows)
    return train(sample_features(sample).toPandas().sort_values("doc_id", ignore_index=True))


def quality_of(text: Column, model: QualityModel) -> Column:
    """Score of a whole text; null and empty texts score too."""
    return F.arrow_udf(model.score_array, "double")(text)
