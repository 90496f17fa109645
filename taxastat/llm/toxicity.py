"""Toxicity scores from a weighted lexicon, learned from labelled documents.

Texts are folded first: lower case, look-alike letters of other scripts and digits or
signs that stand for letters become Latin letters, everything else becomes a space.
The lexicon holds word beginnings and whole words that are far more frequent in toxic
than in clean documents, weighted by that ratio. Words that continue a lexicon entry
but are usual in clean documents are exceptions, and so are given phrases.

One Aho-Corasick automaton finds entries and exceptions in a single pass. An entry
inside an exception doesn't count. The weights, summed and normalised by length, give
the score through a logistic curve fitted on the same sample.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxastat.llm.labels import training_sample
from taxastat.session import cut_lineage

#: Letters of other scripts that look like Latin letters.
HOMOGLYPHS = dict(zip("авсеһіјкмнорѕтухԁɡαεικνορτυχωⅰ", "abcehijkmhopstyxdgaeikvoptuxwi", strict=True))
#: Digits and signs written for letters.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "!": "i"}
#: Bounds on the labelled documents that training reads and on the size of the lexicon.
TRAINING_ROWS = 12_000
LEXICON_SIZE = 4_000

_FOLD = str.maketrans(HOMOGLYPHS)
_LEET = str.maketrans(SUBSTITUTES)
_MIXED = re.compile(r"(?<![^\W_])(?=[0-9@$!]*[^\W\d_])(?:[^\W_]|[@$!](?=[^\W_]))*[0-9@$!](?:[^\W_]|[@$!](?=[^\W_]))+")
_OTHER = re.compile(r"[\W\d_]+")


def fold(text: str | None) -> str:
    """Folded words, each with a space on both sides; '' and null give one space."""
    text = (text or "").lower().translate(_FOLD)
    if any(c in text for c in SUBSTITUTES):
        text = _MIXED.sub(lambda m: m[0].translate(_LEET), text)
    return f" {_OTHER.sub(' ', text).strip()} "


def terms(text: str) -> set[str]:
    """Beginnings (' idio') and whole words (' idiot ') of a folded text."""
    out = set()
    for word in set(text.split()):
        out.update(f" {word[:n]}" for n in range(3, min(9, len(word)) + 1))
        out.add(f" {word} ")
    return out


def term_counts(sample: DataFrame) -> DataFrame:
    """(term, toxic, clean): in how many sampled documents of each kind a term occurs."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = {0: Counter(), 1: Counter()}
            for text, label in zip(batch["text"], batch["label"], strict=True):
                seen[int(label == 1)].update(terms(fold(text)))
            every = list(seen[0].keys() | seen[1].keys())
            yield pd.DataFrame({"term": every, "toxic": [seen[1][t] for t in every], "clean": [seen[0][t] for t in every]})

    counted = sample.select("text", "label").mapInPandas(count, "term string, toxic long, clean long")
    return counted.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


@dataclass
class Lexicon:
    """Weighted entries and exceptions, and the curve that turns features into a score."""

    weights: dict[str, float]
    exceptions: list[str] = field(default_factory=list)
    curve: np.ndarray = field(default_factory=lambda: np.array([-4.0, 1.0, 1.0, 0.0]))

    def __post_init__(self):
        self.automaton = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            self.automaton.add_word(term, (len(term), weight))
        for phrase in self.exceptions:
            self.automaton.add_word(phrase, (len(phrase), 0.0))
        if self.weights or self.exceptions:
            self.automaton.make_automaton()

    def __reduce__(self):
        return Lexicon, (self.weights, self.exceptions, self.curve)

    def hits(self, text: str) -> list[float]:
        """The largest weight at each matched word of a folded text, exceptions taken out."""
        best: dict[int, float] = {}
        spared: list[tuple[int, int]] = []
        if len(self.automaton):
            for end, (size, weight) in self.automaton.iter(text):
                at = end - size + 1
                if weight:
                    best[at] = max(weight, best.get(at, 0.0))
                else:
                    spared.append((at, end))
        for at, end in spared:
            for k in [k for k in best if at <= k < end] if best else ():
                del best[k]
        return list(best.values())

    def features(self, text: str | None) -> tuple[float, float, float, float]:
        folded = fold(text)
        found, words = self.hits(folded), folded.count(" ")
        total = sum(found)
        return 1.0, np.log1p(total), total / np.sqrt(words), max(found, default=0.0)

    def score(self, texts: Iterable[str | None]) -> np.ndarray:
        z = np.array([self.features(t) for t in texts]).reshape(-1, 4) @ self.curve
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def choose_terms(counts: DataFrame, toxic: int, clean: int, size: int = LEXICON_SIZE) -> pd.DataFrame:
    """The ``size`` strongest terms by how surely they mark toxic documents, with weights."""
    in_toxic, in_clean = (F.col("toxic") + 0.1) / (toxic + 1), (F.col("clean") + 0.5) / (clean + 1)
    ranked = counts.where(F.col("toxic") >= max(3, toxic // 200)).withColumn("weight", F.log(in_toxic / in_clean))
    return ranked.where("weight > 2").orderBy(
        (F.col("weight") * F.sqrt("toxic")).desc(), "term").limit(size).toPandas()


def logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-2) -> np.ndarray:
    """Coefficients of a logistic regression by Newton's method; the first column is constant."""
    w, keep = np.zeros(x.shape[1]), penalty * len(y) * np.eye(x.shape[1]) / 100
    keep[0, 0] = 1e-6
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + keep + 1e-9 * np.eye(len(w)),
                                x.T @ (y - p) - keep @ w)
    return w


def fit_toxicity(documents: DataFrame, labels: DataFrame, usable=None, phrases: Iterable[str] = (),
                 rows: int = TRAINING_ROWS) -> Lexicon:
    """Learn lexicon, exceptions and curve from at most about ``rows`` labelled documents.

    ``phrases`` are further exceptions, written as usual text. Without toxic or without
    clean documents in the sample the lexicon is empty and all texts score low.
    """
    sample = cut_lineage(training_sample(documents, labels, "toxic", F.lit(True) if usable is None else usable, rows))
    size = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    given = [fold(p) for p in phrases]
    if not size.get(0) or not size.get(1):
        return Lexicon({}, given)
    counts = cut_lineage(term_counts(sample))
    chosen = choose_terms(counts, size[1], size[0])
    begins = [t for t in chosen["term"] if not t.endswith(" ")]
    usual = counts.where(F.col("term").endswith(" ") & (F.col("clean") >= 3) & (F.col("clean") > 20 * F.col("toxic")))
    starts = F.exists(F.transform(F.sequence(F.lit(4), F.lit(10)), lambda n: F.substring("term", F.lit(1), n)),
                      lambda s: s.isin(begins)) if begins else F.lit(False)
    spared = [r["term"] for r in usual.where(starts).orderBy(F.desc("clean"), "term").limit(LEXICON_SIZE).collect()]
    lexicon = Lexicon(dict(zip(chosen["term"], chosen["weight"], strict=True)), given + spared)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.array([lexicon.features(t) for t in batch["text"]]).reshape(-1, 4)
            yield pd.DataFrame(x, columns=list("abcd")).assign(doc_id=batch["doc_id"].to_numpy(), label=batch["label"].to_numpy())

    seen = sample.mapInPandas(measure, "a double, b double, c double, d double, doc_id long, label int")
    seen = seen.toPandas().sort_values("doc_id")
    return Lexicon(lexicon.weights, lexicon.exceptions,
                   logistic(seen[list("abcd")].to_numpy(), (seen["label"] == 1).to_numpy(dtype=float)))


def score_toxicity(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """(doc_id, score) of every document from its whole text; null and empty texts score too."""
    shared = documents.sparkSession.sparkContext.broadcast(lexicon)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": shared.value.score(batch["text"])})

    return documents.select("doc_id", "text").mapInPandas(score, "doc_id long, score double")
