"""Main text of web pages by a linear-chain conditional random field.

The leaf blocks of a page form a chain, each with a label: main text or not. The weight
of a block's features (elements and names it lies in, length, links, punctuation) and
the weights of label changes give the probability of a labelling. Training maximises
it on labelled pages by stochastic gradient steps, with forward and backward sums for
the expectations; the Viterbi algorithm finds the best labelling of a page.
"""

from __future__ import annotations

import random
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame

from taxastat.llm.page_blocks import Block, labelled, page_blocks
from taxastat.llm.sample_pages import sample_pages


def _add(a: float, b: float) -> float:
    """log(exp(a) + exp(b))"""
    return a + log(1 + exp(b - a)) if a > b else b + log(1 + exp(a - b))


@dataclass
class ChainModel:
    """Weights of features for the label 1, and of the label pairs of neighbouring blocks."""

    weights: dict[str, float] = field(default_factory=dict)
    steps: list[list[float]] = field(default_factory=lambda: [[0.0, 0.0], [0.0, 0.0]])

    def scores(self, blocks: list[Block]) -> list[float]:
        get = self.weights.get
        return [sum([get(f, 0.0) for f in b.features]) for b in blocks]

    def decode(self, blocks: list[Block]) -> list[bool]:
        """The most probable labels (Viterbi)."""
        (stay0, up), (down, stay1) = self.steps
        zero = one = 0.0
        back = []
        for k, score in enumerate(self.scores(blocks)):
            if k:
                from0, from1 = one + down > zero + stay0, one + stay1 >= zero + up
                zero, one = max(zero + stay0, one + down), max(zero + up, one + stay1)
                back.append((from0, from1))
            one += score
        label, out = one > zero, []
        for pair in reversed(back):
            out.append(label)
            label = pair[label]
        return [label, *reversed(out)][: len(blocks)]

    def learn(self, blocks: list[Block], rate: float) -> None:
        """One gradient step towards the labels of a page."""
        score, (s0, s1) = self.scores(blocks), self.steps
        forward = [(0.0, score[0])]
        for x in score[1:]:
            a, b = forward[-1]
            forward.append((_add(a + s0[0], b + s1[0]), _add(a + s0[1], b + s1[1]) + x))
        backward = [(0.0, 0.0)]
        for x in reversed(score[1:]):
            a, b = backward[-1]
            backward.append((_add(a + s0[0], b + x + s0[1]), _add(a + s1[0], b + x + s1[1])))
        backward.reverse()
        total = _add(*forward[-1])
        change = [[0.0, 0.0], [0.0, 0.0]]
        for k, block in enumerate(blocks):
            error = block.main - exp(forward[k][1] + backward[k][1] - total)
            if abs(error) > 1e-4:
                for f in block.features:
                    self.weights[f] = self.weights.get(f, 0.0) * (1 - 1e-4) + rate * error
            if k:
                change[blocks[k - 1].main][block.main] += 1
                for i in (0, 1):
                    for j in (0, 1):
                        change[i][j] -= exp(forward[k - 1][i] + self.steps[i][j] + j * score[k] + backward[k][j] - total)
        for i in (0, 1):
            for j in (0, 1):
                self.steps[i][j] += rate / 4 * change[i][j]


def fit_main_text(pages: Iterable[str] | None = None, passes: int = 6, rate: float = 0.12, seed: int = 5) -> ChainModel:
    """Train on labelled pages (see ``page_blocks.labelled``), by default the invented ones."""
    chains, model = list(labelled(sample_pages() if pages is None else list(pages))), ChainModel()
    rng = random.Random(seed)
    for turn in range(passes):
        rng.shuffle(chains)
        for blocks in chains:
            model.learn(blocks, rate / (1 + turn))
    return model


def extract_text(html: str | None, model: ChainModel) -> str:
    """Blocks of the main text, joined by empty lines; '' if there are none."""
    blocks = page_blocks(html)
    return "\n\n".join(b.text for b, main in zip(blocks, model.decode(blocks), strict=True) if main)


def main_text(pages: DataFrame, model: ChainModel) -> DataFrame:
    """(page_id, url, text) of every page from its whole html; null and empty pages give ''."""
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts = [extract_text(html.as_py(), shared.value) for html in part["html"]]
                yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], pa.array(texts, pa.string())],
                                                 ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string")
