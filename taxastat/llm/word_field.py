"""Skip-chain conditional random field over the words that may be personal data.

Neighbouring words share a potential, and so do all repetitions of a word in a document,
through one node that stands for the word. A name that is announced once is thereby found
wherever the document repeats it. Probabilities come from loopy message passing: each link
passes messages both ways until they settle. The weights are trained on made-up texts by
following the gradient of the likelihood, with the same messages.
"""

from __future__ import annotations

import random
from dataclasses import dataclass

import numpy as np

from taxastat.llm.personal_words import WordGraph, word_graph
from taxastat.llm.sample_letters import sample_letter

LABELS = ("other", "name", "number")
#: Rounds of messages at most, and the change at which they count as settled.
ROUNDS = 40
SETTLED = 0.01


def _share(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


@dataclass
class WordField:
    """Weights of the features (feature, label), of neighbours and of repetitions (label, label)."""

    single: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def beliefs(self, graph: WordGraph, messages: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of the labels of each node, and of the pairs of labels of each link.

        ``messages`` (way, link, label) are where the exchange starts; they are brought up to date.
        """
        left, right, skips = graph.left, graph.right, graph.skips[:, None]
        own = np.concatenate([graph.features @ self.single, np.zeros((graph.repeated, len(LABELS)))])
        chain, skip = np.exp(self.chain), np.exp(self.skip)
        if messages is None:
            messages = np.zeros((2, len(left), len(LABELS)))
        ahead, back = messages
        for _ in range(ROUNDS):
            start, end = self._without_link(own, graph, ahead, back)
            news = (np.log(np.where(skips, start @ skip, start @ chain)), np.log(np.where(skips, end @ skip.T, end @ chain.T)))
            moved = 0.0
            for old, new in zip(messages, news, strict=True):
                new -= new.mean(axis=1, keepdims=True)
                moved = max(moved, np.abs(new - old).max(initial=0))
                old += (new - old) / 2  # half steps keep messages from swinging on loops
            if moved < SETTLED:
                break
        start, end = self._without_link(own, graph, ahead, back)
        both = start[:, :, None] * end[:, None, :] * np.where(skips[:, :, None], skip, chain)
        return _share(self._total(own, graph, ahead, back)), both / both.sum(axis=(1, 2), keepdims=True)

    @staticmethod
    def _total(own: np.ndarray, graph: WordGraph, ahead: np.ndarray, back: np.ndarray) -> np.ndarray:
        at, come = np.concatenate([graph.right, graph.left]), np.concatenate([ahead, back])
        return own + np.stack([np.bincount(at, come[:, k], len(own)) for k in range(own.shape[1])], axis=1)

    def _without_link(self, own: np.ndarray, graph: WordGraph, ahead: np.ndarray, back: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What both ends of each link are likely to be without the link itself."""
        total = self._total(own, graph, ahead, back)
        return _share(total[graph.left] - back), _share(total[graph.right] - ahead)


def fit_word_field(letters: int = 400, steps: int = 120, seed: int = 5, rate: float = 0.15, decay: float = 1e-3) -> WordField:
    """Weights from ``letters`` made-up texts, the same for equal arguments."""
    rng = random.Random(seed)
    samples = [sample_letter(rng) for _ in range(letters)]
    texts = [" ".join(word for word, _ in sample).encode() for sample in samples]
    graph = word_graph(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))
    labels = np.array([LABELS.index(label) for sample in samples for _, label in sample])[graph.word]
    truth = np.zeros((len(labels) + graph.repeated, len(LABELS)))
    truth[np.arange(len(labels)), labels] = 1
    # A repeated word has the label that most of its repetitions have.
    votes = np.zeros((graph.repeated, len(LABELS)))
    np.add.at(votes, graph.right[graph.skips] - len(labels), truth[graph.left[graph.skips]])
    truth[len(labels):] = np.eye(len(LABELS))[votes.argmax(axis=1)]
    pairs = truth[graph.left][:, :, None] * truth[graph.right][:, None, :]

    size = len(LABELS)
    weights = [np.zeros((graph.features.shape[1], size)), np.zeros((size, size)), np.zeros((size, size))]
    speed, spread = [0.0] * 3, [0.0] * 3
    messages = np.zeros((2, len(graph.left), size))
    for step in range(1, steps + 1):
        found, found_pairs = WordField(*weights).beliefs(graph, messages)
        off = pairs - found_pairs
        slopes = [graph.features.T @ (truth - found)[:len(labels)], off[~graph.skips].sum(axis=0), off[graph.skips].sum(axis=0)]
        for k, slope in enumerate(slopes):
            slope = slope / letters - decay * weights[k]
            speed[k] = 0.9 * speed[k] + 0.1 * slope
            spread[k] = 0.99 * spread[k] + 0.01 * slope**2
            weights[k] = weights[k] + rate * speed[k] / (1 - 0.9**step) / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-8)
    return WordField(*weights)
