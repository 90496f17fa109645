"""Find personal data in whole texts.

Fixed patterns find email addresses, IP addresses, payment cards and international phone
numbers. Names and personal numbers have no form of their own; a skip-chain conditional
random field (``word_field``) finds them by the words around them and by their repetition
in the document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from taxastat.llm.personal_words import word_graph
from taxastat.llm.text_hashing import text_blocks
from taxastat.llm.word_field import LABELS, WordField

KINDS = ("email", "ip", "card", "phone", "name", "number")
#: Probability from which on a word counts as a name or personal number.
CERTAIN = 0.8

# Possessive repeats and the look-behind keep long runs of digits from being read again and again.
DOMAIN = re.compile(rb"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
IP = re.compile(rb"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(rb"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(rb"\+[0-9][\x20().0-9-]+[0-9]")
_DOUBLED = np.array([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])


def _emails(text: bytes) -> Iterator[tuple[int, int]]:
    """The part before the sign reaches back to the last other character, or to the address before."""
    used = 0
    for found in DOMAIN.finditer(text):
        before = text[used:found.start()]
        start = used + len(before.rstrip(LOCAL))
        if start < found.start():
            yield start, found.end()
            used = found.end()
        else:
            used = found.start() + 1


def _valid_card(number: bytes) -> bool:
    digits = np.frombuffer(number.translate(None, b" -"), np.uint8) - 48
    return 13 <= len(digits) <= 19 and int(digits[-1::-2].sum() + _DOUBLED[digits[-2::-2]].sum()) % 10 == 0


def fixed_spans(text: bytes) -> list[tuple[int, int, int]]:
    """(kind, start, end) of what the fixed patterns find, by kind and then by place, in bytes."""
    spans = [(0, *span) for span in _emails(text)]
    spans += [(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip(b"0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split(b"."))]
    spans += [(2, *m.span()) for m in CARD.finditer(text) if m.end() - m.start() >= 13 and _valid_card(m[0])]
    spans += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= sum(48 <= c <= 57 for c in m[0]) <= 15]
    return spans


def block_spans(data: np.ndarray, offsets: np.ndarray, field: WordField) -> np.ndarray:
    """Rows (text, kind, start, end) in bytes of the block, by text, kind and place."""
    whole, fixed = data.tobytes(), []
    for row, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
        fixed += [(row, kind, a + start, a + end) for kind, start, end in fixed_spans(whole[a:b])]
    fixed = np.array(fixed, np.int64).reshape(-1, 4)
    known = np.zeros(len(data) + 1, np.int32)
    np.add.at(known, fixed[:, 2], 1)
    np.add.at(known, fixed[:, 3], -1)
    graph = word_graph(data, offsets, np.cumsum(known[:-1]) > 0)
    beliefs = field.beliefs(graph)[0][:len(graph.word)]
    label = np.where(beliefs[:, 1:].max(axis=1, initial=0) >= CERTAIN, beliefs.argmax(axis=1), 0)
    # Neighbouring words with one label are one name or number.
    begins = np.ones(len(label), bool)
    begins[1:] = (label[1:] != label[:-1]) | (np.diff(graph.word) > 1) | (graph.text[1:] != graph.text[:-1])
    first = np.flatnonzero(begins)
    last = np.append(first[1:], len(label)) - 1
    kinds = np.array([KINDS.index(name) if name in KINDS else -1 for name in LABELS])[label]
    free = np.stack([graph.text, kinds, graph.start, graph.end[last[np.cumsum(begins) - 1]] if len(last) else graph.end], axis=1)
    spans = np.concatenate([fixed, free[begins & (label > 0)]])
    return spans[np.lexsort((spans[:, 2], spans[:, 1], spans[:, 0]))]


def personal_data(documents: DataFrame, field: WordField) -> DataFrame:
    """One row per document: doc_id and ``spans``, an array of (kind, start, end, match).

    Positions count code points and ends are exclusive. Spans are ordered by kind, as in
    ``KINDS``, and then by start. Null and empty texts have no spans; repeated rows are kept.
    """
    sent = documents.sparkSession.sparkContext.broadcast(field)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_blocks(batch["text"]):
                spans = block_spans(data, offsets, sent.value)
                place = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                text, kind, start, stop = spans.T
                values = pa.StructArray.from_arrays(
                    [pa.array(np.array(KINDS, object)[kind], pa.string()), pa.array((place[start] - place[offsets[text]]).astype(np.int32)),
                     pa.array((place[stop] - place[offsets[text]]).astype(np.int32)),
                     pa.array([data[a:b].tobytes().decode() for a, b in zip(start.tolist(), stop.tolist(), strict=True)], pa.string())],
                    ["kind", "start", "end", "match"])
                lists = np.searchsorted(text, np.arange(end - row + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(row, end - row), pa.ListArray.from_arrays(pa.array(lists), values)], ["doc_id", "spans"])

    kind = dict(documents.dtypes)["doc_id"]
    return documents.select("doc_id", "text").mapInArrow(
        find, f"doc_id {kind}, spans array<struct<kind:string,start:int,end:int,match:string>>")
