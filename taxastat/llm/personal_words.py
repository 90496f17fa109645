"""Words of a text as nodes of a graph that tells which of them are personal data.

A word that begins with a capital or holds a digit may be part of a person's name or of a
personal number; such words are the nodes. Each has features of its shape and of the words
around it. Neighbours are linked, and all nodes of a document that repeat a word are linked
through a node of their own, whatever the distance. Case, signs inside a word and a final
's don't matter there, so Keller's repeats KELLER and 555-0142 repeats 5550142.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from taxastat.llm.text_hashing import mix, range_hashes, split_words

#: Words that announce personal data, in English, German, French and Spanish.
CUES = {
    "title": "mr mrs ms dr prof mme mlle sr sra",
    "address": "miss herr herrn frau monsieur madame señor señora don doña dear liebe lieber cher chère querido querida",
    "name": "name named signed regards sincerely sir madam contact nom signé contacter cordialement nombre firmado atentamente "
            "contacto heißt heiße gezeichnet grüßen kontakt appelle llamo surname patient employee tenant",
    "number": "phone telephone tel mobile cell call fax whatsapp account iban passport ssn licence license customer membership policy "
              "telefon handy konto ausweis kundennummer téléphone portable compte passeport teléfono móvil cuenta pasaporte dni nif",
    "link": "is number no nr id card my the at on under ist nummer meine unter est numéro mon au es número mi al with mit avec con",
}
_BASE = 0xA24BAED4963EE407
_ASCII = np.arange(256)
_LETTER = ((_ASCII | 32) >= ord("a")) & ((_ASCII | 32) <= ord("z")) | (_ASCII >= 128)
_DIGIT = (_ASCII >= ord("0")) & (_ASCII <= ord("9"))
_END = np.isin(_ASCII, list(b".!?:\n"))
#: Digits in a word from which on it gets the next feature.
_DIGITS = (1, 3, 5, 8)


def _cue_table() -> tuple[np.ndarray, np.ndarray]:
    hashes, kinds = [], []
    for kind, words in enumerate(CUES.values(), 1):
        data = np.frombuffer(words.encode(), np.uint8)
        found = split_words(data, np.array([0, len(data)]))
        hashes.append(range_hashes(data, found.starts, found.ends, _BASE))
        kinds.append(np.full(len(found.starts), kind))
    order = np.argsort(np.concatenate(hashes))
    return np.concatenate(hashes)[order], np.concatenate(kinds)[order]


_CUE_HASHES, _CUE_KINDS = _cue_table()


@dataclass
class WordGraph:
    """Nodes of a block of texts.

    Node k is the bytes [start[k], end[k]) of text ``text[k]``, and ``word[k]`` numbers it
    among all words of the block. ``features`` has a row for each node. Links join ``left``
    and ``right``; ``skips`` tells which ones lead from a node to a repeated word, whose
    numbers follow those of the nodes.
    """

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    word: np.ndarray
    features: np.ndarray
    left: np.ndarray
    right: np.ndarray
    skips: np.ndarray
    repeated: int


def _one_hot(values: np.ndarray, size: int) -> np.ndarray:
    return values[:, None] == np.arange(size)


def word_graph(data: np.ndarray, offsets: np.ndarray, known: np.ndarray | None = None) -> WordGraph:
    """The graph of the texts data[offsets[r]:offsets[r + 1]].

    ``known`` marks the bytes that are already known as personal data; their words are no nodes.
    """
    upper = (data >= ord("A")) & (data <= ord("Z"))
    upper[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
    low = data + upper * np.uint8(32)
    letter = _LETTER[data]
    # Quotation marks and other signs outside ASCII.
    for lead, second, size in ((0xC2, None, 2), (0xE2, 0x80, 3)):
        at = np.flatnonzero(data[:-1] == lead)
        at = at if second is None else at[data[at + 1] == second]
        for k in range(size):
            letter[np.minimum(at + k, len(data) - 1)] = False
    digit = _DIGIT[data]
    solid = np.flatnonzero(letter | digit)
    words = split_words(data, offsets)
    a, b = np.searchsorted(solid, words.starts), np.searchsorted(solid, words.ends)
    full = b > a
    a, b, rows = a[full], b[full], words.rows[full]
    start, end = solid[a], solid[b - 1] + 1
    digits = np.concatenate([[0], np.cumsum(digit, dtype=np.int32)])
    digits, size = digits[end] - digits[start], b - a
    letters = size - digits
    capitals = np.concatenate([[0], np.cumsum(upper, dtype=np.int32)])
    first = upper[start] | upper[np.minimum(start + 1, max(len(data) - 1, 0))] & (data[start] == 0xC3)
    stops = np.concatenate([[0], np.cumsum(_END[data], dtype=np.int32)])
    begins = np.ones(len(start), bool)
    begins[1:] = (rows[1:] != rows[:-1]) | (stops[start[1:]] > stops[end[:-1]])
    node = (first & (letters > 1)) | (digits > 0)
    if known is not None:
        covered = np.concatenate([[0], np.cumsum(known, dtype=np.int32)])
        node &= covered[end] == covered[start]
    at = np.flatnonzero(node)

    plain = range_hashes(low[solid], a, b, _BASE)
    place = np.minimum(np.searchsorted(_CUE_HASHES, plain), len(_CUE_HASHES) - 1)
    cue = np.where(_CUE_HASHES[place] == plain, _CUE_KINDS[place], 0)
    # A full stop belongs to a title, but behind a form of address the sentence is over.
    cue[:-1][begins[1:] & (cue[:-1] == 1 + list(CUES).index("address"))] = 0

    def near(values: np.ndarray, by: int, missing: int) -> np.ndarray:
        """The value of the word ``by`` places on, within the text."""
        other = np.clip(at + by, 0, max(len(rows) - 1, 0))
        return np.where((rows[other] == rows[at]) & (other == at + by), values[other], missing)

    count = np.searchsorted(_DIGITS, digits[at], side="right")
    around = [_one_hot(near(cue, by, len(CUES) + 1), len(CUES) + 2) for by in (-3, -2, -1, 1)]
    features = np.concatenate([
        np.ones((len(at), 1), bool), _one_hot(count, len(_DIGITS) + 1), _one_hot(cue[at], len(CUES) + 1),
        np.stack([begins[at], first[at] & (digits[at] == 0), first[at] & begins[at], (digits[at] > 0) & (letters[at] > 0), letters[at] > 12,
                  (capitals[end] - capitals[start])[at] > 1,
                  near(first, -1, 0) > 0, near(first, 1, 0) > 0, near(digits, -1, 0) > 0, near(digits, 1, 0) > 0], axis=1),
        *around], axis=1).astype(np.float32)

    # A final 's is no part of the word that is repeated.
    owned = (low[end - 1] == ord("s")) & (end - start > 2) & ((data[end - 2] == ord("'")) | (data[end - 2] == 0x99))
    key = range_hashes(low[solid], a[at], (b - owned)[at], _BASE) ^ mix(rows[at].astype(np.uint64) + np.uint64(1))
    _, group, times = np.unique(key, return_inverse=True, return_counts=True)
    number = np.cumsum(times > 1) - 1
    again = np.flatnonzero(times[group] > 1)
    chain = np.flatnonzero((np.diff(at) == 1) & (rows[at[1:]] == rows[at[:-1]])) if len(at) else at
    return WordGraph(
        start[at], end[at], rows[at], at, features,
        np.concatenate([chain, again]), np.concatenate([chain + 1, len(at) + number[group[again]]]),
        np.arange(len(chain) + len(again)) >= len(chain), int((times > 1).sum()))
