"""Made-up labelled texts that train the search for names and personal numbers.

All words, names and numbers are drawn from syllables and digits. Names of persons, places
and products are built alike, so only the words around them and their repetition tell them
apart. The same holds for personal numbers beside years, amounts and part numbers.
"""

from __future__ import annotations

import random

from taxastat.llm.personal_words import CUES

SYLLABLES = "an ber chi dor el fa gu hen in jo ka li mo ner or pe qui ra sto tu um ver win xa yl zo the en ion er ung ción eux".split()


def _word(rng: random.Random) -> str:
    return "".join(rng.choices(SYLLABLES, k=rng.choice((1, 1, 2, 2, 3))))


def _digits(rng: random.Random, low: int, high: int) -> str:
    return "".join(rng.choices("0123456789", k=rng.randint(low, high)))


def _personal_number(rng: random.Random) -> list[str]:
    """A phone, account or passport number, in one piece or several."""
    kind = rng.random()
    if kind < 0.4:
        return [_digits(rng, 2, 5), *(_digits(rng, 3, 4) for _ in range(rng.randint(1, 3)))]
    if kind < 0.6:
        return [f"({_digits(rng, 3, 3)})", f"{_digits(rng, 3, 3)}-{_digits(rng, 4, 4)}"]
    letters = "".join(rng.choices("ABCDEFGHKLMNPRSTXYZ", k=rng.choice((0, 0, 1, 2))))
    return [letters + _digits(rng, 6, 14)]


def _other_number(rng: random.Random) -> str:
    return rng.choice([str(rng.randint(1900, 2040)), _digits(rng, 1, 3), f"{_digits(rng, 1, 3)},{_digits(rng, 1, 3)}", _digits(rng, 4, 16),
                       f"{_word(rng)}{_digits(rng, 1, 4)}", f"{_digits(rng, 1, 2)}.{_digits(rng, 1, 2)}.{rng.randint(1950, 2030)}"])


def sample_letter(rng: random.Random) -> list[tuple[str, str]]:
    """The words of one text with their labels: other, name or number."""
    cue = {kind: words.split() for kind, words in CUES.items()}
    persons = [[_word(rng).capitalize() for _ in range(rng.choice((1, 2, 2, 3)))] for _ in range(rng.choice((0, 0, 1, 1, 2)))]
    places = [_word(rng).capitalize() for _ in range(rng.randint(0, 5))]
    nouns = 0.3 if rng.random() < 0.25 else 0.01  # some languages write every noun with a capital
    out, known = [], []

    def other(*words: str) -> None:
        out.extend((w, "other") for w in words)

    for person in [*persons, *[None] * rng.randint(3, 12)]:
        length = rng.randint(2, 14)
        told = rng.randrange(length)
        for k in range(length):
            chance = rng.random()
            if k == told and person:
                kind = rng.choice(("title", "address", "name", "name"))
                title, word = kind != "name", rng.choice(cue[kind])
                other(word.capitalize() + rng.choice(("", ".")) if kind == "title" else word.capitalize() if title and rng.random() < 0.7
                      else word + ("" if title else rng.choice(("", ":", ","))))
                if not title and rng.random() < 0.5:
                    other(rng.choice(cue["link"]))
                out.extend((w, "name") for w in (person[-1:] if title and rng.random() < 0.5 else person))
                known.append(person)
            elif known and chance < 0.05:
                out.append((rng.choice(rng.choice(known)) + rng.choice(("", "", "'s", ",")), "name"))
            elif chance < 0.07:
                other(rng.choice(cue["number"]) + rng.choice(("", ":")), *rng.choices(cue["link"], k=rng.choice((0, 0, 1, 2))))
                out.extend((w, "number") for w in _personal_number(rng))
            elif places and chance < 0.11:
                other(rng.choice(places))
            elif chance < 0.15:
                other(_other_number(rng))
            elif chance < 0.19:
                other(rng.choice(cue[rng.choice(("address", "name", "number", "link", "link", "link"))]), _word(rng))
            else:
                word = _word(rng) if rng.random() < 0.7 else rng.choice(("the", "of", "and", "la", "der", "que"))
                other(word.capitalize() if k == 0 or rng.random() < nouns else word)
        if rng.random() < 0.05:
            other(rng.choice(cue["address"]))
        last, label = out[-1]
        out[-1] = (last.rstrip(",:.") + rng.choice(".....!?"), label)
    return [(word.upper(), label) for word, label in out] if rng.random() < 0.05 else out
