"""Personal data in made-up texts: fixed patterns against plain expressions, names by context and repetition."""

import random
import re
import time

import numpy as np
import pytest

from taxastat.llm.personal_data import KINDS, fixed_spans, personal_data
from taxastat.llm.personal_words import word_graph
from taxastat.llm.sample_letters import sample_letter
from taxastat.llm.word_field import LABELS, fit_word_field


@pytest.fixture(scope="module")
def field():
    return fit_word_field()


def plain_spans(text):
    """Leftmost matches of each pattern; failing ones are dropped."""
    def luhn(digits):
        return sum(sum(divmod(2 * int(d), 10)) if k % 2 else int(d) for k, d in enumerate(reversed(digits))) % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    return [(kind, *m.span()) for kind, (rule, fits) in enumerate(rules) for m in re.finditer(rule, text) if fits(m)]


def test_fixed_patterns_equal_plain_expressions():
    rng, found = random.Random(8), 0
    for _ in range(6000):
        parts = ["a", "@", ".", "-", "+", " ", "(", "1", "25", "0", "4111 1111 1111 1111", "@b.c", "1.2.3.4", "%", "é", "000", "+49 30 123456"]
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        plain = plain_spans(text)
        found += len(plain)
        place = np.cumsum([0, *(len(c.encode()) for c in text)]).tolist()
        assert fixed_spans(text.encode()) == [(k, place[a], place[b]) for k, a, b in plain], text
    assert found > 3000


def test_long_runs_take_linear_time():
    started = time.monotonic()
    for part in ("a", "1", "1.", "@a.b", "+1 ", "1 ", "a@", " ", "1.1.1.1."):
        fixed_spans((part * 1_000_000)[:1_000_000].encode())
    assert time.monotonic() - started < 60


def test_names_and_numbers_are_found_by_context_and_repetition(documents, field):
    given = {
        1: "Yesterday Dr. Keldan came late. Nobody had asked whether Keldan would come. We like Keldan's talks.",
        2: "Yesterday it came late. Nobody had asked whether Winter would come. We like Winter's talks in 2019.",
        3: "é My phone number is 0171 5550142. Write to ann@example.org or +1 212 555 0142.", 4: None, 5: "", 6: " . ! "}
    found = personal_data(documents(given).repartition(2), field)
    got = {r["doc_id"]: [(s["kind"], s["match"]) for s in r["spans"]] for r in found.collect()}
    assert got == {1: [("name", "Keldan"), ("name", "Keldan"), ("name", "Keldan's")], 2: [],
                   3: [("email", "ann@example.org"), ("phone", "+1 212 555 0142"), ("number", "0171 5550142")], 4: [], 5: [], 6: []}
    for row in found.collect():
        assert all(given[row["doc_id"]][s["start"]:s["end"]] == s["match"] for s in row["spans"])
    assert {s["kind"] for r in found.collect() for s in r["spans"]} <= set(KINDS)


def test_repetition_helps_on_held_out_texts(field):
    rng = random.Random(77)
    samples = [sample_letter(rng) for _ in range(300)]
    texts = [" ".join(word for word, _ in sample).encode() for sample in samples]
    graph = word_graph(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))
    truth = np.array([LABELS.index(label) for sample in samples for _, label in sample])
    unlinked = type(field)(field.single, field.chain, np.zeros_like(field.skip))
    hits = []
    for model in (field, unlinked):
        label = np.zeros_like(truth)
        label[graph.word] = model.beliefs(graph)[0][:len(graph.word)].argmax(axis=1)
        hits.append(((label == truth) & (truth == 1)).sum() / (truth == 1).sum())
        if model is field:
            assert (truth[label > 0] == label[label > 0]).mean() > 0.9
    assert hits[0] > 0.75 and hits[0] > hits[1] + 0.1


def test_repeated_rows_and_an_empty_table(documents, field):
    docs = documents({1: "Mail a@b.example now"})
    assert [len(r["spans"]) for r in personal_data(docs.union(docs), field).collect()] == [1, 1]
    assert personal_data(docs.where("doc_id < 0"), field).count() == 0
