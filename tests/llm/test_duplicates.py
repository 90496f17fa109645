"""Repeated passages, repeated lines and near duplicates against brute-force versions."""

import random
import re
from collections import Counter

import pytest

from taxastat.llm.components import components
from taxastat.llm.line_runs import remove_repeated_lines
from taxastat.llm.near_duplicates import near_duplicates
from taxastat.llm.repeated_passages import WINDOW, remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with shared passages, exact and near copies, and odd rows."""
    rng = random.Random(1)
    words = [f"w{k}é" for k in range(400)]
    draw = lambda n: rng.choices(words, k=n)
    shared, base = draw(60), draw(200)
    out = {k: " ".join(draw(rng.randint(5, 150))) for k in range(1, 30)}
    for k in range(30, 40):
        out[k] = "\n".join([" ".join(draw(20)), " ".join(shared[k - 30:]), " ".join(draw(30))])
    for k in range(40, 70):
        near = list(base)
        for at in rng.sample(range(200), rng.randint(0, 12)):
            near[at] = rng.choice(words)
        out[k] = " ".join(near)
    long = draw(3000)
    return out | {70: None, 71: "", 72: " \n\t ", 73: "one", 74: "One", 75: " ".join(long), 76: "\t".join(long), 77: "a b " * 200}


def test_repeated_passages(documents, texts):
    split = {k: WORD.findall(t or "") for k, t in texts.items()}
    seen = Counter(tuple(w[i:i + WINDOW]) for w in split.values() for i in range(len(w) - WINDOW + 1))
    want = {}
    for k, w in split.items():
        gone = {j for i in range(len(w) - WINDOW + 1) if seen[tuple(w[i:i + WINDOW])] > 1 for j in range(i, i + WINDOW)}
        want[k] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    assert {r[0]: tuple(r[1:]) for r in remove_repeats(documents(texts)).collect()} == want


@pytest.mark.parametrize("size, percent, block", [(3, 85, 1_500), (5, 80, 1_500), (3, 85, 7)])
def test_near_duplicates(documents, texts, monkeypatch, size, percent, block):
    monkeypatch.setattr("taxastat.llm.near_duplicates.BLOCK_SETS", block)
    sets = {}
    for k, t in texts.items():
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[k] = {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(documents(texts), size, percent).collect()}
    assert got == {k: (len(s), group[k]) for k, s in sets.items()}


def test_repeated_lines(documents):
    given = {1: "a\nb\nc", 2: "x\na\n\n b \nc\ny", 3: "a\nz\nb", 4: "q\nq\nq\nq", 5: None, 6: "", 7: "a\nb\nc"}
    got = {r["doc_id"]: r["text"] for r in remove_repeated_lines(documents(given)).collect()}
    assert got == {1: "a\nb\nc", 2: "x\n\ny", 3: "a\nz\nb", 4: "q\nq", 5: None, 6: "", 7: ""}


def test_repeated_long_lines(documents):
    long, wide = " ".join(f"w{k}" for k in range(20)), "é" * 200
    given = {1: f"a\n{long}\nb", 2: f"c\n {long}\nd\n{wide}", 3: long, 4: wide, 5: f"{long} x\n{long} x", 6: long[:-4], 7: long[:-4],
             8: "q\n\nq\nq"}
    got = {r["doc_id"]: r["text"] for r in remove_repeated_lines(documents(given)).collect()}
    assert got == given | {2: f"c\nd\n{wide}", 3: "", 4: "", 5: f"{long} x"}


def lines_seen_earlier(texts, run):
    """The texts without repeated runs and long lines, comparing every window with all others."""
    places = {}
    for doc, text in sorted(texts.items()):
        lines = [(at, line.strip()) for at, line in enumerate((text or "").split("\n")) if line.strip()]
        windows = [lines[i:i + run] for i in range(len(lines) - run + 1)] + [[x] for x in lines if len(x[1].split()) >= 20]
        for window in windows:
            places.setdefault(tuple(line for _, line in window), []).append((doc, [at for at, _ in window]))
    gone = set()
    for found in places.values():
        first = min(found)
        gone |= {(doc, at) for doc, window in found if first[0] < doc or first[1][-1] < window[0] for at in window}
    return {doc: text and "\n".join(x for at, x in enumerate(text.split("\n")) if (doc, at) not in gone)
            for doc, text in texts.items()}


@pytest.mark.parametrize("run", [1, 2, 3, 4])
def test_repeated_lines_equal_brute_force(documents, run):
    rng = random.Random(run)
    lines = [*"abcdefgh", "", " ", " ".join(f"w{k}" for k in range(25))]
    given = {k: "\n".join(rng.choices(lines, k=rng.randint(0, 12))) for k in range(60)} | {60: None}
    assert {r["doc_id"]: r["text"] for r in remove_repeated_lines(documents(given), run).collect()} == lines_seen_earlier(given, run)


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(100, 160)] + [(5, k) for k in range(6, 40)] + [(7, 7), (200, 201), (201, 200)]
    got = {r[0]: r[1] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {k: 100 for k in range(101, 161)} | {k: 5 for k in range(6, 40)} | {201: 200}


@pytest.mark.parametrize("operator", [remove_repeats, near_duplicates, remove_repeated_lines])
def test_empty_table(documents, operator):
    assert operator(documents({1: "x"}).where("doc_id < 0")).count() == 0
