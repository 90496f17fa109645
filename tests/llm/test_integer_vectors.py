"""Vector codes and hard negatives against plain Python versions on made-up vectors."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from taxastat.llm import vector_codes as vc
from taxastat.llm.hard_negatives import bit_planes, hard_negatives, scores, subset_sums

SCHEMA = "vec_id long, embedding array<float>, label int, code string, score int"


def rows_of(n, size, seed, labels=3):
    """Vectors around a few centres, with repeats and ties, as exact binary fractions."""
    rng = random.Random(seed)
    centres = [[rng.randint(-40, 40) for _ in range(size)] for _ in range(6)]
    return [(k, [(c + rng.randint(-9, 9)) / 64 + 1 / 4096 for c in rng.choice(centres)], rng.choice([*range(labels), None]), "x", 1)
            for k in rng.sample(range(1000), n)]


def odd_rows(row):
    return [(2000, None, 1, "x", 1), (2001, [1.0, None], 1, "x", 1), (2002, [float("nan")] * 2, 1, "x", 1), (2003, [], 1, "x", 1),
            (2004, [float("inf")] * len(row), None, "x", 1)]


def plain_codes(rows, parts=4, entries=256, rounds=4):
    """Codes, errors and codebooks computed step by step."""
    whole = {k: [math.floor(1024 * x) for x in v] for k, v in rows}
    width = -(-len(rows[0][1]) // parts)
    cut = {k: [v[p * width:(p + 1) * width] for p in range(parts)] for k, v in whole.items()}
    books = [[cut[k][p] for k in sorted(cut)[:entries]] for p in range(parts)]

    def assign(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            taken = {}
            for v in cut.values():
                taken.setdefault(assign(v[p], book)[1], []).append(v[p])
            books[p] = [[sum(c) // len(taken[i]) for c in zip(*taken[i])] if i in taken else e for i, e in enumerate(book)]
    found = {k: [assign(v[p], books[p]) for p in range(parts)] for k, v in cut.items()}
    return {k: ("".join(f"{i:02x}" for _, i in f), sum(d for d, _ in f)) for k, f in found.items()}, books


@pytest.mark.parametrize("size", [1, 6, 16, 24])
def test_nearest_entry_is_exact(size):
    rng = np.random.default_rng(size)
    points, entries = rng.integers(-50, 50, (300, size)), rng.integers(-50, 50, (40, size))
    entries[7] = entries[3]  # a tie goes to the smaller index
    points[:20] = entries[7]
    far = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
    index, distance = vc.nearest(vc.walsh(points), vc.walsh(entries))
    assert (index == far.argmin(axis=1)).all() and (distance == far.min(axis=1)).all()


def test_coefficients_are_ordered_by_changes_of_sign():
    rows = vc.walsh(np.eye(16, dtype=np.int64)).T
    assert [(r[1:] != r[:-1]).sum() for r in rows] == list(range(16))


def test_vector_codes(spark):
    rows = rows_of(400, 24, 1)
    coded, books = vc.vector_codes(spark.createDataFrame(rows + odd_rows(rows[0][1]), SCHEMA).repartition(5))
    want, want_books = plain_codes([r[:2] for r in rows])
    assert {r["vec_id"]: (r["code"], r["error"]) for r in coded.collect()} == want
    assert books[24].entries[:, :, :6].tolist() == want_books


def test_codes_of_two_lengths_and_few_rows(spark):
    rows = [(k, [k / 8, 1.0, 0.5], 1, "x", 1) for k in range(5)] + [(9, [0.25] * 8, None, "x", 1)]
    coded, books = vc.vector_codes(spark.createDataFrame(rows + rows[:1], SCHEMA))
    got = sorted((r["vec_id"], r["label"], r["code"], r["error"]) for r in coded.collect() if r["label"])
    # The first row stands twice, so the entries of its parts come first twice and ties go to the first.
    assert got == sorted([(0, 1, "00000000", 0)] * 2 + [(k, 1, f"{k + 1:02x}000000", 0) for k in range(1, 5)])
    assert set(books) == {3, 8}


@pytest.mark.parametrize("odd", [False, True])
def test_nothing_to_code_or_mine(spark, odd):
    table = spark.createDataFrame(odd_rows([1.0]) if odd else [], SCHEMA)
    table = table.where("vec_id <> 2004").where("vec_id <> 2001")
    assert vc.vector_codes(table)[0].count() == 0 and hard_negatives(table, F.lit(True)).count() == 0


def test_too_large_components_are_refused(spark):
    table = spark.createDataFrame([(1, [3e38] * 4, 1, "x", 1)], SCHEMA)
    with pytest.raises(ValueError, match="too large"):
        vc.vector_codes(table)
    with pytest.raises(ValueError, match="too large"):
        hard_negatives(table, F.lit(True))


def test_table_scores_are_inner_products():
    rng = np.random.default_rng(5)
    anchors, rows = rng.integers(-200, 200, (7, 19)), rng.integers(-256, 256, (30, 19))
    assert (scores(subset_sums(anchors), bit_planes(rows, 9)) == rows @ anchors.T).all()


def plain_negatives(rows, anchor, positives=5, negatives=3, low=50, high=95):
    whole = [(k, [math.floor(256 * x) for x in v], label) for k, v, label in rows if label is not None]
    for a, va, la in whole:
        if not anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(va, v)), k, label) for k, v, label in whole if k != a)
        for p in [s for s in scored if s[2] == la][:positives]:
            hard = [s for s in scored if s[2] != la and -low * p[0] <= -100 * s[0] <= -high * p[0]][:negatives]
            for rank, n in enumerate(hard, 1):
                yield a, p[1], rank, n[1], -p[0], -n[0]


@pytest.mark.parametrize("per_block, block", [(1000, 500), (20, 3)])
def test_hard_negatives(spark, monkeypatch, per_block, block):
    monkeypatch.setattr("taxastat.llm.hard_negatives.ANCHORS_PER_BLOCK", per_block)
    monkeypatch.setattr("taxastat.llm.hard_negatives.BLOCK", block)
    rows = rows_of(300, 20, 2)
    found = hard_negatives(spark.createDataFrame(rows + odd_rows(rows[0][1]), SCHEMA).repartition(6), F.col("vec_id") % 5 == 0)
    got, want = sorted(map(tuple, found.collect())), sorted(plain_negatives([r[:3] for r in rows], lambda k: k % 5 == 0))
    assert len(want) > 300 and got == want


def test_rows_without_partners(spark):
    alone = [(1, [1.0, 0.0], 1, "x", 1), (2, [0.9, 0.0], 2, "x", 1), (3, [-1.0, 0.0], 1, "x", 1)]
    assert hard_negatives(spark.createDataFrame(alone, SCHEMA), F.lit(True)).count() == 0
    three = [*alone, (4, [1.0, 0.0], 1, "x", 1)]
    got = hard_negatives(spark.createDataFrame(three, SCHEMA), F.col("vec_id") == 1).collect()
    assert [tuple(r) for r in got] == [(1, 4, 1, 2, 256 * 256, 256 * 230)]
