"""Classifiers, secret scan, vector links, benchmark search, page text and mixing on small made-up rows."""

import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from taxastat.llm.benchmark_leaks import benchmark_leaks
from taxastat.llm.curriculum import curriculum
from taxastat.llm.main_text import extract_text, fit_main_text
from taxastat.llm.page_blocks import page_blocks
from taxastat.llm.quality import fit_quality, quality_of
from taxastat.llm.sample_pages import sample_page
from taxastat.llm.secret_scan import scan_secrets, span_list
from taxastat.llm.toxicity import fit_toxicity, fold, score_toxicity
from taxastat.llm.vector_links import linked_vectors


def prose(rng, n=60):
    return " ".join("".join(rng.choices(["ba", "no", "ti", "re", "lu", "sto"], k=rng.randint(1, 4))) for _ in range(n))


def test_secrets(documents):
    # The credentials below are made up for this test.
    random_key = "q7Rz1XbT9mKe4WvY2sLp8NcA6hJd3GfU"
    given = {1: f"é password=abcdef1 x {random_key}", 2: "AKIA" + "B2" * 8 + " " + "0a" * 12, 3: "token: abc", 4: None, 5: "",
             6: "secret=token: abcdefgh", 7: "Donaudampfschifffahrtsgesellschaft2 " + "z" * 33 + "1",
             8: f"AWS_SECRET_ACCESS_KEY={random_key}", 9: f"https://host/a?sig={random_key}&x=1"}
    got = {r[0]: r[1] for r in scan_secrets(documents(given)).select("doc_id", span_list(F.col("spans"))).collect()}
    assert got == {1: "assign:2:18,random:21:53", 2: "access:0:20,hex:21:45", 3: "", 4: "", 5: "", 6: "", 7: "",
                   8: "random:22:54", 9: "random:19:51"}


def test_long_encoded_text_takes_seconds(documents):
    rng, letters = random.Random(6), "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    given = {1: "image " + "".join(rng.choices(letters, k=1_000_000)), 2: "zero " + "A1" * 500_000}
    started = time.monotonic()
    got = {r[0]: r[1] for r in scan_secrets(documents(given)).select("doc_id", span_list(F.col("spans"))).collect()}
    assert got == {1: "random:6:1000006", 2: ""} and time.monotonic() - started < 60


def test_quality_and_toxicity_on_held_out_rows(spark, documents):
    rng = random.Random(2)
    texts = {k: prose(rng) + (" {{}} ;; ##" * 9 if k % 3 == 0 else "") + (" Gr0bian grobianus" if k % 4 == 0 else "")
             for k in range(400)} | {400: None, 401: ""}
    labels = spark.createDataFrame([(k, int(k % 3 > 0), int(k % 4 == 0)) for k in range(400)], "doc_id long, quality int, toxic int")
    docs, known = documents(texts), F.col("doc_id") < 200
    good = docs.select("doc_id", quality_of(F.col("text"), fit_quality(docs, labels, usable=known)).alias("s"))
    toxic = score_toxicity(docs, fit_toxicity(docs, labels, usable=known)).toDF("doc_id", "s")
    for scores, truth in ((good, lambda k: k % 3 > 0), (toxic, lambda k: k % 4 == 0)):
        got = {r[0]: r[1] for r in scores.collect()}
        assert len(got) == 402 and all(0 <= s <= 1 for s in got.values())
        assert np.mean([(got[k] >= 0.5) == truth(k) for k in range(200, 400)]) > 0.97


def test_folding_undoes_disguise():
    assert fold("1d10t, Іdіоt!") == " idiot idiot "
    assert fold("2024 a") == " a " and fold(None) == "  "


@pytest.mark.parametrize("per_cell, block", [(500, 2_000), (8, 20)])
def test_vector_links(spark, monkeypatch, per_cell, block):
    """One cell, and many cells compared in blocks; vectors of two lengths."""
    monkeypatch.setattr("taxastat.llm.vector_links.VECTORS_PER_CELL", per_cell)
    monkeypatch.setattr("taxastat.llm.vector_links.BLOCK", block)
    rng, rows = np.random.default_rng(4), []
    for size, first, count in ((16, 0, 400), (10, 1000, 60)):
        base = rng.normal(size=(count // 5, size))
        rows += [(first + k, (base[k // 5] + 0.12 * rng.normal(size=size)).tolist(), int(k // 5 % 3)) for k in range(count)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, rows[0][1], None), (904, [1.0, None], 1), (905, [1.0], 1)]
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in linked_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = {k: np.array(v) / np.linalg.norm(v) for k, v, _ in rows}
    label = {k: x for k, _, x in rows}
    near = {a: [b for b in unit if b != a and label[a] == label[b] and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= 0.93] for a in unit}
    assert all(got[k][0] <= len(near[k]) for k in near)
    assert sum(got[k][0] for k in near) >= 0.99 * sum(map(len, near.values())) > 0
    for k in near:  # no group is larger than what links reach
        seen, todo = {k}, [k]
        while todo:
            new = set(near[todo.pop()]) - seen
            seen |= new
            todo += new
        assert got[k][1] in seen and got[k][1] <= k
    assert sum(got[k][1] == min([k, *near[k]]) for k in near) > 0.95 * len(near) and any(k > 1000 and n for k, (n, _) in got.items())
    assert all(got[k] == (0, k) for k in range(900, 906))


def test_reparameterised_questions(spark, documents):
    asked = "Tom buys 12 apples and 5 pears for 30 euros, then gives 12 apples to his sister Ann. How many are left?"
    moved = "Now: Tom buys 17 apples and 8 pears for 45 euros, then gives 17 apples to his sister Eve. How many are left?"
    mixed = moved.replace("17 apples to", "99 apples to").replace("8 pears", "17 pears")
    benchmark = spark.createDataFrame([(1, asked), (2, None), (3, "too short")], "item_id long, text string")
    found = benchmark_leaks(documents({1: moved, 2: f"x {asked} y", 3: "nothing of the kind is in here at all, not at all", 4: None, 5: mixed}),
                            benchmark, consistency=1.0)
    assert {(r["doc_id"], r["item_id"], r["same_values"]) for r in found.collect()} == {(1, 1, False), (2, 1, True)}


def test_numbers_match_by_value(spark, documents):
    asked = "Sort 12 7 9 3 15 8 2 11 6 10"
    benchmark = spark.createDataFrame([(1, asked), (2, "COMPUTE THE SUM OF ALL EVEN NUMBERS BELOW NINETY")], "item_id long, text string")
    table = " ".join(str(k * 7919 % 1000) for k in range(20_000))
    given = {1: "The monthly rainfall was 14 8 9 2 17 3 4 12 6 11 mm in this valley.", 2: f"Now: {asked}.", 3: table, 4: f"{table} {asked}",
             5: "WE WISH YOU ALL A VERY HAPPY NEW YEAR AND MANY MORE", 6: "COMPUTE THE SUM OF ALL EVEN NUMBERS BELOW NINETY"}
    started = time.monotonic()
    assert {tuple(r)[:2] for r in benchmark_leaks(documents(given), benchmark).collect()} == {(2, 1), (4, 1), (6, 2)}
    assert time.monotonic() - started < 60


def test_question_beside_its_variant(spark, documents):
    asked = "Tom buys 12 apples and 5 pears for 30 euros, then gives 7 apples to his sister Ann. How many are left?"
    other = asked.replace("12", "17").replace(" 5 ", " 8 ").replace("30", "45").replace("7 apples to", "9 apples to").replace("Ann", "Eve")
    benchmark = spark.createDataFrame([(1, asked)], "item_id long, text string")
    found = benchmark_leaks(documents({1: f"{asked}\n{other}", 2: f"{other} {asked}", 3: other}), benchmark)
    assert {tuple(r) for r in found.collect()} == {(1, 1, 1.0, True), (2, 1, 1.0, True), (3, 1, 1.0, False)}


def test_question_with_another_leading_name(spark, documents):
    asked = "Tom has 5 apples. Tom gives 2 apples to Ann. Tom then buys 7 more apples. How many apples does Tom have now?"
    benchmark = spark.createDataFrame([(1, asked)], "item_id long, text string")
    found = benchmark_leaks(documents({1: asked.replace("Tom", "Eva"), 2: asked}), benchmark)
    assert {tuple(r) for r in found.collect()} == {(1, 1, 1.0, False), (2, 1, 1.0, True)}


def test_short_questions(spark, documents):
    benchmark = spark.createDataFrame([(1, "What is the capital of Peru?"), (2, "Add 2 and 3."), (3, "?"), (4, "")], "item_id long, text string")
    given = {1: "Question: what is the capital of Peru? Lima.", 2: "What is the capital of Chile?", 3: "Add 2 and 3 eggs.", 4: "So add 2 and 3.",
             5: "Add 2 and 3", 6: None, 7: "Add 2\tand 3. What is the capital of Peru?"}
    found = benchmark_leaks(documents(given), benchmark)
    assert {tuple(r) for r in found.collect()} == {(1, 1, 1.0, True), (5, 2, 1.0, True), (7, 1, 1.0, True), (7, 2, 1.0, True)}


def test_main_text():
    model, rng = fit_main_text(), random.Random(77)
    wrong = total = 0
    for _ in range(150):
        blocks = page_blocks(sample_page(rng))
        wrong += sum(b.main != label for b, label in zip(blocks, model.decode(blocks), strict=True))
        total += len(blocks)
    assert wrong < 0.02 * total
    html = ("<nav><a href='/'>Home</a></nav><article><h1>A &amp; B</h1><p>One\n two <i>three</i>, and so on it goes.<p>Four.</article>"
            "<script>var t='<p>no</p>'</script><footer>&copy; me</footer>")
    assert extract_text(html, model) == "A & B\n\nOne two three, and so on it goes.\n\nFour."
    assert extract_text(None, model) == extract_text("<", model) == ""


def test_deeply_nested_page_takes_seconds():
    started = time.monotonic()
    blocks = page_blocks("<div class='a'>x" * 100_000 + "</i>" * 100_000)
    assert len(blocks) == 100_000 and time.monotonic() - started < 30


def test_curriculum_meets_targets(spark):
    rng = random.Random(3)
    rows = [(k, " ".join(["w"] * rng.randint(0, 40)) or None, s) for k, s in enumerate(["a"] * 50 + ["b"] * 400 + ["c"] * 100 + [None] * 30)]
    got = curriculum(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    got["source"] = [str(rows[k][2]) for k in got["doc_id"]]
    sums = got.groupby("source").agg({"taken": "sum", "target": "first", "source_size": "first"})
    assert (abs(sums["taken"] - sums["target"]) <= 1).all()
    assert (got["taken"] <= 3 * got["size"]).all() and abs(sums["target"].sum() - got["size"].sum()) < 1
    assert sums.loc["a", "target"] == pytest.approx(3 * sums.loc["a", "source_size"])
    assert got["position"].dropna().between(0, 1).all() and (got["position"].isna() == (got["taken"] == 0)).all()
