"""Digests and columns of the jobs over a folder of small made-up tables."""

import hashlib
import math

import pytest

from taxastat.llm import jobs


@pytest.fixture()
def folder(spark, documents, scratch):
    """Made-up documents and vectors."""
    texts = {1: "é password=abcdef1 x", 2: "AKIA" + "B2" * 8 + " " + "0a" * 12 + " a@b.example", 3: None, 4: "1.2.3.4 a@b.example, +49 30 123456; 4111 1111 1111 1111"}
    documents(texts).write.parquet(f"{scratch}/documents.parquet")
    vectors = [(k, [math.sin(k * (d + 1)) for d in range(8)], [None, 1, 2][k % 3]) for k in range(300)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int").write.parquet(f"{scratch}/embeddings.parquet")
    return scratch


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_span_digests(spark, folder):
    got = {tuple(r) for r in jobs.secrets_job(spark, folder).collect()}
    spans = {1: "assign:2:18", 2: "access:0:20,hex:21:45", 3: "", 4: ""}
    counts = {1: (1, 0, 0), 2: (0, 1, 1)}
    assert got == {(k, *counts.get(k, (0, 0, 0)), sha(s), s) for k, s in spans.items()}
    got = {tuple(r) for r in jobs.personal_data_job(spark, folder).collect()}
    spans = {1: "", 2: "email:46:57", 3: "", 4: "email:8:19,ip:0:7,card:36:55,phone:21:34"}
    counts = {2: (1, 0, 0, 0), 4: (1, 1, 1, 1)}
    assert got == {(k, *counts.get(k, (0, 0, 0, 0)), sha(s), s) for k, s in spans.items()}


def test_code_digests(spark, folder):
    rows = jobs.vector_codes_job(spark, folder).collect()
    assert sorted(r["vec_id"] for r in rows) == list(range(300)) and len({r["codebooks_sha256"] for r in rows}) == 1
    for rest in range(3):
        some = [r for r in rows if r["vec_id"] % 3 == rest]
        assert {r["label_error"] for r in some} == {sum(r["error"] for r in some)}
