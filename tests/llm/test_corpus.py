"""Stages of the training corpus on rows that repeat."""

from collections import Counter

from pyspark.sql import functions as F

from corpus_pipeline import keep_one_of_each_group, mix_in_training_order


def test_one_row_of_equal_ones_stays(documents):
    docs = documents({1: "a b c d e f g", 2: "h i j k l m n", 3: "a b c d e f g"})
    kept = keep_one_of_each_group(docs.sparkSession, docs.union(docs).union(docs), "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2]


def test_mix_reads_equal_rows_once_each(documents):
    docs = documents({k: "a b c d" for k in range(20)})
    mixed = mix_in_training_order(docs.sparkSession, docs.union(docs), "")
    assert mixed.columns == [*docs.columns, "position", "words"]
    rows = mixed.collect()
    assert Counter(r["doc_id"] for r in rows) == {k: 2 for k in range(20)} and sum(r["words"] for r in rows) == 160


def test_mix_keeps_clashing_columns(documents):
    docs = documents({1: "a b", 2: "c d e"}).withColumns({"words": F.lit("w"), "Position": F.lit("p"), "size": F.lit(-1)})
    mixed = mix_in_training_order(docs.sparkSession, docs, "")
    assert mixed.columns == [*docs.columns, "mix_position", "mix_words"]
    assert {(r["doc_id"], r["words"], r["size"], r["mix_words"]) for r in mixed.collect()} == {(1, "w", -1, 2), (2, "w", -1, 3)}
