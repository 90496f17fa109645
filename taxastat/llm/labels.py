"""Bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def training_sample(documents: DataFrame, labels: DataFrame, label: str, usable: Column, rows: int) -> DataFrame:
    """(text, label) of about ``rows`` labelled documents at most, the same on every run.

    ``usable`` selects labels by their doc_id. Rows are drawn by a hash of the id.
    Labels that are null, and ids without a document, are left out.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & usable).select(
        "doc_id", F.col(label).cast("int").alias("label")).dropDuplicates(["doc_id"])
    share = min(1.0, rows / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # The sample has a bound, so it can be sent to the scan of the documents.
    return documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("doc_id", "text", "label")
