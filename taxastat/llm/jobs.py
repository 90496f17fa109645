"""Jobs over the tables of a folder: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxastat.functions.sizing import broadcast_if_small
from taxastat.llm.benchmark_leaks import benchmark_leaks
from taxastat.llm.curriculum import curriculum, training_order
from taxastat.llm.labels import fold
from taxastat.llm.line_runs import remove_repeated_lines
from taxastat.llm.main_text import fit_main_text, main_text
from taxastat.llm.near_duplicates import near_duplicates
from taxastat.llm.personal_data import KINDS, personal_data
from taxastat.llm.quality import fit_quality, quality_of
from taxastat.llm.repeated_passages import remove_repeats
from taxastat.llm.secret_scan import scan_secrets, span_list
from taxastat.llm.toxicity import fit_toxicity, score_toxicity
from taxastat.llm.vector_codes import vector_codes
from taxastat.llm.vector_links import linked_vectors
from taxastat.llm.word_field import fit_word_field
from taxastat.sources.tables import table_path


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def secrets_job(spark: SparkSession, root: str) -> DataFrame:
    """Credentials per document: counts by kind, a digest of the fixed patterns' spans, all spans."""
    return _digest(scan_secrets(table(spark, root, "documents")), ("assign", "access", "hex"))


def _digest(found: DataFrame, fixed: tuple[str, ...]) -> DataFrame:
    """Counts of the spans of fixed patterns by kind, their digest, and all spans as text."""
    kinds = F.transform("spans", lambda s: s["kind"])
    return found.select(
        "doc_id", *[(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in fixed],
        F.sha2(span_list(F.filter("spans", lambda s: s["kind"].isin(*fixed))), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"))


def curriculum_job(spark: SparkSession, root: str) -> DataFrame:
    """Documents in training order with the words that the mix takes from each."""
    return training_order(curriculum(table(spark, root, "documents")))


def toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; one fold in four is held out of training."""
    documents, held_out = table(spark, root, "documents"), fold(F.col("doc_id"), 4) == 2
    lexicon = fit_toxicity(documents, table(spark, root, "labels"), usable=~held_out)
    return score_toxicity(documents, lexicon).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; one fold in three is held out of training."""
    documents, held_out = table(spark, root, "documents"), fold(F.col("doc_id"), 3) == 1
    model = fit_quality(documents, table(spark, root, "labels"), usable=~held_out)
    return documents.select("doc_id", quality_of(F.col("text"), model).alias("score")).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 35 or more words that repeat."""
    return remove_repeats(table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """The group of similar documents that each document belongs to, and whether it stays."""
    found = near_duplicates(table(spark, root, "documents"), size=3, percent=85)
    return found.select("*", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def repeated_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the runs of lines that occur earlier."""
    return remove_repeated_lines(table(spark, root, "documents"))


def linked_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """Links and group of every embedding among those of its label, and whether it stays."""
    found = linked_vectors(table(spark, root, "embeddings"), threshold=0.93)
    return found.select("*", (F.col("vec_id") == F.col("component_id")).alias("kept"))


def benchmark_leaks_job(spark: SparkSession, root: str) -> DataFrame:
    """The documents that hold benchmark questions, re-parameterised ones included."""
    return benchmark_leaks(table(spark, root, "documents"), table(spark, root, "benchmark"))


def main_text_job(spark: SparkSession, root: str) -> DataFrame:
    """The article of every web page without the parts around it."""
    return main_text(table(spark, root, "pages"), fit_main_text()).withColumn("n_chars", F.length("text").cast("long"))


def vector_codes_job(spark: SparkSession, root: str) -> DataFrame:
    """The four-byte code of every embedding, what is lost by it, and a digest of the codebooks."""
    coded, books = vector_codes(table(spark, root, "embeddings"))
    digests = {n: hashlib.sha256(",".join(map(str, b.entries.ravel().tolist())).encode()).hexdigest() for n, b in books.items()}
    digest = F.create_map(*[F.lit(x) for pair in digests.items() for x in pair])[F.col("length")] if digests else F.lit(None)
    lost = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(broadcast_if_small(lost), F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", digest.cast("string").alias("codebooks_sha256"))


def personal_data_job(spark: SparkSession, root: str) -> DataFrame:
    """Personal data per document: counts by kind, a digest of the fixed patterns' spans, all spans."""
    return _digest(personal_data(table(spark, root, "documents"), fit_word_field()), KINDS[:4])
