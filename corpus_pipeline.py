"""Turn raw documents into a training corpus, stage by stage.

Each stage takes (spark, docs, folder) and works on all documents that the stage before
it kept; ``run`` writes every result as Parquet and reads it again for the next one.
The folder holds the tables ``labels`` and ``benchmark`` beside ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxastat.functions.sizing import broadcast_if_small
from taxastat.llm.benchmark_leaks import benchmark_leaks
from taxastat.llm.curriculum import curriculum
from taxastat.llm.line_runs import remove_repeated_lines
from taxastat.llm.near_duplicates import near_duplicates
from taxastat.llm.quality import fit_quality, quality_of
from taxastat.session import cut_lineage, output_root
from taxastat.sources.tables import table_path


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id is in the one-column table ``ids``."""
    ids = cut_lineage(ids.toDF("gone_id").distinct())
    return docs.join(broadcast_if_small(ids), F.col("doc_id") == F.col("gone_id"), "left_anti")


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = fit_quality(docs, spark.read.parquet(table_path(folder, "labels")))
    return docs.where(quality_of(F.col("text"), model) >= 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete runs of lines seen earlier; documents left without text go, n_chars follows the text."""
    kept = remove_repeated_lines(docs).where(F.col("text").rlike(r"\S"))
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates, once if its row repeats."""
    kept = _without(docs, near_duplicates(docs).where("doc_id <> component_id").select("doc_id"))
    repeated = cut_lineage(kept.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("repeated_id")))
    again = F.col("doc_id") == F.col("repeated_id")
    once = kept.join(repeated, again, "left_semi").dropDuplicates(["doc_id", "text"])
    return _without(kept, repeated).unionByName(once)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold benchmark questions."""
    leaks = benchmark_leaks(docs, spark.read.parquet(table_path(folder, "benchmark")))
    return _without(docs, leaks.select("doc_id"))


def mix_in_training_order(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A row for each time that training reads a document, in that order.

    ``position`` is the moment of training, 0 to 1, and ``words`` how much is read. A
    source over its target weight is read in part, one below it up to three times. Where
    the documents have columns of these names, the new ones are called ``mix_position`` and ``mix_words``.
    """
    position, words = _free_name("position", docs.columns), _free_name("words", docs.columns)
    plan = curriculum(docs, whole_rows=True).select("document", F.explode(F.arrays_zip("positions", "reads")).alias("read"))
    return plan.orderBy("read.positions", "document.doc_id").select(
        "document.*", F.col("read.positions").alias(position), F.col("read.reads").alias(words))


def _free_name(name: str, taken: list[str]) -> str:
    """``name``, or with ``mix_`` before it where the documents have a column of that name."""
    while name.lower() in map(str.lower, taken):
        name = f"mix_{name}"
    return name


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_in_training_order),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the documents of a folder, stored under the output root in a folder of this run."""
    root = output_root(spark, f"corpus-{uuid.uuid4().hex}")
    docs = spark.read.parquet(table_path(folder, "documents"))
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
