"""Register statistics: exact counts and their sketch-based estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# log2 of the number of HyperLogLog buckets: relative standard error about 0.4%.
HLL_LG_K = 16
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def register_counts_by_territory(register: DataFrame) -> DataFrame:
    return register.groupBy("LB_TYPE_STATUT", "LB_ADM_TR").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_distinct("CD_REF").cast("bigint").alias("n_taxa"),
    )


def approx_taxa_per_territory(register: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Distinct taxa per (type, territory) from mergeable HyperLogLog sketches.

    Each task builds partial sketches and only sketches cross the shuffle. Small
    sets are held exactly by the sketch, so small counts come out exact.
    """
    est = F.hll_sketch_estimate(F.hll_sketch_agg(F.col("CD_REF"), lg_k))
    return register.groupBy("LB_TYPE_STATUT", "LB_ADM_TR").agg(est.cast("double").alias("n_taxa_approx"))


def rows_per_taxon(register: DataFrame, keys: list[str]) -> DataFrame:
    return register.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def approx_statuses_per_taxon_quantiles(register: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per status type, approximate quartiles of the rows-per-taxon distribution."""
    counts = rows_per_taxon(register, ["LB_TYPE_STATUT", "CD_REF"])
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return counts.groupBy("LB_TYPE_STATUT").agg(q.alias("q"), F.max("n").cast("bigint").alias("max")).select(
        "LB_TYPE_STATUT",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
        "max",
    )


def heavy_taxa(register: DataFrame, share: float = 0.001) -> DataFrame:
    """Taxa holding at least ``share`` of the register rows.

    Counts come from a map-side combined aggregation (one partial count per task
    and taxon crosses the shuffle), so they are exact and within any tolerance.
    """
    total = register.count()
    counts = rows_per_taxon(register, ["CD_REF"])
    return counts.where(F.col("n") >= F.lit(share * total)).select(
        "CD_REF", F.col("n").cast("double").alias("n_rows_approx"),
        (F.col("n") / F.lit(float(total))).alias("share"),
    )


def top_listed_taxa(register: DataFrame, taxa: DataFrame, k: int = 100) -> DataFrame:
    """The k taxa with the most register rows (ties by id), with their scientific name.

    The top-k is taken per task and merged, never by sorting the whole table.
    """
    counts = rows_per_taxon(register, ["CD_REF"])
    top = counts.orderBy(F.col("n").desc(), F.col("CD_REF").asc()).limit(k)
    names = taxa.select(F.col("CD_NOM").alias("CD_REF"), "LB_NOM")
    ranked = top.join(names, "CD_REF", "left").withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("CD_REF").asc()))
    )
    return ranked.select(F.col("rank").cast("int"), "CD_REF", F.col("n").cast("bigint").alias("n_rows"), "LB_NOM")
