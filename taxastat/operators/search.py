"""Field search: accent- and case-insensitive name search and a common-name word index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxastat.functions.text import fold_text


def name_search(taxa: DataFrame, term: str) -> DataFrame:
    """Names whose folded scientific or common name contains the folded term."""
    needle = fold_text(F.lit(term))
    hit = F.contains(fold_text("LB_NOM"), needle) | F.contains(fold_text("NOM_VERN"), needle)
    return taxa.where(F.coalesce(hit, F.lit(False))).select("CD_NOM", "CD_REF", "LB_NOM", "NOM_VERN")


def common_name_index(taxa: DataFrame, min_letters: int = 3) -> DataFrame:
    """Word -> sorted accepted ids, from the letter runs of common names."""
    words = F.filter(
        F.transform(F.regexp_extract_all(F.col("NOM_VERN"), F.lit(r"(\p{L}+)"), 1), lambda w: F.lower(w)),
        lambda w: F.length(w) >= min_letters,
    )
    pairs = (
        taxa.where(F.col("NOM_VERN").isNotNull())
        .select(F.explode(words).alias("word"), "CD_REF")
        .distinct()
    )
    return pairs.groupBy("word").agg(F.array_sort(F.collect_list("CD_REF")).alias("taxa")).select(
        "word", F.size("taxa").cast("bigint").alias("n_taxa"), "taxa"
    )
