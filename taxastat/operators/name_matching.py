"""Match the names of a field list to the taxonomy, tolerating one typing error each.

Two names differ by one typing error at most if they become equal when up to one character
is removed from each. Names without an exact match are therefore joined on hashes of
themselves and of all their one-character removals, and the pairs are then measured. A
removal is shared by few names, those that add one letter to it, so no key grows with the
taxonomy. A name has about as many removals as characters, which Spark's size estimates don't
see: these joins name the sort-merge join, so that no table of removals is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxastat.session import cut_lineage
from taxastat.sources.normalize import trim_ws


def tidy_name(c: Column | str) -> Column:
    """A name without white space at its ends and with single spaces inside; case and accents stay."""
    return trim_ws(F.regexp_replace(c, r"\s+", " "))


def removal_hashes(name: str) -> Column:
    """Hashes of a name and of what is left of it without one of its characters."""
    text = F.col(name)
    removals = F.transform(F.sequence(F.lit(0), F.length(text)), lambda i: F.xxhash64(F.when(i == 0, text).otherwise(
        F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))))
    return F.array_distinct(removals)


def known_names(taxonomy: DataFrame) -> DataFrame:
    """(name, low, high): the distinct scientific names with their smallest and largest accepted id."""
    return taxonomy.select(tidy_name("LB_NOM").alias("name"), "CD_REF").where("name <> ''").groupBy("name").agg(
        F.min("CD_REF").alias("low"), F.max("CD_REF").alias("high"))


def match_names(listed: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """(typed, distance, candidates, CD_REF) for each distinct name in the column ``typed``.

    ``distance`` counts the characters to insert, remove or replace: 0 for a known name, else
    1. ``candidates`` are all names at that distance in byte order. ``CD_REF`` is their
    accepted taxon if they share one, else null. Names that nothing resembles have a null
    distance and no candidates; null names are left out.
    """
    names = cut_lineage(known_names(taxonomy))
    typed = cut_lineage(listed.select("typed").where("typed is not null").distinct().join(
        names.hint("merge"), F.col("typed") == F.col("name"), "left"))
    unknown = typed.where("name is null").select("typed")
    near = unknown.withColumn("key", F.explode(removal_hashes("typed"))).join(
        names.withColumn("key", F.explode(removal_hashes("name"))).hint("merge"), "key").where(F.levenshtein("typed", "name", 1) == 1)
    near = near.groupBy("typed").agg(F.sort_array(F.collect_set("name")).alias("candidates"),
                                     F.min("low").alias("low"), F.max("high").alias("high"))
    exact = typed.where("name is not null").select("typed", F.lit(0).alias("distance"), F.array("name").alias("candidates"), "low", "high")
    rest = unknown.join(near, "typed", "left").select(
        "typed", F.when(F.col("candidates").isNotNull(), 1).alias("distance"),
        F.coalesce("candidates", F.array().cast("array<string>")).alias("candidates"), "low", "high")
    return exact.unionByName(rest).select(
        "typed", "distance", "candidates", F.when(F.col("low") == F.col("high"), F.col("low")).alias("CD_REF"))
