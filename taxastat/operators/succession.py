"""What became of the taxa of an earlier taxonomy release."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def taxon_succession(previous_names: DataFrame, name_ids: DataFrame) -> DataFrame:
    """(CD_REF, successors, outcome): one row per taxon of the earlier release.

    Both inputs hold (CD_NOM, CD_REF) of every name. The successors are the taxa that the
    current release gives to the old taxon's names. Records stored under an old id can be
    carried over automatically where the outcome is "kept", "renamed" or "merged"; a
    "split" taxon needs a decision, and a "withdrawn" one has no name left. A taxon without
    an id of its own (null) isn't listed.
    """
    old = previous_names.where("CD_REF is not null").select("CD_NOM", F.col("CD_REF").alias("old"))
    moves = old.join(name_ids.select("CD_NOM", F.col("CD_REF").alias("new")), "CD_NOM", "left").select("old", "new").distinct()
    shared = moves.where("new is not null").groupBy("new").count().where("count > 1").select("new", F.lit(True).alias("shared"))
    taxa = moves.join(shared, "new", "left").groupBy("old").agg(
        F.array_sort(F.collect_set("new")).alias("successors"), F.coalesce(F.bool_or("shared"), F.lit(False)).alias("shared"))
    outcome = (F.when(F.size("successors") == 0, "withdrawn").when(F.size("successors") > 1, "split")
               .when(F.col("shared"), "merged").when(F.get("successors", F.lit(0)) != F.col("old"), "renamed").otherwise("kept"))
    return taxa.select(F.col("old").alias("CD_REF"), "successors", outcome.alias("outcome"))
