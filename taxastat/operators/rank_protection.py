"""National protections that are filed under a higher or lower taxon."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxastat import config as C
from taxastat.operators.name_matching import tidy_name
from taxastat.operators.national import national_scope
from taxastat.operators.taxonomy import metropolitan_taxa

FAMILY = "FM"


def lineage(taxa: DataFrame) -> DataFrame:
    """(upper, lower): every taxon with each taxon above it, found by name.

    A genus name begins the names of its species, a species name those of its subspecies,
    and FAMILLE names the family. Each taxon looks up the beginnings of its own name, so
    the work grows with the number of names, not of pairs. Kingdoms are kept apart.
    """
    named = taxa.select("CD_REF", "REGNE", "RANG", "FAMILLE", tidy_name("LB_NOM").alias("name"))
    words = F.split("name", " ")
    starts = F.transform(F.sequence(F.lit(1), F.size(words)), lambda n: F.struct(
        F.array_join(F.slice(words, 1, n), " ").alias("above"), F.lit(False).alias("family")))
    begins = F.coalesce(F.filter(starts, lambda s: s["above"] != F.col("name")), F.array().cast("array<struct<above:string,family:boolean>>"))
    family = F.array(F.struct(F.col("FAMILLE").alias("above"), F.lit(True).alias("family")))
    lower = named.select(F.col("CD_REF").alias("lower"), "REGNE", F.inline(F.concat(begins, family)))
    heads = named.where("name <> ''").select(
        F.col("CD_REF").alias("upper"), "REGNE", F.col("name").alias("above"),
        F.explode(F.when(F.col("RANG") == FAMILY, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))).alias("family"))
    return lower.join(heads, ["REGNE", "above", "family"]).where("upper <> lower").select("upper", "lower")


def protection_across_ranks(taxonomy: DataFrame, register: DataFrame) -> DataFrame:
    """(CD_REF, own, from_above, from_below): protection codes of every metropolitan taxon.

    ``own`` are the codes filed under the taxon itself, ``from_above`` those of its genus,
    species or family, ``from_below`` those of the taxa that belong to it. The lists are
    sorted and hold each code once; a taxon without protections has three empty lists.
    """
    taxa = metropolitan_taxa(taxonomy)
    codes = national_scope(register, [C.NATIONAL_PROTECTION]).where("CODE_STATUT <> ''").select(
        F.col("CD_REF").alias("protected"), F.col("CODE_STATUT").alias("code")).distinct()
    pairs = lineage(taxa)

    def filed(source: DataFrame, under: str, taxon: str, column: str) -> DataFrame:
        return source.join(codes, F.col(under) == F.col("protected")).select(
            F.col(taxon).alias("CD_REF"), F.lit(column).alias("column"), "code").distinct()

    ids = taxa.select("CD_REF").distinct()
    found = filed(ids, "CD_REF", "CD_REF", "own").unionByName(
        filed(pairs, "upper", "lower", "from_above")).unionByName(filed(pairs, "lower", "upper", "from_below"))
    columns = ["own", "from_above", "from_below"]
    lists = found.groupBy("CD_REF").agg(*(
        F.array_sort(F.collect_set(F.when(F.col("column") == c, F.col("code")))).alias(c) for c in columns))
    return ids.join(lists, "CD_REF", "left").select(
        "CD_REF", *(F.coalesce(c, F.array().cast("array<string>")).alias(c) for c in columns))
