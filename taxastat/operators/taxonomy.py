"""Taxonomy operators: publishable taxa, groups, search labels and synonym resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxastat.config import METROPOLITAN_PRESENCE, PUBLISHED_RANKS
from taxastat.functions.groups import group_of
from taxastat.functions.text import search_label
from taxastat.session import cut_lineage
from taxastat.sources.normalize import blank_to_null


# Taxonomy columns the group rules read, with the taxon id.
GROUP_INPUT_COLUMNS = ["CD_REF", "REGNE", "CLASSE", "ORDRE", "HABITAT", "GROUP1_INPN", "GROUP2_INPN", "GROUP3_INPN"]


def accepted_names(taxa: DataFrame) -> DataFrame:
    """Names that are their own accepted name."""
    return taxa.where(F.col("CD_REF") == F.col("CD_NOM"))


def metropolitan_taxa(taxa: DataFrame, kingdom: str | None = None,
                      ranks=PUBLISHED_RANKS, presence=METROPOLITAN_PRESENCE) -> DataFrame:
    """Accepted names of the published ranks present in metropolitan France.

    Codes compare exactly; a missing rank or presence code excludes the name.
    ``kingdom`` additionally keeps one REGNE.
    """
    out = accepted_names(taxa).where(F.col("RANG").isin(list(ranks)) & F.col("FR").isin(list(presence)))
    if kingdom is not None:
        out = out.where(F.col("REGNE") == F.lit(kingdom))
    return out


def with_group(taxa: DataFrame) -> DataFrame:
    """Blanks made null, then ``Groupe`` by the ordered lineage rules."""
    return blank_to_null(taxa).withColumn("Groupe", group_of())


def published_taxa(taxa: DataFrame, kingdom: str | None = None) -> DataFrame:
    """(CD_REF, Groupe) of the taxa the species list publishes: metropolitan
    accepted taxa that a group rule classifies."""
    grouped = with_group(metropolitan_taxa(taxa, kingdom).select(*GROUP_INPUT_COLUMNS))
    return grouped.where(F.col("Groupe").isNotNull()).select("CD_REF", "Groupe")


def taxon_groups(taxa: DataFrame) -> DataFrame:
    return with_group(taxa).select("CD_NOM", "Groupe")


def search_labels(taxa: DataFrame) -> DataFrame:
    return with_group(taxa).select("CD_NOM", search_label("Groupe", "LB_NOM", "NOM_VERN").alias("Nom"))


def _matching_names(df: DataFrame, id_col: str, name_ids: DataFrame) -> DataFrame:
    """The (CD_NOM, CD_REF) rows whose CD_NOM occurs among ``df[id_col]``.

    The distinct ids are a semi-join filter on the taxonomy, so the taxonomy is
    streamed once and only the matching names move to the lookup join.
    """
    wanted = df.select(F.col(id_col).alias("CD_NOM")).where(F.col("CD_NOM").isNotNull()).distinct()
    return name_ids.join(wanted, "CD_NOM", "left_semi").select(
        F.col("CD_NOM").alias("_lk_nom"), F.col("CD_REF").alias("_lk_ref")
    )


def resolve_lenient(df: DataFrame, id_col: str, name_ids: DataFrame, out_col: str = "CD_REF") -> DataFrame:
    """Replace ``id_col`` by its name's accepted id; unknown ids are kept as given.

    One hop through the whole taxonomy, as the national patch lists need.
    """
    names = _matching_names(df, id_col, name_ids)
    joined = df.join(names, F.col(id_col) == F.col("_lk_nom"), "left")
    resolved = F.when(F.col("_lk_nom").isNotNull(), F.col("_lk_ref")).otherwise(F.col(id_col))
    return joined.withColumn(out_col, resolved).drop("_lk_nom", "_lk_ref")


def resolve_strict(df: DataFrame, id_col: str, name_ids: DataFrame, out_col: str = "CD_REF") -> DataFrame:
    """Replace ``id_col`` by its name's accepted id; unknown ids become null, rows stay."""
    names = _matching_names(df, id_col, name_ids)
    joined = df.join(names, F.col(id_col) == F.col("_lk_nom"), "left")
    return joined.withColumn(out_col, F.col("_lk_ref")).drop("_lk_nom", "_lk_ref")


def dangling_refs(taxa: DataFrame) -> DataFrame:
    """Names whose accepted-name id points at no name."""
    known = taxa.select(F.col("CD_NOM").alias("CD_REF"))
    return taxa.select("CD_NOM", "CD_REF").join(known, "CD_REF", "left_anti").select("CD_NOM", "CD_REF")


def synonym_chains(taxa: DataFrame) -> DataFrame:
    """Names whose accepted-name id points at a name that is itself a synonym."""
    synonyms = taxa.where(F.col("CD_REF") != F.col("CD_NOM")).select(
        F.col("CD_NOM").alias("_b_nom"), F.col("CD_REF").alias("next_ref")
    )
    a = taxa.select("CD_NOM", "CD_REF")
    return a.join(synonyms, a.CD_REF == synonyms._b_nom).select("CD_NOM", "CD_REF", "next_ref")


def synonym_counts(taxa: DataFrame) -> DataFrame:
    """Per accepted name, the number of other names pointing at it (zero if none)."""
    pointing = (
        taxa.where(F.col("CD_REF") != F.col("CD_NOM"))
        .groupBy("CD_REF").agg(F.count(F.lit(1)).alias("n_synonyms"))
    )
    return (
        accepted_names(taxa).select("CD_REF")
        .join(pointing, "CD_REF", "left")
        .select("CD_REF", F.coalesce("n_synonyms", F.lit(0)).cast("bigint").alias("n_synonyms"))
    )


def homonym_names(taxa: DataFrame) -> DataFrame:
    """Scientific names (white space collapsed, case kept) shared by several accepted taxa."""
    name = F.regexp_replace(F.col("LB_NOM"), r"\s+", " ")
    refs = (
        taxa.select(name.alias("LB_NOM"), "CD_REF").where(F.col("LB_NOM").isNotNull())
        .distinct()
        .groupBy("LB_NOM").agg(F.array_sort(F.collect_list("CD_REF")).alias("refs"))
    )
    return refs.where(F.size("refs") >= 2).select(
        "LB_NOM", F.size("refs").cast("bigint").alias("n_refs"), "refs"
    )


def accepted_name_closure(taxa: DataFrame) -> DataFrame:
    """Follow accepted-name ids until they stop, for every name.

    status "accepted" with ``final_ref`` and ``hops`` (moves made), "dangling"
    when an id points at no name (``hops`` = moves before it), "cycle" when a
    name would be reached twice (``final_ref`` and ``hops`` null).

    Names that are accepted, point at an accepted name or at none are settled by one join.
    The others, the frontier, point at a synonym, and all rounds work on them alone. In
    each round every open name jumps to the pointer of the name it points at, so a chain of
    n synonyms takes log2(n) rounds. As long as a chain is open, each round reaches the end
    of some of its names. A round that settles no name therefore leaves only names on
    cycles or leading into them.
    """
    names = taxa.select("CD_NOM", "CD_REF")
    target = names.select(F.col("CD_NOM").alias("_known"), (F.col("CD_REF") == F.col("CD_NOM")).alias("_accepted"))
    first = names.join(target, names.CD_REF == target._known, "left").withColumn("status", F.when(
        F.col("_known").isNull(), "dangling").when(F.col("_accepted"), "accepted"))
    settled = first.where("status is not null").select(
        "CD_NOM", F.when(F.col("status") == "accepted", F.col("CD_REF")).alias("final_ref"),
        F.when((F.col("CD_REF") == F.col("CD_NOM")) | (F.col("status") == "dangling"), 0).otherwise(1).alias("hops"), "status")
    frontier = cut_lineage(first.where("status is null").select("CD_NOM", F.col("CD_REF").alias("ptr")))
    ahead = settled.withColumnsRenamed({c: f"_{c}" for c in settled.columns})
    state = cut_lineage(frontier.join(ahead, F.col("ptr") == F.col("_CD_NOM"), "left").select(
        "CD_NOM", "ptr", F.col("_final_ref").alias("final_ref"), (F.coalesce("_hops", F.lit(0)) + 1).alias("hops"), F.col("_status").alias("status")))
    before, pending = None, state.where("status is null").count()
    while pending and pending != before:
        ahead = state.withColumnsRenamed({c: f"_{c}" for c in state.columns})
        moved = state.where("status is null").join(ahead, F.col("ptr") == F.col("_CD_NOM")).select(
            "CD_NOM", F.col("_ptr").alias("ptr"), F.col("_final_ref").alias("final_ref"), (F.col("hops") + F.col("_hops")).alias("hops"),
            F.col("_status").alias("status"))
        state = cut_lineage(state.where("status is not null").unionByName(moved))
        before, pending = pending, state.where("status is null").count()
    return settled.unionByName(state.select(
        "CD_NOM", "final_ref", F.when(F.col("status").isNotNull(), F.col("hops")).alias("hops"),
        F.coalesce("status", F.lit("cycle")).alias("status")))
