"""National statuses per taxon: register statuses and the national patch lists.

Register statuses use the register's CD_REF as given; patch lists resolve their
listed ids through the taxonomy, keeping unknown ids (lenient policy).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxastat import config as C
from taxastat.functions.ordered import (
    Flag,
    concat_all,
    concat_distinct,
    concat_nonblank,
    ordered_aggregate,
)
from taxastat.operators.taxonomy import resolve_lenient


def national_scope(register: DataFrame, types=C.NATIONAL_TYPES) -> DataFrame:
    """Register rows of the national status types given for France or metropolitan France."""
    return register.where(
        F.col("LB_TYPE_STATUT").isin(list(types)) & F.col("LB_ADM_TR").isin(C.NATIONAL_TERRITORIES)
    )


def _is(type_name: str):
    return F.col("LB_TYPE_STATUT") == F.lit(type_name)


def _not_bird():
    # A missing class fails the test and drops the row; an empty class passes.
    return F.col("CLASSE") != F.lit(C.BIRD_CLASS)


def national_protection(register: DataFrame) -> DataFrame:
    rows = national_scope(register, [C.NATIONAL_PROTECTION])
    return ordered_aggregate(rows, ["CD_REF"], [
        concat_all("CODE_STATUT", "PN"), concat_nonblank("RQ_STATUT", "PN_det"),
    ])


def national_red_list_rows(register: DataFrame) -> DataFrame:
    return national_scope(register, [C.NATIONAL_RED_LIST]).where(_not_bird())


def national_red_list(register: DataFrame) -> DataFrame:
    rows = national_red_list_rows(register)
    return ordered_aggregate(rows, ["CD_REF"], [
        concat_all("CODE_STATUT", "LRN"), concat_nonblank("RQ_STATUT", "LRN_det"),
    ])


def habitats_directive(register: DataFrame) -> DataFrame:
    rows = national_scope(register, [C.HABITATS_DIRECTIVE])
    return ordered_aggregate(rows, ["CD_REF"], [
        concat_distinct("CODE_STATUT", "DH"), concat_nonblank("RQ_STATUT", "DH_det"),
    ])


def birds_directive(register: DataFrame) -> DataFrame:
    rows = national_scope(register, [C.BIRDS_DIRECTIVE])
    return ordered_aggregate(rows, ["CD_REF"], [
        concat_distinct("CODE_STATUT", "DO"), concat_nonblank("RQ_STATUT", "DO_det"),
    ])


def national_statuses(register: DataFrame) -> DataFrame:
    """PN, LRN, DH and DO with their remarks in one pass over the register.

    One scan and one (two-level) aggregation replace four filtered ones; each
    column only takes the rows of its own status type. A taxon appears when at
    least one of its rows feeds a column.
    """
    pn, lrn = _is(C.NATIONAL_PROTECTION), _is(C.NATIONAL_RED_LIST) & _not_bird()
    dh, do = _is(C.HABITATS_DIRECTIVE), _is(C.BIRDS_DIRECTIVE)
    rows = national_scope(register).where(pn | lrn | dh | do)
    return ordered_aggregate(rows, ["CD_REF"], [
        concat_all("CODE_STATUT", "PN", pn), concat_nonblank("RQ_STATUT", "PN_det", pn),
        concat_all("CODE_STATUT", "LRN", lrn), concat_nonblank("RQ_STATUT", "LRN_det", lrn),
        concat_distinct("CODE_STATUT", "DH", dh), concat_nonblank("RQ_STATUT", "DH_det", dh),
        concat_distinct("CODE_STATUT", "DO", do), concat_nonblank("RQ_STATUT", "DO_det", do),
    ])


def patch_red_list(patch: DataFrame, name_ids: DataFrame, column: str) -> DataFrame:
    """A seasonal national bird list per accepted taxon.

    The listed id is resolved one hop through the taxonomy (unknown ids kept,
    a null id forms its own group); populations and rows of unknown rank are
    dropped by the list's own RANG. ``column`` receives STATUT and
    ``column + '_det'`` CRITERES, both in list order with repeats and blanks
    kept and null written NA.
    """
    resolved = resolve_lenient(patch, "CD_REF", name_ids)
    rows = resolved.where(F.col("RANG") != F.lit(C.POPULATION_RANK))
    return ordered_aggregate(rows, ["CD_REF"], [
        concat_all("STATUT", column), concat_all("CRITERES", f"{column}_det"),
    ])


def wetland_indicator(wetland: DataFrame, name_ids: DataFrame) -> DataFrame:
    """One row per accepted taxon the wetland list names under any name, ZH = "Oui"."""
    resolved = resolve_lenient(wetland, "CD_REF", name_ids)
    return resolved.select("CD_REF").distinct().withColumn("ZH", F.lit(C.YES))


# Source tags of the rows that feed the species list's status columns.
PATCH_SOURCES = {"LRN_N": "lrnn", "LRN_H": "lrnh", "LRN_P": "lrnp", "ZH": "zh"}


def species_statuses(register: DataFrame, breeding: DataFrame, wintering: DataFrame, passage: DataFrame,
                     wetland: DataFrame, name_ids: DataFrame) -> DataFrame:
    """Every national status column of the species list in one aggregate per taxon.

    The register's national rows and the four patch lists are brought to one
    row shape (id, position, source, code, remark) and unioned. The patch ids
    are resolved together, so the taxonomy is scanned once. One two-level
    ordered aggregate then fills each column from its own rows only: positions
    of different sources never mix, because a column's rows all come from one
    source. A taxon appears when any row feeds any column.
    """
    t = F.col("LB_TYPE_STATUT")
    national = national_scope(register).where(
        t.isin([C.NATIONAL_PROTECTION, C.NATIONAL_RED_LIST, C.HABITATS_DIRECTIVE, C.BIRDS_DIRECTIVE])
    ).select(
        "CD_REF", "ord", F.lit("bdc").alias("src"), t.alias("kind"), F.col("CLASSE").alias("cls"),
        F.col("CODE_STATUT").alias("code"), F.col("RQ_STATUT").alias("remark"),
    )
    patches = None
    for df, column in ((breeding, "LRN_N"), (wintering, "LRN_H"), (passage, "LRN_P")):
        part = df.select(
            "CD_REF", "ord", F.lit(PATCH_SOURCES[column]).alias("src"), F.col("RANG").alias("kind"),
            F.lit(None).cast("string").alias("cls"), F.col("STATUT").alias("code"), F.col("CRITERES").alias("remark"),
        )
        patches = part if patches is None else patches.unionByName(part)
    flags = wetland.select(
        "CD_REF", "ord", F.lit(PATCH_SOURCES["ZH"]).alias("src"), F.lit(None).cast("string").alias("kind"),
        F.lit(None).cast("string").alias("cls"), F.lit(None).cast("string").alias("code"),
        F.lit(None).cast("string").alias("remark"),
    )
    resolved = resolve_lenient(patches.unionByName(flags), "CD_REF", name_ids)
    rows = national.unionByName(resolved)

    src, kind = F.col("src"), F.col("kind")
    bdc = src == F.lit("bdc")
    pn, dh, do = (bdc & (kind == F.lit(x)) for x in (C.NATIONAL_PROTECTION, C.HABITATS_DIRECTIVE, C.BIRDS_DIRECTIVE))
    # A missing class fails the bird test and drops the row; an empty class passes.
    lrn = bdc & (kind == F.lit(C.NATIONAL_RED_LIST)) & (F.col("cls") != F.lit(C.BIRD_CLASS))
    # Populations, and rows of unknown rank, are dropped from the seasonal lists.
    season = {c: (src == F.lit(PATCH_SOURCES[c])) & (kind != F.lit(C.POPULATION_RANK)) for c in ("LRN_N", "LRN_H", "LRN_P")}
    zh = src == F.lit(PATCH_SOURCES["ZH"])
    feeding = rows.where(F.col("CD_REF").isNotNull() & F.coalesce(pn | lrn | dh | do | zh | season["LRN_N"]
                                                                  | season["LRN_H"] | season["LRN_P"], F.lit(False)))
    specs = [
        concat_all("code", "PN", pn), concat_nonblank("remark", "PN_det", pn),
        concat_all("code", "LRN", lrn), concat_nonblank("remark", "LRN_det", lrn),
    ]
    for c in ("LRN_N", "LRN_H", "LRN_P"):
        specs += [concat_all("code", c, season[c]), concat_all("remark", f"{c}_det", season[c])]
    specs += [
        concat_distinct("code", "DH", dh), concat_nonblank("remark", "DH_det", dh),
        concat_distinct("code", "DO", do), concat_nonblank("remark", "DO_det", do),
        Flag("ZH", zh),
    ]
    return ordered_aggregate(feeding, ["CD_REF"], specs)


def national_flag_columns() -> list[str]:
    return ["PN", "LRN", "LRN_N", "LRN_H", "LRN_P", "DH", "DO", "ZH"]


__all__ = [
    "Flag", "national_scope", "national_protection", "national_red_list", "habitats_directive",
    "birds_directive", "national_statuses", "patch_red_list", "wetland_indicator", "species_statuses",
]
