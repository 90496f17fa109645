"""Regional statuses per (former region, taxon).

Register rows reach regions through the territory bridge (an equi-join on the
territory name), never through a loop over regions. The two regional bird lists
replace the register's regional red list in the regions they cover; their rows
are kept one by one, with ids resolved strictly (unknown ids become null).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxastat import config as C
from taxastat.functions.ordered import (
    Flag,
    RowCount,
    concat_all,
    concat_distinct_nonblank,
    concat_nonblank,
    ordered_aggregate,
)
from taxastat.functions.sizing import broadcast_if_bounded
from taxastat.operators.taxonomy import resolve_strict
from taxastat.operators.territories import region_rows, region_sources, territory_bridge, territory_hierarchy
from taxastat.sources.normalize import trim_ws
from taxastat.sources.tables import BIRD_LIST_VALUES

SEASONAL_COLUMNS = ["LRR_N", "LRR_N_det", "LRR_H", "LRR_H_det", "LRR_P", "LRR_P_det"]


def _is(type_name: str):
    return F.col("LB_TYPE_STATUT") == F.lit(type_name)


def _kingdom_ok(kingdom: str | None):
    return F.lit(True) if kingdom is None else (F.col("REGNE") == F.lit(kingdom))


def bridged_rows(register: DataFrame, dep: DataFrame, types) -> DataFrame:
    """Register rows of ``types`` paired with every region their territory reaches.

    The bridge holds at most three names per territory row (the department, its
    former and its current region), so it is broadcast once the territory table's
    size is checked; the register is streamed through the join without a shuffle.
    """
    bridge = broadcast_if_bounded(territory_bridge(territory_hierarchy(dep)), dep, 3)
    rows = register.where(F.col("LB_TYPE_STATUT").isin(list(types)))
    return rows.join(bridge, rows.LB_ADM_TR == bridge.territory)


def _region_parent_only():
    return ~F.col("is_department")


def regional_protection(register: DataFrame, dep: DataFrame) -> DataFrame:
    rows = bridged_rows(register, dep, [C.REGIONAL_PROTECTION]).where(_region_parent_only())
    return ordered_aggregate(rows, ["REGION", "CD_REF"], [
        concat_all("CODE_STATUT", "PR"), concat_nonblank("RQ_STATUT", "PR_det"),
    ])


def regional_red_list(register: DataFrame, dep: DataFrame) -> DataFrame:
    rows = (
        bridged_rows(register, dep, [C.REGIONAL_RED_LIST])
        .where(_region_parent_only() & (F.col("CLASSE") != F.lit(C.BIRD_CLASS)))
    )
    return ordered_aggregate(rows, ["REGION", "CD_REF"], [
        concat_all("CODE_STATUT", "LRR"), concat_nonblank("RQ_STATUT", "LRR_det"),
    ])


def determinant_species(register: DataFrame, dep: DataFrame) -> DataFrame:
    rows = bridged_rows(register, dep, [C.DETERMINANT])
    return ordered_aggregate(rows, ["REGION", "CD_REF"], [
        Flag("ZNIEFF"), concat_distinct_nonblank("RQ_STATUT", "ZNIEFF_det"),
    ])


def whole_number_id(raw) -> "F.Column":
    """A text id read as a decimal number: whole values ("123", "123.0", " 123 ", "1e+05") give
    the integer, anything else ("x", "", "12.5", "12d", null) gives null."""
    number = trim_ws(raw).try_cast("decimal(38,18)")
    return F.when(number == F.floor(number), number.try_cast("bigint"))


def bird_list_rows(paca: DataFrame, aura: DataFrame, name_ids: DataFrame) -> DataFrame:
    """Rows of both regional bird lists with strictly resolved CD_REF and their source."""
    p = paca.select(
        whole_number_id(F.col("CD_NOM")).alias("_id"), *BIRD_LIST_VALUES, "ord",
        F.lit(C.SOURCE_PACA).alias("source"),
    )
    a = aura.select(
        F.col("CD_NOM").cast("bigint").alias("_id"), *BIRD_LIST_VALUES, "ord",
        F.lit(C.SOURCE_AURA).alias("source"),
    )
    both = p.unionByName(a)
    return resolve_strict(both, "_id", name_ids).drop("_id")


def patched_region_rows(paca: DataFrame, aura: DataFrame, dep: DataFrame, name_ids: DataFrame) -> DataFrame:
    """Every bird-list row under every region that list covers (an equi-join on source)."""
    hierarchy = territory_hierarchy(dep)
    routes = broadcast_if_bounded(region_sources(hierarchy).where(F.col("source") != F.lit(C.SOURCE_REGISTER)), dep, 1)
    rows = bird_list_rows(paca, aura, name_ids)
    return rows.join(routes, "source").select("REGION", "CD_REF", *SEASONAL_COLUMNS, F.col("ord").alias("patch_ord"))


def register_seasonal_rows(register: DataFrame, dep: DataFrame, birds_only: bool = False,
                           kingdom: str | None = None) -> DataFrame:
    """The register's regional red list grouped for regions without a bird list."""
    rows = bridged_rows(register, dep, [C.REGIONAL_RED_LIST]).where(
        _region_parent_only() & (F.col("source") == F.lit(C.SOURCE_REGISTER)) & _kingdom_ok(kingdom)
    )
    if birds_only:
        rows = rows.where(F.col("CLASSE") == F.lit(C.BIRD_CLASS))
    agg = ordered_aggregate(rows, ["REGION", "CD_REF"], [
        concat_all("CODE_STATUT", "LRR_N"), concat_nonblank("RQ_STATUT", "LRR_N_det"),
    ])
    return agg.withColumns({c: F.lit("") for c in SEASONAL_COLUMNS[2:]})


def regional_seasonal_red_list(register: DataFrame, dep: DataFrame, paca: DataFrame, aura: DataFrame,
                               name_ids: DataFrame, birds_only: bool = False,
                               kingdom: str | None = None) -> DataFrame:
    """Seasonal bird red-list values per region: bird-list rows where a list covers
    the region, else the register's regional red list (all classes by default,
    only birds with ``birds_only``)."""
    patched = patched_region_rows(paca, aura, dep, name_ids).drop("patch_ord")
    fallback = register_seasonal_rows(register, dep, birds_only, kingdom)
    return patched.unionByName(fallback.select("REGION", "CD_REF", *SEASONAL_COLUMNS))


def determinant_taxa(register: DataFrame, dep: DataFrame) -> DataFrame:
    """The distinct (REGION, CD_REF) of the determinant species, without their conditions."""
    return bridged_rows(register, dep, [C.DETERMINANT]).select("REGION", "CD_REF").distinct()


def department_rows(register: DataFrame, dep: DataFrame) -> DataFrame:
    """Departmental protections matched to every territory row naming their department.

    A department listed twice matches twice; rows of departments without a
    former region, and unmatched rows, are dropped.
    """
    deps = broadcast_if_bounded(
        region_rows(dep).select(F.col("dep").alias("_dep"), F.col("anc_reg").alias("REGION")), dep, 1
    )
    rows = register.where(_is(C.DEPARTMENTAL_PROTECTION))
    return rows.join(deps, rows.LB_ADM_TR == deps._dep).drop("_dep")


def department_entry(department: str, codes: str, remark: str, rows: str, repeat_entries: bool) -> F.Column:
    """One department's piece of PD: its name, "<department> : <codes>", its
    remarks and how many times the entry is written (its row count when
    ``repeat_entries``, else once). Sorting the pieces orders departments by
    byte value."""
    times = F.col(rows).cast("int") if repeat_entries else F.lit(1)
    entry = F.concat(F.col(department), F.lit(" : "), F.col(codes))
    return F.struct(F.col(department).alias("d"), entry.alias("e"), F.col(remark).alias("r"), times.alias("k"))


def department_columns(items: F.Column | str) -> list[F.Column]:
    """PD and PD_det from a sorted array of department pieces (null when empty)."""
    filled = F.size(items) > 0
    entries = F.flatten(F.transform(items, lambda x: F.array_repeat(x["e"], x["k"])))
    dets = F.flatten(
        F.transform(F.filter(items, lambda x: x["r"] != F.lit("")), lambda x: F.array_repeat(x["r"], x["k"]))
    )
    return [
        F.when(filled, F.concat_ws(", ", entries)).alias("PD"),
        F.when(filled, F.concat_ws(", ", dets)).alias("PD_det"),
    ]


def departmental_protection(register: DataFrame, dep: DataFrame, repeat_entries: bool = True) -> DataFrame:
    """Per (REGION, CD_REF): "<department> : <codes joined ' , '>" entries in
    department byte order, joined ", "; remarks likewise.

    With ``repeat_entries`` each department's entry (and remark) is written once
    per row it has, as the published table does; otherwise once.
    """
    rows = department_rows(register, dep)
    per_dep = ordered_aggregate(rows, ["REGION", "LB_ADM_TR", "CD_REF"], [
        concat_all("CODE_STATUT", "codes", sep=" , "), concat_nonblank("RQ_STATUT", "det"), RowCount("n"),
    ])
    item = department_entry("LB_ADM_TR", "codes", "det", "n", repeat_entries)
    grouped = per_dep.groupBy("REGION", "CD_REF").agg(F.array_sort(F.collect_list(item)).alias("_items"))
    return grouped.select("REGION", "CD_REF", *department_columns("_items"))
