"""Reports over the published species list and regional table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxastat import config as C
from taxastat.functions.groups import group_of
from taxastat.functions.sizing import broadcast_if_bounded
from taxastat.sources.normalize import blank_to_null

NATIONAL_STATUS_COLUMNS = ["PN", "LRN", "LRN_N", "LRN_H", "LRN_P", "DH", "DO", "ZH"]
RED_LIST_COLUMNS = ["LRN", "LRN_N", "LRN_H", "LRN_P"]
# Threat categories from most to least severe.
THREAT_CATEGORIES = ["CR", "EN", "VU"]


def taxa_without_status(species: DataFrame) -> DataFrame:
    none = None
    for c in NATIONAL_STATUS_COLUMNS:
        term = F.col(c).isNull()
        none = term if none is None else none & term
    return species.where(none).select("CD_REF", "Groupe", "LB_NOM")


def status_counts_by_group(species: DataFrame) -> DataFrame:
    return species.groupBy("Groupe").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_taxa"),
        *[F.count(c).cast("bigint").alias(f"n_{c.lower()}") for c in NATIONAL_STATUS_COLUMNS],
    )


def _items(c: str):
    return F.coalesce(F.split(F.col(c), ", "), F.array().cast("array<string>"))


def threatened_national(species: DataFrame) -> DataFrame:
    """Taxa with an item exactly CR, EN or VU in a national red-list column; the worst one."""
    items = F.flatten(F.array(*[_items(c) for c in RED_LIST_COLUMNS]))
    worst = None
    for cat in THREAT_CATEGORIES:
        cond = F.array_contains(F.col("_items"), cat)
        worst = F.when(cond, F.lit(cat)) if worst is None else worst.when(cond, F.lit(cat))
    return (
        species.withColumn("_items", items)
        .withColumn("worst", worst)
        .where(F.col("worst").isNotNull())
        .select("CD_REF", "Groupe", "worst", *RED_LIST_COLUMNS)
    )


def unprotected_threatened_taxa(species: DataFrame, regional: DataFrame) -> DataFrame:
    """Protection gaps: published taxa threatened nationally in any season (worst
    of CR, EN, VU) that no national protection covers, with the number of former
    regions that protect them regionally or by department (0 when none).

    The regional table is reduced to one count per taxon, with partial
    aggregation, before it meets the threatened taxa.
    """
    threatened = threatened_national(species.where(F.col("PN").isNull()))
    protected = F.col("PR").isNotNull() | F.col("PD").isNotNull()
    per_taxon = (
        regional.where(protected & F.col("CD_REF").isNotNull()).select("CD_REF", "REGION").distinct()
        .groupBy("CD_REF").agg(F.count(F.lit(1)).alias("_n"))
    )
    return threatened.join(per_taxon, "CD_REF", "left").select(
        "CD_REF", "Groupe", "worst", F.coalesce("_n", F.lit(0)).cast("bigint").alias("n_regions_protected")
    )


def red_list_matrix(species: DataFrame) -> DataFrame:
    cats = species.where(F.col("LRN").isNotNull()).select(
        "Groupe", "CD_REF", F.explode(F.array_distinct(F.split("LRN", ", "))).alias("category")
    )
    return cats.groupBy("Groupe", "category").agg(F.count(F.lit(1)).cast("bigint").alias("n_taxa"))


def regional_red_list_matrix(regional_red: DataFrame, taxa: DataFrame) -> DataFrame:
    """Taxa per former region, naturalist group and regional red-list category.

    ``regional_red`` holds one row per (REGION, CD_REF) with its LRR codes; a
    taxon counts once per distinct category it holds in the region. The group
    comes from the taxon's own row of the taxonomy (null when the id is
    unknown or no rule matches). Categories are exploded before the join, so
    the taxonomy meets at most a few rows per (region, taxon).
    """
    cats = regional_red.where(F.col("LRR").isNotNull()).select(
        "REGION", "CD_REF", F.explode(F.array_distinct(F.split("LRR", ", "))).alias("category")
    )
    groups = blank_to_null(taxa).select(F.col("CD_NOM").alias("CD_REF"), group_of().alias("Groupe"))
    return (
        cats.join(groups, "CD_REF", "left")
        .groupBy("REGION", "Groupe", "category").agg(F.count(F.lit(1)).cast("bigint").alias("n_taxa"))
    )


def region_summary(regional: DataFrame) -> DataFrame:
    return regional.groupBy("REGION").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_distinct("CD_REF").cast("bigint").alias("n_taxa"),
        *[F.count(c).cast("bigint").alias(f"n_{c.lower()}") for c in ["PR", "LRR", "LRR_N", "PD", "ZNIEFF"]],
    )


def regional_vs_national_red_list(regional_red: DataFrame, national_red: DataFrame) -> DataFrame:
    n = national_red.select("CD_REF", "LRN")
    return regional_red.join(n, "CD_REF").where(F.col("LRR") != F.col("LRN")).select(
        "REGION", "CD_REF", "LRR", "LRN"
    )


def determinant_by_region_group(determinant: DataFrame, taxa: DataFrame) -> DataFrame:
    groups = blank_to_null(taxa).select(F.col("CD_NOM").alias("CD_REF"), group_of().alias("Groupe"))
    return (
        determinant.select("REGION", "CD_REF").join(groups, "CD_REF", "left")
        .groupBy("REGION", "Groupe").agg(F.count(F.lit(1)).cast("bigint").alias("n_taxa"))
    )


def department_protection_counts(register: DataFrame, dep: DataFrame) -> DataFrame:
    departments = dep.where(F.col("dep").isNotNull() & (F.col("dep") != F.lit(""))).select("dep").distinct()
    protected = (
        register.where(F.col("LB_TYPE_STATUT") == F.lit(C.DEPARTMENTAL_PROTECTION))
        .groupBy(F.col("LB_ADM_TR").alias("dep")).agg(F.count_distinct("CD_REF").alias("n"))
    )
    return departments.join(protected, "dep", "left").select(
        "dep", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_taxa")
    )


def protected_taxa_by_department_group(register: DataFrame, dep: DataFrame, published: DataFrame) -> DataFrame:
    """Per department of the territory table and naturalist group, the number of
    published taxa with a departmental protection there.

    Register rows are reduced to distinct (department, taxon) pairs before they
    meet the taxa, so no taxon carries more rows into the join than there are
    departments. Only pairs with at least one taxon are listed.
    """
    departments = dep.where(F.col("dep").isNotNull() & (F.col("dep") != F.lit(""))).select("dep").distinct()
    departments = broadcast_if_bounded(departments, dep, 1)
    protected = (
        register.where(F.col("LB_TYPE_STATUT") == F.lit(C.DEPARTMENTAL_PROTECTION))
        .select(F.col("LB_ADM_TR").alias("dep"), "CD_REF").distinct()
        .join(departments, "dep", "left_semi")
    )
    return (
        protected.join(published.select("CD_REF", "Groupe"), "CD_REF")
        .groupBy("dep", "Groupe").agg(F.count(F.lit(1)).cast("bigint").alias("n_taxa"))
    )


REGIONAL_STATUS_COLUMNS = ["PR", "LRR", "LRR_N", "LRR_H", "LRR_P", "PD", "ZNIEFF"]


def regional_status_coverage(regional: DataFrame, published: DataFrame, regions: DataFrame) -> DataFrame:
    """Per former region, how many published taxa carry any regional status, and
    their share of all published taxa.

    ``regional`` is the regional table, ``published`` the (CD_REF, Groupe) taxa
    of the species list and ``regions`` one row per former region (REGION).
    Regions without any status count 0. The published total is a one-row
    aggregate; it is attached to the per-region counts by a window over the
    union of both, which holds one row per region plus one.
    """
    any_status = None
    for c in REGIONAL_STATUS_COLUMNS:
        term = F.col(c).isNotNull()
        any_status = term if any_status is None else any_status | term
    covered = (
        regional.where(any_status).select("REGION", "CD_REF").distinct()
        .join(published.select("CD_REF"), "CD_REF", "left_semi")
        .groupBy("REGION").agg(F.count(F.lit(1)).alias("n"))
    )
    per_region = regions.select("REGION").distinct().join(covered, "REGION", "left").select(
        "REGION", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_with_status")
    )
    total = published.agg(F.count(F.lit(1)).cast("bigint").alias("n_published")).select(
        F.lit(None).cast("string").alias("REGION"), F.lit(None).cast("bigint").alias("n_with_status"),
        "n_published",
    )
    both = per_region.withColumn("n_published", F.lit(None).cast("bigint")).unionByName(total)
    every = Window.partitionBy()
    both = both.withColumn("n_published", F.max("n_published").over(every))
    share = F.when(F.col("n_published") > 0, F.col("n_with_status") / F.col("n_published"))
    return both.where(F.col("REGION").isNotNull()).select(
        "REGION", "n_with_status", "n_published", share.cast("double").alias("share")
    )


def category_dictionary(columns: dict[str, DataFrame]) -> DataFrame:
    """Dictionary codes of category columns: 1-based rank of each distinct value
    in French collation, as the desktop layers store factors."""
    parts = None
    for name, df in columns.items():
        values = df.select(F.lit(name).alias("column_name"), F.col(name).alias("value")).where(
            F.col("value").isNotNull()
        ).distinct()
        parts = values if parts is None else parts.unionByName(values)
    w = Window.partitionBy("column_name").orderBy(F.collate("value", C.LABEL_COLLATION), F.col("value"))
    return parts.withColumn("code", F.row_number().over(w).cast("int"))
