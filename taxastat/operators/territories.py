"""Territorial hierarchy: former regions, their current parent and their departments.

Statuses are given for a territory name. A status applies to a former region
when it names the region itself or its current parent region (and, for
determinant species, one of its departments). Instead of looping over regions,
the hierarchy is exploded into a bridge of distinct (REGION, territory) names
that the register joins on equality.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxastat import config as C


def region_rows(dep: DataFrame) -> DataFrame:
    """Territory rows that belong to a former region (non-null, non-empty anc_reg)."""
    return dep.where(F.col("anc_reg").isNotNull() & (F.col("anc_reg") != F.lit("")))


def territory_hierarchy(dep: DataFrame) -> DataFrame:
    """Per former region: the parent of its first-listed row and its sorted departments."""
    return (
        region_rows(dep)
        .groupBy(F.col("anc_reg").alias("REGION"))
        .agg(
            F.min_by("reg", "ord").alias("parent"),
            F.array_sort(F.collect_set("dep")).alias("departments"),
        )
        .withColumn("n_departments", F.size("departments").cast("int"))
    )


def region_sources(hierarchy: DataFrame) -> DataFrame:
    """Which source fills a region's seasonal bird red-list columns."""
    source = (
        F.when(F.col("REGION") == F.lit(C.PACA_REGION), F.lit(C.SOURCE_PACA))
        .when(F.col("parent") == F.lit(C.AURA_REGION), F.lit(C.SOURCE_AURA))
        .otherwise(F.lit(C.SOURCE_REGISTER))
    )
    return hierarchy.select("REGION", source.alias("source"))


def territory_bridge(hierarchy: DataFrame) -> DataFrame:
    """Distinct (REGION, territory) names whose statuses apply to the region.

    ``is_department`` is true only for a department name that is neither the
    region's nor the parent's name; ``source`` is the region's seasonal source.
    """
    names = F.array_distinct(
        F.concat(F.array(F.col("REGION")), F.array(F.col("parent")), F.col("departments"))
    )
    source = region_sources(hierarchy).withColumnRenamed("REGION", "_src_region")
    exploded = hierarchy.select("REGION", "parent", F.explode(names).alias("territory")).where(
        F.col("territory").isNotNull()
    )
    bridge = exploded.select(
        "REGION", "territory",
        ((F.col("territory") != F.col("REGION")) & ~F.coalesce(F.col("territory") == F.col("parent"), F.lit(False)))
        .alias("is_department"),
    )
    return bridge.join(source, bridge.REGION == source._src_region).drop("_src_region")


def region_territory_bridge(dep: DataFrame) -> DataFrame:
    return territory_bridge(territory_hierarchy(dep)).select("REGION", "territory", "is_department")


def regional_source_routing(dep: DataFrame) -> DataFrame:
    return region_sources(territory_hierarchy(dep))


def scope_territories(dep: DataFrame) -> DataFrame:
    """Every territory name of the territory table plus the two national names."""
    names = dep.select(F.explode(F.array("dep", "anc_reg", "reg")).alias("LB_ADM_TR"))
    spark = dep.sparkSession
    national = spark.createDataFrame([(t,) for t in C.NATIONAL_TERRITORIES], "LB_ADM_TR string")
    return (
        names.unionByName(national)
        .where(F.col("LB_ADM_TR").isNotNull() & (F.col("LB_ADM_TR") != F.lit("")))
        .distinct()
    )
