"""Statuses that apply at the place of a field observation.

A status can name the country, a current or former region, or a department. For each taxon
the distinct codes are brought down this hierarchy to the departments once, before any
observation is looked at. An observation then finds its codes in its taxon's only row, so
neither a common taxon nor a taxon with many statuses multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxastat import config as C
from taxastat.functions.sizing import broadcast_if_bounded

PROTECTION_TYPES = [C.NATIONAL_PROTECTION, C.REGIONAL_PROTECTION, C.DEPARTMENTAL_PROTECTION]
#: Stands for every department in the rows of national statuses.
EVERYWHERE = ""


def department_territories(dep: DataFrame) -> DataFrame:
    """(territory, department): the names whose statuses apply in a department. Overseas territories are left out."""
    there = dep.where((F.col("dep") != F.col("reg")) & (F.col("dep") != ""))
    names = there.select(F.col("dep").alias("department"), F.explode(F.array("dep", "anc_reg", "reg")).alias("territory"))
    national = dep.sparkSession.createDataFrame([(EVERYWHERE, name) for name in C.NATIONAL_TERRITORIES], "department string, territory string")
    return names.where("territory <> ''").distinct().unionByName(national).select("territory", "department")


def local_statuses(register: DataFrame, dep: DataFrame) -> DataFrame:
    """(CD_REF, places): per taxon a map from department to (protections, determinant).

    The key '' holds what applies in every department without statuses of its own.
    """
    kind = F.col("LB_TYPE_STATUT")
    rows = register.where(kind.isin([*PROTECTION_TYPES, C.DETERMINANT]) & F.col("CD_REF").isNotNull())
    code = F.when((kind != C.DETERMINANT) & (F.col("CODE_STATUT") != ""), F.col("CODE_STATUT"))
    named = rows.groupBy("CD_REF", "LB_ADM_TR").agg(F.collect_set(code).alias("codes"), F.max(kind == C.DETERMINANT).alias("determinant"))
    places = broadcast_if_bounded(department_territories(dep), dep, 4)
    taxa = named.join(places, F.col("LB_ADM_TR") == F.col("territory")).groupBy("CD_REF").agg(
        F.collect_list(F.struct("department", "codes", "determinant")).alias("found"))

    def at(department):
        here = F.filter("found", lambda s: s["department"].isin(EVERYWHERE, department))
        return F.struct(F.array_sort(F.array_distinct(F.flatten(F.transform(here, lambda s: s["codes"])))).alias("protections"),
                        F.exists(here, lambda s: s["determinant"]).alias("determinant"))

    departments = F.array_union(F.array(F.lit(EVERYWHERE)), F.transform("found", lambda s: s["department"]))
    return taxa.select("CD_REF", F.map_from_entries(F.transform(departments, lambda d: F.struct(d, at(d)))).alias("places"))


def protect_observations(observations: DataFrame, register: DataFrame, dep: DataFrame) -> DataFrame:
    """The observations with two more columns: ``protections``, the distinct protection codes
    that apply to the taxon ``CD_REF`` in ``department``, in byte order, and ``determinant``,
    whether the taxon is determinant for sites of ecological interest there.

    Observations are made in metropolitan France. Those of unknown taxa have no codes.
    A taxon's row holds its codes for each department, so these rows are too wide to broadcast.
    """
    taxa = local_statuses(register, dep).withColumnRenamed("CD_REF", "_taxon").hint("merge")
    here = F.coalesce(F.try_element_at("places", F.col("department")), F.try_element_at("places", F.lit(EVERYWHERE)))
    return observations.join(taxa, F.col("CD_REF") == F.col("_taxon"), "left").withColumn("_here", here).select(
        *observations.columns, F.coalesce("_here.protections", F.array().cast("array<string>")).alias("protections"),
        F.coalesce("_here.determinant", F.lit(False)).alias("determinant"))
