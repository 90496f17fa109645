"""What changed between two releases of the register, and taxa that the species list lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxastat import config as C
from taxastat.functions.groups import group_of
from taxastat.operators.national import national_red_list_rows
from taxastat.sources.normalize import blank_to_null

STATUS = ["CD_REF", "LB_TYPE_STATUT", "LB_ADM_TR", "CODE_STATUT"]


def under_current_id(rows: DataFrame, name_ids: DataFrame) -> DataFrame:
    """Replace CD_REF by the accepted id that the taxonomy now gives that name; unknown ids stay."""
    now = name_ids.select(F.col("CD_NOM").alias("_known"), F.col("CD_REF").alias("_accepted"))
    return rows.join(now, F.col("CD_REF") == F.col("_known"), "left").withColumn(
        "CD_REF", F.coalesce("_accepted", "CD_REF")).drop("_known", "_accepted")


def register_changes(current: DataFrame, previous: DataFrame, name_ids: DataFrame) -> DataFrame:
    """Statuses found in one release only: "added" in the current, "withdrawn" from the previous one.

    Releases may file a taxon under different ids, so the distinct statuses of each are
    brought to today's accepted ids first. One aggregation then compares both.
    """
    sides = [
        under_current_id(rows.select(STATUS).distinct(), name_ids).withColumn("now", F.lit(now))
        for rows, now in ((current, True), (previous, False))
    ]
    found = sides[0].unionByName(sides[1]).groupBy(STATUS).agg(F.bool_or("now").alias("now"), F.bool_and("now").alias("only"))
    return found.where(F.col("now") == F.col("only")).select(
        *STATUS, F.when(F.col("now"), "added").otherwise("withdrawn").alias("change"))


def red_list_changes(current: DataFrame, previous: DataFrame, name_ids: DataFrame) -> DataFrame:
    """(CD_REF, LRN_previous, LRN_current) of taxa whose sets of national categories differ."""
    sides = []
    for rows, column in ((previous, "LRN_previous"), (current, "LRN_current")):
        codes = national_red_list_rows(rows).where("CODE_STATUT <> ''").select("CD_REF", "CODE_STATUT").distinct()
        sides.append(under_current_id(codes, name_ids).withColumn("column", F.lit(column)))

    def listed(column: str):
        codes = F.array_sort(F.collect_set(F.when(F.col("column") == column, F.col("CODE_STATUT"))))
        return F.when(F.size(codes) > 0, F.array_join(codes, ", ")).alias(column)

    both = sides[0].unionByName(sides[1]).groupBy("CD_REF").agg(listed("LRN_previous"), listed("LRN_current"))
    return both.where(~F.col("LRN_previous").eqNullSafe(F.col("LRN_current")))


def taxa_not_listed(regional: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """(CD_REF, n_regions, reason) of the taxa of the regional table that the species list lacks."""
    taxa = regional.where("CD_REF is not null").select("REGION", "CD_REF").distinct().groupBy("CD_REF").agg(
        F.count("*").cast("int").alias("n_regions"))
    names = blank_to_null(taxonomy).select(
        F.col("CD_NOM").alias("_id"), F.col("CD_REF").alias("_accepted"), "RANG", "FR", group_of().alias("_group"))
    reason = (
        F.when(F.col("_id").isNull(), "unknown")
        .when(F.col("_accepted") != F.col("_id"), "synonym")
        .when(~F.coalesce(F.col("RANG").isin(C.PUBLISHED_RANKS), F.lit(False)), "rank")
        .when(~F.coalesce(F.col("FR").isin(C.METROPOLITAN_PRESENCE), F.lit(False)), "presence")
        .when(F.col("_group").isNull(), "group")
    )
    return taxa.join(names, F.col("CD_REF") == F.col("_id"), "left").select(
        "CD_REF", "n_regions", reason.alias("reason")).where("reason is not null")
