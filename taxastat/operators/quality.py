"""Data-quality reports on the inputs: unknown or synonym ids, copies, conflicting
texts, unmatched territories, repeated patch ids, padding and territory-table faults."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxastat import config as C
from taxastat.functions.groups import group_of
from taxastat.functions.sizing import broadcast_if_bounded, broadcast_if_small
from taxastat.operators.taxonomy import metropolitan_taxa
from taxastat.session import cut_lineage
from taxastat.sources.normalize import blank_to_null, string_columns


def register_unknown_taxa(register: DataFrame, taxa: DataFrame) -> DataFrame:
    """Register ids the taxonomy lacks, with their rows and distinct status types.

    The register is aggregated first, so only one row per id meets the taxonomy.
    """
    per_id = register.groupBy("CD_REF").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("LB_TYPE_STATUT").alias("n_types")
    )
    known = taxa.select(F.col("CD_NOM").alias("CD_REF"))
    return per_id.join(known, "CD_REF", "left_anti").select(
        "CD_REF", F.col("n_rows").cast("bigint"), F.col("n_types").cast("bigint")
    )


def register_synonym_refs(register: DataFrame, taxa: DataFrame) -> DataFrame:
    """Register ids that are synonyms in the taxonomy, with their accepted id."""
    per_id = register.groupBy("CD_REF").agg(F.count(F.lit(1)).alias("n_rows"))
    synonyms = taxa.where(F.col("CD_REF") != F.col("CD_NOM")).select(
        F.col("CD_NOM").alias("_syn"), F.col("CD_REF").alias("accepted_ref")
    )
    return per_id.join(synonyms, per_id.CD_REF == synonyms._syn).select(
        "CD_REF", "accepted_ref", F.col("n_rows").cast("bigint")
    )


def synonym_status_loss(register: DataFrame, taxa: DataFrame) -> DataFrame:
    """Statuses the published tables miss because the register files them under
    another id than the taxonomy's accepted one.

    The published tables key statuses by the register's CD_REF. The taxonomy
    resolves the name a status was given under (CD_NOM, one hop) to its own
    accepted id. When the two differ and the taxonomy's accepted taxon holds no
    register row of that status type under its own id, the taxon is published
    without that status. Per such taxon and type: the number of rows and the
    register ids they were filed under, sorted.

    The register is first reduced to one row per (name, id, type), with partial
    aggregation, so a taxon holding a large share of the register costs a few
    rows in every later shuffle.
    """
    per_key = register.groupBy("CD_NOM", "CD_REF", "LB_TYPE_STATUT").agg(F.count(F.lit(1)).alias("n_rows"))
    accepted = taxa.select(F.col("CD_NOM").alias("_nom"), F.col("CD_REF").alias("_accepted"))
    misfiled = (
        per_key.join(accepted, per_key.CD_NOM == accepted._nom)
        .where(F.col("_accepted") != F.col("CD_REF"))
        .select(F.col("_accepted").alias("CD_REF"), "LB_TYPE_STATUT", F.col("CD_REF").alias("_filed"), "n_rows")
    )
    own = per_key.select("CD_REF", "LB_TYPE_STATUT").distinct()
    # A null status type never counts as covered, as in an equality test.
    lost = misfiled.join(own, ["CD_REF", "LB_TYPE_STATUT"], "left_anti")
    return lost.groupBy("CD_REF", "LB_TYPE_STATUT").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.array_sort(F.collect_set("_filed")).alias("register_refs"),
    )


def duplicate_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct rows (values as given, null equal to null) occurring at least twice.

    Rows are counted by their hash first, and only those whose hash repeats are compared on
    all columns. So no task holds the texts of all distinct rows.
    """
    hashed = df.select(*columns, F.xxhash64(*columns).alias("_hash"))
    repeated = cut_lineage(hashed.groupBy("_hash").count().where("count >= 2").select("_hash"))
    return (
        hashed.join(broadcast_if_small(repeated), "_hash", "left_semi")
        .groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select(*columns, F.col("copies").cast("bigint"))
    )


def code_label_conflicts(register: DataFrame) -> DataFrame:
    """(type, code) pairs, null code included, carrying several distinct legal texts."""
    labels = (
        register.where(F.col("LABEL_STATUT").isNotNull())
        .select("LB_TYPE_STATUT", "CODE_STATUT", "LABEL_STATUT").distinct()
        .groupBy("LB_TYPE_STATUT", "CODE_STATUT")
        .agg(F.array_sort(F.collect_list("LABEL_STATUT")).alias("labels"))
    )
    return labels.where(F.size("labels") >= 2).select(
        "LB_TYPE_STATUT", "CODE_STATUT", F.size("labels").cast("bigint").alias("n_labels"), "labels"
    )


def _names(df: DataFrame, columns: list[str]) -> DataFrame:
    return (
        df.select(F.explode(F.array(*columns)).alias("LB_ADM_TR"))
        .where(F.col("LB_ADM_TR").isNotNull() & (F.col("LB_ADM_TR") != F.lit("")))
        .distinct()
    )


def unmatched_territories(register: DataFrame, dep: DataFrame) -> DataFrame:
    """Regional, departmental and determinant statuses whose territory is unknown.

    Departmental protections must name a department; the others may name any
    department, former or current region.
    """
    used = register.where(F.col("LB_TYPE_STATUT").isin(
        C.REGIONAL_PROTECTION, C.REGIONAL_RED_LIST, C.DETERMINANT, C.DEPARTMENTAL_PROTECTION,
    )).groupBy("LB_TYPE_STATUT", "LB_ADM_TR").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    departments = _names(dep, ["dep"]).withColumn("department", F.lit(True))
    known = _names(dep, ["dep", "anc_reg", "reg"]).join(departments, "LB_ADM_TR", "left").withColumn("known", F.lit(True))
    allowed = F.when(F.col("LB_TYPE_STATUT") == C.DEPARTMENTAL_PROTECTION, F.col("department")).otherwise(F.col("known"))
    return used.join(broadcast_if_bounded(known, dep, 3), "LB_ADM_TR", "left").where(allowed.isNull()).select(
        "LB_TYPE_STATUT", "LB_ADM_TR", "n_rows")


def repeated_ids(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """(table_name, id) for non-null ids listed in at least two rows of their table."""
    parts = []
    for name, (df, column) in tables.items():
        parts.append(
            df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).cast("bigint").alias("id")).agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") >= 2)
            .select(F.lit(name).alias("table_name"), "id", F.col("n_rows").cast("bigint"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def padded_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Per (table, string column), the non-null values starting or ending with white space.

    One scan per table: every column's count is a conditional sum of the same
    aggregate, then unpivoted.
    """
    ws = "[" + C.PADDING_CHARS.replace("\t", "\\t").replace("\n", "\\n").replace("\r", "\\r") + "]"
    pattern = f"^{ws}|{ws}$"
    parts = []
    for name, df in tables.items():
        cols = string_columns(df)
        if not cols:
            continue
        counts = df.agg(*[
            F.sum(F.when(F.col(c).rlike(pattern), 1).otherwise(0)).cast("bigint").alias(c) for c in cols
        ])
        long = counts.select(
            F.lit(name).alias("table_name"),
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_values")) for c in cols]))
            .alias("kv"),
        ).select("table_name", "kv.column_name", "kv.n_values")
        parts.append(long.where(F.col("n_values") > 0))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def territory_table_check(dep: DataFrame) -> DataFrame:
    """Departments listed more than once, and rows lacking a former region."""
    repeated = (
        dep.groupBy("dep").agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)
        .select("dep", F.lit("repeated").alias("problem"), F.col("n_rows").cast("bigint"))
    )
    orphan = (
        dep.where(F.col("anc_reg").isNull() | (F.col("anc_reg") == F.lit("")))
        .groupBy("dep").agg(F.count(F.lit(1)).alias("n_rows"))
        .select("dep", F.lit("no former region").alias("problem"), F.col("n_rows").cast("bigint"))
    )
    return repeated.unionByName(orphan)


def taxa_without_group(taxa: DataFrame) -> DataFrame:
    """Publishable taxa that no group rule matches, counted by lineage."""
    t = blank_to_null(metropolitan_taxa(taxa)).withColumn("Groupe", group_of())
    return (
        t.where(F.col("Groupe").isNull())
        .groupBy("REGNE", "CLASSE", "ORDRE").agg(F.count(F.lit(1)).cast("bigint").alias("n_taxa"))
    )
