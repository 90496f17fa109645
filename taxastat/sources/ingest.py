"""Ingest: normalise raw tables once and set unusable rows aside in quarantine."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from taxastat.operators.regional import whole_number_id
from taxastat.sources import delimited
from taxastat.sources.normalize import trim_text
from taxastat.sources.ordinal import in_file_order
from taxastat.sources.sinks import write_table, run_concurrently
from taxastat.sources.tables import (
    AURA_BIRDS, BIRD_LIST_VALUES, BREEDING, PACA_BIRDS, PASSAGE, REGISTER, REGISTER_COLUMNS, TABLES, TAXONOMY,
    TERRITORIES, WETLAND, WINTERING, Inputs,
)


def _blank(c: str):
    return F.col(c).isNull() | (F.col(c) == F.lit(""))


def normalised_register(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept rows, quarantined rows) of the register.

    Text is trimmed at both ends only; '' and null are kept apart and the text
    NA stays text. Rows whose type or territory is empty after trimming cannot
    be routed to any status and go to quarantine with their position.
    """
    t = trim_text(raw.select("ord", *REGISTER_COLUMNS))
    bad = _blank("LB_TYPE_STATUT") | _blank("LB_ADM_TR")
    return t.where(~bad), t.where(bad)


def register_ingest(inputs: Inputs) -> DataFrame:
    kept, _ = normalised_register(inputs.raw("bdc"))
    return kept


def write_register_ingest(inputs: Inputs, out_root: str) -> dict[str, str]:
    """Write the normalised register and its quarantine as two tables."""
    kept, bad = normalised_register(inputs.raw("bdc"))
    return {
        "register": write_table(kept, out_root, "register"),
        "register_quarantine": write_table(bad, out_root, "register_quarantine"),
    }


def paca_ingest(raw: DataFrame) -> DataFrame:
    """The bird list with its text id read as a whole number (null when unreadable)."""
    return raw.select(
        F.col("CD_NOM").alias("raw_id"), whole_number_id(F.col("CD_NOM")).alias("id"), *BIRD_LIST_VALUES
    )


def paca_patch_ingest(inputs: Inputs) -> DataFrame:
    return paca_ingest(inputs.raw("lrr_paca"))


def write_paca_ingest(inputs: Inputs, out_root: str) -> dict[str, str]:
    """Write every row, and the rows with unreadable ids (with their raw text) to quarantine."""
    rows = paca_ingest(inputs.raw("lrr_paca"))
    return {
        "paca_birds": write_table(rows, out_root, "paca_birds"),
        "paca_birds_quarantine": write_table(
            rows.where(F.col("id").isNull()).select("raw_id", *BIRD_LIST_VALUES), out_root, "paca_birds_quarantine"
        ),
    }


@dataclass(frozen=True)
class TextExport:
    """How a text export is written: columns, delimiter (None: told from the header), marks of missing values."""

    schema: str
    sep: str | None = ";"
    missing: tuple[str, ...] = ("null",)
    trim: bool = True


TEXT_EXPORTS = {
    TAXONOMY: TextExport(delimited.TAXONOMY_SCHEMA, "\t"),
    REGISTER: TextExport(delimited.REGISTER_SCHEMA, ","),
    TERRITORIES: TextExport(delimited.TERRITORY_SCHEMA, missing=("", "NA")),
    BREEDING: TextExport(delimited.NATIONAL_PATCH_SCHEMA),
    WINTERING: TextExport(delimited.NATIONAL_PATCH_SCHEMA),
    PASSAGE: TextExport(delimited.NATIONAL_PATCH_SCHEMA),
    WETLAND: TextExport(delimited.WETLAND_SCHEMA, missing=("NA",), trim=False),
    PACA_BIRDS: TextExport(delimited.BIRD_LIST_SCHEMA, sep=None, trim=False),
    AURA_BIRDS: TextExport(delimited.AURA_SCHEMA),
}


def ingest_text_exports(spark: SparkSession, files: dict[str, str], out_root: str) -> str:
    """Read the nine text exports and write them as the tables that :class:`Inputs` loads.

    ``files`` gives the path of each export, a file or a folder of files, by table name. Rows
    keep their order. Nothing is written if a file lacks a column. Records with too few or too
    many fields are set aside in ``damaged/<name>`` with their whole text, so that shifted
    values don't reach the tables. Values that are no numbers where they should be are
    listed there too, and are missing in the table.
    """
    records = {}
    for name in TABLES:
        export = TEXT_EXPORTS[name]
        sep = export.sep or delimited.guess_delimiter(spark, files[name], export.schema)
        records[name] = delimited.read_records(spark, files[name], export.schema, sep, export.missing, export.trim)
    run_concurrently([lambda name=name: _write_table(records[name], out_root, name) for name in TABLES])
    return out_root


def _write_table(records: DataFrame, out_root: str, name: str) -> str:
    """Write a table in input order, and its damages if the same pass counted any."""
    found = Observation()
    counted = records.withColumn("_row", F.monotonically_increasing_id()).observe(
        found, F.coalesce(F.sum(F.size("_damage")), F.lit(0)).alias("damages"))
    whole = counted.where(~F.exists("_damage", lambda d: d["column"].isNull())).withColumn("_path", F.col("_metadata.file_path"))
    ordered = in_file_order(whole.drop("_damage", "_metadata"), "_path", "_row")
    path = write_table(ordered, out_root, f"{name}.parquet")
    listed = records.select(F.col("_metadata.file_path").alias("file"), F.explode("_damage").alias("damage")).select("file", "damage.*")
    # Spark skips the count where no row was left to write.
    if (records.sparkSession.read.parquet(path).isEmpty() or found.get["damages"]) and not listed.isEmpty():
        write_table(listed, out_root, f"damaged/{name}")
    return path


def profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each table: how many rows, missing, empty and distinct values and characters it has.

    Values are counted by column and value before the shuffle, so all columns of a table
    take one pass, and a value that fills most of a column stays small.
    """
    report = None
    for name, table in tables.items():
        texts = table.select([F.col(c).cast("string").alias(c) for c in table.columns])
        counts = texts.unpivot([], table.columns, "column_name", "value").groupBy("column_name", "value").agg(F.count("*").alias("n"))
        part = counts.groupBy("column_name").agg(
            F.sum("n").alias("n_rows"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("n_missing"),
            F.sum(F.when(F.col("value") == "", F.col("n")).otherwise(0)).alias("n_empty"), F.count("value").alias("n_distinct"),
            F.coalesce(F.sum(F.col("n") * F.length("value")), F.lit(0)).alias("n_characters"))
        none = table.sparkSession.createDataFrame([(c,) for c in table.columns], "column_name string")
        filled = none.join(F.broadcast(part), "column_name", "left").select(
            F.lit(name).alias("table_name"), "column_name", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in part.columns[1:]])
        report = filled if report is None else report.unionByName(filled)
    return report
