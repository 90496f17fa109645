"""Delimited text exports of the national tables, read by header name.

Fields are read as text and cast to the declared types afterwards; only the
given token marks a missing value, so an empty field stays '' and the letters
NA stay text unless NA is a token of that file. Each scan adds ``ord``, the
row's position in input order: rows of one input split keep their order in
``monotonically_increasing_id``, and a small table of per-split row counts
(splits ordered by file and byte offset) turns that into a dense position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from taxastat.functions.sizing import broadcast_if_small
from taxastat.session import cut_lineage
from taxastat.sources.normalize import trim_ws
from taxastat.sources.ordinal import file_place

TAXONOMY_SCHEMA = (
    "CD_NOM long, CD_REF long, RANG string, FR string, REGNE string, CLASSE string, ORDRE string, "
    "FAMILLE string, HABITAT int, GROUP1_INPN string, GROUP2_INPN string, GROUP3_INPN string, "
    "LB_NOM string, NOM_COMPLET string, NOM_VERN string"
)
REGISTER_SCHEMA = (
    "CD_NOM long, CD_REF long, LB_NOM string, LB_TYPE_STATUT string, LB_ADM_TR string, NIVEAU_ADMIN string, "
    "CODE_STATUT string, LABEL_STATUT string, RQ_STATUT string, FULL_CITATION string, DOC_URL string, "
    "REGNE string, CLASSE string"
)
TERRITORY_SCHEMA = "dep string, anc_reg string, reg string"
WETLAND_SCHEMA = "CD_REF long, LB_NOM string"
NATIONAL_PATCH_SCHEMA = "CD_REF long, LB_NOM string, RANG string, STATUT string, CRITERES string"
BIRD_LIST_SCHEMA = (
    "CD_NOM string, LRR_N string, LRR_N_det string, LRR_H string, LRR_H_det string, "
    "LRR_P string, LRR_P_det string"
)

AURA_SCHEMA = BIRD_LIST_SCHEMA.replace("CD_NOM string", "CD_NOM long")

CANDIDATE_DELIMITERS = [";", ",", "\t", "|"]

#: Holds the text of records with the wrong number of fields.
BROKEN = "_broken"


def with_text_ordinal(df: DataFrame, ord_col: str = "ord") -> DataFrame:
    """Add the dense input-order position to a text-file scan."""
    tagged = df.withColumns({
        "_o_file": F.col("_metadata.file_path"),
        "_o_start": F.col("_metadata.file_block_start"),
        "_o_mid": F.monotonically_increasing_id(),
    })
    tagged = cut_lineage(tagged)
    splits = tagged.groupBy("_o_file", "_o_start").agg(
        F.min("_o_mid").alias("_o_first"), F.count(F.lit(1)).alias("_o_n")
    )
    before = Window.orderBy(*file_place("_o_file"), "_o_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_o_file", "_o_start", "_o_first", F.coalesce(F.sum("_o_n").over(before), F.lit(0)).alias("_o_off")
    )
    out = tagged.join(broadcast_if_small(offsets), ["_o_file", "_o_start"])
    return out.withColumn(ord_col, F.col("_o_off") + F.col("_o_mid") - F.col("_o_first")).drop(
        "_o_file", "_o_start", "_o_mid", "_o_first", "_o_off"
    )


def read_header(spark: SparkSession, path: str, sep: str, quote: str | None = '"') -> list[str]:
    """The column names in the first line of a file, or of the first file of a folder."""
    return _reader(spark, sep, quote).csv(path).columns


def _reader(spark: SparkSession, sep: str, quote: str | None) -> DataFrameReader:
    """Quoted fields may hold line breaks, so a file is read by one task: deliver large tables in many files."""
    return spark.read.options(header=True, multiLine=True, sep=sep, escape='"', quote="\u0000" if quote is None else quote)


def read_records(spark: SparkSession, path: str, schema: str | StructType, sep: str,
                 null_tokens: Sequence[str] = ("null",), trim: bool = True, quote: str | None = '"') -> DataFrame:
    """The schema's columns of a delimited file with a header, selected by name, and two more.

    ``_damage`` lists what could not be read, as (column, text): a record with too few or too
    many fields under the column name null, and each value that is no number where one belongs.
    ``_metadata`` tells the file. Raises ValueError naming the columns that the header lacks.
    """
    target = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    names = read_header(spark, path, sep, quote)
    missing = [f.name for f in target.fields if f.name not in names]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    texts = StructType([StructField(name, StringType()) for name in [*names, BROKEN]])
    raw = _reader(spark, sep, quote).schema(texts).option("columnNameOfCorruptRecord", BROKEN).csv(path)
    # Spark doesn't read the text of broken records alone, so another column is named beside it.
    broken = F.struct(F.lit(None).cast("string").alias("column"), F.coalesce(F.col(BROKEN), F.col(f"`{target.names[0]}`")).alias("text"))
    columns, damage = {}, [F.when(F.col(BROKEN).isNotNull(), broken)]
    for f in target.fields:
        text = F.coalesce(F.col(f"`{f.name}`"), F.lit(""))
        if trim:
            text = trim_ws(text)
        value = F.when(text.isin(list(null_tokens)), F.lit(None)).otherwise(text)
        columns[f.name] = value
        if not isinstance(f.dataType, StringType):
            columns[f.name] = value.try_cast(f.dataType)
            unread = value.isNotNull() & columns[f.name].isNull() & F.col(BROKEN).isNull()
            damage.append(F.when(unread, F.struct(F.lit(f.name).alias("column"), text.alias("text"))))
    return raw.select(*[c.alias(name) for name, c in columns.items()], F.array_compact(F.array(*damage)).alias("_damage"), F.col("_metadata"))


def scan_delimited(spark: SparkSession, path: str, schema: str | StructType, sep: str,
                   null_tokens: Sequence[str] = ("null",), trim: bool = True, quote: str | None = '"') -> DataFrame:
    """All records of a delimited file in the declared types, with their position ``ord``.

    Text is trimmed, then the null tokens are applied. A value that is no number where one
    belongs is missing, and so are the fields that a short record lacks.
    """
    records = read_records(spark, path, schema, sep, null_tokens, trim, quote).drop("_damage")
    return with_text_ordinal(records).drop("_metadata")


def scan_taxonomy(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated taxonomy; `null` is missing; doubled quotes escape quotes."""
    return scan_delimited(spark, path, TAXONOMY_SCHEMA, "\t")


def scan_statuses(spark: SparkSession, path: str) -> DataFrame:
    """Comma-separated register; `null` is missing; doubled quotes escape quotes."""
    return scan_delimited(spark, path, REGISTER_SCHEMA, ",")


def scan_semicolon(spark: SparkSession, path: str, schema: str, null_tokens=("null",), trim: bool = True) -> DataFrame:
    """Semicolon-separated table: territories (missing '' or NA), wetland list
    (NA, untrimmed) or national patches (null, trimmed)."""
    return scan_delimited(spark, path, schema, ";", null_tokens=null_tokens, trim=trim)


def guess_delimiter(spark: SparkSession, path: str, schema: str | StructType = BIRD_LIST_SCHEMA) -> str:
    """The candidate delimiter that splits the header into most of the expected names."""
    target = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    expected = set(target.names)

    def known(sep: str) -> int:
        return len(expected & set(read_header(spark, path, sep)))

    return max(CANDIDATE_DELIMITERS, key=known)


def scan_guess_delimiter(spark: SparkSession, path: str, schema: str = BIRD_LIST_SCHEMA) -> DataFrame:
    """A bird list whose delimiter is not given: told from the header, then a distributed read."""
    return scan_delimited(spark, path, schema, guess_delimiter(spark, path, schema))
