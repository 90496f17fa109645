"""Reading delimited exports: quotes, delimiters, missing columns, and the order of part files."""

import os

import pytest
from pyspark.sql import functions as F

from taxastat.functions.text import fold_text
from taxastat.operators.regional import whole_number_id
from taxastat.operators.releases import taxa_not_listed
from taxastat.sources import delimited, ingest
from taxastat.sources.ordinal import file_place, in_file_order


def write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_quoted_header_and_fields(spark, scratch):
    path = write(scratch, "dep.csv", '"dep";"anc_reg";"reg"\n"Ain; Jura";"Rhône ""A""";"ARA"\n')
    row = delimited.scan_semicolon(spark, path, delimited.TERRITORY_SCHEMA).first()
    assert (row["dep"], row["anc_reg"], row["reg"]) == ("Ain; Jura", 'Rhône "A"', "ARA")


def test_delimiter_comes_from_the_header_not_from_remarks(spark, scratch):
    lines = "".join(f"{i};VU;a, b, c, d, e, f, g, h, i;;;;\n" for i in range(8))
    path = write(scratch, "birds.csv", "CD_NOM;LRR_N;LRR_N_det;LRR_H;LRR_H_det;LRR_P;LRR_P_det\n" + lines)
    assert delimited.guess_delimiter(spark, path) == ";"
    assert delimited.scan_guess_delimiter(spark, path).where("LRR_N = 'VU'").count() == 8


def test_missing_column_is_named(spark, scratch):
    path = write(scratch, "dep.csv", "dep;reg\nAin;ARA\n")
    with pytest.raises(ValueError, match="anc_reg"):
        delimited.scan_semicolon(spark, path, delimited.TERRITORY_SCHEMA)


def test_line_breaks_stay_inside_quotes(spark, scratch):
    path = write(scratch, "patch.csv", 'CD_REF;LB_NOM;RANG;STATUT;CRITERES\n1;"Aus ""b""";ES;VU;"one;\n\r\ntwo"\n2;Bus;ES;VU;x\n')
    got = delimited.scan_semicolon(spark, path, delimited.NATIONAL_PATCH_SCHEMA).orderBy("ord").select("CD_REF", "LB_NOM", "CRITERES").collect()
    assert [tuple(r) for r in got] == [(1, 'Aus "b"', "one;\n\r\ntwo"), (2, "Bus", "x")]


def test_damaged_records_are_set_aside(spark, scratch):
    files = {}
    for name, export in ingest.TEXT_EXPORTS.items():
        names = [c.split()[0] for c in export.schema.split(", ")]
        files[name] = write(scratch, f"{name}.txt", (export.sep or ";").join(names) + "\n")
    write(scratch, "zh.txt", "CD_REF;LB_NOM\n1;Aus\n2\n3;Bus;more\nx4;Cus\nNA; Dus \n")
    out = ingest.ingest_text_exports(spark, files, f"{scratch}/tables")
    table = spark.read.parquet(f"{out}/zh.parquet")
    assert [tuple(r) for r in table.collect()] == [(1, "Aus"), (None, "Cus"), (None, " Dus ")]
    damaged = spark.read.parquet(f"{out}/damaged/zh")
    assert {tuple(r)[1:] for r in damaged.collect()} == {(None, "2"), (None, "3;Bus;more"), ("CD_REF", "x4")}
    assert damaged.first()["file"].endswith("zh.txt") and os.listdir(f"{out}/damaged") == ["zh"]
    report = {tuple(r) for r in ingest.profile({"zh": table, "dep": spark.read.parquet(f"{out}/dep.parquet")}).collect()}
    assert report == {("zh", "CD_REF", 3, 2, 0, 1, 1), ("zh", "LB_NOM", 3, 0, 0, 3, 11),
                      *(("dep", c, 0, 0, 0, 0, 0) for c in ("dep", "anc_reg", "reg"))}


def test_nothing_is_written_without_all_columns(spark, scratch):
    files = {name: write(scratch, name, "CD_REF;LB_NOM\n") for name in ingest.TEXT_EXPORTS}
    with pytest.raises(ValueError, match="CD_NOM, CD_REF, RANG"):
        ingest.ingest_text_exports(spark, files, f"{scratch}/tables")
    assert not os.path.exists(f"{scratch}/tables")


def test_part_files_follow_their_number(spark):
    names = ["t/part-99999-a.parquet", "t/part-100000-a.parquet", "t/part-10001-a.parquet"]
    df = spark.createDataFrame([(f"file:/{n}",) for n in names], "path string")
    got = [r[0].rpartition("/")[2] for r in df.orderBy(*file_place("path")).collect()]
    assert got == ["part-10001-a.parquet", "part-99999-a.parquet", "part-100000-a.parquet"]


def test_rows_are_sorted_by_file_and_row(spark):
    rows = spark.range(60_000, numPartitions=3).selectExpr(
        "concat('t/part-', 11 - id div 20000) as path", "id", "if(id % 7 = 0, null, concat('line\n', id)) as text").where("id != 25000")
    ordered = in_file_order(rows, "path", "id")
    want = [r.text for r in sorted(rows.collect(), key=lambda r: (int(r.path[7:]), r.id))]
    assert [r.text for r in ordered.collect()] == want


def test_ids_are_decimal_numbers_only(spark):
    given = {"12": 12, " 12.0 ": 12, "9007199254740993.0": 9007199254740993, "12d": None, "0x1p3": None, "1e3": 1000,
             "12.5": None, "": None, "-7": -7}
    df = spark.createDataFrame([(k,) for k in given], "id string")
    assert {r[0]: r[1] for r in df.select("id", whole_number_id(F.col("id"))).collect()} == given


@pytest.mark.parametrize("a, b", [("großer", "GROSSER"), ("йод", "ИОД"), ("Épée", "epee"), ("ΣΑΣ", "σας")])
def test_folding_ignores_case_and_accents(spark, a, b):
    row = spark.createDataFrame([(a, b)], "a string, b string").select(fold_text("a"), fold_text("b")).first()
    assert row[0] == row[1]


def test_reasons_for_taxa_not_listed(spark):
    names = [(1, 1, "ES", "P", "Plantae"), (2, 1, "ES", "P", "Plantae"), (3, 3, "KD", "P", "Plantae"),
             (4, 4, "ES", None, "Plantae"), (5, 5, "ES", "P", "Chromista")]
    taxonomy = spark.createDataFrame(
        [(a, b, r, p, k, "", "", "", "", "", "", 1) for a, b, r, p, k in names],
        "CD_NOM long, CD_REF long, RANG string, FR string, REGNE string, CLASSE string, ORDRE string, FAMILLE string, "
        "GROUP1_INPN string, GROUP2_INPN string, GROUP3_INPN string, HABITAT int")
    regional = spark.createDataFrame([("A", i) for i in (1, 2, 3, 4, 5, 6, None)] + [("B", 2), ("B", 2)],
                                     "REGION string, CD_REF long")
    got = {tuple(r) for r in taxa_not_listed(regional, taxonomy).collect()}
    assert got == {(2, 2, "synonym"), (3, 1, "rank"), (4, 1, "presence"), (5, 1, "group"), (6, 1, "unknown")}
