"""Plan shape, streams against batch results, the name closure against a plain
walk, and delimited files read back as written.

Ids, names and codes in hand-built rows are made up for the tests.
"""

import os
import re
import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from frames import make_inputs, status, taxon
from taxastat import config as C
from taxastat import jobs
from taxastat.operators.taxonomy import accepted_name_closure
from taxastat.sources import delimited

SLOW_PATHS = ["BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"]


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["species_list", "regional_statuses", "legal_texts", "departmental_protection",
                                  "determinant_species", "common_name_index", "name_search"])
def test_no_python_or_nested_loop_in_plans(spark, name):
    plan = executed_plan(getattr(jobs, f"{name}_job")(spark, data_dir("sf0.001")))
    assert not [p for p in SLOW_PATHS if p in plan]


def _register_scans(df):
    """Formatted details of the register's scan nodes (the only input with a status type)."""
    text = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    nodes = [n for n in text.split("\n\n") if re.match(r"\(\d+\) Scan parquet", n.strip())]
    return [n for n in nodes if "LB_TYPE_STATUT" in n.split("Output", 1)[1].split("\n")[0]]


def _field(node, name):
    return node.split(f"{name}: ", 1)[1].split("\n")[0] if f"{name}: " in node else ""


def test_raw_register_scan_reads_only_used_columns(spark):
    scans = _register_scans(jobs.national_protection_job(spark, data_dir("sf0.001")))
    assert scans
    read = _field(scans[0], "ReadSchema")
    assert "LB_TYPE_STATUT" in read
    assert "FULL_CITATION" not in read and "DOC_URL" not in read and "LABEL_STATUT" not in read


def closure_by_walking(pairs):
    ref = dict(pairs)
    out = {}
    for start in ref:
        seen, node, hops = {start}, start, 0
        while True:
            nxt = ref[node]
            if nxt == node:
                out[start] = (node, hops, "accepted")
                break
            if nxt not in ref:
                out[start] = (None, hops, "dangling")
                break
            if nxt in seen:
                out[start] = (None, None, "cycle")
                break
            seen.add(nxt)
            node, hops = nxt, hops + 1
    return out


def test_closure_matches_a_walk(spark):
    pairs = [(1, 1), (2, 1), (3, 2), (4, 3), (5, 4), (6, 99), (7, 6), (8, 9), (9, 10), (10, 8), (11, 10),
             (12, 12), (13, 12), (14, 13), (15, 5)]
    taxa = make_inputs(spark, taxref=[taxon(n, cd_ref=r) for n, r in pairs]).taxonomy
    got = {r["CD_NOM"]: (r["final_ref"], r["hops"], r["status"]) for r in accepted_name_closure(taxa).collect()}
    assert got == closure_by_walking(pairs)


def test_closure_on_the_test_tables(spark):
    root = data_dir("sf0.001")
    taxa = spark.read.parquet(os.path.join(root, "taxref.parquet")).select("CD_NOM", "CD_REF").collect()
    expected = closure_by_walking([(r[0], r[1]) for r in taxa])
    got = {r["CD_NOM"]: (r["final_ref"], r["hops"], r["status"])
           for r in jobs.accepted_name_closure_job(spark, root).collect()}
    assert got == expected


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stream_equals_batch_national_protection(spark, folder):
    root = data_dir(folder)
    streamed = jobs.streaming_national_protection_job(spark, root).select("CD_REF", "PN", "PN_det")
    batch = jobs.national_protection_job(spark, root).select("CD_REF", "PN", "PN_det")
    assert _rows(streamed) == _rows(batch)


def test_stream_equals_batch_determinant_species(spark):
    root = data_dir("sf0.001")
    cols = ["REGION", "CD_REF", "ZNIEFF", "ZNIEFF_det"]
    streamed = jobs.streaming_determinant_species_job(spark, root).select(*cols)
    batch = jobs.determinant_species_job(spark, root).select(*cols)
    assert _rows(streamed) == _rows(batch)


def _write_parts(spark, source, numbers, rows_of):
    """One Parquet file per number, written in the given order and named by its number."""
    for n in numbers:
        folder = f"{source}-{n}"
        make_inputs(spark, bdc=rows_of(n)).frames["bdc"].drop("ord").coalesce(1).write.parquet(folder)
        [name] = [f for f in os.listdir(folder) if f.startswith("part-")]
        os.makedirs(source, exist_ok=True)
        shutil.copy(os.path.join(folder, name), os.path.join(source, f"part-{n:05d}.parquet"))


def test_stream_goes_on_after_a_stop_and_keeps_the_order_of_the_files(spark, scratch, monkeypatch):
    from taxastat.operators.national import national_protection
    from taxastat.sources.normalize import trim_text
    from taxastat.sources.ordinal import read_parquet_ordered
    from taxastat.streaming import register_stream as rs

    def rows_of(n):
        return [status(i % 3, C.NATIONAL_PROTECTION, "France", f"c{n}-{i}", remark=("" if i % 4 else f"r{n}-{i}"))
                for i in range(6)]

    source, out, ck = (os.path.join(scratch, name) for name in ("register", "out", "ck"))

    def run():
        rs.national_protection_stream(spark, source, out, ck, max_files_per_trigger=1).awaitTermination()
        return _rows(rs.current_table(spark, out, rs.NATIONAL_PROTECTION))

    # Later files come first by name, numbers outgrow their padding, and parts are merged twice.
    monkeypatch.setattr(rs, "FAN", 2)
    for numbers in ([4, 100000], [10001, 2], []):
        _write_parts(spark, source, numbers, rows_of)
        assert run() == _rows(national_protection(trim_text(read_parquet_ordered(spark, source))))


def test_stream_starts_again_when_a_file_was_replaced(spark, scratch):
    def release(codes):
        make_inputs(spark, bdc=[status(k, C.NATIONAL_PROTECTION, "France", c) for k, c in enumerate(codes)]).frames["bdc"].drop(
            "ord").coalesce(1).write.mode("overwrite").parquet(f"{scratch}/new")
        [name] = [f for f in os.listdir(f"{scratch}/new") if f.startswith("part-")]
        os.makedirs(f"{scratch}/bdc.parquet", exist_ok=True)
        shutil.copyfile(f"{scratch}/new/{name}", f"{scratch}/bdc.parquet/part-0.parquet")

    for codes in ("A", "BCD", "BCD", "E"):
        release(codes)
        got = jobs.streaming_national_protection_job(spark, scratch).collect()
        assert {r["CD_REF"]: r["PN"] for r in got} == dict(enumerate(codes))


def test_parts_of_a_stream_cover_each_batch_once():
    from taxastat.streaming.register_stream import FAN, live_parts

    covered = {}
    for batch in range(1, 300):
        kept = live_parts(batch)[1:]
        replaced = [b for b in live_parts(batch - 1) if b not in kept]
        covered[batch] = {batch}.union(*[covered[b] for b in replaced])
        assert len(replaced) <= 3 * (FAN - 1)
        assert sorted(x for b in live_parts(batch) for x in covered[b]) == list(range(1, batch + 1))


def test_stream_without_matching_rows_gives_an_empty_table(spark, scratch):
    from taxastat.streaming import register_stream as rs

    source, out = os.path.join(scratch, "register"), os.path.join(scratch, "out")
    _write_parts(spark, source, [0], lambda n: [status(1, C.REGIONAL_PROTECTION, "Nord", "A")])
    rs.national_protection_stream(spark, source, out, os.path.join(scratch, "ck")).awaitTermination()
    table = rs.current_table(spark, out, rs.NATIONAL_PROTECTION)
    assert table.columns == ["CD_REF", "PN", "PN_det"] and table.count() == 0


def test_text_shared_by_columns_is_collected_once(spark):
    plan = executed_plan(jobs.species_list_kingdom_job(spark, data_dir("sf0.001")))
    lists = re.findall(r"collect_list\(struct\(ord.*", plan)
    assert lists and all(len(re.findall(r"\bremark#\d+", text.split(", 0, 0)")[0])) <= 1 for text in lists)


def test_semicolon_file_round_trip_keeps_empty_and_missing_apart(spark, scratch):
    path = os.path.join(scratch, "patch.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("CD_REF;LB_NOM;RANG;STATUT;CRITERES\n")
        f.write("1; Aus bus ;ES;VU;\n")
        f.write("2;Bus cus;null;NA;A2\n")
        f.write("x;Cus dus;ES;;null\n")
    df = delimited.scan_semicolon(spark, path, delimited.NATIONAL_PATCH_SCHEMA)
    got = [tuple(r) for r in df.orderBy("ord").select("ord", "CD_REF", "LB_NOM", "RANG", "STATUT", "CRITERES").collect()]
    assert got == [
        (0, 1, "Aus bus", "ES", "VU", ""),
        (1, 2, "Bus cus", None, "NA", "A2"),
        (2, None, "Cus dus", "ES", "", None),
    ]


def test_text_ordinal_follows_files_and_splits(spark, scratch):
    folder = os.path.join(scratch, "register_csv")
    os.makedirs(folder)
    expected = []
    for part in range(3):
        with open(os.path.join(folder, f"part-{part}.csv"), "w", encoding="utf-8") as f:
            f.write("CD_NOM,CD_REF,LB_TYPE_STATUT,LB_ADM_TR,CODE_STATUT,RQ_STATUT,LB_NOM,NIVEAU_ADMIN,"
                    "LABEL_STATUT,FULL_CITATION,DOC_URL,REGNE,CLASSE\n")
            for i in range(200):
                code = f"{part}-{i}"
                expected.append(code)
                f.write(f'{i},{i},"Protection nationale",France,{code},"a ""quoted"", remark",,,,,,,\n')
    df = delimited.scan_statuses(spark, folder)
    got = [r["CODE_STATUT"] for r in df.orderBy("ord").collect()]
    assert got == expected
    assert df.agg(F.min("ord"), F.max("ord")).first() == (0, len(expected) - 1)
    assert df.select("RQ_STATUT").first()[0] == 'a "quoted", remark'


def test_guessed_delimiter(spark, scratch):
    path = os.path.join(scratch, "birds.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("CD_NOM;LRR_N;LRR_N_det;LRR_H;LRR_H_det;LRR_P;LRR_P_det\n")
        f.write("123.0;VU;a, b;;null;NT;\n")
    assert delimited.guess_delimiter(spark, path) == ";"
    row = delimited.scan_guess_delimiter(spark, path).first()
    assert (row["CD_NOM"], row["LRR_N_det"], row["LRR_H_det"], row["LRR_P_det"]) == ("123.0", "a, b", None, "")
