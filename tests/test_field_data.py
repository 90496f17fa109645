"""Field lists and observations on small made-up tables."""

import re

from taxastat import config as C
from taxastat.operators.name_matching import match_names
from taxastat.operators.observations import protect_observations

from frames import make_inputs, status, taxon


def joins_on(df, key):
    """The kinds of join in the plan whose left key is ``key``."""
    return set(re.findall(rf"(\w+Join) \[{key}#", df._jdf.queryExecution().sparkPlan().toString()))


def test_names_with_one_typing_error(spark):
    names = {1: "Rana  alba", 2: " Rana alta", 3: "Rana alba", 4: "Bufo é", 5: None, 6: "", 7: "ab", 8: "𝒳b"}
    taxonomy = make_inputs(spark, taxref=[taxon(k) for k in names]).taxonomy
    listed = spark.createDataFrame(list(names.items()), "id long, n string")
    taxonomy = taxonomy.join(listed, taxonomy.CD_NOM == listed.id).withColumn("LB_NOM", listed.n)
    typed = ["Rana alba", "Rana alta", "Rana alxa", "Rana altaa", "Bufo e", "bufo é", "Bufo ", "Buf", "b", "ba", "", None, "ab", "ab"]
    got = {r["typed"]: tuple(r)[1:] for r in match_names(spark.createDataFrame([(t,) for t in typed], "typed string"), taxonomy).collect()}
    assert got == {
        "Rana alba": (0, ["Rana alba"], None), "Rana alta": (0, ["Rana alta"], 2), "Rana alxa": (1, ["Rana alba", "Rana alta"], None),
        "Rana altaa": (1, ["Rana alta"], 2), "Bufo e": (1, ["Bufo é"], 4), "bufo é": (1, ["Bufo é"], 4), "Bufo ": (1, ["Bufo é"], 4),
        "Buf": (None, [], None), "b": (1, ["ab", "𝒳b"], None), "ba": (None, [], None), "": (None, [], None), "ab": (0, ["ab"], 7)}


def test_removals_of_names_are_not_broadcast(spark, scratch):
    make_inputs(spark, taxref=[taxon(k) for k in range(1, 9)]).taxonomy.write.parquet(f"{scratch}/taxa")
    taxonomy = spark.read.parquet(f"{scratch}/taxa")  # of known, small size
    matched = match_names(taxonomy.selectExpr("concat(LB_NOM, '0') as typed"), taxonomy)
    assert joins_on(matched, "key") == {"SortMergeJoin"}


def test_protections_at_the_place_of_an_observation(spark):
    dep = [("Ain", "Rhône-Alpes", "ARA"), ("Ain", "Rhône-Alpes", "ARA"), ("Nord", "", "HDF"), ("Guyane", "Guyane", "Guyane")]
    bdc = [status(1, C.NATIONAL_PROTECTION, "France", "N1"), status(1, C.NATIONAL_PROTECTION, "France métropolitaine", "N1"),
           status(1, C.REGIONAL_PROTECTION, "ARA", "B"), status(1, C.REGIONAL_PROTECTION, "Rhône-Alpes", "A"),
           status(1, C.DEPARTMENTAL_PROTECTION, "Nord", None), status(1, C.DEPARTMENTAL_PROTECTION, "", "E"),
           status(1, C.DETERMINANT, "Ain", "Z"), status(2, C.REGIONAL_PROTECTION, "Guyane", "G"), status(2, C.NATIONAL_RED_LIST, "France", "VU"),
           status(3, C.REGIONAL_PROTECTION, "HDF", "H")]
    i = make_inputs(spark, bdc=bdc * 2, dep=dep)
    seen = [(1, "Ain"), (1, "Ain"), (1, "Nord"), (2, "Ain"), (3, "Nord"), (3, "Ain"), (None, "Ain"), (9, None), (1, None)]
    rows = protect_observations(spark.createDataFrame([(*s, "x") for s in seen], "CD_REF long, department string, codes string"),
                                i.register, i.territories).collect()
    assert sorted(map(tuple, rows), key=str) == sorted([
        (1, "Ain", "x", ["A", "B", "N1"], True), (1, "Ain", "x", ["A", "B", "N1"], True), (1, "Nord", "x", ["N1"], False),
        (2, "Ain", "x", [], False), (3, "Nord", "x", ["H"], False), (3, "Ain", "x", [], False), (None, "Ain", "x", [], False),
        (9, None, "x", [], False), (1, None, "x", ["N1"], False)], key=str)


def test_statuses_of_all_taxa_are_not_broadcast(spark):
    i = make_inputs(spark, bdc=[status(1, C.NATIONAL_PROTECTION, "France", "N1")], dep=[("Ain", "Rhône-Alpes", "ARA")])
    seen = spark.createDataFrame([(1, "Ain")], "CD_REF long, department string")
    assert joins_on(protect_observations(seen, i.register, i.territories), "CD_REF") == {"SortMergeJoin"}
