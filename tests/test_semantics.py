"""Hand-worked cases for the rules of the consolidation that are easy to get wrong.

All names, ids, codes and remarks below are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from frames import make_inputs, status, taxon
from taxastat import config as C
from taxastat.operators import national, regional

FR = "France"
CENTRE, BRETAGNE, PACA, RHONE = "Centre", "Bretagne", C.PACA_REGION, "Rhône-Alpes"
TERRITORIES = [
    ("Cher", CENTRE, "Centre-Val de Loire"),
    ("Indre", CENTRE, "Centre-Val de Loire"),
    ("Finistère", BRETAGNE, BRETAGNE),
    ("Var", PACA, PACA),
    ("Ain", RHONE, C.AURA_REGION),
    ("Paris", "Île-de-France", "Île-de-France"),
]
BEETLE = dict(ordre="Coleoptera")


def by_key(df, key="CD_REF"):
    return {r[key]: r.asDict() for r in df.collect()}


def region_rows(df):
    return {(r["REGION"], r["CD_REF"]): r.asDict() for r in df.collect()}


def test_order_survives_repartitioning(spark):
    codes = [f"c{i}" for i in range(40)]
    inputs = make_inputs(spark, taxref=[taxon(1, **BEETLE)],
                         bdc=[status(1, C.NATIONAL_PROTECTION, FR, c) for c in codes])
    inputs.frames["bdc"] = inputs.frames["bdc"].repartition(7)
    assert by_key(national.national_protection(inputs.register))[1]["PN"] == ", ".join(codes)


def test_bird_filter_drops_missing_class_but_keeps_empty_class(spark):
    rows = [
        status(1, C.NATIONAL_RED_LIST, FR, "VU", classe=None),
        status(1, C.NATIONAL_RED_LIST, FR, "EN", classe=""),
        status(1, C.NATIONAL_RED_LIST, FR, "CR", classe="Aves"),
        status(2, C.NATIONAL_RED_LIST, FR, "LC", classe=None),
    ]
    out = by_key(national.national_red_list(make_inputs(spark, bdc=rows).register))
    assert out[1]["LRN"] == "EN"
    assert 2 not in out


def test_directive_codes_are_distinct_but_remarks_repeat(spark):
    rows = [status(1, C.HABITATS_DIRECTIVE, FR, c, remark=r) for c, r in
            [("CDH2", "x"), ("CDH4", ""), ("CDH2", "x"), (None, None), (None, "y")]]
    out = by_key(national.habitats_directive(make_inputs(spark, bdc=rows).register))[1]
    assert out["DH"] == "CDH2, CDH4, NA"
    assert out["DH_det"] == "x, x, y"


def test_national_scope_is_the_two_national_territories(spark):
    rows = [
        status(1, C.NATIONAL_PROTECTION, "France métropolitaine", "A"),
        status(1, C.NATIONAL_PROTECTION, "Guyane", "B"),
        status(1, C.NATIONAL_PROTECTION, FR, "C"),
    ]
    assert by_key(national.national_protection(make_inputs(spark, bdc=rows).register))[1]["PN"] == "A, C"


def test_departmental_entries_repeat_per_row_unless_corrected(spark):
    rows = [
        status(5, C.DEPARTMENTAL_PROTECTION, "Cher", "A", remark="r"),
        status(5, C.DEPARTMENTAL_PROTECTION, "Indre", "C"),
        status(5, C.DEPARTMENTAL_PROTECTION, "Cher", "B", remark=""),
        status(5, C.DEPARTMENTAL_PROTECTION, "Département inconnu", "D"),
    ]
    inputs = make_inputs(spark, dep=TERRITORIES, bdc=rows)
    repeated = region_rows(regional.departmental_protection(inputs.register, inputs.territories))
    assert repeated[(CENTRE, 5)]["PD"] == "Cher : A , B, Cher : A , B, Indre : C"
    assert repeated[(CENTRE, 5)]["PD_det"] == "r, r"
    once = region_rows(regional.departmental_protection(inputs.register, inputs.territories, repeat_entries=False))
    assert once[(CENTRE, 5)]["PD"] == "Cher : A , B, Indre : C"
    assert once[(CENTRE, 5)]["PD_det"] == "r"
    assert len(repeated) == 1


def test_region_sharing_its_parent_name_counts_a_status_once(spark):
    rows = [
        status(3, C.REGIONAL_PROTECTION, BRETAGNE, "PR1"),
        status(3, C.REGIONAL_PROTECTION, "Centre-Val de Loire", "PR2"),
        status(3, C.REGIONAL_PROTECTION, CENTRE, "PR3"),
        status(3, C.REGIONAL_PROTECTION, "Cher", "PR4"),
    ]
    inputs = make_inputs(spark, dep=TERRITORIES, bdc=rows)
    out = region_rows(regional.regional_protection(inputs.register, inputs.territories))
    assert out[(BRETAGNE, 3)]["PR"] == "PR1"
    assert out[(CENTRE, 3)]["PR"] == "PR2, PR3"


def test_determinant_species_reach_regions_through_departments(spark):
    rows = [
        status(4, C.DETERMINANT, "Cher", "D", remark="wet"),
        status(4, C.DETERMINANT, "Centre-Val de Loire", "D", remark="wet"),
        status(4, C.DETERMINANT, CENTRE, "D", remark="dry"),
        status(4, C.DETERMINANT, "Nowhere", "D", remark="lost"),
    ]
    inputs = make_inputs(spark, dep=TERRITORIES, bdc=rows)
    out = region_rows(regional.determinant_species(inputs.register, inputs.territories))
    assert out == {(CENTRE, 4): {"REGION": CENTRE, "CD_REF": 4, "ZNIEFF": "Oui", "ZNIEFF_det": "wet ; dry"}}


def test_whole_number_ids(spark):
    values = ["123", "123.0", " 123 ", "1e+05", "x", "", "12.5", None, "à compléter", "-4",
              "12d", "0x1p3", "9007199254740993.0", "99999999999999999999"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(regional.whole_number_id(F.col("v"))).collect()]
    assert got == [123, 123, 123, 100000, None, None, None, None, None, -4, None, None, 9007199254740993, None]
