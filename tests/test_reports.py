"""Reports that join the published tables back to the inputs.

Hand-built rows cover the edge cases; on the test tables each report equals a
plain Python computation over the published tables it summarises.
"""

from collections import Counter

import pytest

from conftest import data_dir
from frames import make_inputs, status, taxon
from taxastat import jobs
from taxastat.operators import quality, taxonomy
from taxastat.plans import reports

DEPT = "Protection départementale"


def test_department_group_counts_distinct_published_taxa(spark):
    inputs = make_inputs(
        spark,
        taxref=[
            taxon(1, ordre="Odonata"),
            taxon(2, ordre="Odonata"),
            taxon(3, regne="Plantae"),
            taxon(4, ordre="Odonata", fr=None),  # not present: not published
            taxon(5, ordre="Diptera"),  # no group: not published
            taxon(6, 1, ordre="Odonata"),  # synonym of 1
        ],
        bdc=[
            status(1, DEPT, "Dep A", "1"),
            status(1, DEPT, "Dep A", "2"),  # same taxon twice in one department
            status(2, DEPT, "Dep A", "1"),
            status(3, DEPT, "Dep A", "1"),
            status(3, DEPT, "Dep B", "1"),
            status(4, DEPT, "Dep A", "1"),
            status(5, DEPT, "Dep A", "1"),
            status(1, DEPT, "Département inconnu", "1"),  # no such department
            status(2, "Protection régionale", "Dep B", "1"),  # not departmental
        ],
        dep=[("Dep A", "Old", "New"), ("Dep A", "Old", "New"), ("Dep B", "Old", "New")],
    )
    out = reports.protected_taxa_by_department_group(
        inputs.register, inputs.territories, taxonomy.published_taxa(inputs.taxonomy)
    )
    got = {(r.dep, r.Groupe): r.n_taxa for r in out.collect()}
    assert got == {("Dep A", "Odonates"): 2, ("Dep A", "Flore"): 1, ("Dep B", "Flore"): 1}


def test_status_filed_under_another_id_is_reported_once_per_type(spark):
    inputs = make_inputs(
        spark,
        taxref=[taxon(10), taxon(11, 10), taxon(20), taxon(21, 20), taxon(30)],
        bdc=[
            # Name 11 is a synonym of 10, but the rows are filed under 11 itself.
            (11, 11, None, "Protection nationale", "France", None, "A", "t", None, None, None, "Animalia", "Insecta"),
            (11, 11, None, "Protection nationale", "France", None, "B", "t", None, None, None, "Animalia", "Insecta"),
            # Filed under 30 although the taxonomy says 20: 20 has its own status of this type.
            (21, 30, None, "Directive Habitat", "France", None, "A", "t", None, None, None, "Animalia", "Insecta"),
            (20, 20, None, "Directive Habitat", "France", None, "A", "t", None, None, None, "Animalia", "Insecta"),
            # Same misfiling for a type 20 lacks.
            (21, 30, None, "Directive Oiseaux", "France", None, "A", "t", None, None, None, "Animalia", "Insecta"),
            (21, 11, None, "Directive Oiseaux", "France", None, "A", "t", None, None, None, "Animalia", "Insecta"),
            # A name the taxonomy lacks cannot be resolved and is not reported.
            (99, 30, None, "Directive Oiseaux", "France", None, "A", "t", None, None, None, "Animalia", "Insecta"),
        ],
    )
    out = quality.synonym_status_loss(inputs.register, inputs.taxonomy)
    got = {(r.CD_REF, r.LB_TYPE_STATUT): (r.n_rows, r.register_refs) for r in out.collect()}
    assert got == {(10, "Protection nationale"): (2, [11]), (20, "Directive Oiseaux"): (2, [11, 30])}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_regional_red_list_matrix_equals_python_count(spark, folder):
    root = data_dir(folder)
    groups = {r.CD_NOM: r.Groupe for r in jobs.taxon_groups_job(spark, root).collect()}
    expected = Counter()
    for r in jobs.regional_red_list_job(spark, root).collect():
        if r.LRR is None:
            continue
        for category in set(r.LRR.split(", ")):
            expected[(r.REGION, groups.get(r.CD_REF), category)] += 1
    got = {(r.REGION, r.Groupe, r.category): r.n_taxa for r in jobs.regional_red_list_matrix_job(spark, root).collect()}
    assert got == dict(expected)
    assert got
