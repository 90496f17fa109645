"""Naturalist groups: the first of sixteen ordered lineage rules that holds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from taxastat.functions.sqltext import quoted_name, sql_literal

# The sixteen rules in order: (label, conditions). A condition is
# (column, operator, value) with operator "==", "!=" or "in". All conditions of
# a rule must hold; a comparison with a missing value does not hold.
GROUP_RULES = [
    ("Flore", [("REGNE", "==", "Plantae")]),
    ("Orthoptères", [("ORDRE", "==", "Orthoptera")]),
    ("Mammifères", [("CLASSE", "==", "Mammalia"), ("ORDRE", "!=", "Chiroptera"), ("HABITAT", "in", [3, 8])]),
    ("Coléoptères", [("ORDRE", "==", "Coleoptera")]),
    ("Odonates", [("ORDRE", "==", "Odonata")]),
    ("Amphibiens", [("CLASSE", "==", "Amphibia")]),
    ("Avifaune", [("CLASSE", "==", "Aves")]),
    ("Reptiles", [("GROUP2_INPN", "==", "Reptiles")]),
    ("Lépidoptères", [("ORDRE", "==", "Lepidoptera")]),
    ("Chiroptères", [("ORDRE", "==", "Chiroptera")]),
    ("Fonge", [("REGNE", "==", "Fungi")]),
    ("Poissons", [("GROUP2_INPN", "==", "Poissons")]),
    ("Mollusques", [("GROUP1_INPN", "==", "Mollusques")]),
    ("Crustacés", [("GROUP2_INPN", "==", "Crustacés")]),
    ("Araignées", [("GROUP3_INPN", "==", "Araignées")]),
    ("Ephémères", [("ORDRE", "==", "Ephemeroptera")]),
]

GROUP_LABELS = [label for label, _ in GROUP_RULES]


def _condition(column: str, op: str, value) -> str:
    c = quoted_name(column)
    if op == "==":
        return f"{c} = {sql_literal(value)}"
    if op == "!=":
        return f"{c} <> {sql_literal(value)}"
    if op == "in":
        return f"{c} IN ({', '.join(sql_literal(v) for v in value)})"
    raise ValueError(f"unknown operator {op!r}")


def group_of(rules=GROUP_RULES) -> Column:
    """Label of the first rule whose conditions all hold, else null.

    A rule whose test is unknown (a null compared) does not hold, exactly as a
    false one, so the next rule is tried. Expects blanks already made null.
    The rules become one SQL CASE expression.
    """
    branches = " ".join(
        f"WHEN {' AND '.join(_condition(*c) for c in conditions)} THEN {sql_literal(label)}"
        for label, conditions in rules
    )
    return F.expr(f"CASE {branches} END")
