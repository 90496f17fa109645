"""The two-level ordered aggregation equals a plain Python computation.

Rows are random but seeded: one hot key holds a large share, values include
nulls, empty strings and repeats, and some rows feed no column. Every bucket
size, down to one row per bucket, must give the single-step answer.
"""

import random

import pytest
from pyspark.sql import functions as F

from taxastat.functions.ordered import (
    Concat,
    Flag,
    RowCount,
    concat_all,
    concat_distinct,
    concat_distinct_nonblank,
    concat_nonblank,
    ordered_aggregate,
)

VALUES = [None, "", "a", "b", "c", "NA", "a b"]


def make_rows(seed, n=400):
    rng = random.Random(seed)
    rows = []
    for ord_ in rng.sample(range(n * 3), n):
        key = 0 if rng.random() < 0.4 else rng.randint(1, 12)
        rows.append((ord_, key, rng.choice(VALUES), rng.random() < 0.6))
    return rows


def expected(rows):
    out = {}
    for key in {r[1] for r in rows}:
        mine = sorted(r for r in rows if r[1] == key)
        fed = [r[2] for r in mine if r[3]]

        def text(vals, sep=", "):
            return sep.join("NA" if v is None else v for v in vals)

        def distinct(vals):
            seen = []
            for v in vals:
                if v not in seen:
                    seen.append(v)
            return seen

        blank_free = [v for v in fed if v not in (None, "")]
        out[key] = {
            "all": text([r[2] for r in mine]),
            "fed": text(fed) if fed else None,
            "fed_distinct": text(distinct(fed)) if fed else None,
            "fed_nonblank": ", ".join(blank_free) if fed else None,
            "fed_distinct_nonblank": " ; ".join(distinct(blank_free)) if fed else None,
            "flag": "Oui" if fed else None,
            "n": len(fed),
        }
    return out


@pytest.mark.parametrize("bucket_rows", [None, 1, 7, 100, 1 << 16])
@pytest.mark.parametrize("seed", [1, 2])
def test_matches_python(spark, seed, bucket_rows):
    rows = make_rows(seed)
    df = spark.createDataFrame(rows, "ord long, k long, v string, feed boolean").repartition(5)
    feed = F.col("feed")
    result = ordered_aggregate(df, ["k"], [
        concat_all("v", "all"),
        concat_all("v", "fed", feed),
        concat_distinct("v", "fed_distinct", feed),
        concat_nonblank("v", "fed_nonblank", feed),
        concat_distinct_nonblank("v", "fed_distinct_nonblank", feed),
        Flag("flag", feed),
        RowCount("n", feed),
    ], bucket_rows=bucket_rows)
    got = {r["k"]: {c: r[c] for c in result.columns if c != "k"} for r in result.collect()}
    assert got == expected(rows)


@pytest.mark.parametrize("bucket_rows", [None, 2])
def test_separators_and_names_with_quotes_and_backslashes(spark, bucket_rows):
    rows = [(0, 1, "a", None), (1, 1, None, "x"), (2, 1, "b", "y"), (3, 2, "c", "")]
    df = spark.createDataFrame(rows, "ord long, `key col` long, v string, w string")
    result = ordered_aggregate(df, ["key col"], [
        Concat("it's", "v", sep="'\\", null_as="n'a\\"),
        Concat("dist`inct", "w", distinct=True, skip_blank=True, sep=" \\' "),
        Flag("flag's", value="O'ui"),
    ], bucket_rows=bucket_rows)
    got = {r["key col"]: (r["it's"], r["dist`inct"], r["flag's"]) for r in result.collect()}
    assert got == {1: ("a'\\n'a\\'\\b", "x \\' y", "O'ui"), 2: ("c", "", "O'ui")}
