"""Sketch-based register statistics stay within their stated error bounds.

The exact figures come from DuckDB over the same Parquet files, with the
register's text trimmed as the jobs trim it.
"""

from collections import defaultdict

import duckdb
import pytest

from conftest import data_dir
from taxastat import jobs
from taxastat.config import TRIM_CHARS
from taxastat.sources.tables import table_path

FOLDERS = ["sf0.001", "sf0.01", "odd"]


def _trimmed(column: str) -> str:
    chars = " || ".join(f"chr({ord(c)})" for c in TRIM_CHARS)
    return f"trim({column}, {chars})"


def exact(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute(
        f"CREATE VIEW reg AS SELECT CD_REF, {_trimmed('LB_TYPE_STATUT')} AS t, {_trimmed('LB_ADM_TR')} AS a "
        f"FROM read_parquet('{table_path(root, 'bdc')}')"
    )
    rows = con.execute(sql).fetchall()
    con.close()
    return rows


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_taxa_per_territory_within_five_percent(spark, folder):
    root = data_dir(folder)
    truth = {(t, a): n for t, a, n in exact(root, "SELECT t, a, count(DISTINCT CD_REF) FROM reg GROUP BY t, a")}
    got = {(r.LB_TYPE_STATUT, r.LB_ADM_TR): r.n_taxa_approx for r in jobs.approx_taxa_per_territory_job(spark, root).collect()}
    assert set(got) == set(truth)
    for key, n in truth.items():
        if n < 100:
            assert got[key] == n, key
        else:
            assert abs(got[key] - n) <= 0.05 * n, key


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_taxa_are_all_found_with_close_counts(spark, folder):
    root = data_dir(folder)
    counts = dict(exact(root, "SELECT CD_REF, count(*) FROM reg GROUP BY CD_REF"))
    total = sum(counts.values())
    got = {r.CD_REF: (r.n_rows_approx, r.share) for r in jobs.heavy_taxa_approx_job(spark, root).collect()}
    assert {k for k, n in counts.items() if n >= 0.001 * total} <= set(got)
    for ref, (n, share) in got.items():
        assert counts[ref] >= 0.0005 * total
        assert abs(n - counts[ref]) <= 0.0005 * total
        assert share == pytest.approx(n / total)


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantiles_of_rows_per_taxon_within_one_percent_of_rank(spark, folder):
    root = data_dir(folder)
    per_type = defaultdict(list)
    for t, n in exact(root, "SELECT t, count(*) FROM reg GROUP BY t, CD_REF"):
        per_type[t].append(n)
    got = {r.LB_TYPE_STATUT: r for r in jobs.approx_statuses_per_taxon_quantiles_job(spark, root).collect()}
    assert set(got) == set(per_type)
    for t, values in per_type.items():
        c = sorted(values)
        size = len(c)
        slack = max(1.0, 0.01 * size)
        row = got[t]
        assert row.max == c[-1]
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            low = sum(1 for x in c if x < v)
            high = sum(1 for x in c if x <= v) - 1
            assert high >= low, (t, q, v)
            target = q * size
            nearest = min(max(target, low), high)
            assert abs(nearest - target) <= slack, (t, q, v)
