"""Compare a Spark result with the reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

from collections import Counter

import duckdb

from taxastat.oracle import reference_sql
from taxastat.sources.tables import PREVIOUS_REGISTER, PREVIOUS_TAXONOMY, TABLES, table_path


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in [*TABLES, PREVIOUS_REGISTER, PREVIOUS_TAXONOMY]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    con.close()
    return cols, rows


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def differences(df, root: str, name: str, limit: int = 5) -> list[str]:
    """Human-readable differences between the DataFrame and the reference SQL (empty if equal)."""
    scols, srows = spark_rows(df)
    dcols, drows = duckdb_rows(root, reference_sql(name))
    out = []
    if scols != dcols:
        out.append(f"columns differ: {scols} vs {dcols}")
        return out
    s, d = Counter(srows), Counter(drows)
    only_s, only_d = s - d, d - s
    for r in list(only_s)[:limit]:
        out.append(f"only in Spark: {r}")
    for r in list(only_d)[:limit]:
        out.append(f"only in SQL: {r}")
    if only_s or only_d:
        out.append(f"rows: spark {len(srows)}, sql {len(drows)}; {sum(only_s.values())} vs {sum(only_d.values())} unmatched")
    return out
