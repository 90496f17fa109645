"""Reference SQL of the jobs, for DuckDB over views named after the input tables.

Each ``<query>.sql`` file beside the code of its query continues the ``WITH``
clause of ``inputs.sql``, which numbers and trims the inputs as the jobs do.
"""

from __future__ import annotations

from pathlib import Path

PACKAGE = Path(__file__).resolve().parent
PRELUDE = PACKAGE / "inputs.sql"


def _compose(body: str) -> str:
    body = body.strip()
    prelude = PRELUDE.read_text().strip()
    if body.startswith(","):
        return f"{prelude}\n{body}"
    return f"{prelude}\n, _result AS (\n{body}\n)\nSELECT * FROM _result"


def reference_sql(name: str) -> str:
    """The full SQL text for one query name."""
    matches = [p for p in PACKAGE.rglob(f"{name}.sql") if p != PRELUDE]
    if not matches:
        raise KeyError(name)
    return _compose(matches[0].read_text())


def oracle_queries() -> dict[str, str]:
    return {p.stem: _compose(p.read_text()) for p in sorted(PACKAGE.rglob("*.sql")) if p != PRELUDE}
