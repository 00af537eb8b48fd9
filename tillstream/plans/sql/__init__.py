"""Each query stated in plain SQL over the order tables (registered as views under their table
names), as an independent statement of what the Spark job must return.  Tests run these in
DuckDB and compare with the jobs.  Wall-clock columns (``processed_at`` and the like) have no
fixed value, so queries that return them have no SQL here.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def available() -> list[str]:
    """Names of the queries stated in SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))


def sql_text(name: str) -> str:
    """The SQL of query ``name``: the shared pipeline steps, then the query's own select."""
    body = (_HERE / f"{name}.sql").read_text()
    if name in ("round_money",):
        return body
    return (_HERE / "_prelude.sql").read_text() + body
