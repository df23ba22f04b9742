"""Reference SQL of the jobs whose result a query can state exactly.

Each ``sql/<job>.sql`` file is a DuckDB query over the input tables,
registered as views under their table names; tests compare each job with
its query.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
