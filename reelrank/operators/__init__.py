"""DataFrame-to-DataFrame operators, and DuckDB reference SQL for testing them.

Each ``sql/<name>.sql`` file states in plain SQL what the operator of the same
name computes over the tables (registered as views under their table names).
The test suite runs both and compares them; the SQL is never used to compute
results in the library.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql_names() -> list[str]:
    """Names of the operators that have reference SQL."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The reference SQL text for operator ``name``."""
    return (_SQL_DIR / f"{name}.sql").read_text()
