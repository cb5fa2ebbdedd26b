"""DataFrame plans: each function takes input DataFrames and returns a lazy result.

Beside some plan modules lie ``<query>.sql`` files: DuckDB statements over the
input tables (registered as views under their table names) that state what
the query of the same name returns.  The tests run both and compare them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The DuckDB statement that states what query ``name`` returns."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of the queries that have a reference statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
