"""Reference SQL (DuckDB dialect) stating what some operators return.

Each ``<name>.sql`` file is a self-contained query over views named after
the feed tables. The test suite runs them in DuckDB and compares the rows
with the Spark operators; they share no code with the operators.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """Text of ``<name>.sql``."""
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all reference queries."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
