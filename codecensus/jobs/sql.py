"""Reference SQL kept beside the jobs, one `<name>.sql` file per query.

Each file states in plain SQL (DuckDB dialect) what its job returns, over views
named after the input tables that hold both snapshots. The tests run these
statements and compare their rows with the Spark jobs' rows.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
