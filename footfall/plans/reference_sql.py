"""Reference SQL (DuckDB dialect) for the jobs, one ``.sql`` file per job.

Each file states what a job returns over the raw tables, written
independently of the Spark plan (brute-force windows, range joins, JSON
functions), so tests can compare the two.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "sql"


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
