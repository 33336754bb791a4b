"""Result SQL (DuckDB dialect) stating what a job returns, one ``.sql`` file per query.

The statements read the source tables as views named after the tables. They are kept
beside the jobs as an executable statement of each result, and the test suite compares
every job with its statement.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def statement(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
