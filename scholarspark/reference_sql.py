"""DuckDB reference SQL of the queries that have one, by query name.

Each statement reads the input tables as views named after them
(``work_records``, ``ranking_rows``, ...) and returns the same rows as the
Spark job of that name.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "plans" / "sql"

QUERIES = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
