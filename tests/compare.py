"""Comparing query results as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, Row

SQL_DIR = Path(__file__).resolve().parents[1] / "scholarspark" / "plans" / "sql"
TABLES = [
    "work_records", "author_records", "source_records", "institution_records", "concept_records",
    "publisher_records", "ranking_rows", "country_list", "fetched_pages",
]


def norm(v):
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def spark_rows(df: DataFrame) -> Counter:
    return Counter(norm(r) for r in df.collect())


def duckdb_rows(sql: str, root: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(norm(r) for r in cur.fetchall())


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only in spark ({sum((a - b).values())}): {only_a}\nonly in sql ({sum((b - a).values())}): {only_b}"
