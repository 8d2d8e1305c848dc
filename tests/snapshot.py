"""Writing small hand-built snapshots with the same schemas as the sample tables."""

from __future__ import annotations

from pyspark.sql.types import ArrayType, StructType

TABLES = [
    "work_records", "author_records", "source_records", "institution_records", "concept_records",
    "publisher_records", "ranking_rows", "country_list", "fetched_pages",
]
PREFIX = "https://scholar.test/"


def ent(letter: str, n) -> str:
    return f"{PREFIX}{letter}{n}"


def _fill(value, dtype):
    if value is None:
        return None
    if isinstance(dtype, StructType):
        return tuple(_fill(value.get(f.name) if isinstance(value, dict) else None, f.dataType) for f in dtype.fields)
    if isinstance(dtype, ArrayType):
        return [_fill(v, dtype.elementType) for v in value]
    return value


def write_snapshot(spark, schema_root: str, out: str, rows: dict[str, list[dict]]) -> str:
    """Write every table under ``out`` (absent ones empty), schemas taken from ``schema_root``."""
    for t in TABLES:
        schema = spark.read.parquet(f"{schema_root}/{t}.parquet").schema
        data = [_fill(r, schema) for r in rows.get(t, [])]
        spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(f"{out}/{t}.parquet")
    return out
