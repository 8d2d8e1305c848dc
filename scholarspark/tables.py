"""Input tables: one Parquet file or folder per table under a data root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ENTITY_TABLES = {
    "works": "work_records",
    "authors": "author_records",
    "sources": "source_records",
    "institutions": "institution_records",
    "concepts": "concept_records",
    "publishers": "publisher_records",
}
RANKINGS = "ranking_rows"
COUNTRIES = "country_list"
PAGES = "fetched_pages"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def records(spark: SparkSession, root: str, kind: str, before: str | None = None) -> DataFrame:
    """Snapshot records of one entity kind (``works``, ``authors``, ...).

    With ``before`` (yyyy-mm-dd), only those of snapshot files that are dated and older.
    """
    df = load(spark, root, ENTITY_TABLES[kind])
    if before is None:
        return df
    date = F.regexp_extract("snapshot_path", r"updated_date=(\d{4}-\d{2}-\d{2})", 1)
    return df.where((date != "") & (date < before))
