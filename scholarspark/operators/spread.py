"""Shuffles whose tasks stay of one size however large the table is."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession

# Rows that one task should take: some hundred MB when they are hashed or sorted.
TASK_ROWS = 1_000_000


def parts_for(spark: SparkSession, rows: int) -> int:
    """Tasks for ``rows`` rows, at least the session's number of shuffle partitions."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), ceil(rows / TASK_ROWS))


def spread(df: DataFrame, rows: int, *columns: str) -> DataFrame:
    """``df`` dealt out by ``columns``, ahead of an operation that needs equal ones together; it has about ``rows`` rows.

    The session's number of shuffle partitions is fixed, so with it alone each
    task would grow with the table. While it suffices, ``df`` is left to Spark's
    own shuffle, which sums up repeats first and can split skewed joins.
    """
    parts = parts_for(df.sparkSession, rows)
    return df.repartition(parts, *columns) if rows > parts_for(df.sparkSession, 0) * TASK_ROWS else df
