"""Gapless row numbers for tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarspark.operators.components import saved

_WIDTH = 33  # bits that monotonically_increasing_id leaves to the row's place in its partition


def numbered(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` with a column ``name`` that counts from 0 in their present order, without gaps.

    Rows are numbered within their partition and written once; only the
    partitions' sizes, not the rows, are summed up on the driver. An ordered
    table therefore gets its ranks without any task seeing more than its share.
    """
    spark = rows.sparkSession
    written = saved(rows.withColumn(name, F.monotonically_increasing_id()))
    part = F.shiftright(F.col(name), _WIDTH)
    sizes = dict(written.groupBy(part.alias("part")).count().collect())
    begins, before = [], 0
    for p in range(max(sizes, default=-1) + 1):
        begins.append(before)
        before += sizes.get(p, 0)
    if len(begins) < 2:
        return written
    begin = F.broadcast(spark.createDataFrame(list(enumerate(begins)), "__part long, __begin long"))
    return written.join(begin, part == F.col("__part")).withColumn(name, F.col("__begin") + F.col(name).bitwiseAND((1 << _WIDTH) - 1)).drop("__part", "__begin")
