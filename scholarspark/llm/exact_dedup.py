"""Exact duplicates by a radix sort from the first byte on, spread over the cluster.

All documents start in one group. Each round splits the groups by the next
bytes of the text, a digit as wide as the round allows, until a group has one
member left or its texts have ended. The digits themselves are compared, never
a digest of them, so equal groups are equal texts.

A text's length comes before its first byte. So no text of a group ends before
another, and most groups are down to one member after the first round.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarspark.settings import fresh_root

# Bytes of the first digit; each later one is 64 times as wide, up to the largest.
FIRST_DIGIT = 64
LARGEST_DIGIT = 1 << 24
RESULTS = ["keep_id", "group_size", "kept"]
_ALL = 2**31 - 1


def duplicate_groups(docs: DataFrame, *, key: str = "doc_id", text: str = "text", columns: list[str] | None = None) -> DataFrame:
    """Every row of ``docs`` with ``keep_id``, ``group_size`` and ``kept``, by equal texts.

    Exactly one row of each group is ``kept``: that with the largest ``key``,
    whose key is the group's ``keep_id``. Of rows that share this key and the
    text, any single one stays. A null key counts as smaller than all others.
    Texts are equal if all their bytes are; null counts as empty. ``columns``
    (by default all) are returned with each row and otherwise left alone; what a
    caller doesn't need, above all the text, is best left out. Columns named like
    a result are replaced by it. An empty table gives an empty result. ``docs`` is read twice and must return the same rows
    both times, as a stored table does.

    A text of length n takes part in about log64(n / 64) rounds, and in one for
    each 16 MB beyond the first. Large groups are counted before the shuffle; a
    row meets its group's count in a join, which Spark splits where one group is large.
    """
    spark, root = docs.sparkSession, fresh_root(docs.sparkSession, "exact_dedup")
    names = docs.columns if columns is None else columns
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = docs.select(F.col(key).alias("key"), F.struct(F.lit(0).alias("__none"), *names).alias("row"), F.lit(0).cast("long").alias("group"), F.octet_length(body).alias("left"), body.alias("rest"))
    settled, width = [], FIRST_DIGIT
    while True:
        number = len(settled)
        cut = rows.select("key", "row", "group", "left", F.substring("rest", 1, width).alias("digit"), F.substring("rest", width + 1, _ALL).alias("rest"))
        # A new group's number and a row's place are given in the write, so every later read sees the same ones.
        groups = cut.groupBy("group", "left", "digit").count().where("count > 1").select("group", "left", "digit", F.monotonically_increasing_id().alias("next"))
        groups.write.parquet(f"{root}/groups/{number}")
        # A merge join at every size: a broadcast would fit small tables alone, and Spark splits large groups in this one.
        split = cut.join(spark.read.parquet(f"{root}/groups/{number}").hint("merge"), ["group", "left", "digit"], "left")
        goes_on = F.col("next").isNotNull() & (F.col("left") > width)
        split.select(
            "key", "row", F.col("next").alias("group"), (F.col("left") - width).alias("left"), F.when(goes_on, F.col("rest")).alias("rest"),
            goes_on.alias("goes_on"), F.monotonically_increasing_id().alias("place"),
        ).write.parquet(f"{root}/rows/{number}")
        written = spark.read.parquet(f"{root}/rows/{number}")
        settled.append(written.where("not goes_on").select("key", "row", F.lit(number).alias("round"), "group", "place"))
        rows = written.where("goes_on")
        if rows.isEmpty():
            break
        width = min(width * 64, LARGEST_DIGIT)
    done = reduce(DataFrame.unionByName, settled)
    same = done.where("group is not null")
    best = same.groupBy("round", "group").agg(F.max(F.struct("key", "place")).alias("best"), F.count("*").alias("size"))
    best.write.parquet(f"{root}/best")
    found = same.join(spark.read.parquet(f"{root}/best"), ["round", "group"]).select("row", F.col("best.key").alias("keep_id"), F.col("size").alias("group_size"), (F.col("place") == F.col("best.place")).alias("kept"))
    alone = done.where("group is null").select("row", F.col("key").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"))
    return alone.unionByName(found).select(*[F.col("row")[c].alias(c) for c in names if c not in RESULTS], *RESULTS)
