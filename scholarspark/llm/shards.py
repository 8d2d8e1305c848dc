"""Balanced shards by vector bin packing.

Documents with the same text form a group and stay in one shard, unless the
group alone would fill a good part of one. Shards are balanced in bytes, tokens
and rows together: each group goes where the dot product of its size with the
shard's free capacity is highest, largest groups first.

There are as many groups as texts, so small ones are packed together: hashed
into a fixed number of units, a few hundred for each shard. The units' sizes
are all that the packing on the driver sees, however large the corpus is.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scholarspark.operators.components import saved

UNITS_PER_SHARD = 256
# A group of more than this share of a shard, in any of the sizes, is split.
LARGEST_GROUP = 0.25
SIZES = ["size", "tokens", "rows"]


def pack(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each unit; ``sizes`` has a row for each unit and a column for each kind of size."""
    share = sizes / np.maximum(1, sizes.sum(axis=0)) * shards
    free = np.ones((shards, sizes.shape[1]))
    out = np.zeros(len(sizes), np.int64)
    for unit in np.argsort(-share.max(axis=1), kind="stable"):
        out[unit] = np.argmax(free @ share[unit])
        free[out[unit]] -= share[unit]
    return out


def assign_shards(docs: DataFrame, *, shards: int = 24, key: str = "doc_id", text: str = "text", row_bytes: int = 8) -> DataFrame:
    """(``key``, ``size``, ``text_crc32``, ``shard``, ``slot``) of every row.

    ``size`` is the text's length in UTF-8 bytes plus ``row_bytes``, tokens are
    words between white space, and ``slot`` numbers the rows of a shard from 0
    without gaps. A null text counts as empty.
    """
    spark = docs.sparkSession
    body = F.coalesce(F.col(text), F.lit(""))
    rows = saved(docs.select(
        F.col(key), (F.octet_length(body) + row_bytes).cast("long").alias("size"), F.crc32(body.cast("binary")).alias("text_crc32"),
        F.xxhash64(body).alias("group"), F.size(F.split(body, r"\s+")).cast("long").alias("tokens"), F.lit(1).cast("long").alias("rows")))
    total = rows.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in SIZES]).first()
    units = shards * UNITS_PER_SHARD
    # Parts of an even split, so that none exceeds the largest size allowed; few groups can be that large.
    parts = F.ceil(F.greatest(*[F.col(c) / max(1, total[c]) for c in SIZES]) * shards / LARGEST_GROUP)
    large = rows.groupBy("group").agg(*[F.sum(c).alias(c) for c in SIZES]).select("group", parts.alias("parts")).where("parts > 1").collect()
    first, known = units, []
    for group, n in large:
        known.append((group, int(n) * 8, first))
        first += int(n) * 8
    split = spark.createDataFrame(known, "group long, parts long, first long")
    spread = F.pmod(F.xxhash64(key, F.lit(1)), F.col("parts"))
    placed = rows.join(F.broadcast(split), "group", "left").withColumn("unit", F.coalesce(F.col("first") + spread, F.pmod("group", F.lit(units))))
    sums = placed.groupBy("unit").agg(*[F.sum(c).alias(c) for c in SIZES]).orderBy("unit").collect()
    sizes = np.array([[u[c] for c in SIZES] for u in sums], float).reshape(-1, len(SIZES))
    shard = pack(sizes, shards)
    begins, filled = [], np.zeros(shards, np.int64)
    for unit, s in zip(sums, shard):
        begins.append((unit["unit"], int(s), int(filled[s])))
        filled[s] += unit["rows"]
    where = spark.createDataFrame(begins, "unit long, shard int, begin long")
    number = F.row_number().over(Window.partitionBy("unit").orderBy(key, "text_crc32"))
    return placed.withColumn("number", number).join(F.broadcast(where), "unit").select(key, "size", "text_crc32", "shard", (F.col("begin") + F.col("number") - 1).alias("slot"))
