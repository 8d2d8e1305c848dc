"""Connected components of a link table too large for one machine, and tables saved between steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarspark.settings import checkpoint_root


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so later reads neither recompute it nor depend on one executor."""
    root = checkpoint_root(df.sparkSession)
    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(root)
    return df.checkpoint()


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """For rows (a, b) of both ends, the smallest neighbour of each ``a``, itself included."""
    return pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked value to the smallest value that it reaches.

    ``links`` has two columns of one orderable type; direction, repeats,
    self-links and nulls don't matter. Returns (``node``, ``root``) for every
    value in a link with another one, and nothing for an empty table.

    Each round hangs larger neighbours, then smaller ones, below the smallest
    neighbour. Every step is a minimum by key and a join back, so a value with
    very many links is summed up before the shuffle and never gathered.
    """
    a, b = links.columns
    edges = saved(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Larger neighbours go below the smallest neighbour of the value between.
        large = both.join(_to_smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # A value and its smaller neighbours go below the smallest of them.
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e")).select("e.*")
        edges = saved(small.where("a > b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        state = now
