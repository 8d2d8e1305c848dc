"""Dense, stable integer ids for entity keys.

A map is a table ``(key BIGINT, id BIGINT)``. Distinct keys are numbered
1, 2, 3, ... in ascending key order; 0 stays reserved for a NULL key and is
never stored. Extending a map keeps every existing id and numbers only the
unseen keys, ascending, after the map's largest id.

A stored map is split by key range, so an extension reads only the files of
ranges that hold a key of its own.

Numbering avoids a global single-task ``row_number``: keys are grouped into
fixed-width key ranges, each range is counted, a running sum over that small
count table gives each range its offset, and a ``row_number`` inside each
range (bounded by the range width) finishes the id.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scholarspark.functions.ids import entity_key, has_prefix
from scholarspark.sources.files import NameTaken, names, publish

# Keys are numbered inside fixed-width key ranges; a range never holds more
# distinct keys than its width, so every per-range task is bounded. Range
# counts are summed in two levels (ranges of ranges), so even a sparse key
# space with very many ranges needs no single task over all of them.
RANGE_WIDTH = 1 << 20
RANGES_PER_GROUP = 1 << 12
# Keys of one folder of a stored map: up to some hundred MB.
STORED_RANGE = 1 << 24


def entity_keys(df: DataFrame, prefix: str, id_col: str = "id") -> DataFrame:
    """Distinct integer keys of the prefixed ids in ``df`` (all rows, no filter)."""
    k = entity_key(F.col(id_col), prefix).alias("key")
    return df.select(k).where(F.col("key").isNotNull()).distinct()


def number_keys(keys: DataFrame, base: int = 0) -> DataFrame:
    """``(key, id)`` with ids base+1, base+2, ... in ascending order of the distinct keys."""
    ranged = keys.select("key").distinct().withColumn("_r", F.floor(F.col("key") / F.lit(RANGE_WIDTH)).cast("bigint"))
    in_range = Window.partitionBy("_r")
    numbered = ranged.withColumn("_i", F.row_number().over(in_range.orderBy("key"))).withColumn("_n", F.count(F.lit(1)).over(in_range))
    counts = numbered.where(F.col("_i") == 1).select("_r", "_n", F.floor(F.col("_r") / F.lit(RANGES_PER_GROUP)).cast("bigint").alias("_g"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    in_group = counts.withColumn("_in", F.coalesce(F.sum("_n").over(before.partitionBy("_g").orderBy("_r")), F.lit(0)))
    groups = counts.groupBy("_g").agg(F.sum("_n").alias("_gn"))
    group_off = groups.select("_g", F.coalesce(F.sum("_gn").over(before.orderBy("_g")), F.lit(0)).alias("_go"))
    offsets = in_group.join(group_off, "_g").select("_r", (F.col("_go") + F.col("_in")).alias("_off"))
    return numbered.join(offsets, "_r").select("key", (F.lit(base) + F.col("_off") + F.col("_i")).cast("bigint").alias("id"))


def dense_id_map(records: DataFrame, prefix: str, id_col: str = "id") -> DataFrame:
    """The map a fresh run builds from ``records``."""
    return number_keys(entity_keys(records, prefix, id_col))


def map_ids(df: DataFrame, column: str, id_map: DataFrame, prefix: str, out: str | None = None) -> DataFrame:
    """Replace a URL id column by its dense id; NULL, foreign and unknown keys drop out."""
    return map_keys(df.withColumn(column, entity_key(F.col(column), prefix)), column, id_map, out)


def map_keys(df: DataFrame, column: str, id_map: DataFrame, out: str | None = None) -> DataFrame:
    """Replace a column of integer keys by dense ids; NULL and unknown keys drop out."""
    m = id_map.select(F.col("key").alias(column), F.col("id").alias("_dense"))
    return df.join(m, column).drop(column).withColumnRenamed("_dense", out or column)


def audit_mapping(df: DataFrame, column: str, id_map: DataFrame, prefix: str) -> DataFrame:
    """One row of mapping outcomes for ``column``: rows, mapped, null, foreign, unknown."""
    m = id_map.select(F.col("key").alias("_key"), F.lit(True).alias("_hit"))
    c = F.col(column)
    keyed = df.select(c.alias("_v"), entity_key(c, prefix).alias("_key"))
    j = keyed.join(m, "_key", "left")
    v = F.col("_v")
    pref = has_prefix(v, prefix)
    return j.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_hit").isNotNull()).alias("mapped"),
        F.count_if(v.isNull()).alias("null_keys"),
        F.count_if(v.isNotNull() & ~pref).alias("foreign_keys"),
        F.count_if(pref & F.col("_hit").isNull()).alias("unknown_keys"),
    )


class IdMapMissError(RuntimeError):
    """A required id did not map."""


def check_audit(audit_row, column: str, strict: bool, warn: bool = False) -> None:
    """Fail (``strict``) or warn if a value of ``column`` didn't map. A NULL refers to nothing and so is no miss."""
    misses = audit_row["rows"] - audit_row["mapped"] - audit_row["null_keys"]
    if misses and strict:
        raise IdMapMissError(f"{misses} of {audit_row['rows']} values of {column} did not map")
    if misses and warn:
        import warnings

        warnings.warn(f"{misses} of {audit_row['rows']} values of {column} did not map", stacklevel=2)


def _steps(spark: SparkSession, map_path: str) -> int:
    """How many extensions the map at ``map_path`` has had."""
    return sum(n.startswith("step=") for n in names(spark, map_path))


def _publish(spark: SparkSession, written: str, final: str) -> None:
    try:
        publish(spark, written, final)
    except NameTaken as error:
        raise MapWriterBusy(str(error)) from error


class MapWriterBusy(RuntimeError):
    """Another run extended the map at the same time."""


def read_map(spark: SparkSession, map_path: str, keys: DataFrame | None = None) -> DataFrame:
    """A persisted map as (``key``, ``id``); with ``keys``, only the files whose key range holds one of them."""
    stored = spark.read.schema("key BIGINT, id BIGINT, step INT, key_range BIGINT").parquet(map_path)
    if keys is not None:
        # One value for 16 million possible keys: a short list, however many keys there are.
        wanted = [r[0] for r in keys.select(_stored_range()).distinct().collect()]
        stored = stored.where(F.col("key_range").isin(wanted))
    return stored.select("key", "id")


def _stored_range():
    return F.floor(F.col("key") / F.lit(STORED_RANGE)).cast("bigint").alias("key_range")


def _largest_id(spark: SparkSession, map_path: str, steps: int) -> int:
    """Ids rise from step to step, so the last step that has any holds the largest."""
    for step in reversed(range(steps)):
        top = spark.read.schema("id BIGINT").parquet(f"{map_path}/step={step:06d}").agg(F.max("id")).first()[0]
        if top is not None:
            return int(top)
    return 0


def extend_id_map(spark: SparkSession, map_path: str, keys: DataFrame) -> DataFrame:
    """Add unseen ``keys`` to the persisted map at ``map_path`` and return the whole map.

    Existing ids never change. New keys are numbered ascending after the
    map's largest id. Each extension is written aside and then moved into the
    map as its next step, so a run that breaks off leaves the map as it was,
    and of two runs that extend it at once, one fails and can be repeated. If
    all keys are known, the map gets no new step.
    """
    steps, top = _steps(spark, map_path), 0
    unseen = keys.select("key").distinct()
    if steps:
        top = _largest_id(spark, map_path, steps)
        unseen = unseen.join(read_map(spark, map_path, unseen).select("key"), "key", "left_anti")
    aside = f"{map_path}/_new-{uuid.uuid4().hex}"
    new = number_keys(unseen, base=top).withColumn("key_range", _stored_range())
    # A task takes some key ranges of the numbering, so a folder may hold several files.
    new.repartition("key_range", F.floor(F.col("key") / F.lit(RANGE_WIDTH))).sortWithinPartitions("key_range", "key").write.partitionBy("key_range").option("compression", "zstd").parquet(aside)
    if not steps or any("=" in n for n in names(spark, aside)):
        _publish(spark, aside, f"{map_path}/step={steps:06d}")
    return read_map(spark, map_path)
