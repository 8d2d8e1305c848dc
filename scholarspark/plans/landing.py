"""Newly landed work files: reading them, merging them into the stored works, and looking up what they cite.

The stored works are a keyed table split into id ranges, with the one valid
version of each work that counts. A refresh reads and writes the ranges that hold
a changed work, and a lookup reads those that hold a wanted id; all others are left
alone, however large the table is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarspark import settings, tables
from scholarspark.functions.codes import work_type_code
from scholarspark.functions.ids import entity_key, range_bucket
from scholarspark.operators import idmap
from scholarspark.operators.versions import with_id
from scholarspark.sources import snapshot
from scholarspark.sources.store import TableStore, pick_per_key

WORKS = "works"
# Of two versions of a work, the one with the greater values in this order counts.
VERSION_ORDER = ["snapshot_path", "cited_by_count", "publication_year", "title", "doi", "type"]


class WorkStore:
    """The stored works and their persisted id map under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.prefix = spark, settings.id_prefix(spark)
        self.store, self.map_path = TableStore(spark, f"{root}/tables"), f"{root}/id_maps/works"

    def merge(self, records: DataFrame) -> None:
        """Add work records, of any version and in any order; what is stored already changes nothing.

        ``records`` is read several times, so it should be a stored table.
        """
        keys = idmap.entity_keys(records, self.prefix)
        idmap.extend_id_map(self.spark, self.map_path, keys)
        valid = with_id(records).where((F.col("is_retracted") == F.lit(False)) & F.col("publication_year").isNotNull())
        works = idmap.map_ids(valid.select("id", *VERSION_ORDER), "id", idmap.read_map(self.spark, self.map_path, keys), self.prefix)
        works = works.select("id", *VERSION_ORDER, range_bucket(F.col("id"), settings.WORK_BUCKET).alias("id_group"))
        if self.store.exists(WORKS):
            self.store.upsert(WORKS, works, ["id"], prefer=VERSION_ORDER[0])
        else:
            self.store.replace(WORKS, pick_per_key(works, ["id"], VERSION_ORDER[0]), keys=["id"], split="id_group")

    def works(self, ids: DataFrame | None = None) -> DataFrame:
        """The stored works; with ``ids`` (a column ``id``), only these, read from the id ranges that they are in."""
        groups = None
        if ids is not None:
            # A value for two million possible ids: a short list, however many ids are wanted.
            groups = [r[0] for r in ids.select(range_bucket(F.col("id"), settings.WORK_BUCKET)).distinct().collect()]
        stored = self.store.read(WORKS, parts=groups)
        found = stored if ids is None else stored.join(ids.select("id").distinct(), "id", "left_semi")
        return found.select(
            "id", "doi", "title", F.col("publication_year").cast("int").alias("publication_year"),
            F.col("cited_by_count").cast("int").alias("cited_by_count"), work_type_code(F.col("type")).alias("type"), "id_group")

    def cited_by(self, records: DataFrame) -> DataFrame:
        """Stored works that ``records`` cite, with the number of different works among these that do."""
        cites = with_id(records).select(F.col("id").alias("citing"), F.explode("referenced_works").alias("cited"))
        cites = cites.select("citing", entity_key(F.col("cited"), self.prefix).alias("key")).dropna().distinct()
        counts = cites.groupBy("key").agg(F.count("*").alias("landed_citations"))
        path = settings.fresh_root(self.spark, "cited_works")
        idmap.map_keys(counts, "key", idmap.read_map(self.spark, self.map_path, counts), "id").write.parquet(path)
        cited = self.spark.read.parquet(path)
        return self.works(cited).drop("type", "id_group").join(cited, "id")


def landed_records(spark: SparkSession, root: str) -> DataFrame:
    """Work records of the table ``snapshot_lines``, landed as gzip files and read from these, then stored.

    A malformed line fails the job here, before anything else has changed.
    """
    run = settings.fresh_root(spark, "landed_works")
    snapshot.land_lines(tables.load(spark, root, "snapshot_lines"), f"{run}/files")
    snapshot.identified_works(spark, f"{run}/files").write.option("compression", "zstd").parquet(f"{run}/records")
    return spark.read.parquet(f"{run}/records")


# ---------------------------------------------------------------- queries over a data root


def scan_snapshot_json(spark: SparkSession, root: str) -> DataFrame:
    """Work records of newly landed gzip JSON-lines files."""
    return landed_records(spark, root)


def stored_works(spark: SparkSession, root: str) -> WorkStore:
    """A new store with the works of the snapshot."""
    store = WorkStore(spark, settings.fresh_root(spark, "work_store"))
    store.merge(tables.records(spark, root, "works"))
    return store


def landed_works_merge(spark: SparkSession, root: str) -> DataFrame:
    """The stored works after newly landed files were merged into them."""
    landed, store = landed_records(spark, root), stored_works(spark, root)
    store.merge(landed)
    return store.works()


def landed_citation_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Stored works that newly landed works cite, looked up by id."""
    landed, store = landed_records(spark, root), stored_works(spark, root)
    return store.cited_by(landed).select("id", "doi", "title", "publication_year", "cited_by_count", "landed_citations")
