"""The whole-snapshot staging run: every written table has the rows of its own job."""

from __future__ import annotations

from pyspark.sql import functions as F

from scholarspark.plans import staging

# Written staging table -> the job that computes the same rows on its own.
SAME_ROWS = {
    "works/works": staging.flatten_works,
    "works/locations": staging.work_locations,
    "works/authorships": staging.work_authorships,
    "works/biblio": staging.work_biblio,
    "works/concepts": staging.work_concept_links,
    "works/ids": staging.work_external_ids,
    "works/mesh": staging.work_mesh_terms,
    "works/open_access": staging.work_open_access,
    "works/referenced_works": staging.work_reference_links,
    "works/related_works": staging.work_related_links,
    "authors/authors": staging.flatten_authors,
    "authors/ids": staging.author_external_ids,
    "concepts/concepts": staging.flatten_concepts,
    "concepts/ancestors": staging.concept_ancestor_links,
    "concepts/ids": staging.concept_external_ids,
    "concepts/related_concepts": staging.related_concept_links,
    "institutions/institutions": staging.flatten_institutions,
    "institutions/ids": staging.institution_external_ids,
    "institutions/geo": staging.institution_geo,
    "institutions/associated_institutions": staging.associated_institutions,
    "publishers/publishers": staging.flatten_publishers,
    "sources/sources": staging.flatten_sources,
}


def test_snapshot_flatten_counts_match_each_job(spark, data_dir, scratch):
    root = str(data_dir / "sf0.01")
    counts = {r["table_name"]: r["rows"] for r in staging.snapshot_flatten(spark, root, f"{scratch}/staged").collect()}
    assert len(counts) == 29
    for name, job in SAME_ROWS.items():
        assert counts[name] == job(spark, root).count(), name
    yearly = staging.entity_counts_by_year(spark, root).groupBy("kind").count().collect()
    for row in yearly:
        assert counts[f"{row['kind']}/counts_by_year"] == row["count"], row["kind"]


def test_child_rows_share_their_parents_group(spark, data_dir, scratch):
    root = str(data_dir / "sf0.001")
    out = f"{scratch}/groups"
    staging.copartitioned_staging(spark, root, out)
    parents = spark.read.parquet(f"{out}/works/works").select(F.col("id").alias("work_id"), F.col("part").alias("parent_part"))
    for child in ["locations", "authorships", "concepts", "referenced_works"]:
        rows = spark.read.parquet(f"{out}/works/{child}").join(parents, "work_id")
        assert rows.where(F.col("part") != F.col("parent_part")).count() == 0, child


def test_a_hot_group_is_split_over_several_files(spark, scratch):
    # Made-up rows: one parent owns every child row, read by eight map tasks.
    rows = spark.range(0, 200_000, numPartitions=8).select(
        F.lit("https://scholar.test/W1").alias("work_id"), F.col("id").cast("string").alias("referenced_work_id")
    )
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "64k")
    try:
        out = f"{scratch}/hot"
        staging.cluster_by_group(rows, "work_id").write.partitionBy("part").parquet(out)
    finally:
        spark.conf.set(key, before)
    written = spark.read.parquet(out)
    assert written.count() == 200_000
    assert written.select("part").distinct().count() == 1
    assert written.select(F.input_file_name()).distinct().count() > 1
