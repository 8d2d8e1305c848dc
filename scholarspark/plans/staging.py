"""Snapshot flattening: nested entity records to flat staging tables.

Works and authors are staged from every record that has an id (versions and
repeats included). Sources, institutions, concepts and publishers are staged
from their latest version only: per id, the record with the greatest
snapshot path. Each child table reads only the columns it needs, so a
Parquet snapshot is scanned column by column rather than re-read whole.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarspark import settings, tables
from scholarspark.functions.ids import has_id, hash_group
from scholarspark.operators.versions import latest_records, with_id
from scholarspark.sources import sinks


def _col_or_null(df: DataFrame, name: str, like: str | None = None) -> Column:
    if name in df.columns:
        return F.col(name)
    if like is not None and like in df.columns:
        return F.lit(None).cast(df.schema[like].dataType)
    return F.lit(None)


# ---------------------------------------------------------------- works

WORK_SCALARS = [
    "id", "doi", "title", "display_name", "publication_year", "publication_date",
    "type", "cited_by_count", "is_retracted", "is_paratext",
]


def staged_works(works: DataFrame) -> DataFrame:
    return with_id(works).select(*WORK_SCALARS)


def locations_of(works: DataFrame) -> DataFrame:
    """All locations (tag NULL) plus the primary and best open-access ones, tagged.

    The listed and the tagged locations are two generators over disjoint
    columns, unioned, so both stay in generated code and the scan still
    reads each column once.
    """
    w = with_id(works)
    listed = w.select(F.col("id").alias("work_id"), F.explode("locations").alias("loc"), F.lit(None).cast("string").alias("tag"))
    tagged = F.array(
        F.struct(F.col("primary_location").alias("loc"), F.lit("primary_location").alias("tag")),
        F.struct(F.col("best_oa_location").alias("loc"), F.lit("best_oa_location").alias("tag")),
    )
    rows = listed.unionByName(w.select(F.col("id").alias("work_id"), F.inline(tagged)))
    return rows.where(has_id(F.col("loc.source.id"))).select(
        "work_id",
        F.col("loc.source.id").alias("source_id"),
        F.col("loc.landing_page_url").alias("landing_page_url"),
        F.col("loc.pdf_url").alias("pdf_url"),
        F.col("loc.is_oa").alias("is_oa"),
        F.col("loc.version").alias("version"),
        F.col("loc.license").alias("license"),
        "tag",
    )


def authorships_of(works: DataFrame) -> DataFrame:
    """One row per work, author and institution; an author with no institution id gets one NULL row."""
    a = with_id(works).select(F.col("id").alias("work_id"), F.explode("authorships").alias("a"))
    a = a.where(has_id(F.col("a.author.id")))
    insts = F.filter(F.col("a.institutions"), lambda i: has_id(i["id"]))
    return a.select(
        "work_id",
        F.col("a.author_position").alias("author_position"),
        F.col("a.author.id").alias("author_id"),
        F.explode_outer(insts).alias("i"),
        F.col("a.raw_affiliation_string").alias("raw_affiliation_string"),
    ).select("work_id", "author_position", "author_id", F.col("i.id").alias("institution_id"), "raw_affiliation_string")


def _object_rows(df: DataFrame, parent: str, obj: str, fields: list[str], parent_id: str = "id") -> DataFrame:
    return with_id(df, parent_id).where(F.col(obj).isNotNull()).select(
        F.col(parent_id).alias(parent), *[F.col(f"{obj}.{f}").alias(f) for f in fields]
    )


def biblio_of(works: DataFrame) -> DataFrame:
    return _object_rows(works, "work_id", "biblio", ["volume", "issue", "first_page", "last_page"])


def work_ids_of(works: DataFrame) -> DataFrame:
    return _object_rows(works, "work_id", "ids", ["openalex", "doi", "mag", "pmid", "pmcid"])


def open_access_of(works: DataFrame) -> DataFrame:
    return _object_rows(works, "work_id", "open_access", ["is_oa", "oa_status", "oa_url"])


def concepts_of(works: DataFrame) -> DataFrame:
    c = with_id(works).select(F.col("id").alias("work_id"), F.explode("concepts").alias("c"))
    return c.where(has_id(F.col("c.id"))).select("work_id", F.col("c.id").alias("concept_id"), F.col("c.score").alias("score"))


MESH_FIELDS = ["descriptor_ui", "descriptor_name", "qualifier_ui", "qualifier_name", "is_major_topic"]


def mesh_of(works: DataFrame) -> DataFrame:
    m = with_id(works).select(F.col("id").alias("work_id"), F.explode("mesh").alias("m"))
    return m.where(F.col("m").isNotNull()).select("work_id", *[F.col(f"m.{f}").alias(f) for f in MESH_FIELDS])


def references_of(works: DataFrame) -> DataFrame:
    return with_id(works).select(F.col("id").alias("work_id"), F.explode("referenced_works").alias("referenced_work_id"))


def related_of(works: DataFrame) -> DataFrame:
    return with_id(works).select(F.col("id").alias("work_id"), F.explode("related_works").alias("related_work_id"))


# ---------------------------------------------------------------- authors


def staged_authors(authors: DataFrame) -> DataFrame:
    return with_id(authors).select(
        "id", "orcid", "display_name", "display_name_alternatives", "works_count", "cited_by_count",
        F.col("last_known_institution.id").alias("last_known_institution"), "updated_date",
    )


def author_ids_of(authors: DataFrame) -> DataFrame:
    return _object_rows(authors, "author_id", "ids", ["openalex", "orcid", "scopus", "twitter", "wikipedia", "mag"])


def yearly_counts(records: DataFrame, kind: str) -> DataFrame:
    """One row per counts_by_year entry: (kind, entity_id, year, works_count, cited_by_count)."""
    return records.select(F.lit(kind).alias("kind"), F.col("id").alias("entity_id"), F.inline("counts_by_year")).select(
        "kind", "entity_id", F.col("year").cast("int").alias("year"), "works_count", "cited_by_count"
    )


# ---------------------------------------------------------------- concepts

CONCEPT_SCALARS = [
    "id", "wikidata", "display_name", "level", "description", "works_count", "cited_by_count",
    "image_url", "image_thumbnail_url", "updated_date",
]


def latest_concepts(concepts: DataFrame, columns: list[str] | None = None) -> DataFrame:
    return latest_records(concepts, columns)


def staged_concepts(latest: DataFrame) -> DataFrame:
    return latest.select(*CONCEPT_SCALARS)


def ancestors_of(latest: DataFrame) -> DataFrame:
    a = latest.select(F.col("id").alias("concept_id"), F.explode("ancestors").alias("a"))
    return a.where(has_id(F.col("a.id"))).select("concept_id", F.col("a.id").alias("ancestor_id"))


def related_concepts_of(latest: DataFrame) -> DataFrame:
    r = latest.select(F.col("id").alias("concept_id"), F.explode("related_concepts").alias("r"))
    return r.where(has_id(F.col("r.id"))).select(
        "concept_id", F.col("r.id").alias("related_concept_id"), F.col("r.score").alias("score")
    )


def concept_ids_of(latest: DataFrame) -> DataFrame:
    return _object_rows(latest, "concept_id", "ids", ["openalex", "wikidata", "wikipedia", "umls_aui", "umls_cui", "mag"])


# ---------------------------------------------------------------- institutions

INSTITUTION_COLUMNS = [
    "ror", "display_name", "country_code", "type", "homepage_url", "image_url", "image_thumbnail_url",
    "display_name_acroynyms", "display_name_acronyms", "display_name_alternatives", "ids", "geo",
    "associated_institutions", "associated_insitutions", "works_count", "cited_by_count",
    "counts_by_year", "updated_date",
]


def latest_institutions(institutions: DataFrame) -> DataFrame:
    """Latest record per institution; both spellings of the two misspelt keys are kept."""
    df = institutions
    for name, like in [
        ("display_name_acroynyms", "display_name_acronyms"),
        ("display_name_acronyms", "display_name_acroynyms"),
        ("associated_institutions", "associated_insitutions"),
        ("associated_insitutions", "associated_institutions"),
    ]:
        if name not in df.columns:
            df = df.withColumn(name, _col_or_null(df, name, like))
    return latest_records(df, ["id", *INSTITUTION_COLUMNS])


def staged_institutions(latest: DataFrame) -> DataFrame:
    return latest.select(
        "id", "ror", "display_name", "country_code", "type", "homepage_url", "image_url", "image_thumbnail_url",
        F.coalesce("display_name_acroynyms", "display_name_acronyms").alias("display_name_acroynyms"),
        "display_name_alternatives", "works_count", "cited_by_count", "updated_date",
    )


def institution_ids_of(latest: DataFrame) -> DataFrame:
    return _object_rows(latest, "institution_id", "ids", ["openalex", "ror", "grid", "wikipedia", "wikidata", "mag"])


GEO_FIELDS = ["city", "geonames_city_id", "region", "country_code", "country", "latitude", "longitude"]


def geo_of(latest: DataFrame) -> DataFrame:
    return _object_rows(latest, "institution_id", "geo", GEO_FIELDS)


def associations_of(latest: DataFrame) -> DataFrame:
    """Typed institution links from either spelling of the association key."""
    links = F.coalesce("associated_institutions", "associated_insitutions")
    a = latest.select(F.col("id").alias("institution_id"), F.explode(links).alias("a"))
    return a.where(has_id(F.col("a.id"))).select(
        "institution_id", F.col("a.id").alias("associated_institution_id"), F.col("a.relationship").alias("relationship")
    )


# ---------------------------------------------------------------- publishers and sources

PUBLISHER_COLUMNS = [
    "display_name", "alternate_titles", "country_codes", "hierarchy_level", "parent_publisher",
    "works_count", "cited_by_count", "updated_date", "ids", "counts_by_year",
]


def staged_publishers(latest: DataFrame) -> DataFrame:
    return latest.select(
        "id", "display_name", "alternate_titles", "country_codes", "hierarchy_level", "parent_publisher",
        "works_count", "cited_by_count", "updated_date",
        F.col("ids.ror").alias("ror"), F.col("ids.wikidata").alias("wikidata"),
    )


def publisher_ids_of(latest: DataFrame) -> DataFrame:
    return _object_rows(latest, "publisher_id", "ids", ["openalex", "ror", "wikidata"])


SOURCE_COLUMNS = [
    "issn_l", "issn", "display_name", "publisher", "works_count", "cited_by_count", "is_oa", "is_in_doaj",
    "homepage_url", "updated_date", "ids", "counts_by_year",
]


def staged_sources(latest: DataFrame) -> DataFrame:
    return latest.select(
        "id", "issn_l", "issn", "display_name", "publisher", "works_count", "cited_by_count", "is_oa",
        "is_in_doaj", "homepage_url", "updated_date",
        F.col("ids.mag").alias("mag"), F.col("ids.wikidata").alias("wikidata"), F.col("ids.fatcat").alias("fatcat"),
    )


def source_ids_of(latest: DataFrame) -> DataFrame:
    return _object_rows(latest, "source_id", "ids", ["openalex", "issn_l", "issn", "mag", "wikidata", "fatcat"])


# ---------------------------------------------------------------- whole snapshot


def staging_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The 29 staging tables of a snapshot, by ``<kind>/<table>`` name (lazy)."""
    works = tables.records(spark, root, "works")
    authors = tables.records(spark, root, "authors")
    concepts = latest_records(tables.records(spark, root, "concepts"))
    institutions = latest_institutions(tables.records(spark, root, "institutions"))
    publishers = latest_records(tables.records(spark, root, "publishers"), ["id", *PUBLISHER_COLUMNS])
    sources = latest_records(tables.records(spark, root, "sources"), ["id", *SOURCE_COLUMNS])
    return {
        "works/works": staged_works(works),
        "works/locations": locations_of(works),
        "works/authorships": authorships_of(works),
        "works/biblio": biblio_of(works),
        "works/concepts": concepts_of(works),
        "works/ids": work_ids_of(works),
        "works/mesh": mesh_of(works),
        "works/open_access": open_access_of(works),
        "works/referenced_works": references_of(works),
        "works/related_works": related_of(works),
        "authors/authors": staged_authors(authors),
        "authors/ids": author_ids_of(authors),
        "authors/counts_by_year": yearly_counts(with_id(authors), "authors"),
        "concepts/concepts": staged_concepts(concepts),
        "concepts/ancestors": ancestors_of(concepts),
        "concepts/ids": concept_ids_of(concepts),
        "concepts/related_concepts": related_concepts_of(concepts),
        "concepts/counts_by_year": yearly_counts(concepts, "concepts"),
        "institutions/institutions": staged_institutions(institutions),
        "institutions/ids": institution_ids_of(institutions),
        "institutions/geo": geo_of(institutions),
        "institutions/associated_institutions": associations_of(institutions),
        "institutions/counts_by_year": yearly_counts(institutions, "institutions"),
        "publishers/publishers": staged_publishers(publishers),
        "publishers/ids": publisher_ids_of(publishers),
        "publishers/counts_by_year": yearly_counts(publishers, "publishers"),
        "sources/sources": staged_sources(sources),
        "sources/ids": source_ids_of(sources),
        "sources/counts_by_year": yearly_counts(sources, "sources"),
    }


# Parent id column of each work and author child table: rows of one parent share a group.
PARENT_COLUMN = {
    "works/works": "id", "works/locations": "work_id", "works/authorships": "work_id",
    "works/biblio": "work_id", "works/concepts": "work_id", "works/ids": "work_id",
    "works/mesh": "work_id", "works/open_access": "work_id", "works/referenced_works": "work_id",
    "works/related_works": "work_id", "authors/authors": "id", "authors/ids": "author_id",
    "authors/counts_by_year": "entity_id",
}


def with_staging_group(df: DataFrame, parent: str, groups: int = settings.STAGING_GROUPS) -> DataFrame:
    """Add ``part``: the hash group of the parent id, the same in every child table."""
    return df.withColumn("part", hash_group(F.col(parent), groups))


def cluster_by_group(df: DataFrame, parent: str, groups: int = settings.STAGING_GROUPS) -> DataFrame:
    """Shuffle rows so that each group's rows are written by few tasks.

    A rebalance on the group lets adaptive execution split an oversized
    group (a parent with a huge child list, or many copies of one row) into
    advisory-size tasks and merge small groups into one, so files come out
    near the advisory size whatever the skew. Every row keeps its parent's
    group folder.
    """
    return with_staging_group(df, parent, groups).hint("rebalance", "part")


def write_staging(
    spark: SparkSession,
    staged: dict[str, DataFrame],
    out: str,
    csv_out: str | None = None,
    groups: int = settings.STAGING_GROUPS,
    writers: int = 4,
) -> DataFrame:
    """Write staging tables under ``out``; work and author tables by parent hash group.

    Returns ``(table_name, rows)`` counted from the written files. With
    ``csv_out`` each table is also exported as gzip CSV with lists as JSON.
    The tables are independent, so up to ``writers`` of them are written
    concurrently as separate Spark jobs.
    """

    def write(name: str, df: DataFrame) -> str:
        path = f"{out}/{name}"
        if name in PARENT_COLUMN:
            sinks.write_table(cluster_by_group(df, PARENT_COLUMN[name], groups), path, ["part"])
        else:
            sinks.write_table(df, path)
        if csv_out is not None:
            sinks.export_csv(df, f"{csv_out}/{name}")
        return path

    with ThreadPoolExecutor(max_workers=writers) as pool:
        paths = [(name, pool.submit(write, name, df)) for name, df in staged.items()]
        counts = [
            spark.read.parquet(job.result()).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
            for name, job in paths
        ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


# ---------------------------------------------------------------- queries over a data root


def flatten_works(spark: SparkSession, root: str) -> DataFrame:
    return staged_works(tables.records(spark, root, "works"))


def work_locations(spark: SparkSession, root: str) -> DataFrame:
    return locations_of(tables.records(spark, root, "works"))


def work_authorships(spark: SparkSession, root: str) -> DataFrame:
    return authorships_of(tables.records(spark, root, "works"))


def work_biblio(spark: SparkSession, root: str) -> DataFrame:
    return biblio_of(tables.records(spark, root, "works"))


def work_concept_links(spark: SparkSession, root: str) -> DataFrame:
    return concepts_of(tables.records(spark, root, "works"))


def work_external_ids(spark: SparkSession, root: str) -> DataFrame:
    return work_ids_of(tables.records(spark, root, "works"))


def work_mesh_terms(spark: SparkSession, root: str) -> DataFrame:
    return mesh_of(tables.records(spark, root, "works"))


def work_open_access(spark: SparkSession, root: str) -> DataFrame:
    return open_access_of(tables.records(spark, root, "works"))


def work_reference_links(spark: SparkSession, root: str) -> DataFrame:
    return references_of(tables.records(spark, root, "works"))


def work_related_links(spark: SparkSession, root: str) -> DataFrame:
    return related_of(tables.records(spark, root, "works"))


def flatten_authors(spark: SparkSession, root: str) -> DataFrame:
    return staged_authors(tables.records(spark, root, "authors"))


def author_external_ids(spark: SparkSession, root: str) -> DataFrame:
    return author_ids_of(tables.records(spark, root, "authors"))


def flatten_concepts(spark: SparkSession, root: str) -> DataFrame:
    return staged_concepts(latest_concepts(tables.records(spark, root, "concepts"), CONCEPT_SCALARS))


def concept_ancestor_links(spark: SparkSession, root: str) -> DataFrame:
    return ancestors_of(latest_concepts(tables.records(spark, root, "concepts"), ["id", "ancestors"]))


def related_concept_links(spark: SparkSession, root: str) -> DataFrame:
    return related_concepts_of(latest_concepts(tables.records(spark, root, "concepts"), ["id", "related_concepts"]))


def concept_external_ids(spark: SparkSession, root: str) -> DataFrame:
    return concept_ids_of(latest_concepts(tables.records(spark, root, "concepts"), ["id", "ids"]))


def flatten_institutions(spark: SparkSession, root: str) -> DataFrame:
    return staged_institutions(latest_institutions(tables.records(spark, root, "institutions")))


def institution_external_ids(spark: SparkSession, root: str) -> DataFrame:
    return institution_ids_of(latest_institutions(tables.records(spark, root, "institutions")))


def institution_geo(spark: SparkSession, root: str) -> DataFrame:
    return geo_of(latest_institutions(tables.records(spark, root, "institutions")))


def associated_institutions(spark: SparkSession, root: str) -> DataFrame:
    return associations_of(latest_institutions(tables.records(spark, root, "institutions")))


def flatten_publishers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Latest publishers with their ror and wikidata ids; writes both staging tables."""
    latest = latest_records(tables.records(spark, root, "publishers"), ["id", *PUBLISHER_COLUMNS])
    out = out or settings.fresh_root(spark, "flatten_publishers")
    sinks.write_table(staged_publishers(latest), f"{out}/publishers")
    sinks.write_table(publisher_ids_of(latest), f"{out}/ids")
    return spark.read.parquet(f"{out}/publishers")


def flatten_sources(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Latest sources with their mag, wikidata and fatcat ids; writes both staging tables."""
    latest = latest_records(tables.records(spark, root, "sources"), ["id", *SOURCE_COLUMNS])
    out = out or settings.fresh_root(spark, "flatten_sources")
    sinks.write_table(staged_sources(latest), f"{out}/sources")
    sinks.write_table(source_ids_of(latest), f"{out}/ids")
    return spark.read.parquet(f"{out}/sources")


def entity_counts_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Yearly counts of authors (every record) and of the latest version of the other kinds."""
    cols = ["id", "counts_by_year"]
    parts = [yearly_counts(with_id(tables.records(spark, root, "authors")), "authors")]
    for kind in ["sources", "institutions", "concepts", "publishers"]:
        parts.append(yearly_counts(latest_records(tables.records(spark, root, kind), cols), kind))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def snapshot_flatten(spark: SparkSession, root: str, out: str | None = None, csv_out: str | None = None) -> DataFrame:
    """Write all 29 staging tables and return their row counts."""
    out = out or settings.fresh_root(spark, "snapshot_flatten")
    return write_staging(spark, staging_tables(spark, root), out, csv_out)


def copartitioned_staging(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store work and author staging tables in hash groups of the parent id.

    Returns ``(table_name, part, rows)`` from the written folders; every
    child row sits in the group of its parent.
    """
    out = out or settings.fresh_root(spark, "copartitioned_staging")
    staged = {k: v for k, v in staging_tables(spark, root).items() if k in PARENT_COLUMN}
    write_staging(spark, staged, out)
    parts = []
    for name in staged:
        parts.append(
            spark.read.parquet(f"{out}/{name}").groupBy("part").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("table_name"), "part", "rows")
        )
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def staged_csv_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export the author staging table as gzip CSV and read it back as text."""
    out = out or settings.fresh_root(spark, "staged_csv_export")
    staged = staged_authors(tables.records(spark, root, "authors"))
    sinks.export_csv(staged, out)
    return sinks.read_csv_text(spark, out, staged.columns)


def staged_csv_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export the author staging table as gzip CSV and read the files back with the table's own types."""
    out = out or settings.fresh_root(spark, "staged_csv_load")
    staged = staged_authors(tables.records(spark, root, "authors"))
    sinks.export_csv(staged, out)
    return sinks.read_csv(spark, out, staged.schema)


def record_audit(records: DataFrame, kind: str) -> DataFrame:
    """Counts of one entity table: records, missing ids, distinct and versioned ids, repeated rows."""
    # Equal rows have equal digests, so the nested columns needn't be shuffled.
    content = F.sha2(F.to_json(F.struct(*records.columns), {"ignoreNullFields": "false"}), 256)
    exact = records.groupBy("id", "snapshot_path", content.alias("_row")).agg(F.count(F.lit(1)).alias("_n"))
    per_id = exact.groupBy(F.when(has_id(F.col("id")), F.col("id")).alias("_k")).agg(
        F.sum("_n").alias("_n"),
        F.sum(F.col("_n") - 1).alias("_rep"),
        F.count_distinct("snapshot_path").alias("_paths"),
    )
    k = F.col("_k")
    return per_id.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("records"),
        F.coalesce(F.sum(F.when(k.isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("missing_id"),
        F.count(k).cast("bigint").alias("distinct_ids"),
        F.count_if(k.isNotNull() & (F.col("_paths") >= 2)).cast("bigint").alias("versioned_ids"),
        F.coalesce(F.sum("_rep"), F.lit(0)).cast("bigint").alias("repeated_rows"),
    ).select(F.lit(kind).alias("kind"), "*")


def snapshot_record_audit(spark: SparkSession, root: str) -> DataFrame:
    kinds = ["works", "authors", "sources", "institutions", "concepts", "publishers"]
    out = None
    for kind in kinds:
        part = record_audit(tables.records(spark, root, kind), kind)
        out = part if out is None else out.unionByName(part)
    return out
