"""Curated scholarly graph: dense integer keys, dimensions, work facts and edges.

Every entity kind gets a dense id map built from all of its records (all
versions, before any filter). Facts and edges then swap URL ids for dense
ids by equi-joins; unknown, NULL and foreign-prefixed references drop out.

Join strategy is left to adaptive execution: small dimensions (countries,
concepts, institutions, sources) are broadcast when their measured size is
under the broadcast threshold, the work and author maps are joined by
shuffle, and hot keys (a mega-journal, classic cited works, a prolific
author) are split by adaptive skew-join handling. Aggregations use
map-side partial aggregation; the small side of a many-to-one join is
pre-aggregated to one row per key before the join.
"""

from __future__ import annotations

from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scholarspark import settings, tables
from scholarspark.functions.codes import (
    JOURNAL_AREAS,
    area_code,
    author_position_code,
    citation_tier,
    institution_type_code,
    work_type_code,
)
from scholarspark.functions.ids import entity_key, has_id, hash_group, range_bucket
from scholarspark.operators import idmap
from scholarspark.operators.spread import spread
from scholarspark.operators.versions import latest_per_key, latest_records, with_id
from scholarspark.plans import rankings, staging
from scholarspark.sources import sinks

MAP_KINDS = ["works", "authors", "sources", "institutions", "concepts"]
# References, authors or other links that a work record has, roughly.
LINKS_PER_WORK = 10
# Kinds whose maps are too large to broadcast.
LARGE_KINDS = ["works", "authors"]
W = settings.WORK_BUCKET
I = settings.INSTITUTION_BUCKET


class Graph:
    """Inputs and id maps of one snapshot, shared by the jobs of one run.

    Maps are built lazily from the records, once per kind: a built map is
    written under the checkpoint root and read back, so the numbering runs
    once however many joins use the map. A run that persisted its maps
    passes them in ``maps`` so that every job uses the stored ids.

    ``numbered`` names the kinds whose dense ids the caller needs (all by
    default); the map of any other kind sends each key to itself. Joins,
    counts and membership tests come out the same under any one-to-one
    numbering, so a result that shows no ids of a kind skips its numbering
    job. Numbered kinds use the persisted map of the folder in the setting
    ``scholarspark.idMaps``, if there is one, so their ids agree with the
    tables that were curated with it.

    ``before`` leaves out snapshot files of that date (yyyy-mm-dd) and later.
    """

    def __init__(self, spark: SparkSession, root: str, maps: dict[str, DataFrame] | None = None, end_year: int | None = None,
                 numbered: bool | Collection[str] = True, before: str | None = None):
        self.spark = spark
        self.root = root
        self.prefix = settings.id_prefix(spark)
        self.end_year = settings.end_year(spark) if end_year is None else end_year
        self.before = before
        persisted = settings.setting(spark, "id_maps")
        wanted = [k for k in MAP_KINDS if numbered is True or (numbered is not False and k in numbered)]
        self._maps = {k: idmap.read_map(spark, f"{persisted}/{k}") for k in wanted} if persisted and maps is None else dict(maps or {})
        self._numbered = {*wanted, *self._maps}
        self._memo: dict[str, DataFrame] = {}
        self._map_root: str | None = None
        self._link_rows: int | None = None

    def records(self, kind: str) -> DataFrame:
        return tables.records(self.spark, self.root, kind, self.before)

    def _stored(self, name: str, df: DataFrame) -> DataFrame:
        """``df`` written once under this run's folder and read back (lineage cut)."""
        if self._map_root is None:
            self._map_root = settings.fresh_root(self.spark, "graph_run")
        path = f"{self._map_root}/{name}"
        sinks.write_table(df, path)
        return self.spark.read.parquet(path)

    def map(self, kind: str) -> DataFrame:
        if kind not in self._maps:
            keys = idmap.entity_keys(self.records(kind), self.prefix)
            if kind in self._numbered:
                self._maps[kind] = self._stored(f"id_maps/{kind}", idmap.number_keys(keys))
            else:
                self._maps[kind] = keys.select("key", F.col("key").alias("id"))
        return self._maps[kind]

    def to_dense(self, df: DataFrame, column: str, kind: str, out: str | None = None) -> DataFrame:
        return idmap.map_ids(df, column, self.map(kind), self.prefix, out)

    def own_ids(self, df: DataFrame, column: str, kind: str, out: str | None = None) -> DataFrame:
        """``to_dense`` for the ids of the kind's own records: all have a key, so only numbered kinds need a join."""
        if kind in self._numbered:
            return self.to_dense(df, column, kind, out)
        keyed = df.withColumn("_key", entity_key(F.col(column), self.prefix)).where("_key is not null")
        return keyed.drop(column).withColumnRenamed("_key", out or column)

    def links(self, rows: DataFrame, **others: str) -> DataFrame:
        """Distinct (``work_id``, ...) on dense ids, from rows of work records; ``others`` names the kind of each further column.

        Integer keys are made distinct before the joins, so these move few and narrow rows.
        The links of a work stay together, so the join with its id needs no second shuffle of them.
        """
        keys = rows.select(*[entity_key(F.col(c), self.prefix).alias(c) for c in ["work_id", *others]]).dropna()
        keys = spread(keys, self.link_rows(), "work_id").distinct()
        if "works" in self._numbered:
            keys = idmap.map_keys(keys, "work_id", self.map("works"))
        for column, kind in others.items():
            # The map is dealt out to as many tasks as the links need, and the join sends these there.
            ids = spread(self.map(kind), self.link_rows(), "key") if kind in LARGE_KINDS else self.map(kind)
            keys = idmap.map_keys(keys, column, ids)
        return keys

    def link_rows(self) -> int:
        """About how many links of one kind the work records have."""
        if self._link_rows is None:
            self._link_rows = LINKS_PER_WORK * tables.records(self.spark, self.root, "works").count()
        return self._link_rows

    def reuse(self, name: str, stored: DataFrame) -> None:
        """Serve ``name`` from ``stored`` (a written copy) from now on."""
        if name in self._memo:
            self._memo[name] = stored

    def _once(self, name: str, build) -> DataFrame:
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    # ------------------------------------------------ staged inputs

    def rankings_rows(self) -> DataFrame:
        return tables.load(self.spark, self.root, tables.RANKINGS)

    def locations(self) -> DataFrame:
        return staging.locations_of(self.records("works").select("id", "locations", "primary_location", "best_oa_location"))

    def authorships(self) -> DataFrame:
        return staging.authorships_of(self.records("works").select("id", "authorships"))

    def references(self) -> DataFrame:
        return staging.references_of(self.records("works").select("id", "referenced_works"))

    def concept_links(self) -> DataFrame:
        return staging.concepts_of(self.records("works").select("id", "concepts"))

    def latest_sources(self) -> DataFrame:
        return latest_records(self.records("sources"), ["id", "issn", "issn_l", "display_name", "publisher", "is_oa", "homepage_url"])

    def latest_concepts(self) -> DataFrame:
        return latest_records(self.records("concepts"), ["id", "level", "display_name", "description", "image_url", "ancestors"])

    def latest_institutions(self) -> DataFrame:
        return latest_records(self.records("institutions"), ["id", "ror", "display_name", "homepage_url", "image_url", "geo", "type"])

    # ------------------------------------------------ dimensions

    def author_dim(self) -> DataFrame:
        a = with_id(self.records("authors")).select("id", "orcid", "display_name")
        d = self.own_ids(a, "id", "authors")
        return d.select("id", "orcid", "display_name", range_bucket(F.col("id"), W).alias("id_group"))

    def country_dim(self) -> DataFrame:
        return country_dim_of(tables.load(self.spark, self.root, tables.COUNTRIES))

    def source_dim(self) -> DataFrame:
        s = self.own_ids(self.latest_sources(), "id", "sources")
        return s.select("id", "display_name", "publisher", "is_oa", "homepage_url")

    def source_issns(self) -> DataFrame:
        def build():
            s = self.latest_sources()
            listed = F.concat(F.coalesce(F.col("issn"), F.array().cast("array<string>")), F.array(F.col("issn_l")))
            pairs = s.select("id", F.explode(listed).alias("issn")).where(F.col("issn").isNotNull())
            return self.own_ids(pairs, "id", "sources").select("id", "issn").distinct()

        return self._once("source_issns", build)

    def source_quartiles(self) -> DataFrame:
        def build():
            q = rankings.issn_year_quartiles_of(self.rankings_rows(), self.end_year)
            joined = q.join(self.source_issns(), "issn")
            return joined.select("id", "year", F.substring(F.col("best_q"), 2, 1).cast("int").alias("best_q"))

        return self._once("source_quartiles", build)

    def source_areas(self) -> DataFrame:
        def build():
            rows = self.rankings_rows()
            areas = rankings.issn_areas_of(rankings.journal_issns(rankings.journal_dim(rows)), rankings.journal_areas(rows))
            return areas.join(self.source_issns(), "issn").select("id", area_code(F.col("area")).alias("area")).distinct()

        return self._once("source_areas", build)

    def concept_hierarchy(self) -> DataFrame:
        def build():
            links = staging.ancestors_of(self.latest_concepts().select("id", "ancestors"))
            edges = self.to_dense(self.own_ids(links, "concept_id", "concepts"), "ancestor_id", "concepts")
            edges = edges.select("concept_id", "ancestor_id")
            return add_self_links(edges, "concept_id", "ancestor_id").distinct()

        return self._once("concept_hierarchy", build)

    def concept_dim(self) -> DataFrame:
        c = self.latest_concepts().where(F.col("level").isNotNull() & (F.col("level") <= 1))
        c = self.own_ids(c.select("id", "level", "display_name", "description", "image_url"), "id", "concepts")
        h = self.concept_hierarchy().withColumnRenamed("concept_id", "id")
        return c.join(h, "id", "left").select("id", "level", "display_name", "description", "image_url", "ancestor_id")

    def institution_dim(self) -> DataFrame:
        def build():
            inst = self.own_ids(self.latest_institutions(), "id", "institutions")
            countries = self.country_dim().select(F.col("code").alias("_code"), F.col("id").alias("country_id"))
            j = inst.join(countries, F.col("geo.country_code") == F.col("_code"), "left")
            return j.select(
                "id", "ror", "display_name", "homepage_url", "image_url",
                F.col("geo.city").alias("city"), F.col("geo.region").alias("region"), "country_id",
                F.col("geo.latitude").alias("latitude"), F.col("geo.longitude").alias("longitude"),
                institution_type_code(F.col("type")).alias("type"),
                range_bucket(F.col("id"), I).alias("id_group"),
            )

        return self._once("institution_dim", build)

    # ------------------------------------------------ work facts

    def valid_works(self) -> DataFrame:
        """One valid record per dense work id: not retracted, year present, latest such version.

        Written once and read back: the work facts and the best-quartile
        join both read it, and each would otherwise shuffle every work
        record to pick the versions.
        """
        return self._once("valid_works", lambda: self._stored("valid_works", self._valid_versions("title", "doi", "type")))

    def work_years(self) -> DataFrame:
        """Year and citation count (both int) of the valid works; titles are neither read nor shuffled for them."""

        def build():
            if "valid_works" in self._memo:
                return self.valid_works()
            return self._stored("work_years", self._valid_versions())

        counts = [F.col(c).cast("int").alias(c) for c in ("publication_year", "cited_by_count")]
        return self._once("work_years", lambda: build().select("id", *counts))

    def _valid_versions(self, *texts: str) -> DataFrame:
        # Texts come last among the ties, so year and count are the same without them.
        w = with_id(self.records("works")).where((F.col("is_retracted") == F.lit(False)) & F.col("publication_year").isNotNull())
        columns = ["cited_by_count", "publication_year", *texts]
        latest = latest_per_key(w.select("id", *columns, "snapshot_path"), ["id"], "snapshot_path", ties=columns).drop("snapshot_path")
        return self.own_ids(latest, "id", "works")

    def work_sources(self) -> DataFrame:
        def build():
            d = self.links(self.locations(), source_id="sources")
            return d.select("work_id", "source_id", range_bucket(F.col("work_id"), W).alias("id_group"))

        return self._once("work_sources", build)

    def work_best_quartile(self) -> DataFrame:
        def build():
            best_per_source_year = self.source_quartiles().groupBy("id", "year").agg(F.min("best_q").alias("best_q"))
            q = best_per_source_year.select(F.col("id").alias("source_id"), "year", "best_q")
            works = self.work_years().select(F.col("id").alias("work_id"), F.col("publication_year").alias("year"))
            ws = self.work_sources().select("work_id", "source_id")
            j = works.join(ws, "work_id").join(q, ["source_id", "year"])
            return j.groupBy("work_id").agg(F.min("best_q").alias("best_q"))

        return self._once("work_best_quartile", build)

    def work_basics(self) -> DataFrame:
        def build():
            works = self.valid_works()  # before the quartiles, which then read years from it
            j = works.join(self.work_best_quartile().withColumnRenamed("work_id", "id"), "id", "left")
            flags = [F.coalesce(F.col("best_q") == F.lit(n), F.lit(False)).alias(f"Q{n}") for n in range(1, 5)]
            return j.select(
                "id", "doi", "title", F.col("publication_year").cast("int").alias("publication_year"),
                F.col("cited_by_count").cast("int").alias("cited_by_count"),
                work_type_code(F.col("type")).alias("type"), *flags,
                range_bucket(F.col("id"), W).alias("id_group"),
            )

        return self._once("work_basics", build)

    def work_dois(self) -> DataFrame:
        ids = staging.work_ids_of(self.records("works").select("id", "ids")).where(F.col("doi").isNotNull())
        d = self.own_ids(ids.select("work_id", "doi"), "work_id", "works", "id")
        return d.select("id", "doi", range_bucket(F.col("id"), W).alias("id_group"))

    def work_concept_rollup(self) -> DataFrame:
        def build():
            links = self.concept_links().where(F.col("score") >= F.lit(settings.CONCEPT_SCORE_MIN)).select("work_id", "concept_id")
            d = self.links(links, concept_id="concepts").withColumnRenamed("work_id", "id")
            up = d.join(self.concept_hierarchy(), "concept_id").select("id", F.col("ancestor_id").alias("concept_id")).distinct()
            return up.select("id", "concept_id", range_bucket(F.col("id"), W).alias("id_group"))

        return self._once("work_concept_rollup", build)

    def work_area_flags(self) -> DataFrame:
        area = F.col("area")
        codes = range(1, len(JOURNAL_AREAS) + 1)
        per_source = self.source_areas().groupBy(F.col("id").alias("source_id")).agg(
            *[F.coalesce(F.bool_or(area == F.lit(k)), F.lit(False)).alias(str(k)) for k in codes]
        )
        j = self.work_sources().select("work_id", "source_id").join(per_source, "source_id")
        flags = j.groupBy(F.col("work_id").alias("id")).agg(*[F.bool_or(F.col(str(k))).alias(str(k)) for k in codes])
        return flags.select("id", *[str(k) for k in codes], range_bucket(F.col("id"), W).alias("id_group"))

    # ------------------------------------------------ authorship

    def authorship_by_work(self) -> DataFrame:
        """Authorship facts with per-author institution and per-work author counts.

        Counts are taken over all versions before institutions and authors
        are mapped, so rows that drop out still count. They are aggregations
        joined back, not windows: institutions are counted per (work, author)
        and authors per work from those distinct pairs, both with map-side
        partial aggregation, so a work with a huge author list never has its
        rows gathered and sorted in one task.
        """

        def build():
            # Both counts are distinct counts, so repeated rows change neither:
            # rows are made distinct first (copies collapse map-side) and
            # written once, so the nested snapshot column is read once and
            # the counts and the rows read the flat copy.
            a = self._stored("authorship_rows", self.authorships().distinct())
            per_author = a.groupBy("work_id", "author_id").agg(
                F.count_distinct(F.struct("institution_id")).alias("inst_count")
            )
            per_work = per_author.groupBy("work_id").agg(F.count(F.lit(1)).alias("author_count"))
            counted = a.join(per_author, ["work_id", "author_id"]).join(per_work, "work_id")
            rows = counted.select(
                "work_id", "institution_id", "author_id",
                F.col("inst_count").cast("int").alias("inst_count"), F.col("author_count").cast("int").alias("author_count"),
                author_position_code(F.col("author_position")).alias("author_position"), "raw_affiliation_string",
            )
            dense = self.own_ids(rows, "work_id", "works").distinct()
            dense = self.to_dense(self.to_dense(dense, "institution_id", "institutions"), "author_id", "authors")
            return dense.select(
                "work_id", "institution_id", "author_id", "inst_count", "author_count", "author_position",
                "raw_affiliation_string", range_bucket(F.col("work_id"), W).alias("id_group"),
            )

        return self._once("authorship_by_work", build)

    def authorship_ids(self) -> DataFrame:
        """Work, author and institution of the authorship facts; without their counts unless this run has these anyway."""
        if "authorship_by_work" in self._memo:
            return self.authorship_by_work().select("work_id", "author_id", "institution_id")
        return self._once("authorship_ids", lambda: self.links(self.authorships(), author_id="authors", institution_id="institutions"))

    def institution_works(self) -> DataFrame:
        def build():
            pairs = self.authorship_ids().select("institution_id", "work_id").distinct()
            return pairs.select(
                "institution_id", "work_id",
                range_bucket(F.col("institution_id"), I).alias("id_group"),
                range_bucket(F.col("work_id"), W).alias("work_id_group"),
            )

        return self._once("institution_works", build)

    def authorship_by_author(self) -> DataFrame:
        pairs = self.authorship_ids().select("author_id", "work_id").distinct()
        return pairs.select("author_id", "work_id", hash_group(F.col("author_id"), settings.STAGING_GROUPS).alias("id_group"))

    # ------------------------------------------------ citations

    def citations_outgoing(self) -> DataFrame:
        def build():
            d = self.links(self.references(), referenced_work_id="works")
            return d.select("work_id", "referenced_work_id", range_bucket(F.col("work_id"), W).alias("id_group"))

        return self._once("citations_outgoing", build)

    def valid_citations(self) -> DataFrame:
        """Citations between two different valid works, written once."""

        def build():
            edges = self.citations_outgoing().select("work_id", "referenced_work_id").where("work_id != referenced_work_id")
            for end in ("work_id", "referenced_work_id"):
                edges = edges.join(self.work_years().select(F.col("id").alias(end)), end, "left_semi")
            return self._stored("valid_citations", edges.select("work_id", "referenced_work_id"))

        return self._once("valid_citations", build)

    def institution_countries(self) -> DataFrame:
        """Country code of every institution that has a listed one."""
        codes = self.country_dim().select(F.col("id").alias("country_id"), "code")
        return self.institution_dim().select(F.col("id").alias("institution_id"), "country_id").join(codes, "country_id").select("institution_id", "code")

    def citations_incoming(self) -> DataFrame:
        out = self.citations_outgoing()
        return out.select(
            F.col("referenced_work_id").alias("work_id"), F.col("work_id").alias("citing_work_id"),
            range_bucket(F.col("referenced_work_id"), W).alias("id_group"),
        )

    def edges(self) -> DataFrame:
        """All links of works as (``edge``, ``work_id``, ``other_id``); ``edge`` says what the other id is."""
        kinds = [
            ("author", self.authorships(), "author_id", "authors"),
            ("institution", self.authorships(), "institution_id", "institutions"),
            ("source", self.locations(), "source_id", "sources"),
            ("concept", self.concept_links(), "concept_id", "concepts"),
            ("reference", self.references(), "referenced_work_id", "works"),
        ]
        parts = [self.links(rows, **{column: kind}).select(F.lit(edge).alias("edge"), "work_id", F.col(column).alias("other_id")) for edge, rows, column, kind in kinds]
        return reduce(DataFrame.unionByName, parts)

    # ------------------------------------------------ audits

    def id_map_audit(self) -> DataFrame:
        a = self.authorships()
        parts = [
            ("authorship_author", a, "author_id", "authors"),
            ("authorship_institution", a, "institution_id", "institutions"),
            ("location_source", self.locations(), "source_id", "sources"),
            ("reference", self.references(), "referenced_work_id", "works"),
        ]
        out = None
        for name, df, col, kind in parts:
            row = idmap.audit_mapping(df.select(col), col, self.map(kind), self.prefix).select(F.lit(name).alias("column_name"), "*")
            out = row if out is None else out.unionByName(row)
        return out.select("column_name", "rows", "mapped", "null_keys", "foreign_keys", "unknown_keys")


def country_dim_of(countries: DataFrame) -> DataFrame:
    """Countries numbered 1..N in code order (a small, bounded dimension)."""
    numbered = countries.withColumn("id", F.row_number().over(Window.orderBy("code")).cast("bigint"))
    return numbered.select("id", "code", F.col("name").alias("display_name"), F.col("continent.name").alias("continent"))


def add_self_links(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Edges plus (x, x) for every node on either end."""
    nodes = edges.select(F.explode(F.array(F.col(a), F.col(b))).alias("_n")).distinct()
    return edges.unionByName(nodes.select(F.col("_n").alias(a), F.col("_n").alias(b)))


def check_required_ids(g: Graph, strict: bool = True) -> None:
    """Fail when a record of any kind has an id that gives no key, and so no dense id.

    The maps hold every key of these records, so no join is needed.
    """
    for kind in MAP_KINDS:
        ids = with_id(g.records(kind))
        row = ids.agg(F.count("id").alias("rows"), F.count(entity_key(F.col("id"), g.prefix)).alias("mapped"), F.lit(0).alias("null_keys")).first()
        idmap.check_audit(row, f"{kind}.id", strict)


# ---------------------------------------------------------------- writes

# Tables in dependency waves: a table reads only tables of earlier waves,
# so the writes of one wave are independent and run concurrently.
# name, builder, layout: None (whole) or bucketed by (bucket column, sort column)
GRAPH_WAVES = [
    [
        ("authors", "author_dim", ("id_group", "id")),
        ("country", "country_dim", None),
        ("sources", "source_dim", None),
        ("journal-qs", "source_quartiles", None),
        ("journal-areas", "source_areas", None),
        ("concept-root-mapper", "concept_hierarchy", None),
        ("institutions", "institution_dim", None),
        ("work-sources", "work_sources", ("id_group", "work_id")),
        ("work-dois", "work_dois", ("id_group", "id")),
        ("authorship-by-work", "authorship_by_work", ("id_group", "work_id")),
        ("work-impacted", "citations_outgoing", ("id_group", "work_id")),
    ],
    [
        ("concepts", "concept_dim", None),
        ("work-basics", "work_basics", ("id_group", "id")),
        ("work-unstacked-concepts", "work_concept_rollup", ("id_group", "id")),
        ("work-areas", "work_area_flags", ("id_group", "id")),
        ("authorship-by-institution", "institution_works", ("id_group", "institution_id")),
        ("work-impact", "citations_incoming", ("id_group", "work_id")),
    ],
    [
        ("authorship-w-inst-by-work", "institution_works", ("work_id_group", "work_id")),
    ],
]
GRAPH_TABLES = [t for wave in GRAPH_WAVES for t in wave]
# Concurrent table writes of one run.
WRITERS = 4


def read_back(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a written table with the writer's column order and types (partition columns included)."""
    df = spark.read.schema(like.schema).parquet(path)
    return df.select(*[F.col(f.name) for f in like.schema.fields])


def write_layout(spark: SparkSession, df: DataFrame, path: str, layout) -> DataFrame:
    if layout is None:
        sinks.write_table(df, path)
    else:
        sinks.write_bucketed(df, path, *layout)
    return read_back(spark, path, df)


def persist_id_maps(spark: SparkSession, root: str, map_root: str, writers: int = WRITERS, before: str | None = None) -> dict[str, DataFrame]:
    """Extend the persisted map of every kind with the keys of this snapshot (kinds concurrently)."""
    prefix = settings.id_prefix(spark)
    keys = {kind: idmap.entity_keys(tables.records(spark, root, kind, before), prefix) for kind in MAP_KINDS}
    with ThreadPoolExecutor(max_workers=writers) as pool:
        jobs = {kind: pool.submit(idmap.extend_id_map, spark, f"{map_root}/{kind}", k) for kind, k in keys.items()}
        return {kind: job.result() for kind, job in jobs.items()}


def clustered_maps(spark: SparkSession, maps: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """``maps`` with the large ones clustered by key, once for a run whose many joins then don't shuffle them.

    A job that joins each map only once is faster without.
    """
    run = settings.fresh_root(spark, "clustered_maps")
    return maps | {kind: sinks.write_clustered(maps[kind], f"{run}/{kind}", "key") for kind in LARGE_KINDS if kind in maps}


def curate(spark: SparkSession, root: str, out: str, end_year: int | None = None, strict: bool = True,
           writers: int = WRITERS) -> DataFrame:
    """Build the 18 curated tables under ``out`` and return their row counts.

    The five id maps are persisted first under ``out/id_maps``, so every
    work has its id before the citation tables are written. Dimensions are
    written whole; work facts are written in id-range buckets, sorted by id.
    A run that is repeated with the same ``out`` replaces the tables and keeps all ids.
    Tables are written wave by wave and each written table replaces its
    lazy plan, so a later table (institution pairs from authorships,
    incoming from outgoing citations, area flags from work sources) reads
    the stored rows instead of recomputing them from the snapshot. Plans
    are built on the calling thread; only the writes of a wave run
    concurrently, as independent Spark jobs.
    """
    maps = persist_id_maps(spark, root, f"{out}/id_maps", writers)
    g = Graph(spark, root, clustered_maps(spark, maps), end_year)
    check_required_ids(g, strict)
    counts = []
    with ThreadPoolExecutor(max_workers=writers) as pool:
        for wave in GRAPH_WAVES:
            jobs = [(name, builder, pool.submit(write_layout, spark, getattr(g, builder)(), f"{out}/{name}", layout))
                    for name, builder, layout in wave]
            for name, builder, job in jobs:
                written = job.result()
                g.reuse(builder, written)
                counts.append(written.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows"))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


# ---------------------------------------------------------------- queries over a data root


def graph_curate(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return curate(spark, root, out or settings.fresh_root(spark, "graph"))


def load_edges(spark: SparkSession, root: str, out: str, load: int, before: str | None = None) -> DataFrame:
    """Add the edges of a snapshot to those of earlier loads under ``out``, on id maps that all loads share.

    Only edges that no earlier load has are stored, and a load that is
    repeated replaces its own, so nothing is ever held twice.
    """
    g = Graph(spark, root, persist_id_maps(spark, root, f"{out}/id_maps", before=before), before=before)
    edges, path = g.edges(), f"{out}/edges"
    rows = len(MAP_KINDS) * g.link_rows()
    if load > 1:
        stored, edge = spark.read.parquet(path).where(F.col("load") < load), ["edge", "work_id", "other_id"]
        edges = spread(edges, rows, *edge).join(stored, edge, "left_anti")
    sinks.write_bucketed(edges.withColumn("id_group", range_bucket(F.col("work_id"), W)), path, sort_col="work_id", load=load, rows=rows)
    return spark.read.parquet(path).where(F.col("load") <= load).select("edge", "work_id", "other_id")


def graph_refresh(spark: SparkSession, root: str, out: str | None = None, cut_off: str = "2024-01-01") -> DataFrame:
    """Load the snapshot files older than ``cut_off``, then the whole snapshot; ids of the first load stay."""
    out = out or settings.fresh_root(spark, "graph_refresh")
    load_edges(spark, root, out, 1, before=cut_off)
    return load_edges(spark, root, out, 2)


def entity_id_maps(spark: SparkSession, root: str, map_root: str | None = None) -> DataFrame:
    """Persist (or extend) the five id maps and return them as (kind, key, id)."""
    maps = persist_id_maps(spark, root, map_root or settings.fresh_root(spark, "id_maps"))
    out = None
    for kind, m in maps.items():
        part = m.select(F.lit(kind).alias("kind"), "key", "id")
        out = part if out is None else out.unionByName(part)
    return out


def id_map_audit(spark: SparkSession, root: str, strict: bool = False, required: Collection[str] = ("authorship_institution", "location_source", "reference")) -> DataFrame:
    """References of work records that map to an id, by column.

    With ``strict``, a value of a ``required`` column that doesn't map fails the job.
    Values of other columns that don't map, such as authors, raise a warning. NULLs are no misses.
    """
    audit = saved_table(spark, "id_map_audit", Graph(spark, root, numbered=False).id_map_audit())
    for row in audit.collect():
        needed = row["column_name"] in required
        idmap.check_audit(row, row["column_name"], strict and needed, warn=not needed)
    return audit


def saved_table(spark: SparkSession, job: str, df: DataFrame) -> DataFrame:
    """``df`` written under a fresh folder and read back."""
    return _written(spark, job, df, None, job)


def area_yearly_works(spark: SparkSession, root: str) -> DataFrame:
    """Valid works per subject area and year; comma-joined area names count under each area they join."""
    g = Graph(spark, root, numbered=False)
    rows = g.rankings_rows()
    names = F.explode(F.split("area", ", "))
    areas = rankings.journal_areas(rows).select("sourceid", names.alias("area")).select("sourceid", F.trim("area").alias("area")).where(F.col("area").isin(JOURNAL_AREAS))
    by_issn = areas.join(rankings.journal_issns(rankings.journal_dim(rows)), "sourceid").select("issn", "area").distinct()
    by_source = by_issn.join(g.source_issns(), "issn").select(F.col("id").alias("source_id"), "area").distinct()
    by_work = g.work_sources().select("work_id", "source_id").join(by_source, "source_id").select(F.col("work_id").alias("id"), "area").distinct()
    years = g.work_years().select("id", "publication_year")
    return by_work.join(years, "id").groupBy("area", "publication_year").agg(F.count("*").alias("works"))


def author_h_index(spark: SparkSession, root: str) -> DataFrame:
    """Works, citations and h-index of every author over their valid works."""
    g = Graph(spark, root, numbered={"authors"})
    pairs = g.links(g.authorships(), author_id="authors")
    cited = g.work_years().select(F.col("id").alias("work_id"), F.coalesce("cited_by_count", F.lit(0)).cast("long").alias("cited"))
    # Works are counted by author and citation count first, so the window sees one row per count.
    counts = pairs.join(cited, "work_id").groupBy("author_id", "cited").agg(F.count("*").alias("works"))
    reached = F.sum("works").over(Window.partitionBy("author_id").orderBy(F.desc("cited")))
    h = F.max(F.least("cited", "reached"))
    return counts.withColumn("reached", reached).groupBy("author_id").agg(F.sum("works").alias("works"), F.sum(F.col("works") * F.col("cited")).alias("citations"), F.greatest(h, F.lit(0)).alias("h_index"))


def retracted_work_citations(spark: SparkSession, root: str) -> DataFrame:
    """Retracted works, how many works that aren't retracted cite them, and whether the curated tables hold them."""
    g = Graph(spark, root, numbered={"works"})
    state = with_id(g.records("works")).groupBy("id").agg(F.max(F.struct("snapshot_path", F.coalesce("is_retracted", F.lit(False)).alias("retracted"))).alias("last"))
    gone = saved_table(spark, "retracted_works", g.to_dense(state.where("last.retracted").select("id"), "id", "works").select(F.col("id").alias("work_id")).distinct())
    edges = g.citations_outgoing().select("work_id", "referenced_work_id").join(gone, "work_id", "left_anti")
    citing = edges.groupBy(F.col("referenced_work_id").alias("work_id")).agg(F.count(F.lit(1)).alias("citing_works"))
    valid = g.work_years().select(F.col("id").alias("work_id"), F.lit(True).alias("valid"))
    return gone.join(citing, "work_id", "left").join(valid, "work_id", "left").select("work_id", F.coalesce("citing_works", F.lit(0)).alias("citing_works"), F.coalesce("valid", F.lit(False)).alias("still_valid"))


def _written(spark: SparkSession, job: str, df: DataFrame, layout, name: str) -> DataFrame:
    return write_layout(spark, df, f"{settings.fresh_root(spark, job)}/{name}", layout)


def author_dim(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, "author_dim", Graph(spark, root).author_dim(), ("id_group", "id"), "authors")


def country_dim(spark: SparkSession, root: str) -> DataFrame:
    return Graph(spark, root).country_dim()


def source_dim(spark: SparkSession, root: str) -> DataFrame:
    return Graph(spark, root).source_dim()


def source_issns(spark: SparkSession, root: str) -> DataFrame:
    return Graph(spark, root).source_issns()


def source_quartiles(spark: SparkSession, root: str) -> DataFrame:
    return Graph(spark, root).source_quartiles()


def source_areas(spark: SparkSession, root: str) -> DataFrame:
    return Graph(spark, root).source_areas()


def concept_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    return Graph(spark, root).concept_hierarchy()


def concept_dim(spark: SparkSession, root: str) -> DataFrame:
    return Graph(spark, root).concept_dim()


def institution_dim(spark: SparkSession, root: str) -> DataFrame:
    return Graph(spark, root).institution_dim()


def work_sources(spark: SparkSession, root: str) -> DataFrame:
    return Graph(spark, root).work_sources()


def work_dois(spark: SparkSession, root: str) -> DataFrame:
    return Graph(spark, root).work_dois()


def work_best_quartile(spark: SparkSession, root: str) -> DataFrame:
    return Graph(spark, root, numbered={"works"}).work_best_quartile()


def work_basics(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, "work_basics", Graph(spark, root, numbered={"works"}).work_basics(), ("id_group", "id"), "work-basics")


def work_concept_rollup(spark: SparkSession, root: str) -> DataFrame:
    return Graph(spark, root).work_concept_rollup()


def work_area_flags(spark: SparkSession, root: str) -> DataFrame:
    return Graph(spark, root, numbered={"works"}).work_area_flags()


def authorship_by_work(spark: SparkSession, root: str) -> DataFrame:
    return Graph(spark, root).authorship_by_work()


def institution_works(spark: SparkSession, root: str) -> DataFrame:
    """Institution-work pairs, written once by institution bucket and once by work bucket."""
    pairs = Graph(spark, root).institution_works()
    out = settings.fresh_root(spark, "institution_works")
    by_inst = write_layout(spark, pairs, f"{out}/authorship-by-institution", ("id_group", "institution_id"))
    write_layout(spark, by_inst, f"{out}/authorship-w-inst-by-work", ("work_id_group", "work_id"))
    return by_inst


def authorship_by_author(spark: SparkSession, root: str) -> DataFrame:
    return Graph(spark, root).authorship_by_author()


def citations_outgoing(spark: SparkSession, root: str) -> DataFrame:
    return Graph(spark, root).citations_outgoing()


def citations_incoming(spark: SparkSession, root: str) -> DataFrame:
    return Graph(spark, root).citations_incoming()


# ---------------------------------------------------------------- analytics on the curated tables


def quartile_year_counts(spark: SparkSession, root: str) -> DataFrame:
    """Valid works per publication year in each quartile and unranked."""
    g = Graph(spark, root, numbered=False)
    ranked = g.work_years().select("id", "publication_year").join(g.work_best_quartile().withColumnRenamed("work_id", "id"), "id", "left")
    best = F.coalesce("best_q", F.lit(0))
    return ranked.groupBy("publication_year").agg(
        *[F.count_if(best == n).alias(f"q{n}") for n in range(1, 5)],
        F.count_if(~best.between(1, 4)).alias("unranked"),
        F.count(F.lit(1)).alias("total"),
    )


def citation_tiers(spark: SparkSession, root: str) -> DataFrame:
    b = Graph(spark, root, numbered={"works"}).work_years()
    return b.select("id", "cited_by_count", citation_tier(F.col("cited_by_count")).alias("tier"))


def citation_count_check(spark: SparkSession, root: str) -> DataFrame:
    """Stated citation count of each valid work next to the citing edges found."""
    g = Graph(spark, root, numbered={"works"})
    found = g.citations_incoming().groupBy(F.col("work_id").alias("id")).agg(F.count(F.lit(1)).alias("found"))
    b = g.work_years().select("id", "cited_by_count")
    return b.join(found, "id", "left").select("id", "cited_by_count", F.coalesce("found", F.lit(0)).cast("bigint").alias("found"))


def institution_yearly_output(spark: SparkSession, root: str) -> DataFrame:
    g = Graph(spark, root, numbered={"institutions"})
    pairs = g.institution_works().select("institution_id", "work_id")
    b = g.work_years().select(F.col("id").alias("work_id"), "publication_year")
    return pairs.join(b, "work_id").groupBy("institution_id", "publication_year").agg(F.count_distinct("work_id").alias("works"))


def concept_yearly_works(spark: SparkSession, root: str) -> DataFrame:
    g = Graph(spark, root, numbered={"concepts"})
    r = g.work_concept_rollup().select("id", "concept_id")
    b = g.work_years().select("id", "publication_year")
    return r.join(b, "id").groupBy("concept_id", "publication_year").agg(F.count_distinct("id").alias("works"))


def author_work_counts(spark: SparkSession, root: str) -> DataFrame:
    pairs = Graph(spark, root, numbered={"authors"}).authorship_by_author()
    return pairs.groupBy("author_id").agg(F.count_distinct("work_id").alias("works"))


def institution_paper_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per institution: its pair count and the pairs of smaller ids in its id bucket."""
    g = Graph(spark, root, numbered={"institutions"})
    counts = g.institution_works().groupBy("institution_id").agg(F.count(F.lit(1)).alias("paper_count"))
    dim = g.institution_dim().select(F.col("id").alias("institution_id"), "id_group")
    j = dim.join(counts, "institution_id", "left").withColumn("paper_count", F.coalesce("paper_count", F.lit(0)).cast("bigint"))
    before = Window.partitionBy("id_group").orderBy("institution_id").rowsBetween(Window.unboundedPreceding, -1)
    return j.select("institution_id", "id_group", "paper_count", F.coalesce(F.sum("paper_count").over(before), F.lit(0)).cast("bigint").alias("l_ind"))


def concept_flags(rollup: DataFrame, concept_ids: list[int]) -> DataFrame:
    """Work by concept boolean matrix over ``concept_ids`` (one column per concept id)."""
    c = F.col("concept_id")
    cells = [F.coalesce(F.bool_or(c == F.lit(k)), F.lit(False)).alias(str(k)) for k in concept_ids]
    return rollup.groupBy("id").agg(*cells)


# Columns that a matrix of flags may have.
MOST_FLAGS = 1000


def work_concept_flags(spark: SparkSession, root: str, concept_ids: list[int] | None = None) -> DataFrame:
    """Concept flags of each work; by default over the root (level 0) concepts.

    Every concept is a column, so more than ``MOST_FLAGS`` of them fail the job.
    """
    g = Graph(spark, root)
    if concept_ids is None:
        roots = g.to_dense(g.latest_concepts().where(F.col("level") == 0).select("id"), "id", "concepts")
        concept_ids = sorted(r["id"] for r in roots.limit(MOST_FLAGS + 1).collect())
    if len(concept_ids) > MOST_FLAGS:
        raise ValueError(f"more than {MOST_FLAGS} concepts: name those that are needed")
    return concept_flags(g.work_concept_rollup(), concept_ids)
