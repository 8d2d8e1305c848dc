"""Working papers: fetched pages of a working-paper site to keyed tables.

Pages arrive as rows ``(kind, url, html, fetched_at)`` of four kinds: the
series index, series archives (links to issues), issue listings (links to
papers, possibly over several pages) and paper pages (citation meta tags).
Every extractor applies the same page rule: rows of its kind with HTML,
and per URL only the latest fetch.

Tables, with their keys:

* ``nep`` (nid): subject series with title and editors;
* ``nep_issue`` (neid): newsletter issues with series and date;
* ``nep_inclusion`` (neid, ind): which paper sits at each index of an issue;
* ``paper`` (pid): one record per paper from its meta tags;
* ``author`` (aid): author names merged by a case-folded key;
* ``authorship`` (pid, aid): the paper-author bridge.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarspark import settings, tables
from scholarspark.functions import html as H
from scholarspark.functions.text import split_exact, strip
from scholarspark.operators.versions import latest_per_key
from scholarspark.sources.store import TableStore

TABLE_KEYS = {
    "nep": ["nid"],
    "nep_issue": ["neid"],
    "nep_inclusion": ["ind", "neid"],
    "paper": ["pid"],
    "author": ["aid"],
    "authorship": ["pid", "aid"],
}
PAPER_COLUMNS = ["pid", "link", "year", "abstract", "title", "institution", "keywords"]


def latest_fetches(pages: DataFrame) -> DataFrame:
    """Current version of every URL: the row with the greatest fetch time."""
    return latest_per_key(pages, ["url"], "fetched_at", ["kind", "html", "fetched_at"]).select("kind", "url", "html", "fetched_at")


def pages_of_kind(pages: DataFrame, kind: str) -> DataFrame:
    """The page rule: rows of ``kind`` with HTML, latest fetch per URL; HTML cleaned."""
    p = pages.where((F.col("kind") == F.lit(kind)) & F.col("html").isNotNull())
    latest = latest_per_key(p, ["url"], "fetched_at", ["html", "fetched_at"])
    return latest.select("url", "fetched_at", H.clean(F.col("html")).alias("page"))


# ---------------------------------------------------------------- index, archive and listing pages

def _has_class(attrs: Column, cls: str) -> Column:
    value = F.coalesce(H.attr_of(attrs, "class"), F.lit(""))
    return F.array_contains(F.split(strip(value), r"\s+"), F.lit(cls))


def series_rows(index_pages: DataFrame) -> DataFrame:
    """Every ``div.nitpo_antem`` entry of each index page, in page order; entries may hold or stand inside other elements."""
    entries = F.filter(H.elements(F.col("page"), "div"), lambda d: _has_class(H.attributes(d["tag"]), "nitpo_antem"))
    divs = index_pages.select("url", "fetched_at", F.posexplode(entries).alias("pos", "div"))
    entries = divs.select("url", "fetched_at", "pos", F.transform(H.elements(F.col("div.inner"), "span"), lambda s: s["inner"]).alias("spans"))
    spans = F.col("spans")
    third = H.text(F.get(spans, 2))
    cut = F.instr(third, ", ")
    rows = entries.select(
        "url", "fetched_at", "pos",
        strip(H.text(F.get(spans, 1))).alias("nid"),
        strip(F.substring_index(third, ",", 1)).alias("title"),
        F.when(cut > 0, strip(F.substr(third, cut + 2))).otherwise(F.lit("")).alias("info"),
    )
    return rows.where(F.col("nid").isNotNull() & (F.col("nid") != F.lit("")))


def series_entries(rows: DataFrame) -> DataFrame:
    """(nid, title, info) of every series; later entries win per nid."""
    ordered = rows.withColumn("_order", F.struct("fetched_at", "pos"))
    return latest_per_key(ordered, ["nid"], "_order", ["title", "info"]).select("nid", "title", "info")


def archive_urls(series: DataFrame, base: str) -> DataFrame:
    return series.select("nid", F.concat(F.lit(base), F.lit("/scripts/nep.pf?list="), F.col("nid")).alias("url"))


def issue_links(archive_pages: DataFrame, base: str) -> DataFrame:
    """Issue listing URLs linked from archive pages."""
    links = archive_pages.select(F.col("url").alias("archive_url"), F.explode(H.hrefs(F.col("page"))).alias("href"))
    links = links.where(F.col("href").contains("/scripts/search.pf?neplist="))
    return links.select("archive_url", F.concat(F.lit(base), F.col("href"), F.lit(";iframes=no")).alias("url")).distinct()


def paper_links(listing_pages: DataFrame) -> DataFrame:
    """Paper links of each listing page, numbered from 0 in page order."""
    kept = F.filter(H.hrefs(F.col("page")), lambda h: h.rlike("/paper/.*/"))
    return listing_pages.select(F.col("url").alias("page_url"), "fetched_at", F.posexplode(kept).alias("position", "href")).select(
        "page_url", F.col("position").cast("int").alias("position"), "href", "fetched_at"
    )


_IMAGE = rf"(?is)<img{H.NAME_END}{H.TAG_BODY}>"


def next_pages(listing_pages: DataFrame) -> DataFrame:
    """Href of the anchor directly holding the first right-arrow image of each listing page.

    "Directly": the anchor is the innermost element that is open where the image stands.
    """

    def arrow(img: Column) -> Column:
        return _has_class(img, "rightarrow") & (F.coalesce(H.attr_of(img, "src"), F.lit("")) == F.lit("/right.png"))

    images = F.regexp_extract_all(F.col("page"), F.lit(_IMAGE), 0)
    first = F.array_position(F.transform(images, lambda i: H.let(H.attributes(i), arrow)), True)
    found = listing_pages.select(F.col("url").alias("page_url"), "page", first.cast("int").alias("first")).where("first > 0")
    before = F.array_join(F.slice(F.split(F.col("page"), _IMAGE, -1), F.lit(1), F.col("first")), "")
    holder = found.select("page_url", F.try_element_at(H.open_elements(before), F.lit(-1)).alias("holder")).where("holder.name = 'a'")
    return holder.select("page_url", H.decode_entities(H.attr_of(H.attributes(F.col("holder.tag")), "href")).alias("next_href"))


_NEPLIST = r"neplist=(.*)([0-9]{4}-[0-9]{2}-[0-9]{2})"


def issue_rows(links: DataFrame) -> DataFrame:
    """Paper links with issue id, date, page and inclusion index taken from the listing URL."""
    u = F.col("page_url")
    found = u.rlike(_NEPLIST)
    nid = F.when(found, F.regexp_extract(u, _NEPLIST, 1))
    date = F.when(found, F.regexp_extract(u, _NEPLIST, 2))
    page = F.coalesce(F.regexp_extract(u, r";pg=([0-9]*)", 1).try_cast("int"), F.lit(0))
    pid = F.nullif(F.regexp_extract(F.col("href"), r"/paper/(.*)\.htm", 1), F.lit(""))
    return links.select(
        "page_url",
        nid.alias("nid"),
        F.concat(nid, F.lit("-"), date).alias("neid"),
        date.try_cast("date").cast("timestamp_ntz").alias("published"),
        page.alias("page"),
        "position",
        (F.col("position") + page).cast("int").alias("ind"),
        pid.alias("pid"),
    )


def issues(rows: DataFrame) -> DataFrame:
    return rows.select("neid", "nid", "published").distinct()


def inclusions(rows: DataFrame) -> DataFrame:
    """Per (neid, ind) the paper of the smallest (page, position, pid)."""
    first = F.min(F.struct("page", "position", "pid")).alias("_f")
    return rows.where(F.col("pid").isNotNull()).groupBy("neid", "ind").agg(first).select("neid", "ind", F.col("_f.pid").alias("pid"))


# ---------------------------------------------------------------- paper pages


def page_meta(paper_pages: DataFrame, stats_base: str) -> DataFrame:
    """Named meta tags (later duplicates win, no content gives NULL) and the statistics link."""
    tags = F.transform(
        H.tags(F.col("page"), "meta"),
        lambda t: H.let(
            H.attributes(t),
            lambda a: F.struct(
                H.decode_entities(H.attr_of(a, "name")).alias("name"),
                H.decode_entities(H.attr_of(a, "content")).alias("content"),
            ),
        ),
    )
    named = F.filter(tags, lambda x: x["name"].isNotNull())
    last_wins = H.let(
        named,
        lambda n: F.filter(n, lambda e, i: ~F.exists(F.slice(n, i + 2, F.size(n) + 1), lambda x: x["name"] == e["name"])),
    )
    stats_prefix = f"{stats_base}/scripts/paperstat.pf"
    stats = F.get(F.filter(H.hrefs(F.col("page")), lambda h: h.startswith(stats_prefix)), 0)
    return paper_pages.select("url", "fetched_at", F.map_from_entries(last_wins).alias("meta"), stats.alias("stats_url"))


def _renamed(meta: Column) -> Column:
    return F.transform(
        F.map_entries(meta),
        lambda e: F.struct(
            F.replace(F.replace(e["key"], F.lit("citation_"), F.lit("")), F.lit("technical_report_"), F.lit("")).alias("k"),
            e["value"].alias("v"),
            e["key"].contains("citation_").alias("cited"),
        ),
    )


def _field(entries: Column, name: str) -> Column:
    preferred = F.get(F.filter(entries, lambda x: (x["k"] == F.lit(name)) & x["cited"]), 0)
    any_match = F.get(F.filter(entries, lambda x: x["k"] == F.lit(name)), 0)
    return F.coalesce(preferred, any_match)["v"]


def paper_rows(meta_rows: DataFrame) -> DataFrame:
    """The record on each paper page, with its author list; pages without a pid drop out."""
    entries = F.col("_entries")
    pid = F.nullif(F.regexp_extract(F.col("url"), r"/paper/(.*)\.htm", 1), F.lit(""))
    return meta_rows.withColumn("_entries", _renamed(F.col("meta"))).select(
        pid.alias("pid"), F.col("url").alias("link"),
        _field(entries, "year").try_cast("double").alias("year"),
        _field(entries, "abstract").alias("abstract"),
        _field(entries, "title").alias("title"),
        _field(entries, "institution").alias("institution"),
        _field(entries, "keywords").alias("keywords"),
        _field(entries, "authors").alias("authors"),
        "fetched_at",
    ).where(F.col("pid").isNotNull())


def latest_papers(rows: DataFrame) -> DataFrame:
    """One record per pid: the latest fetch wins."""
    return latest_per_key(rows, ["pid"], "fetched_at")


def author_names(papers: DataFrame) -> DataFrame:
    """Distinct (pid, name) with the name's first position in the paper's author list."""
    names = papers.where(F.col("authors").isNotNull()).select("pid", F.posexplode(split_exact(F.col("authors"), "; ")).alias("pos", "name"))
    return names.groupBy("pid", "name").agg(F.min("pos").cast("int").alias("pos"))


def keywords_of(papers: DataFrame) -> DataFrame:
    """Distinct (pid, keyword): the pieces between semicolons, trimmed and in lower case."""
    pieces = papers.select("pid", F.explode(F.split("keywords", ";")).alias("piece"))
    words = pieces.select("pid", F.lower(F.regexp_replace("piece", r"(?U)^\s+|\s+$", "")).alias("keyword"))
    return words.where("keyword != ''").distinct()


def author_key(name: Column) -> Column:
    """Case-folded author key: ``Doe, Jo`` gives ``doe:jo``."""
    return F.replace(F.lower(name), F.lit(", "), F.lit(":"))


def authors(names: DataFrame) -> DataFrame:
    """One author per key, named by the spelling of the smallest (pos, pid)."""
    first = F.min(F.struct("pos", "pid", "name")).alias("_f")
    return names.withColumn("aid", author_key(F.col("name"))).groupBy("aid").agg(first).select("aid", F.col("_f.name").alias("name"))


def authorships(names: DataFrame) -> DataFrame:
    return names.select("pid", author_key(F.col("name")).alias("aid")).distinct()


def prolific(authorship: DataFrame, min_papers: int = 3) -> DataFrame:
    """Authorships of authors on at least ``min_papers`` papers.

    Counts are aggregated per author with map-side partial aggregation, and
    only the qualifying author keys are joined back (a semi join), so a very
    frequent author costs one counter, not one task holding all its rows.
    """
    keep = authorship.groupBy("aid").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_papers).select("aid")
    return authorship.join(keep, "aid", "left_semi").select("pid", "aid")


# ---------------------------------------------------------------- whole pipeline


class Pages:
    """The extractors of one page table, sharing their intermediate results.

    With ``stage_root`` the parsed paper pages and listing rows, each read
    by several tables, are written there once and read back, so every page
    is parsed once per run rather than once per table.
    """

    def __init__(self, spark: SparkSession, pages: DataFrame, stage_root: str | None = None):
        self.spark = spark
        self.pages = pages
        self.base = settings.site_base(spark)
        self.stats = settings.stats_base(spark)
        self.stage_root = stage_root
        self._memo: dict[str, DataFrame] = {}

    def _once(self, name, build):
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    def _staged(self, name, build):
        def stored():
            df = build()
            if self.stage_root is None:
                return df
            path = f"{self.stage_root}/{name}"
            df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
            return self.spark.read.parquet(path)

        return self._once(name, stored)

    def kind(self, kind: str) -> DataFrame:
        return self._once(f"kind:{kind}", lambda: pages_of_kind(self.pages, kind))

    def series(self) -> DataFrame:
        return self._once("series", lambda: series_entries(series_rows(self.kind("index"))))

    def links(self) -> DataFrame:
        return self._once("links", lambda: paper_links(self.kind("listing")))

    def issue_rows(self) -> DataFrame:
        return self._staged("issue_rows", lambda: issue_rows(self.links()))

    def meta(self) -> DataFrame:
        return self._once("meta", lambda: page_meta(self.kind("paper"), self.stats))

    def papers(self) -> DataFrame:
        return self._staged("papers", lambda: latest_papers(paper_rows(self.meta())))

    def names(self) -> DataFrame:
        return self._once("names", lambda: author_names(self.papers()))

    def tables(self) -> dict[str, DataFrame]:
        return paper_tables(self.series(), self.issue_rows(), self.papers())


def paper_tables(series: DataFrame, listed: DataFrame, papers: DataFrame) -> dict[str, DataFrame]:
    """The six tables from series entries, listing rows and paper records."""
    names = author_names(papers)
    return {
        "nep": series,
        "nep_issue": issues(listed),
        "nep_inclusion": inclusions(listed),
        "paper": papers.select(*PAPER_COLUMNS),
        "author": authors(names),
        "authorship": authorships(names),
    }


def load_pages(spark: SparkSession, pages: DataFrame, store: TableStore, version: int | None = None) -> dict[str, DataFrame]:
    """Extract all six tables from ``pages`` and upsert them into ``store`` by key.

    The six upserts touch different tables, so they run concurrently.
    """
    extracted = Pages(spark, pages, settings.fresh_root(spark, "page_parse")).tables()
    with ThreadPoolExecutor(max_workers=len(extracted)) as pool:
        jobs = {name: pool.submit(store.upsert, name, df, TABLE_KEYS[name], version=version) for name, df in extracted.items()}
        return {name: job.result() for name, job in jobs.items()}


def table_sizes(stored: dict[str, DataFrame]) -> DataFrame:
    result = None
    for name, df in stored.items():
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        result = part if result is None else result.unionByName(part)
    return result


def reduce_tables(stored: dict[str, DataFrame], abstract_chars: int = 150, min_papers: int = 3) -> dict[str, DataFrame]:
    """Prolific authors, their papers with short abstracts, and matching inclusions.

    Series and issues are copied whole. A kept paper keeps only its
    prolific co-authors.
    """
    kept = prolific(stored["authorship"], min_papers)
    papers = stored["paper"].join(kept.select("pid").distinct(), "pid", "left_semi")
    papers = papers.withColumn("abstract", F.substring(F.col("abstract"), 1, abstract_chars)).select(*PAPER_COLUMNS)
    return {
        "nep": stored["nep"],
        "nep_issue": stored["nep_issue"],
        "nep_inclusion": stored["nep_inclusion"].join(papers.select("pid"), "pid", "left_semi"),
        "paper": papers,
        "author": stored["author"].join(kept.select("aid").distinct(), "aid", "left_semi"),
        "authorship": kept,
    }


# ---------------------------------------------------------------- queries over a data root


def _pages(spark: SparkSession, root: str) -> Pages:
    return Pages(spark, tables.load(spark, root, tables.PAGES))


def latest_page_fetches(spark: SparkSession, root: str) -> DataFrame:
    return latest_fetches(tables.load(spark, root, tables.PAGES))


def extract_series(spark: SparkSession, root: str) -> DataFrame:
    return _pages(spark, root).series()


def series_archive_urls(spark: SparkSession, root: str) -> DataFrame:
    return archive_urls(_pages(spark, root).series(), settings.site_base(spark))


def extract_issue_links(spark: SparkSession, root: str) -> DataFrame:
    p = _pages(spark, root)
    return issue_links(p.kind("archive"), p.base)


def extract_paper_links(spark: SparkSession, root: str) -> DataFrame:
    return _pages(spark, root).links().select("page_url", "position", "href")


def extract_next_page(spark: SparkSession, root: str) -> DataFrame:
    return next_pages(_pages(spark, root).kind("listing"))


def extract_page_meta(spark: SparkSession, root: str) -> DataFrame:
    return _pages(spark, root).meta().select("url", "meta", "stats_url")


def issue_paper_rows(spark: SparkSession, root: str) -> DataFrame:
    return _pages(spark, root).issue_rows()


def series_yearly_papers(spark: SparkSession, root: str) -> DataFrame:
    """Per series and year: issues, distinct papers, and papers that no series announced on an earlier date.

    Works on the listing rows themselves, so papers that share an inclusion index all count.
    """
    rows = Pages(spark, tables.load(spark, root, tables.PAGES), settings.fresh_root(spark, "page_parse")).issue_rows()
    rows = rows.select("nid", "neid", "pid", "published", F.year("published").alias("year")).dropna()
    first = rows.groupBy("pid").agg(F.min("published").alias("first"))
    announced = rows.groupBy("nid", "year", "pid").agg(F.min("published").alias("published")).join(first, "pid")
    papers = announced.groupBy("nid", "year").agg(F.count("*").alias("papers"), F.count_if(F.col("published") == F.col("first")).alias("first_announced"))
    issues_ = rows.select("nid", "year", "neid").distinct().groupBy("nid", "year").agg(F.count("*").alias("issues"))
    return issues_.join(papers, ["nid", "year"]).select("nid", "year", "issues", "papers", "first_announced")


def newsletter_issues(spark: SparkSession, root: str) -> DataFrame:
    return issues(_pages(spark, root).issue_rows())


def newsletter_inclusions(spark: SparkSession, root: str) -> DataFrame:
    return inclusions(_pages(spark, root).issue_rows())


def paper_records(spark: SparkSession, root: str) -> DataFrame:
    return _pages(spark, root).papers().select(*PAPER_COLUMNS)


def paper_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Keywords of every working paper."""
    return keywords_of(_pages(spark, root).papers())


def paper_author_names(spark: SparkSession, root: str) -> DataFrame:
    return _pages(spark, root).names()


def resolve_authors(spark: SparkSession, root: str) -> DataFrame:
    return authors(_pages(spark, root).names())


def paper_authorships(spark: SparkSession, root: str) -> DataFrame:
    return authorships(_pages(spark, root).names())


def prolific_authorships(spark: SparkSession, root: str, min_papers: int = 3) -> DataFrame:
    return prolific(authorships(_pages(spark, root).names()), min_papers)


def papers_load(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Upsert all pages into the six tables of a store and report each table's size."""
    store = TableStore(spark, store_root or settings.fresh_root(spark, "papers"))
    stored = load_pages(spark, tables.load(spark, root, tables.PAGES), store)
    return table_sizes(stored)


def papers_reduced_copy(
    spark: SparkSession, root: str, store_root: str | None = None, abstract_chars: int = 150, min_papers: int = 3
) -> DataFrame:
    """Load the pages into a complete environment, then write the reduced one beside it."""
    base = store_root or settings.fresh_root(spark, "papers")
    full = TableStore(spark, f"{base}/complete")
    stored = load_pages(spark, tables.load(spark, root, tables.PAGES), full)
    reduced = TableStore(spark, f"{base}/minimal")
    for name, df in reduce_tables(stored, abstract_chars, min_papers).items():
        reduced.replace(name, df)
    return reduced.read("paper")
