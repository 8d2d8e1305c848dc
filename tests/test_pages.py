"""Page extraction: hand-derived cases and a brute-force parser over the sample crawl."""

from __future__ import annotations

import re
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from scholarspark.functions import html as H
from scholarspark.plans import papers as P
from tests.pages import BASE, pages_df, parse

# The pages below are made up for the tests.
INDEX = (
    '<html><head><script>var s = \'<div class="nitpo_antem"><span/><span>nep-fake</span></div>\';</script></head><body>'
    '<div class="nitpo_antem"><span/><span> nep-abc </span><span>Trade, edited by A, B</span></div>'
    "<div class='other nitpo_antem'><span>2</span><span>nep-xyz</span><span>Law &amp; Order</span></div>"
    '<!-- <div class="nitpo_antem"><span/><span>nep-old</span><span>Old, x</span></div> -->'
    '<div class="nitpo_antem"><span>3</span><span>nep-abc</span><span>Trade again, edited by C</span></div>'
    "</body></html>"
)
LISTING_1 = (
    '<ol><li><a href="/paper/s/p.htm">p</a></li><li><a class="t" href=\'/paper/s/q.htm\'>q</a></li>'
    '<li><a href="/paper/s/r.htm">r</a></li><li><a href="/notapaper.htm">n</a></li></ol>'
    '<a href="/scripts/search.pf?neplist=nepabc2020-01-06;iframes=no;pg=2"><img class="rightarrow" src="/right.png"/></a>'
)
LISTING_2 = '<a href="/paper/s/s.htm">s</a><a href="/paper/s/t.htm">t</a><script>document.write(\'<a href="/paper/x/y.htm">\')</script>'
LIST_URL = f"{BASE}/scripts/search.pf?neplist=nepabc2020-01-06;iframes=no"
PAPER_1 = (
    '<meta name="citation_title" content="A"><meta content=\'B &amp; C &#233;&#xE9;\' name=\'citation_title\'>'
    '<meta name="citation_authors" content="Roe, Al; Doe, Jo"/><meta name="citation_year" content="2021"/>'
    '<meta name="citation_pdf_url"/><meta content="no name"/>'
    '<meta name="citation_technical_report_institution" content="Inst"/>'
    '<a href="https://stats.example.org/scripts/paperstat.pf?h=1">stats</a>'
)
PAPER_2 = '<meta name="citation_authors" content="DOE, Jo; Poe, Ed"><meta name="citation_year" content="n/a">'


@pytest.fixture()
def crawl(spark):
    return P.Pages(spark, pages_df(spark, [
        ("index", f"{BASE}/", INDEX, "2020-01-01 00:00:00"),
        ("index", f"{BASE}/", None, "2021-01-01 00:00:00"),
        ("listing", LIST_URL, LISTING_1, "2020-01-07 00:00:00"),
        ("listing", LIST_URL + ";pg=2", LISTING_2, "2020-01-07 00:00:00"),
        ("paper", f"{BASE}/paper/s/1.htm", PAPER_1, "2020-02-01 00:00:00"),
        ("paper", f"{BASE}/paper/s/2.htm", PAPER_2, "2020-02-01 00:00:00"),
        ("paper", f"{BASE}/paper/s/2.htm", '<meta name="citation_title" content="older">', "2019-02-01 00:00:00"),
    ]))


def test_series_entries_later_entry_wins(crawl):
    got = {r["nid"]: (r["title"], r["info"]) for r in crawl.series().collect()}
    assert got == {"nep-abc": ("Trade again", "edited by C"), "nep-xyz": ("Law & Order", "")}


def test_archive_urls_name_the_series(crawl):
    got = {r.nid: r.url for r in P.archive_urls(crawl.series(), BASE).collect()}
    assert got == {n: f"{BASE}/scripts/nep.pf?list={n}" for n in ("nep-abc", "nep-xyz")}


def test_reduced_tables_hold_prolific_authors_and_what_refers_to_them(spark):
    # Made-up tables: author a has three papers, b two, c one; paper 4 is of c alone.
    make = lambda rows, schema: spark.createDataFrame(rows, schema)
    stored = {
        "nep": make([("n",)], "nid string"), "nep_issue": make([("n-1",)], "neid string"),
        "nep_inclusion": make([("n-1", 0, "1"), ("n-1", 1, "4")], "neid string, ind int, pid string"),
        "paper": make([(str(i), "l", 2020.0, "x" * 200 if i == 1 else None, "t", None, None) for i in (1, 2, 3, 4)], "pid string, link string, year double, abstract string, title string, institution string, keywords string"),
        "author": make([("a",), ("b",), ("c",)], "aid string"),
        "authorship": make([("1", "a"), ("2", "a"), ("3", "a"), ("1", "b"), ("2", "b"), ("4", "c")], "pid string, aid string"),
    }
    got = {name: df.collect() for name, df in P.reduce_tables(stored, abstract_chars=150, min_papers=3).items()}
    assert {r.pid: r.abstract for r in got["paper"]} == {"1": "x" * 150, "2": None, "3": None}
    assert [r.aid for r in got["author"]] == ["a"] and {(r.pid, r.aid) for r in got["authorship"]} == {("1", "a"), ("2", "a"), ("3", "a")}
    assert [(r.ind, r.pid) for r in got["nep_inclusion"]] == [(0, "1")] and len(got["nep"]) == len(got["nep_issue"]) == 1


def test_paper_links_and_inclusion_index(crawl):
    rows = crawl.issue_rows().collect()
    first = [r for r in rows if r["page"] == 0][0]
    assert first["neid"] == "nepabc-2020-01-06" and first["nid"] == "nepabc"
    assert str(first["published"]) == "2020-01-06 00:00:00"
    got = {(r["ind"], r["pid"]) for r in P.inclusions(crawl.issue_rows()).collect()}
    assert got == {(0, "s/p"), (1, "s/q"), (2, "s/r"), (3, "s/t")}


def test_next_page(crawl):
    rows = P.next_pages(crawl.kind("listing")).collect()
    assert [(r["page_url"], r["next_href"]) for r in rows] == [(LIST_URL, "/scripts/search.pf?neplist=nepabc2020-01-06;iframes=no;pg=2")]


def test_meta_last_wins_entities_and_missing_content(crawl):
    meta = {r["url"]: r for r in crawl.meta().collect()}
    m = meta[f"{BASE}/paper/s/1.htm"]
    assert m["meta"]["citation_title"] == "B & C éé"
    assert m["meta"]["citation_pdf_url"] is None
    assert "no name" not in m["meta"].values()
    assert m["stats_url"] == "https://stats.example.org/scripts/paperstat.pf?h=1"
    assert meta[f"{BASE}/paper/s/2.htm"]["stats_url"] is None


def test_paper_records(crawl):
    rows = {r["pid"]: r for r in crawl.papers().collect()}
    assert rows["s/1"]["title"] == "B & C éé" and rows["s/1"]["year"] == 2021.0 and rows["s/1"]["institution"] == "Inst"
    assert rows["s/2"]["year"] is None and rows["s/2"]["title"] is None


def test_authors_merge_by_key_and_keep_first_spelling(crawl):
    names = crawl.names()
    authors = {r["aid"]: r["name"] for r in P.authors(names).collect()}
    assert authors["doe:jo"] == "DOE, Jo"
    bridge = {(r["pid"], r["aid"]) for r in P.authorships(names).collect()}
    assert {("s/1", "doe:jo"), ("s/2", "doe:jo")} <= bridge
    assert {(r["pid"], r["aid"]) for r in P.prolific(P.authorships(names), 2).collect()} == {("s/1", "doe:jo"), ("s/2", "doe:jo")}


def _latest_pages(root):
    con = duckdb.connect()
    return con.execute(
        f"""select kind, url, html from read_parquet('{root}/fetched_pages.parquet') where html is not null
        qualify count(distinct html) over (partition by url, fetched_at) = 1
          and row_number() over (partition by url order by fetched_at desc) = 1"""
    ).fetchall()


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_extraction_matches_brute_force_parser(spark, data_dir, sample):
    root = str(data_dir / sample)
    pages = _latest_pages(root)
    crawl = P.Pages(spark, spark.read.parquet(f"{root}/fetched_pages.parquet"))
    links, series, meta, nexts, issues = Counter(), {}, {}, {}, set()
    for kind, url, html in pages:
        p = parse(html)
        if kind == "listing":
            kept = [h for h in p.hrefs if h and re.search("/paper/.*/", h)]
            links.update((url, i, h) for i, h in enumerate(kept))
            if p.next_href is not None:
                nexts[url] = p.next_href
        if kind == "archive":
            issues.update((url, BASE + h + ";iframes=no") for h in p.hrefs if h and "/scripts/search.pf?neplist=" in h)
        if kind == "index":
            for e in p.entries:
                if len(e) > 1 and e[1].strip():
                    third = e[2] if len(e) > 2 else ""
                    series[e[1].strip()] = (third.split(",")[0].strip() if len(e) > 2 else None,
                                            third.split(", ", 1)[1].strip() if ", " in third else "")
        if kind == "paper":
            meta[url] = dict(p.meta)
    got_links = Counter((r["page_url"], r["position"], r["href"]) for r in crawl.links().collect())
    assert got_links == links
    assert {r["page_url"]: r["next_href"] for r in P.next_pages(crawl.kind("listing")).collect()} == nexts
    assert {(r["archive_url"], r["url"]) for r in P.issue_links(crawl.kind("archive"), BASE).collect()} == issues
    assert {r["nid"]: (r["title"], r["info"]) for r in crawl.series().collect()} == series
    got_meta = {r["url"]: dict(r["meta"]) for r in crawl.meta().collect()}
    assert {u: got_meta[u] for u in meta} == meta


@pytest.mark.parametrize("markup, text", [("&#38;lt;", "&lt;"), ("&#1114112; &#xD800; &#0;", "&#1114112; &#xD800; &#0;"), ("&#00000233;&#x00000000E9;&amp;#233;", "éé&#233;"), ("a & b", "a & b"), ("", "")])
def test_references_are_decoded_once(spark, markup, text):
    df = spark.createDataFrame([(markup,)], "m string")
    assert df.select(H.decode_entities(df.m)).first()[0] == text


def test_long_unquoted_value_and_similar_tag_names(spark):
    page = "<meta name=x content=" + "v" * 1_000_000 + "><a-x href='/no'>n</a-x><a\nhref=/yes>y</a>"
    row = spark.createDataFrame([(page,)], "p string").select(F.length(H.attr_of(H.attributes(H.tags(F.col("p"), "meta")[0]), "content")), H.hrefs(F.col("p"))).first()
    assert tuple(row) == (1_000_000, ["/yes"])


def test_entries_with_other_elements_inside(spark):
    # Made up: each entry holds further div and span elements, the second one an entry of its own; the last is cut off.
    page = (
        '<div class="nitpo_antem"><div><span>1</span></div><b><span> nep-<i>in</i>ner </span></b><div/><span>Trade<span>, by A</span></span></div>'
        '<div class="nitpo_antem"><span/><span>nep-out</span><span>Outer, B</span><div class="nitpo_antem"><span/><span>nep-own</span><span>Own</span></div></div>'
        '</div><div class="nitpo_antem"><span/><span>nep-cut</span><span>Cut, C'
    )
    pages = spark.createDataFrame([("u", 1, page)], "url string, fetched_at int, page string")
    got = {r.nid: (r.title, r.info) for r in P.series_entries(P.series_rows(pages)).collect()}
    assert got == {"nep-inner": ("Trade", "by A"), "nep-out": ("Outer", "B"), "nep-own": ("Own", ""), "nep-cut": ("Cut", "C")}


def test_entries_inside_a_wrapper(spark):
    page = '<div id="main">' + INDEX + "</div>"
    pages = spark.createDataFrame([("u", 1, page)], "url string, fetched_at int, page string").select("url", "fetched_at", H.clean(F.col("page")).alias("page"))
    assert {r.nid for r in P.series_entries(P.series_rows(pages)).collect()} == {"nep-abc", "nep-xyz"}


@pytest.mark.parametrize("body, href", [
    ("<a href='/1'><b>next</b><img class='rightarrow' src='/right.png'></a>", "/1"),
    ("<a href='/1'><b><img class='rightarrow' src='/right.png'></b></a>", None),
    ("<div>" * 50 + "<a href='/deep'>" + "<b>x<i>y</i></b>" * 50 + "<img class='rightarrow' src='/right.png'></a>", "/deep"),
    ("<a href='/1'>" + "<i>" * 20 + "</i>" * 20 + "<br><img src='/other.png'><img class='rightarrow' src='/right.png'></a>", "/1"),
    ("<a href='/0'>x</a><img class='rightarrow' src='/right.png'><a href='/2'><img class='rightarrow' src='/right.png'></a>", None),
])
def test_next_page_is_the_anchor_that_holds_the_first_arrow(spark, body, href):
    pages = spark.createDataFrame([("u", body)], "url string, page string")
    assert [r.next_href for r in P.next_pages(pages).collect()] == ([href] if href else [])
