"""Staging and curated graph jobs on small hand-built snapshots."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from scholarspark.operators import spread
from scholarspark.plans import graph, staging
from scholarspark.sources import sinks
from tests.snapshot import ent, write_snapshot

def loc(source_id):
    return {"source": {"id": source_id}, "is_oa": True}


@pytest.fixture()
def snap(spark, data_dir, scratch):
    schema_root = str(data_dir / "sf0.001")
    def w(n, **kw):
        return {"id": ent("W", n), "snapshot_path": "data/works/updated_date=2023-01-01/part_000.gz", **kw}

    works = [
        w(1, publication_year=2000, is_retracted=False, type="journal-article", cited_by_count=12,
          locations=[loc(ent("S", 1)), {"source": None}], primary_location=loc(ent("S", 1)),
          authorships=[
              {"author_position": "first", "author": {"id": ent("A", 1)}, "institutions": [{"id": ent("I", 1)}, {"id": ent("I", 2)}]},
              {"author_position": "last", "author": {"id": ent("A", 2)}, "institutions": []},
              {"author_position": "middle", "author": {"id": None}, "institutions": [{"id": ent("I", 1)}]},
          ],
          concepts=[{"id": ent("C", 3), "score": 0.65}, {"id": ent("C", 1), "score": 0.64}, {"id": ent("C", 9), "score": 0.9}],
          referenced_works=[ent("W", 2), ent("W", 2), ent("W", 1), ent("W", 99)]),
        w(2, publication_year=2000, is_retracted=False, type="nonsense", locations=[loc(ent("S", 2)), loc(ent("S", 3))]),
        w(3, publication_year=2000, is_retracted=True),
        w(4, publication_year=2000, is_retracted=None),
        w(5, publication_year=None, is_retracted=False),
        # w6 is retracted only in its newer version: the older one stays valid.
        w(6, publication_year=2001, is_retracted=False, title="old"),
        {**w(6, publication_year=2001, is_retracted=True, title="new"), "snapshot_path": "data/works/updated_date=2023-02-01/part_000.gz"},
        w(7, publication_year=2000, is_retracted=False),
        {"id": "", "snapshot_path": "data/works/x/part_000.gz"},
    ]
    sp = "data/x/updated_date=2023-01-01/part_000.gz"
    sources = [{"id": ent("S", n), "issn": [f"000{n}-000{n}"], "issn_l": f"000{n}-000{n}", "snapshot_path": sp} for n in (1, 2, 3)]
    concepts = [
        {"id": ent("C", 1), "level": 0, "snapshot_path": sp},
        {"id": ent("C", 2), "level": 1, "ancestors": [{"id": ent("C", 1)}], "snapshot_path": sp},
        {"id": ent("C", 3), "level": 2, "ancestors": [{"id": ent("C", 2)}, {"id": None}], "snapshot_path": sp},
        {"id": ent("C", 9), "level": 1, "snapshot_path": sp},
    ]
    def rank(sid, year, q, issn):
        return {"sourceid": sid, "year": year, "sjr_best_quartile": q, "issn": issn, "areas": "Medicine"}

    rankings = [rank(10, 2000, "Q3", "00010001"), rank(20, 2000, "Q2", "00020002"), rank(30, 2000, "Q4", "00030003")]
    authors = [{"id": ent("A", n), "snapshot_path": sp} for n in (1, 2)]
    institutions = [
        {"id": ent("I", 1), "country_code": "US", "type": "weird", "geo": {"country_code": "DE"}, "snapshot_path": sp},
        {"id": ent("I", 2), "type": "education", "snapshot_path": sp},
    ]
    countries = [{"code": "US", "name": "United States"}, {"code": "DE", "name": "Germany", "continent": {"name": "Europe"}}]
    root = write_snapshot(spark, schema_root, f"{scratch}/snap", {
        "work_records": works, "source_records": sources, "concept_records": concepts, "ranking_rows": rankings,
        "author_records": authors, "institution_records": institutions, "country_list": countries,
    })
    return graph.Graph(spark, root, end_year=2005), root


def dense(g, kind, n):
    return {r["key"]: r["id"] for r in g.map(kind).collect()}[n]


def test_locations_keep_sourced_rows_and_tag_primary(snap):
    g, _ = snap
    rows = sorted((r["work_id"], r["source_id"], r["tag"] or "") for r in g.locations().where("work_id like '%W1'").collect())
    assert rows == [(ent("W", 1), ent("S", 1), ""), (ent("W", 1), ent("S", 1), "primary_location")]


def test_authorships_and_their_counts(snap):
    g, _ = snap
    a = sorted((r["author_id"], r["institution_id"] or "") for r in g.authorships().collect())
    assert a == [(ent("A", 1), ent("I", 1)), (ent("A", 1), ent("I", 2)), (ent("A", 2), "")]
    abw = g.authorship_by_work().collect()
    assert sorted((r["inst_count"], r["author_count"]) for r in abw) == [(2, 2), (2, 2)]
    assert {r["author_position"] for r in abw} == {1}


def test_valid_works_and_versions(snap):
    g, _ = snap
    got = {r["id"]: r for r in g.work_basics().collect()}
    w = partial(dense, g, "works")
    assert set(got) == {w(1), w(2), w(6), w(7)}
    assert got[w(6)]["title"] == "old"
    assert got[w(2)]["type"] == 0 and got[w(1)]["type"] == 1


def test_best_quartile_flags(snap):
    g, _ = snap
    got = {r["id"]: (r["Q1"], r["Q2"], r["Q3"], r["Q4"]) for r in g.work_basics().collect()}
    w = partial(dense, g, "works")
    assert got[w(1)] == (False, False, True, False)
    assert got[w(2)] == (False, True, False, False)
    assert got[w(7)] == (False, False, False, False)


def test_hierarchy_has_no_closure_and_rollup_uses_it(snap):
    g, _ = snap
    c = partial(dense, g, "concepts")
    h = {(r["concept_id"], r["ancestor_id"]) for r in g.concept_hierarchy().collect()}
    assert h == {(c(3), c(2)), (c(2), c(1)), (c(1), c(1)), (c(2), c(2)), (c(3), c(3))}
    roll = {(r["id"], r["concept_id"]) for r in g.work_concept_rollup().collect()}
    w1 = dense(g, "works", 1)
    assert roll == {(w1, c(3)), (w1, c(2))}


def test_citations_both_directions(snap):
    g, _ = snap
    w = partial(dense, g, "works")
    out = {(r["work_id"], r["referenced_work_id"]) for r in g.citations_outgoing().collect()}
    assert out == {(w(1), w(2)), (w(1), w(1))}
    inc = {(r["work_id"], r["citing_work_id"]) for r in g.citations_incoming().collect()}
    assert inc == {(b, a) for a, b in out}


def test_institution_country_comes_from_geo(snap):
    g, _ = snap
    rows = {r["id"]: r for r in g.institution_dim().collect()}
    i1 = rows[dense(g, "institutions", 1)]
    de = {r["code"]: r["id"] for r in g.country_dim().collect()}["DE"]
    assert (i1["country_id"], i1["type"]) == (de, 0)


def test_curate_writes_all_tables(spark, snap, scratch):
    _, root = snap
    counts = {r["table_name"]: r["rows"] for r in graph.curate(spark, root, f"{scratch}/out", end_year=2005).collect()}
    assert len(counts) == 18 and counts["work-impacted"] == counts["work-impact"] == 2


def test_staged_csv_round_trip_keeps_quotes_newlines_and_unicode(spark, data_dir, scratch):
    # A made-up author whose name holds a quote, a comma and a line break.
    root = write_snapshot(spark, str(data_dir / "sf0.001"), f"{scratch}/csv", {"author_records": [
        {"id": ent("A", 1), "display_name": 'Zoë "Z", Jr.\nsecond line', "display_name_alternatives": ["Ñandú", 'a"b'],
         "works_count": 3, "snapshot_path": "p"},
        {"id": ent("A", 2), "display_name": " padded ", "display_name_alternatives": None, "snapshot_path": "p"},
    ]})
    rows = {r["id"]: r for r in staging.staged_csv_export(spark, root, f"{scratch}/csv_out").collect()}
    a1, a2 = rows[ent("A", 1)], rows[ent("A", 2)]
    assert a1["display_name"] == 'Zoë "Z", Jr.\nsecond line' and a1["works_count"] == "3"
    import json
    assert json.loads(a1["display_name_alternatives"]) == ["Ñandú", 'a"b'] and "Ñandú" in a1["display_name_alternatives"]
    assert a2["display_name_alternatives"] == "null" and a2["display_name"] == " padded "


def test_staged_csv_comes_back_typed(spark, data_dir, scratch):
    # Made-up authors with awkward text: quotes, backslashes, carriage returns, padding, empty and missing lists.
    odd = ' a\\"b, c\r\nd\re \t'
    authors = [
        {"id": ent("A", 1), "display_name": odd, "display_name_alternatives": [odd, "", None], "works_count": 3, "snapshot_path": "p"},
        {"id": ent("A", 2), "display_name": "", "display_name_alternatives": [], "snapshot_path": "p"},
        {"id": ent("A", 3), "display_name": "null", "display_name_alternatives": None, "cited_by_count": 2**40, "snapshot_path": "p"},
    ]
    root = write_snapshot(spark, str(data_dir / "sf0.001"), f"{scratch}/typed", {"author_records": authors})
    got = {r.id: r for r in staging.staged_csv_load(spark, root, f"{scratch}/files").collect()}
    assert [(got[a["id"]].display_name, got[a["id"]].display_name_alternatives, got[a["id"]].works_count, got[a["id"]].cited_by_count) for a in authors] == [
        (odd, [odd, "", None], 3, None), (None, [], None, None), ("null", None, None, 2**40)]


def test_bucketed_files_hold_separate_id_ranges_and_a_repeated_load_replaces_itself(spark, scratch):
    rows = spark.range(4000).select("id", (F.col("id") / 1000).cast("long").alias("id_group")).repartition(8)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for load in (1, 2, 2):
            sinks.write_bucketed(rows, f"{scratch}/t", load=load)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    table = spark.read.parquet(f"{scratch}/t")
    assert table.count() == 8000
    files = table.where("load = 2").groupBy("id_group", F.input_file_name().alias("file")).agg(F.min("id").alias("a"), F.max("id").alias("b")).orderBy("a").collect()
    assert len(files) <= 4 + 8 and all(x.b < y.a for x, y in zip(files, files[1:]))


def test_refresh_keeps_ids_and_holds_nothing_twice(spark, data_dir, scratch):
    old, new = "data/works/updated_date=2023-05-01/part_000.gz", "data/works/updated_date=2024-05-01/part_000.gz"
    work = lambda n, path, *cited: {"id": ent("W", n), "referenced_works": [ent("W", c) for c in cited], "snapshot_path": path, "publication_year": 2000, "is_retracted": False}
    root = write_snapshot(spark, str(data_dir / "sf0.001"), f"{scratch}/two", {"work_records": [work(20, old, 30, 10), work(30, old, 30), work(10, new, 20), work(20, new, 10), work(5, "undated", 5)]})
    out = f"{scratch}/graph"
    # 20 and 30 come first; the second load numbers 5 and 10 behind them.
    expected = [("reference", 1, 2), ("reference", 1, 4), ("reference", 2, 2), ("reference", 3, 3), ("reference", 4, 1)]
    assert sorted(map(tuple, graph.graph_refresh(spark, root, out).collect())) == expected
    assert sorted(map(tuple, graph.load_edges(spark, root, out, 2).collect())) == expected
    spark.conf.set("scholarspark.idMaps", f"{out}/id_maps")
    try:
        assert sorted(r.id for r in graph.work_basics(spark, root).collect()) == [1, 2, 3, 4]
        assert {tuple(r)[:2] for r in graph.citations_outgoing(spark, root).collect()} == {e[1:] for e in expected}
    finally:
        spark.conf.unset("scholarspark.idMaps")


@pytest.fixture()
def citing_ring(spark, data_dir, scratch):
    """Thirty works, each of which cites the next two; the first three are retracted."""
    path = "data/works/updated_date=2023-05-01/part_000.gz"
    works = [{"id": ent("W", n), "referenced_works": [ent("W", (n + k) % 30) for k in (1, 2, 2)], "snapshot_path": path, "publication_year": 2000, "is_retracted": n < 3} for n in range(30)]
    return write_snapshot(spark, str(data_dir / "sf0.001"), f"{scratch}/ring", {"work_records": works})


@pytest.mark.parametrize("job", ["citations_outgoing", "citations_incoming", "retracted_work_citations"])
def test_more_links_go_to_more_tasks(spark, citing_ring, monkeypatch, capsys, job):
    want = sorted(map(tuple, getattr(graph, job)(spark, citing_ring).collect()))
    monkeypatch.setattr(spread, "TASK_ROWS", 20)
    many = getattr(graph, job)(spark, citing_ring)
    many.explain()
    assert "hashpartitioning(work_id" in (plan := capsys.readouterr().out) and ", 15), REPARTITION_BY_NUM" in plan
    assert sorted(map(tuple, many.collect())) == want and len(want) == (3 if job == "retracted_work_citations" else 60)


def test_a_refresh_writes_many_edges_by_many_tasks(spark, citing_ring, scratch, monkeypatch):
    monkeypatch.setattr(spread, "TASK_ROWS", 20)
    rows = graph.graph_refresh(spark, citing_ring, f"{scratch}/many").collect()
    assert len(rows) == len(set(rows)) == 60 and {r.edge for r in rows} == {"reference"}
    assert len([*Path(scratch).glob("many/edges/load=1/*/*.parquet")]) > 8


@pytest.mark.parametrize("job", ["work_area_flags", "concept_yearly_works", "institution_paper_counts", "author_work_counts"])
def test_numbering_only_shown_kinds_changes_nothing(spark, data_dir, monkeypatch, job):
    root = str(data_dir / "sf0.001")
    partial_rows = sorted(map(tuple, getattr(graph, job)(spark, root).collect()))

    class AllNumbered(graph.Graph):
        def __init__(self, *args, **kwargs):
            kwargs["numbered"] = True
            super().__init__(*args, **kwargs)

    monkeypatch.setattr(graph, "Graph", AllNumbered)
    assert sorted(map(tuple, getattr(graph, job)(spark, root).collect())) == partial_rows


def test_versions_of_one_file_are_told_apart_by_their_content(spark, data_dir, scratch):
    def version(n, **kw):
        return {"id": ent("W", n), "snapshot_path": "data/works/updated_date=2023-01-01/part_000.gz", "is_retracted": False, "publication_year": 2000, **kw}

    works = [
        version(1, cited_by_count=3, title="a"), version(1, cited_by_count=9, title="b"), version(1, title="c"),
        version(2, title="Zebra"), version(2, title="\u00e9clair"), version(2, title="apple"),
        version(3, publication_year=1999, title="z"), version(3, title="a"),
        version(4, title="same", doi="10/a"), version(4, title="same"), version(4, doi="10/b"),
    ]
    root = write_snapshot(spark, str(data_dir / "sf0.001"), scratch, {"work_records": works})
    rows = {r["id"]: (r["cited_by_count"], r["publication_year"], r["title"], r["doi"]) for r in graph.work_basics(spark, root).collect()}
    assert rows == {1: (9, 2000, "b", None), 2: (None, 2000, "\u00e9clair", None), 3: (None, 2000, "a", None), 4: (None, 2000, "same", "10/a")}


def test_concept_flags_are_one_column_a_concept(spark, data_dir, monkeypatch):
    rollup = spark.createDataFrame([(1, 5), (1, 7), (2, 7), (3, 9)], "id bigint, concept_id bigint")
    flags = graph.concept_flags(rollup, [5, 7])
    assert flags.columns == ["id", "5", "7"]
    assert sorted(map(tuple, flags.collect())) == [(1, True, True), (2, False, True), (3, False, False)]
    monkeypatch.setattr(graph, "MOST_FLAGS", 1)
    with pytest.raises(ValueError):
        graph.work_concept_flags(spark, str(data_dir / "sf0.001"))


def test_years_without_texts_are_those_of_the_valid_works(spark, data_dir):
    columns = ["id", "publication_year", "cited_by_count"]
    alone, beside = (graph.Graph(spark, str(data_dir / "sf0.001"), numbered=False) for _ in range(2))
    full = beside.valid_works().select(*columns)
    years = alone.work_years()
    assert years.columns == columns and years.count() == full.count() > 0
    assert years.exceptAll(full).isEmpty() and beside.work_years().exceptAll(full).isEmpty()
