"""Landed work files against the stored works: merging, repeats, portions and lookups."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from scholarspark import tables
from scholarspark.plans import graph, landing

COLUMNS = ["id", "doi", "title", "publication_year", "cited_by_count", "type", "id_group"]


@pytest.fixture(scope="module")
def landed(spark, data_dir):
    return landing.landed_records(spark, str(data_dir / "sf0.001"))


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_merged_works_equal_a_store_built_from_all_records(spark, data_dir, scratch, landed):
    root = str(data_dir / "sf0.001")
    old = tables.records(spark, root, "works")
    store = landing.WorkStore(spark, f"{scratch}/a")
    store.merge(old)
    assert rows(store.works(), *COLUMNS) == rows(graph.work_basics(spark, root), *COLUMNS)

    halves = [landed.where(F.pmod(F.xxhash64("id", "snapshot_path"), F.lit(2)) == n) for n in (0, 1)]
    for part in [*halves, halves[0], landed]:  # in portions, with repeats
        store.merge(part)
    version = store.store.version(landing.WORKS)
    store.merge(landed)
    assert store.store.version(landing.WORKS) == version
    whole = landing.WorkStore(spark, f"{scratch}/b")
    whole.merge(old.select(*landed.columns).unionByName(landed))
    values = COLUMNS[1:-1]
    assert rows(store.works(), *values) == rows(whole.works(), *values)


def test_cited_works_are_looked_up_in_their_id_ranges(spark, data_dir, scratch, landed, monkeypatch):
    monkeypatch.setattr(landing.settings, "WORK_BUCKET", 50)
    root = str(data_dir / "sf0.001")
    store = landing.WorkStore(spark, scratch)
    store.merge(tables.records(spark, root, "works"))
    one = spark.createDataFrame([(store.works().agg(F.max("id")).first()[0],)], "id BIGINT")
    assert len(set(store.works(one).inputFiles())) == 1 < len(set(store.works().inputFiles()))

    cites = {}
    for r in landed.select("id", "referenced_works").collect():
        for cited in r.referenced_works or []:
            if cited:
                cites.setdefault(int(cited[22:]), set()).add(r.id)
    keys = {r.key: r.id for r in landing.idmap.read_map(spark, store.map_path).collect()}
    stored = {r.id for r in store.works().collect()}
    want = {keys[k]: len(v) for k, v in cites.items() if keys.get(k) in stored}
    assert {r.id: r.landed_citations for r in store.cited_by(landed).collect()} == want and want
