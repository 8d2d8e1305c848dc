"""Keyed upserts on versioned Parquet tables."""

from __future__ import annotations

import pytest

from scholarspark.sources.files import StateLog
from scholarspark.sources.store import TableStore


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_replaces_same_key_and_keeps_others(spark, scratch):
    store = TableStore(spark, scratch)
    store.replace("t", spark.createDataFrame([(1, "a"), (2, "b")], "k INT, v STRING"))
    out = store.upsert("t", spark.createDataFrame([(2, "c"), (3, "d")], "k INT, v STRING"), ["k"])
    assert rows(out) == [(1, "a"), (2, "c"), (3, "d")]
    assert store.version("t") == 1


def test_upsert_is_idempotent_and_replays_are_skipped(spark, scratch):
    store = TableStore(spark, scratch)
    new = spark.createDataFrame([(1, "x")], "k INT, v STRING")
    store.upsert("t", new, ["k"], version=5)
    store.upsert("t", spark.createDataFrame([(1, "changed")], "k INT, v STRING"), ["k"], version=5)
    assert rows(store.read("t")) == [(1, "x")]
    again = store.upsert("t", new, ["k"])
    assert rows(again) == [(1, "x")]


def test_preferred_row_wins_whatever_the_order(spark, scratch):
    a = TableStore(spark, f"{scratch}/a")
    b = TableStore(spark, f"{scratch}/b")
    old = spark.createDataFrame([(1, 5, "old")], "k INT, t INT, v STRING")
    new = spark.createDataFrame([(1, 9, "new")], "k INT, t INT, v STRING")
    a.upsert("t", old, ["k"], prefer="t")
    a.upsert("t", new, ["k"], prefer="t")
    b.upsert("t", new, ["k"], prefer="t")
    b.upsert("t", old, ["k"], prefer="t")
    assert rows(a.read("t")) == rows(b.read("t")) == [(1, 9, "new")]


def test_rows_with_a_null_key_are_replaced_too(spark, scratch):
    store = TableStore(spark, scratch)
    new = spark.createDataFrame([(None, 1, "a"), (2, None, "b")], "k INT, j INT, v STRING")
    store.replace("t", new)
    assert sorted(map(str, store.upsert("t", new, ["k", "j"]).collect())) == sorted(map(str, new.collect()))


def files(table):
    return set(table.inputFiles())


def test_an_upsert_of_one_key_leaves_all_other_files_as_they_were(spark, scratch):
    store = TableStore(spark, scratch, parts=8)
    before = store.replace("t", spark.range(1000).selectExpr("int(id) k", "'old' v"), keys=["k"])
    assert len(files(before)) == 8
    after = store.upsert("t", spark.createDataFrame([(7, "new")], "k BIGINT, v STRING"), ["k"])
    assert len(files(before) & files(after)) == 7 and len(files(after)) == 8
    assert rows(after.where("v = 'new'")) == [(7, "new")] and after.count() == 1000
    assert rows(before.where("k = 7")) == [(7, "old")]  # readers of the version before can finish


def test_an_upsert_without_a_change_writes_no_version(spark, scratch):
    store = TableStore(spark, scratch)
    stored = store.replace("t", spark.createDataFrame([(1, 5, "a"), (2, 5, None)], "k INT, t INT, v STRING"), keys=["k"])
    older = spark.createDataFrame([(1, 4, "z"), (2, 5, None)], "k INT, t INT, v STRING")
    assert files(store.upsert("t", older, ["k"], prefer="t")) == files(stored)
    assert files(store.upsert("t", stored, ["k"])) == files(stored)
    assert store.version("t") == 0


def test_a_split_column_selects_the_files_to_read(spark, scratch):
    store = TableStore(spark, scratch)
    store.replace("t", spark.range(100).selectExpr("id", "id div 10 as tens"), keys=["id"], split="tens")
    some = store.read("t", parts=[3, 7, 99])
    assert len(files(some)) == 2 and sorted(r.id for r in some.collect()) == [*range(30, 40), *range(70, 80)]
    grown = store.upsert("t", spark.createDataFrame([(100, 10)], "id BIGINT, tens BIGINT"), ["id"])
    assert len(files(grown)) == 11 and grown.columns == ["id", "tens"]


def test_a_write_that_breaks_off_leaves_the_table_as_it_was(spark, scratch, monkeypatch):
    store = TableStore(spark, scratch)
    store.replace("t", spark.createDataFrame([(1, "a")], "k INT, v STRING"), keys=["k"])
    with monkeypatch.context() as broken:
        broken.setattr(StateLog, "add", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.upsert("t", spark.createDataFrame([(1, "b")], "k INT, v STRING"), ["k"])
    assert rows(store.read("t")) == [(1, "a")]
    assert rows(store.upsert("t", spark.createDataFrame([(2, "c")], "k INT, v STRING"), ["k"])) == [(1, "a"), (2, "c")]


def test_an_empty_table_keeps_its_columns(spark, scratch):
    store = TableStore(spark, scratch)
    empty = spark.createDataFrame([], "k INT, v STRING")
    assert store.replace("t", empty, keys=["k"]).schema == empty.schema
    assert rows(store.upsert("t", spark.createDataFrame([(1, "a")], "k INT, v STRING"), ["k"])) == [(1, "a")]
