"""The incremental page stream equals the batch job, across restarts, replays and empty batches."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from scholarspark.plans import papers as P
from scholarspark.streaming import pages as S


def table(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_stream_with_restart_equals_batch(spark, data_dir, scratch):
    pages = spark.read.parquet(str(data_dir / "sf0.01" / "fetched_pages.parquet"))
    # Four files of pages in scrambled time order.
    parts = [pages.where(F.pmod(F.xxhash64("url", "fetched_at"), F.lit(4)) == i) for i in (2, 0, 3, 1)]
    source, store, ckpt = f"{scratch}/in", f"{scratch}/store", f"{scratch}/ckpt"
    for i, part in enumerate(parts[:2]):
        part.coalesce(1).write.parquet(f"{source}/batch={i}")
    S.load_incrementally(spark, f"{source}/*", store, ckpt, files_per_batch=1)
    for i, part in enumerate(parts[2:], start=2):
        part.coalesce(1).write.parquet(f"{source}/batch={i}")
    streamed = S.load_incrementally(spark, f"{source}/*", store, ckpt, files_per_batch=1)
    batch = P.Pages(spark, pages).papers().select(*P.PAPER_COLUMNS)
    assert table(streamed) == table(batch)


def test_replayed_and_empty_batches_change_nothing(spark, data_dir, scratch):
    pages = spark.read.parquet(str(data_dir / "sf0.001" / "fetched_pages.parquet"))
    stored = lambda: {name: table(df) for name, df in S.read_tables(spark, scratch).items()}
    S.apply_batch(spark, pages, 0, scratch)
    before = stored()
    S.apply_batch(spark, pages, 0, scratch)
    S.apply_batch(spark, pages.limit(0), 1, scratch)
    S.apply_batch(spark, pages, 2, scratch)
    assert stored() == before == {name: table(df) for name, df in P.Pages(spark, pages).tables().items()}


def test_nothing_is_left_of_a_page_that_was_fetched_again(spark, scratch):
    # Made-up listing and paper pages: the later fetches name other papers and authors; two fetches share a time.
    at = lambda day: dt.datetime(2024, 1, day)
    listing = lambda *pids: "".join(f'<a href="/paper/{p}.htm">x</a>' for p in pids)
    paper = lambda author: f'<meta name="citation_title" content="T"><meta name="citation_authors" content="{author}">'
    url = "https://papers.example.org/scripts/search.pf?neplist=nepx2024-01-05"
    fetches = [
        ("listing", url, listing("s/a", "s/b"), at(1)), ("listing", url, listing("s/c"), at(2)),
        ("paper", "https://papers.example.org/paper/s/c.htm", paper("Doe, Jo"), at(1)), ("paper", "https://papers.example.org/paper/s/c.htm", paper("Roe, Al"), at(3)),
        ("paper", "https://papers.example.org/paper/s/c.htm", paper("Poe, Ed"), at(3)),
    ]
    whole = {name: table(df) for name, df in P.Pages(spark, spark.createDataFrame(fetches, S.PAGE_SCHEMA)).tables().items()}
    assert whole["nep_inclusion"] == [("nepx-2024-01-05", 0, "s/c")] and len(whole["author"]) == 1
    for name, order in {"forward": fetches, "backward": fetches[::-1]}.items():
        for number, fetch in enumerate(order):
            S.apply_batch(spark, spark.createDataFrame([fetch], S.PAGE_SCHEMA), number, f"{scratch}/{name}")
        assert {n: table(df) for n, df in S.read_tables(spark, f"{scratch}/{name}").items()} == whole


def test_many_small_batches_end_in_few_files(spark, scratch, monkeypatch):
    # Made-up paper pages: 13 batches of one page, most pages fetched three times; a merge breaks off midway.
    monkeypatch.setattr(S, "FAN_OUT", 3)
    fetches = [("paper", f"https://papers.example.org/paper/s/{i % 5}.htm", f'<meta name="citation_title" content="T{i}"><meta name="citation_authors" content="A{i % 3}">', dt.datetime(2024, 1, 1 + i % 28)) for i in range(13)]
    for number, fetch in enumerate(fetches):
        if number == 8:
            with monkeypatch.context() as broken:
                broken.setattr(S, "_current", lambda *_: 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    S.apply_batch(spark, spark.createDataFrame([fetch], S.PAGE_SCHEMA), number, scratch)
        S.apply_batch(spark, spark.createDataFrame([fetch], S.PAGE_SCHEMA), number, scratch)
    runs = S._log(spark, scratch).last()[1]["runs"]
    assert len(runs) <= 2 * 3  # two of each of the levels that 13 batches reach
    whole = {name: table(df) for name, df in P.Pages(spark, spark.createDataFrame(fetches, S.PAGE_SCHEMA)).tables().items()}
    assert {name: table(df) for name, df in S.read_tables(spark, scratch).items()} == whole
