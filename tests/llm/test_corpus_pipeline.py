"""The stages from raw documents to tokens, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, n_chars int"


def prose(seed: int, n: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=5)) for _ in range(n))


@pytest.fixture()
def table(spark):
    return lambda rows: spark.createDataFrame([(i, x, lang, len(x or "")) for i, x, lang in rows], SCHEMA).repartition(3)


def test_null_and_repeated_ids_keep_one_row_of_each_text(spark, table):
    a, b, c, d = map(prose, range(4))
    rows = [(1, a), (1, a), (1, b), (2, a), (None, a), (None, c), (None, c), (None, d)]
    kept = corpus_pipeline.one_of_each(spark, table([(i, x, None) for i, x in rows]), "")
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted([(1, a), (1, b), (0, c), (0, d)])


def test_documents_without_an_id_lose_repeats_and_leaks(spark, table, scratch):
    passage, own, item = prose(5, 30), prose(6), prose(7, 12)
    docs = table([(3, passage, None), (None, f"{own} {passage}", None), (None, f"{prose(8)} {item}", None), (4, prose(9), None), (4, item, None)])
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = corpus_pipeline.without_benchmark(spark, corpus_pipeline.without_repeats(spark, docs, scratch), scratch)
    assert sorted(r.text.strip() for r in kept.collect()) == sorted([passage, own, prose(9)])


def test_stages_leave_columns_of_any_name_alone(spark, table, scratch):
    names = ["row", "place", "score", "lang_pred", "lang_spans", "n_removed", "rest", "fp"]
    docs = table([(i, prose(i), "aa") for i in range(3)] + [(5, f"{prose(0)} {prose(5)}", None)])
    docs = docs.select("*", *[(F.col("doc_id") * 10 + n).alias(name) for n, name in enumerate(names)])
    spark.createDataFrame([(1, prose(9, 12))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, scratch)
        assert kept.columns == docs.columns
        assert {tuple(r[c] for c in names) for r in kept.collect()} == {tuple(i * 10 + n for n in range(len(names))) for i in (0, 1, 2, 5)}


def test_tokens_of_the_last_stage_stand_for_the_texts(spark, table):
    rows = [(1, "Plain words, \u00e9t\u00e9.", None), (2, None, None), (3, "", None)]
    got = {r.doc_id: r for r in corpus_pipeline.tokens(spark, table(rows), "").collect()}
    for key, text, _ in rows:
        assert got[key].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
        assert got[key].n_tokens * 4 == len(got[key].ids)


def test_texts_with_letters_stay_without_language_labels(spark, table):
    rows = [(1, "plain words", None), (2, "12 .. !", None), (3, None, None), (4, "", None), (5, "\u6f22\u5b57", None)]
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, table(rows), "").collect()} == {1, 5}
