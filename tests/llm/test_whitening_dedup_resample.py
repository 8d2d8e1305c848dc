"""Whitening, exact duplicates and resampling against brute-force versions, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from scholarspark.llm import exact_dedup, resample, whitening


def test_whitened_vectors_match_a_local_decomposition(spark):
    draw = np.random.default_rng(3)
    made = (draw.normal(size=(300, 6)) @ draw.normal(size=(6, 6))).round(3)
    odd = [None, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5]
    rows = [(i, list(map(float, v)), 1) for i, v in enumerate(made)] + [(None, odd[0], 1), (7, odd[1], 1), (8, odd[2], 1), (9, odd[3], 1)]
    rows += [(5, list(map(float, made[5])), 2), (None, [0.5, 0.25], 3)]  # a repeated row; a short vector without a key
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, component int").repartition(4)
    got = whitening.whiten(df, components=4).collect()

    x = np.floor(1024 * np.vstack([made, made[5:6], [0.5, 0.25, 0, 0, 0, 0]])).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    centred = (n * x - sums) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    whitened = np.abs(centred @ axes[:, ::-1] / np.sqrt(values[::-1]))
    keys = [*range(300), 5, -1]
    want = sorted((keys[i], k + 1, int(((n * x[i] - sums) ** 2).sum()), float(whitened[i, k])) for i in range(n) for k in range(4))
    have = sorted((-1 if r.vec_id is None else r.vec_id, r.component, int(r.deviation), abs(r.whitened)) for r in got)
    assert [w[:3] for w in want] == [h[:3] for h in have]
    assert np.allclose([w[3] for w in want], [h[3] for h in have], atol=1e-9)
    assert {r.n for r in got} == {n} and max(r.identity_error for r in got) < 1e-9
    share = values[::-1] / values.sum()
    assert all(abs(r.explained - share[r.component - 1]) < 1e-9 for r in got)


def test_whitening_without_rows_or_variance(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([(1, None)], schema)).count() == 0
    got = whitening.whiten(spark.createDataFrame([(1, [0.5, 0.25]), (2, [0.5, 0.25])], schema)).collect()
    assert [(r.vec_id, r.component) for r in sorted(got)] == [(1, 1), (1, 2), (2, 1), (2, 2)]
    assert {(r.whitened, r.deviation) for r in got} == {(None, 0)}


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Made-up texts: copies, texts that part late or end early, nulls, repeated and missing ids."""
    long = "same beginning " * 700
    out = ["a", "a", "a ", "", None, "", "é", "é", long, long, long + "x", long + "y", long + "x", long[:64], long[:64], long[:65], "x" * 64 + "a", "x" * 64 + "b"]
    rows = list(enumerate(out)) + [(None, "a"), (None, "only this"), (None, "only this"), (1, "a"), (3, long)]
    return rows + [(100 + i, "a very common line") for i in range(200)]


def test_exact_groups(spark, texts):
    docs = spark.createDataFrame([(i, t, "x", n) for n, (i, t) in enumerate(texts)], "doc_id long, text string, kept string, row int").repartition(7)
    got = exact_dedup.duplicate_groups(docs).collect()
    assert got[0].__fields__ == ["doc_id", "text", "row", "keep_id", "group_size", "kept"]
    assert sorted(r.row for r in got) == list(range(len(texts)))
    members = {}
    for i, t in texts:
        members.setdefault(t or "", []).append(i)
    for r in got:
        same = members[r.text or ""]
        assert (r.doc_id, r.text) == texts[r.row]
        assert (r.keep_id, r.group_size) == (max((i for i in same if i is not None), default=None), len(same))
    stay = [r for r in got if r.kept]
    assert Counter(r.text or "" for r in stay) == Counter(members.keys())
    assert all(r.doc_id == r.keep_id for r in stay)
    assert exact_dedup.duplicate_groups(docs.limit(0)).count() == 0


FEATURE_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text: str | None) -> tuple[int, list[int]]:
    words = FEATURE_WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def brute_force_sample(rows, target, percent):
    corpus, aim = Counter(b for _, t in rows for b in runs(t)[1]), Counter(b for t in target for b in runs(t)[1])
    s, t = sum(corpus.values()) + 10_000, sum(aim.values()) + 10_000
    out = []
    for key, text in rows:
        n, buckets = runs(text)
        weight = sum(math.floor(1000 * math.log((aim[b] + 1) * s / ((corpus[b] + 1) * t))) for b in buckets)
        h = int(hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        out.append([key, n, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    able = sorted((r for r in out if r[1] >= 20), key=lambda r: (-r[4], r[0] is None, r[0]))
    for rank, r in enumerate(able[: percent * len(able) // 100], 1):
        r[5] = rank
    return out


def made_up_texts(n: int) -> list[str]:
    draw = random.Random(8)
    words = ["".join(draw.choices("abcXYZ09é漢_", k=draw.randint(1, 9))) for _ in range(200)]
    return [draw.choice([" ", ", ", "\n"]).join(draw.choices(words, k=draw.randint(0, 60))) for _ in range(n)]


def test_resampling(spark):
    texts = made_up_texts(400)
    rows = [*enumerate(texts[:380]), (400, None), (401, ""), (402, "w" * 500 + " tail"), (None, texts[0]), (None, texts[1])]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, score int").repartition(3)
    target = spark.createDataFrame([(t,) for t in texts[380:]] + [(None,)], "text string")
    got = resample.resample(docs, target, percent=30).collect()
    null_last = lambda r: tuple((x is None, x) for x in r)
    assert sorted((tuple(r) for r in got), key=null_last) == sorted(map(tuple, brute_force_sample(rows, texts[380:], 30)), key=null_last)
    assert resample.resample(docs.limit(0), target).count() == 0


def test_a_long_text_gives_the_same_features_in_pieces(monkeypatch):
    import pyarrow as pa

    text = " ".join(made_up_texts(40)) + " " * 300 + "v" * 400
    monkeypatch.setattr(resample, "_PIECE", 50)
    found = Counter(int(b) for _, row, bucket in resample.features(pa.array([text])) for b in bucket)
    assert found == Counter(runs(text)[1])
